"""A fitted readmission model that can be saved, loaded and applied to cleaned records as a single unit."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from wardflow.models.boosting import BoostedTrees
from wardflow.models.encoders import FeatureEncoder
from wardflow.models.learners import HAS_LABEL, Classifier, TrainingSet, with_score
from wardflow.operators.features import LABEL, with_label
from wardflow.operators.splitting import TEST, TRAIN, stratified_split
from wardflow.schema import ROW_ID
from wardflow.session import run_concurrently, materialize, scratch_table
from wardflow.sources.warehouse import MODELS, Warehouse

Learner = Callable[[TrainingSet], Classifier]

# Columns retained alongside the score for each holdout row.
SCORED_COLUMNS = (ROW_ID, LABEL, "split")


def prepare_labeled_rows(model_ready_df: DataFrame) -> DataFrame:
    """Add the ``label`` column and materialize the result, since training reads it several times."""
    return scratch_table(with_label(model_ready_df))


def build_training_set(
    encoder: FeatureEncoder, df: DataFrame, keep_cols: Sequence[str] = ()
) -> TrainingSet:
    vectors_df = encoder.vectors(df, [ROW_ID, LABEL, *keep_cols])
    return TrainingSet.prepare(
        vectors_df, encoder.width, partial(encoder.blocks, df.filter(HAS_LABEL))
    )


@dataclass(frozen=True)
class Holdout:
    """Labeled rows with a ``split`` column that holds out 20% of each class for testing."""

    rows: DataFrame

    @classmethod
    def of(cls, model_ready_df: DataFrame) -> "Holdout":
        return cls(stratified_split(prepare_labeled_rows(model_ready_df)))

    def encoded(self, encoder: FeatureEncoder) -> "Holdout":
        """Return the same split with ``features`` replacing the predictors, materialized for training and scoring."""
        return Holdout(materialize(encoder.vectors(self.rows, SCORED_COLUMNS)))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(self.rows["split"] == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(self.rows["split"] == TEST)


@dataclass(frozen=True)
class RiskModel:
    """A classifier bundled with the feature encoder it was trained with."""

    encoder: FeatureEncoder
    classifier: Classifier

    @classmethod
    def fit(
        cls, df: DataFrame, learner: Learner, encoder: FeatureEncoder | None = None
    ) -> "RiskModel":
        """Train on the labeled rows in ``df``. If no encoder is given, fit a one-hot encoder on the same rows."""
        encoder = encoder or FeatureEncoder.fit(df, one_hot=True)
        return cls(encoder, learner(build_training_set(encoder, df)))

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the ``score`` for each cleaned record in a batch or streaming DataFrame."""
        return with_score(self.classifier, self.encoder.vectors(df, keep_cols))

    def publish(self, warehouse: Warehouse, name: str) -> None:
        """Save the model as the latest version of ``name``."""
        with warehouse.new_version(MODELS, name) as path:
            save_tasks = [
                partial(self.encoder.save, f"{path}/encoder"),
                partial(self.classifier.save, f"{path}/classifier"),
            ]
            run_concurrently(warehouse.spark, save_tasks)

    @classmethod
    def published(cls, warehouse: Warehouse, name: str) -> "RiskModel":
        """Load the latest version of a published model."""
        spark = warehouse.spark
        path = warehouse.current(MODELS, name)
        load_tasks = [
            partial(FeatureEncoder.load, spark, f"{path}/encoder"),
            lambda: BoostedTrees.load(spark, f"{path}/classifier")
            or PipelineModel.load(f"{path}/classifier"),
        ]
        return cls(*run_concurrently(spark, load_tasks))
