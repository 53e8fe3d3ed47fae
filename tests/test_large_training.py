"""Tests for the large-table training path (no shuffle or vector materialization), forced by lowering size limits."""

import numpy as np
import pytest

from tests.learning import load_model_ready
from wardflow.models import learners
from wardflow.models.encoders import FeatureEncoder
from wardflow.models.learners import fit_forest
from wardflow.models.risk_model import prepare_labeled_rows, build_training_set


@pytest.fixture(scope="module")
def rows(spark):
    # Synthetic encounter data.
    synthetic_df = spark.range(1500, numPartitions=3).selectExpr(
        "id AS row_id",
        "nullif(pmod(hash(id, 1), 9) - 2, 3) AS number_inpatient",
        "pmod(hash(id, 2), 40) * if(id < 1000, 1000D, 0.25D) AS num_medications",
        "nullif(string(pmod(hash(id, 3), 4)), '0') AS race",
        "string(pmod(hash(id, 4), 50)) AS diag_1",
        "string(pmod(hash(id, 5), 30)) AS diag_2",
        "int(pmod(hash(id, 6), 30) < pmod(hash(id, 1), 9) + 3 * pmod(hash(id, 3), 4)) AS readmit_30d",
    )
    return prepare_labeled_rows(synthetic_df)


@pytest.fixture
def stored(monkeypatch) -> list[tuple[str, int]]:
    """Force the large-table path and record the last column name and row count of each materialized DataFrame."""
    calls = []
    original_materialize = learners.materialize

    def materialize_spy(df):
        df = original_materialize(df)
        calls.append((df.columns[-1], df.count()))
        return df

    monkeypatch.setattr(learners, "MAX_ARRANGED_ROWS", 0)
    monkeypatch.setattr(learners, "MAX_DENSE_CELLS", 0)
    monkeypatch.setattr(learners, "materialize", materialize_spy)
    return calls


def test_fit_forest_materializes_only_sampled_rows(rows, stored):
    training_set = build_training_set(FeatureEncoder.fit(rows, one_hot=True), rows)
    forest = fit_forest(training_set, trees=2, max_depth=3, max_train_rows=500)
    assert len(stored) == 1 and stored[0][1] <= 500
    reference_forest = fit_forest(
        training_set.arranged(), trees=2, max_depth=3, max_train_rows=500
    )
    assert (
        forest.stages[0].featureImportances
        == reference_forest.stages[0].featureImportances
    )
