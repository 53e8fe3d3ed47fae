"""Encode cleaned encounters as numeric feature vectors."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from wardflow.functions.columns import array_of, constant
from wardflow.models.vectors import (
    BLOCK_SCHEMA,
    dense_vectors,
    pack_block,
    sparse_vectors,
)
from wardflow.operators.cleaning import get_columns_by_kind
from wardflow.operators.features import LABEL, engineer_features, get_predictor_columns
from wardflow.operators.frames import create_literal_df, union_all
from wardflow.operators.imputation import (
    ScalerStats,
    impute_numeric,
    learn_medians_and_scales,
    standardize,
)
from wardflow.operators.vocabulary import TABLE_SCHEMA, Vocabulary
from wardflow.session import run_concurrently
from wardflow.sources.storage import Storage

# Placeholder category for nulls in engineered features.
MISSING_CATEGORY = "Missing"

# Ordinal code for categories not seen during fitting.
UNSEEN_CODE = -1.0


@dataclass(frozen=True)
class FeatureEncoder:
    """Imputation values, scaling statistics and categories fitted on one table, applicable to any table or stream.

    Predictors are treated as numeric or categorical based on their data type. To treat integer codes as categorical,
    cast them to string first.
    """

    vocabulary: Vocabulary
    number_fills: dict[str, float]
    text_fills: dict[str, str]
    one_hot: bool = False
    engineered: bool = False
    scales: dict[str, ScalerStats] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, *, one_hot: bool) -> "FeatureEncoder":
        """Fit an encoder that imputes numeric columns with the median and categorical columns with the mode.

        Categories are one-hot encoded if ``one_hot`` is set, otherwise ordinal encoded in sort order.
        """
        number_fills, _, vocabulary = _fit_feature_stats(df)
        return cls(vocabulary, number_fills, vocabulary.modes, one_hot=one_hot)

    @classmethod
    def fit_engineered(cls, df: DataFrame) -> "FeatureEncoder":
        """Fit an encoder that derives the clinical features first.

        Numeric columns are median-imputed and standardized. In categorical columns, null is a separate category.
        """
        features_df = engineer_features(df)
        text_fills = dict.fromkeys(
            get_columns_by_kind(
                features_df, "text", get_predictor_columns(features_df)
            ),
            MISSING_CATEGORY,
        )
        number_fills, scales, vocabulary = _fit_feature_stats(
            features_df.fillna(text_fills)
        )
        return cls(vocabulary, number_fills, text_fills, engineered=True, scales=scales)

    @property
    def numbers(self) -> list[str]:
        return list(self.number_fills)

    @property
    def width(self) -> int:
        """Feature vector length: the numeric features followed by the one-hot indicators or ordinal codes."""
        return len(self.numbers) + (
            self.vocabulary.width if self.one_hot else len(self.vocabulary.columns)
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each predictor with its imputed and scaled value or its category code."""
        return self.vocabulary.encode(self.filled(df))

    def filled(self, df: DataFrame) -> DataFrame:
        """Impute all predictors and scale the numeric ones, leaving categorical columns unencoded."""
        features_df = engineer_features(df) if self.engineered else df
        return standardize(
            impute_numeric(features_df, self.numbers, self.number_fills).fillna(
                self.text_fills
            ),
            self.scales,
        )

    def sparse(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the one-hot vector as ``width``, non-zero ``positions`` and their ``entries``."""
        encoded_df = self.encode(df).select(
            *keep_cols,
            array_of(self.numbers, "double").alias("numbers"),
            self.vocabulary.indicator_positions(len(self.numbers)).alias("indicators"),
        )
        return encoded_df.selectExpr(
            *keep_cols,
            f"{self.width} AS width",
            "concat(array_compact(transform(numbers, (x, i) -> if(x = 0, NULL, i))), indicators) AS positions",
            "concat(filter(numbers, x -> x != 0), array_repeat(1D, size(indicators))) AS entries",
        )

    def vectors(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the Spark ML vector column ``features``.

        Vectors are assembled per Arrow batch because Spark has no function to build a sparse vector from arrays, and
        its lookups in a literal map are linear scans.
        """
        features = arrow_udf(self._assembler(), VectorUDT())(*self._lists())
        return self.vocabulary.encode_large(self.filled(df)).select(
            *keep_cols, features.alias("features")
        )

    def blocks(self, df: DataFrame) -> DataFrame:
        """Return the :meth:`vectors` of labeled ``df`` as blocks, packed during assembly to avoid per-row work."""
        assemble = self._assembler()

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pack_block(
                    assemble(batch["numbers"], batch["texts"]), batch[LABEL]
                )

        arrays_df = self.vocabulary.encode_large(self.filled(df)).select(
            LABEL, *self._lists()
        )
        return arrays_df.toDF(LABEL, "numbers", "texts").mapInArrow(
            pack_batches, BLOCK_SCHEMA
        )

    def _listed(self) -> tuple[list[str], list[str]]:
        """Return the columns passed to Python as numbers (including join-encoded categories) and as strings."""
        inline_codes = self.vocabulary.inline_codes
        return [
            *self.numbers,
            *(name for name in self.vocabulary.columns if name not in inline_codes),
        ], list(inline_codes)

    def _lists(self) -> tuple[Column, Column]:
        """Pack the predictors into two arrays, since Spark recomputes each Arrow column's size after every row."""
        numeric_cols, string_cols = self._listed()
        return array_of(numeric_cols, "double"), array_of(string_cols, "string")

    def _assembler(self) -> Callable[[pa.Array, pa.Array], pa.Array]:
        """Return a function that assembles feature vectors from a batch of the :meth:`_lists` columns."""
        column_groups = self._listed()
        numeric_cols = self.numbers
        categorical_cols = self.vocabulary.columns
        one_hot = self.one_hot
        width = self.width
        categories = {
            name: sorted(codes, key=codes.get)
            for name, codes in self.vocabulary.inline_codes.items()
        }
        offsets = np.array(
            [
                *range(len(numeric_cols)),
                *self.vocabulary.offsets(len(numeric_cols)).values(),
            ],
            np.int32,
        )

        def assemble(numeric_arrays: pa.Array, string_arrays: pa.Array) -> pa.Array:
            columns = {
                name: flattened.take(np.arange(index, len(flattened), len(names)))
                for names, flattened in zip(
                    column_groups, (numeric_arrays.flatten(), string_arrays.flatten())
                )
                for index, name in enumerate(names)
            }
            values = np.empty((len(columns), len(numeric_arrays)))
            for index, name in enumerate([*numeric_cols, *categorical_cols]):
                column = columns[name]
                encoded = (
                    pc.index_in(column, pa.array(categories[name], column.type))
                    if name in categories
                    else column
                )
                values[index] = encoded.fill_null(int(UNSEEN_CODE)).to_numpy()
            if not one_hot:
                return dense_vectors(values.T)
            codes = values[len(numeric_cols) :]
            positions = np.repeat(offsets[:, None], values.shape[1], axis=1)
            positions[len(numeric_cols) :] += codes.astype(np.int32)
            codes[:] = codes != UNSEEN_CODE
            return sparse_vectors(width, positions.T.copy(), values.T.copy())

        return assemble

    def feature_names(self) -> DataFrame:
        """Map each vector ``position`` to its source ``column_name`` and, for one-hot indicators, its ``category``."""
        vocabulary_df = self.vocabulary.table
        scalar_cols = (
            self.numbers if self.one_hot else [*self.numbers, *self.vocabulary.columns]
        )
        names_df = create_literal_df(
            vocabulary_df.sparkSession,
            [
                {"position": position, "column_name": name}
                for position, name in enumerate(scalar_cols)
            ],
            "position: int, column_name: string, category: string",
        )
        if not self.one_hot:
            return names_df
        offset = constant(
            self.vocabulary.offsets(len(scalar_cols)), "map<string, int>"
        )[col("column_name")]
        position = (offset + col("code")).alias("position")
        return union_all(
            [
                names_df,
                vocabulary_df.select(
                    position, "column_name", col("value").alias("category")
                ),
            ]
        )

    def save(self, path: str) -> None:
        vocabulary_df = self.vocabulary.table
        vocabulary_df.write.parquet(f"{path}/vocabulary")
        settings = {**vars(self), "vocabulary": self.vocabulary.columns}
        Storage(vocabulary_df.sparkSession).write_text(
            f"{path}/settings.json", json.dumps(settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        settings = json.loads(Storage(spark).read_text(f"{path}/settings.json"))
        vocabulary_df = spark.read.schema(TABLE_SCHEMA).parquet(f"{path}/vocabulary")
        settings["vocabulary"] = Vocabulary.from_table(
            vocabulary_df, settings["vocabulary"]
        )
        settings["scales"] = {
            name: ScalerStats(*stats) for name, stats in settings["scales"].items()
        }
        return cls(**settings)


def _fit_feature_stats(
    df: DataFrame,
) -> tuple[dict[str, float], dict[str, ScalerStats], Vocabulary]:
    """Compute numeric medians and scaling statistics (0 for all-null columns) and the categorical vocabulary."""
    numeric_cols, categorical_cols = (
        get_columns_by_kind(df, kind, get_predictor_columns(df))
        for kind in ("numeric", "text")
    )
    (medians, scales), vocabulary = run_concurrently(
        df.sparkSession,
        [
            partial(learn_medians_and_scales, df, numeric_cols),
            partial(Vocabulary.learn, df, categorical_cols),
        ],
    )
    return (
        dict.fromkeys(numeric_cols, 0.0) | medians,
        dict.fromkeys(numeric_cols, ScalerStats(0.0, 0.0)) | scales,
        vocabulary,
    )
