"""Outlier detection with Tukey's fences: an outlier is strictly more than 1.5 IQR below Q1 or above Q3."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, nanvl

from wardflow.functions.columns import any_of, column
from wardflow.operators.frames import aggregate_per_column
from wardflow.operators.quantiles import compute_quartiles

IQR_MULTIPLIER = 1.5
FLAG_PREFIX = "outlier_"
ANY_OUTLIER_COLUMN = "flagged_outlier"


class OutlierBounds(NamedTuple):
    """The inclusive range of non-outlier values. Both bounds are None for a column with no values."""

    lower: float | None
    upper: float | None


def with_iqr_bounds(
    quartiles_df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``iqr``, ``lower_fence`` and ``upper_fence`` to a DataFrame with exact or approximate ``q1`` and ``q3``."""
    q1, q3 = col("q1"), col("q3")
    iqr = q3 - q1
    margin = iqr_multiplier * iqr
    return quartiles_df.withColumns(
        {"iqr": iqr, "lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def fit_outlier_bounds(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = IQR_MULTIPLIER
) -> dict[str, OutlierBounds]:
    """Compute each column's exact bounds. They are scalars, so flagging needs no join and also works on streams."""
    rows = with_iqr_bounds(compute_quartiles(df, columns), iqr_multiplier).collect()
    bounds_by_column = {
        row.column_name: OutlierBounds(row.lower_fence, row.upper_fence) for row in rows
    }
    return {name: bounds_by_column[name] for name in columns}


def outlier_flag_columns(columns: Sequence[str]) -> list[str]:
    return [FLAG_PREFIX + name for name in columns]


def flag_outliers(
    df: DataFrame, fences: Mapping[str, OutlierBounds], *, null_as_false: bool = False
) -> DataFrame:
    """Add ``outlier_<column>`` for each column in ``fences`` and an overall ``flagged_outlier``. No rows are removed.

    A missing value gets a null flag, which leaves ``flagged_outlier`` null unless another flag is true. With
    ``null_as_false``, missing values are treated as non-outliers.
    """
    flags = {}
    for name, bounds in fences.items():
        is_outlier = ~nanvl(column(name), lit(None)).between(
            lit(bounds.lower), lit(bounds.upper)
        )
        flags[FLAG_PREFIX + name] = (
            coalesce(is_outlier, lit(False)) if null_as_false else is_outlier
        )
    return df.withColumns(flags).withColumn(
        ANY_OUTLIER_COLUMN, any_of(map(column, flags))
    )


def summarize_outliers(flagged_df: DataFrame) -> DataFrame:
    """Return one row with the number of rows containing an outlier and the total row count."""
    return flagged_df.agg(
        count_if(ANY_OUTLIER_COLUMN).alias("rows_flagged"),
        count("*").alias("total_rows"),
    )


def count_outliers(flagged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``outlier_count`` and ``total_rows``."""
    flags_df = flagged_df.select(*map(column, outlier_flag_columns(columns))).toDF(
        *columns
    )
    return aggregate_per_column(flags_df, columns, outlier_count=count_if).select(
        "column_name", "outlier_count", "total_rows"
    )
