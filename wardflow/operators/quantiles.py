"""Exact quantiles and numeric summary statistics in bounded memory.

``F.percentile`` holds all distinct values of a group in one task's heap, and ``percentile_approx`` does not
interpolate. This module counts values first, which collapses duplicates before the shuffle, and derives quantiles
from the cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    nanvl,
    sqrt,
    try_divide,
    when,
)

from wardflow.operators.frames import unpivot_columns, create_column_names_df, union_all
from wardflow.operators.ranking import with_running_totals

SUMMARY_STATS = ("mean", "stddev", "min_value", "q1", "median", "q3", "max_value")


def frequency_distribution(
    df: DataFrame, group_by: Sequence[str], value_column: str, *extra_aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its ``frequency`` and running totals.

    Null and NaN share a row with frequency 0, so groups with no numeric values are retained. ``extra_aggregates``
    are computed in the same pass.
    """
    numeric_value = nanvl(col(value_column).cast("double"), lit(None))
    counts_df = (
        df.withColumn("_number", numeric_value)
        .groupBy(*group_by, col("_number").alias("value"))
        .agg(F.count("_number").alias("frequency"), *extra_aggregates)
        .withColumn("mass", col("value") * col("frequency"))
    )
    return with_running_totals(counts_df, group_by, ["value"], ["frequency", "mass"])


def column_distributions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the :func:`frequency_distribution` per ``column_name`` in one scan. Every column gets at least one row."""
    distributions_df = frequency_distribution(
        unpivot_columns(df, columns), ["column_name"], "value"
    )
    return union_all(
        [distributions_df, create_column_names_df(df.sparkSession, columns)]
    )


def quantile(p: float) -> Column:
    """Aggregate a :func:`frequency_distribution` to the linearly interpolated value at position ``p * (n - 1)``."""
    position = (col("frequency_total") - 1) * p
    lower = F.max(when(col("frequency_before") <= floor(position), col("value")))
    upper = F.max(when(col("frequency_before") <= ceil(position), col("value")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def summarize_distributions(
    distributions_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Summarize a :func:`frequency_distribution` per group: non-null count, mean, sample stddev, min, max and quartiles."""
    value = col("value")
    frequency = col("frequency")
    count = _non_null_count()
    deviation = value - try_divide("mass_total", "frequency_total")
    sum_of_squares = when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sum(deviation * deviation * frequency)
    )
    return distributions_df.groupBy(*group_by).agg(
        count.alias("non_null_count"),
        try_divide(F.sum("mass"), count).alias("mean"),
        when(count > 1, sqrt(try_divide(sum_of_squares, count - 1))).alias("stddev"),
        F.min(value).alias("min_value"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
        F.max(value).alias("max_value"),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``non_null_count`` and :data:`SUMMARY_STATS`, even if the input is empty."""
    return summarize_distributions(column_distributions(df, columns), ["column_name"])


def compute_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``non_null_count``, ``q1`` and ``q3``, even if the input is empty."""
    return (
        column_distributions(df, columns)
        .groupBy("column_name")
        .agg(
            _non_null_count().alias("non_null_count"),
            quantile(0.25).alias("q1"),
            quantile(0.75).alias("q3"),
        )
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact median, omitting columns with no values."""
    if not columns:
        return {}
    medians_df = (
        column_distributions(df, columns).groupBy("column_name").agg(quantile(0.5))
    )
    return {name: median for name, median in medians_df.collect() if median is not None}


def _non_null_count() -> Column:
    return coalesce(F.sum("frequency"), lit(0))
