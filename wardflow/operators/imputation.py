"""Imputation and scaling. Fitting yields one or two scalars per column, so applying them is a simple projection."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, when

from wardflow.functions.columns import column, quoted
from wardflow.operators.profiling import most_frequent
from wardflow.operators.quantiles import describe_numeric


class ScalerStats(NamedTuple):
    """A column's mean and population standard deviation."""

    mean: float
    deviation: float


def modes(counts_df: DataFrame) -> dict[str, str]:
    """Return each column's mode from a value counts DataFrame, omitting columns with no non-null values."""
    mode_rows = counts_df.groupBy("column_name").agg(most_frequent()).collect()
    return {name: mode for name, mode in mode_rows if mode is not None}


def impute_numeric(
    df: DataFrame, columns: Sequence[str], fill_values: Mapping[str, float]
) -> DataFrame:
    """Cast ``columns`` to double and replace null and NaN with the column's fill value, or null if it has none."""
    double_cols = {
        name: expr(f"nanvl(double({quoted(name)}), NULL)") for name in columns
    }
    return df.withColumns(
        {
            name: coalesce(value, lit(fill_values.get(name)))
            for name, value in double_cols.items()
        }
    )


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerStats]:
    """Compute each column's scaler statistics in one scan. Spark ML's scaler would use the sample standard deviation."""
    if not columns:
        return {}
    # Floating-point error can give a constant column a tiny standard deviation, which would inflate its z-scores.
    stats_template = "array(avg({0}), if(min({0}) < max({0}), stddev_pop({0}), 0))"
    row = df.selectExpr(
        *(stats_template.format(quoted(name)) for name in columns)
    ).first()
    return {
        name: ScalerStats(mean or 0.0, stddev or 0.0)
        for name, (mean, stddev) in zip(columns, row)
    }


def learn_medians_and_scales(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, float], dict[str, ScalerStats]]:
    """Compute each non-empty column's median and its scaler statistics after median imputation, from one summary."""
    medians = {}
    scaler_stats = {}
    total_rows = df.count()
    for summary in (
        describe_numeric(df, columns).filter("non_null_count > 0").collect()
        if columns
        else []
    ):
        non_null_count = summary.non_null_count
        offset = summary.median - summary.mean
        sum_of_squares = (non_null_count - 1) * (
            summary.stddev or 0.0
        ) ** 2 + offset**2 * non_null_count * (
            total_rows - non_null_count
        ) / total_rows
        stddev = (
            math.sqrt(sum_of_squares / total_rows)
            if summary.min_value < summary.max_value
            else 0.0
        )
        medians[summary.column_name] = summary.median
        scaler_stats[summary.column_name] = ScalerStats(
            summary.mean + offset * (total_rows - non_null_count) / total_rows, stddev
        )
    return medians, scaler_stats


def standardize(df: DataFrame, scaler_stats: Mapping[str, ScalerStats]) -> DataFrame:
    """Replace the columns in ``scaler_stats`` with z-scores. Nulls are preserved, and a constant column becomes 0."""
    return df.withColumns(
        {
            name: (
                (column(name) - mean) / stddev
                if stddev
                else when(isnotnull(column(name)), 0.0)
            )
            for name, (mean, stddev) in scaler_stats.items()
        }
    )
