"""Drift detection with the population stability index (PSI), which compares a column's distribution to a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    size,
    struct,
    when,
)

from wardflow.functions.columns import column, constant
from wardflow.operators.frames import unpivot_columns
from wardflow.operators.joins import join_lookup
from wardflow.operators.profiling import value_counts
from wardflow.operators.ranking import with_running_totals
from wardflow.session import materialize

# Lower bound on a bin's proportion, which keeps the PSI finite when a bin is empty.
MIN_SHARE = 0.0001

QUANTILE_BINS = 10


def population_stability_index(
    baseline: DataFrame,
    recent: DataFrame,
    period_col: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``psi`` for each period of ``recent`` and each ``column_name``.

    Categorical columns get one bin per baseline value and one for all unseen values. Numeric columns must be integers
    and are binned by baseline decile. Nulls get a separate bin. ``psi`` is null if the baseline is empty.
    ``baseline`` is scanned three times.
    """
    bin_edges = _compute_bin_edges(baseline, numeric_cols)
    baseline_rows = baseline.count()
    bins = {name: column(name).cast("string") for name in categorical_cols}
    bins |= {
        name: _bin_index(column(name), bin_edges.get(name, [])).cast("string")
        for name in numeric_cols
    }
    key = struct("column_name", "value").alias("bin")
    baseline_dist = materialize(
        value_counts(baseline.withColumns(bins), list(bins)).select(
            key, expr(f"row_count / {baseline_rows} AS was")
        )
    )
    recent_counts = (
        unpivot_columns(recent.withColumns(bins), list(bins), [period_col])
        .groupBy(period_col, key)
        .count()
    )
    joined = recent_counts.join(baseline_dist, "bin", "left")
    known_bin = when(isnotnull("was") | isnull("bin.value"), col("bin"))
    bin_counts = materialize(
        joined.groupBy(
            struct(period_col, "bin.column_name").alias("group"),
            known_bin.alias("bin"),
            "was",
        ).agg(F.sum("count").alias("count"))
    )

    # Compute the PSI as if every baseline bin were empty in the period, then correct for the bins that have rows.
    empty_psi = baseline_dist.groupBy("bin.column_name").agg(
        F.sum(_psi_term(lit(0.0))).alias("if_all_empty")
    )
    group_sizes = bin_counts.groupBy("group").agg(F.sum("count").alias("row_count"))
    is_null_bin = isnotnull("bin") & isnull("bin.value")
    period_stats = (
        join_lookup(bin_counts, group_sizes, "group")
        .groupBy(
            col("group")[period_col].alias(period_col), "group.column_name", "row_count"
        )
        .agg(
            F.sum(when(is_null_bin, col("count")).otherwise(0)).alias("null_count"),
            F.sum(
                _psi_term(col("count") / col("row_count")) - _psi_term(lit(0.0))
            ).alias("correction"),
        )
    )
    psi = (col("if_all_empty") + col("correction")).alias("psi")
    result = period_stats.join(empty_psi, "column_name", "left")
    return result.select(period_col, "column_name", "row_count", "null_count", psi)


def _compute_bin_edges(df: DataFrame, columns: Sequence[str]) -> dict[str, list[int]]:
    """Return the smallest value at or above each interior quantile, for each column that has non-null values."""
    if not columns:
        return {}
    counts = value_counts(df, columns).filter("value IS NOT NULL")
    ranked = with_running_totals(counts, ["column_name"], ["value"], ["row_count"])
    scaled_cum_count = (col("row_count_before") + col("row_count")) * QUANTILE_BINS
    targets = [i * col("row_count_total") for i in range(1, QUANTILE_BINS)]
    edges = [
        F.min(when(scaled_cum_count >= target, col("value"))) for target in targets
    ]
    return dict(ranked.groupBy("column_name").agg(array(*edges)).collect())


def _bin_index(value: Column, edges: list[int]) -> Column:
    return when(
        value.isNotNull(),
        size(F.filter(constant(edges, "array<bigint>"), lambda edge: edge < value)),
    )


def _psi_term(proportion: Column) -> Column:
    """Return a bin's PSI contribution, given its current ``proportion`` and its baseline one in the ``was`` column."""
    actual = greatest(proportion, lit(MIN_SHARE))
    expected = greatest("was", lit(MIN_SHARE))
    return (actual - expected) * log(actual / expected)
