"""Approximate statistics from mergeable sketches. Each task keeps fixed-size state and no input rows are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    when,
)

from wardflow.functions.columns import constant, quoted
from wardflow.operators.frames import unpivot_columns, create_column_names_df, union_all

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 4_000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# Maximum number of sketches merged per column. It exceeds the core count of a large cluster, so no cores sit idle.
MAX_SKETCHES = 20_000


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since each task emits a sketch to merge. Inputs with fewer partitions are unchanged."""
    return df.coalesce(MAX_SKETCHES)


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its exact ``non_null_count`` and approximate ``q1`` and ``q3``."""
    estimates = percentile_approx(
        col("value").cast("double"), [0.25, 0.75], QUANTILE_ACCURACY
    )
    return _aggregate_sketches(
        df, columns, estimates[0].alias("q1"), estimates[1].alias("q3")
    )


def approx_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its exact ``non_null_count`` and a ``distinct_estimate``.

    Values are hashed first because the HyperLogLog sketch supports only a few types and would skip empty strings.
    """
    hashed_df = df.selectExpr(
        *(
            f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in map(quoted, columns)
        )
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("value", HLL_PRECISION_BITS))
    return _aggregate_sketches(
        hashed_df, columns, least(estimate, count("value")).alias("distinct_estimate")
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return non-null values found in at least a ``min_support`` fraction (0.0002 or more) of the rows.

    The columns must have the same type. The first scan keeps ``2 / min_support`` Misra-Gries counters per column,
    which guarantees no false negatives. The second counts only those candidates, so ``row_count`` and ``total_rows``
    are exact.
    """
    frequent_items_df = limit_partitions(df).freqItems(
        [quoted(name) for name in columns], min_support / 2
    )
    candidates_df = unpivot_columns(frequent_items_df.toDF(*columns), columns).select(
        "column_name",
        explode(array_distinct("value")).alias("value"),
        lit(True).alias("is_candidate"),
    )
    counts_df = (
        unpivot_columns(df, columns)
        .join(broadcast(candidates_df), ["column_name", "value"], "left")
        .groupBy("column_name", when(col("is_candidate"), col("value")).alias("value"))
        .agg(count("*").alias("row_count"))
        .withColumn(
            "total_rows", expr("sum(row_count) OVER (PARTITION BY column_name)")
        )
    )
    return counts_df.filter(
        col("value").isNotNull() & (col("row_count") / col("total_rows") >= min_support)
    )


def _aggregate_sketches(
    df: DataFrame, columns: Sequence[str], *estimates: Column
) -> DataFrame:
    """Return one row per column, in ``columns`` order. Unpivoting lets each column's sketches merge in its own task."""
    unpivoted_df = union_all(
        [
            unpivot_columns(limit_partitions(df), columns),
            create_column_names_df(df.sparkSession, columns),
        ]
    )
    report_df = unpivoted_df.groupBy("column_name").agg(
        count("value").alias("non_null_count"), *estimates
    )
    ordinal = array_position(
        constant(list(columns), "array<string>"), col("column_name")
    )
    return report_df.repartition(1).sortWithinPartitions(ordinal)
