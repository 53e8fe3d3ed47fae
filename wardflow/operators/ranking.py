"""Running totals and ranks within groups of any size.

A standard window sends each group to a single task, which fails with low-cardinality keys such as model or column
name. If any group is large, the data is range-partitioned instead. Each partition is summed independently and offset
by the totals of the preceding partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from wardflow.operators.frames import union_all
from wardflow.session import materialize

ROWS_PER_SLICE = 250_000
MAX_SLICES = 20_000


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_before``, the sum over the group's preceding rows, and ``<measure>_total``, the group total.

    ``df`` should be pre-aggregated to one row per group and ``order_by`` value. It is materialized eagerly, once.
    """
    df = materialize(df)
    row_count = df.count()
    if (
        row_count <= ROWS_PER_SLICE
        or df.groupBy(*group_by).count().filter(col("count") > ROWS_PER_SLICE).isEmpty()
    ):
        return df.withColumns(_window_sums(group_by, order_by, measures))
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_SLICE),
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )
    return _range_partitioned_totals(
        df, group_by, order_by, measures, min(num_partitions, MAX_SLICES)
    )


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Number the rows of each group from ``start``. ``order_by`` must have no ties within a group."""
    totals_df = with_running_totals(
        df.withColumn("_one", lit(1)), group_by, order_by, ["_one"]
    )
    return totals_df.withColumn(name, col("_one_before") + start).drop(
        "_one", "_one_before", "_one_total"
    )


def _range_partitioned_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give both downstream plans the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    # Each (partition, group) pair gets a leading offset row with the sum of preceding partitions and the group total.
    total_columns = [f"{measure}_total" for measure in measures]
    offsets_df = (
        partitioned_df.groupBy("_slice", *group_by)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumns(_window_sums(group_by, ["_slice"], measures))
        .selectExpr(
            "_slice",
            *group_by,
            "true AS _opening",
            *(f"{measure}_before AS {measure}" for measure in measures),
            *total_columns,
        )
    )
    window = Window.partitionBy("_slice", *group_by).orderBy(
        desc_nulls_last("_opening"), *order_by
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sums = {
        f"{measure}_before": F.sum(measure).over(preceding_window)
        for measure in measures
    }
    sums |= {
        total_column: F.max(total_column).over(preceding_window)
        for total_column in total_columns
    }
    return (
        union_all([partitioned_df, offsets_df])
        .withColumns(sums)
        .filter("_opening IS NULL")
        .drop("_slice", "_opening")
    )


def _window_sums(
    group_by: Sequence[str], order_by: Sequence[Column | str], measures: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for measure in measures:
        sums[f"{measure}_before"] = coalesce(
            F.sum(measure).over(preceding_window), lit(0)
        )
        sums[f"{measure}_total"] = F.sum(measure).over(unbounded_window)
    return sums
