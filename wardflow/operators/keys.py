"""Key integrity and duplicate checks. All checks treat nulls as equal.

Counts are partially aggregated before the shuffle, so a hot key contributes only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    when,
)

from wardflow.errors import DataQualityError
from wardflow.functions.columns import column, constant, quoted
from wardflow.operators.frames import create_column_names_df, union_all
from wardflow.operators.joins import join_lookup
from wardflow.operators.profiling import value_counts


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return _count_by_key(df, keys).filter("row_count > 1")


def count_duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts, comparing rows on ``columns``."""
    return _count_by_key(df, columns).agg(
        _sum_row_counts().alias("row_count"),
        count("*").alias("distinct_rows"),
        _duplicate_count().alias("repeated_rows"),
    )


def key_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row, exact distinct, null and duplicate counts. The columns must have the same type."""
    return (
        union_all(
            [
                value_counts(df, columns),
                create_column_names_df(df.sparkSession, columns),
            ]
        )
        .groupBy("column_name")
        .agg(
            _sum_row_counts().alias("row_count"),
            count("value").alias("distinct_count"),
            _sum_row_counts(isnull("value")).alias("null_count"),
            _duplicate_count().alias("repeated_rows"),
        )
    )


def check_key_integrity(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the total, null-key and duplicate row counts, and whether the key is non-null and unique."""
    return key_integrity_from_counts(_count_by_key(df, [key]), key)


def key_integrity_from_counts(
    key_counts_df: DataFrame, key: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the :func:`check_key_integrity` result per group from each key's precomputed ``row_count``."""
    summary_df = key_counts_df.groupBy(*group_by).agg(
        _sum_row_counts().alias("row_count"),
        _sum_row_counts(isnull(column(key))).alias("null_keys"),
        _duplicate_count().alias("repeated_rows"),
    )
    return summary_df.withColumn("passed", expr("null_keys = 0 AND repeated_rows = 0"))


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``DataQualityError`` if ``key`` has duplicate values."""
    duplicate = find_duplicate_keys(df, [key]).first()
    if duplicate:
        raise DataQualityError(
            f"{key} {duplicate[key]} occurs {duplicate.row_count} times"
        )


def duplicate_conflicts(
    df: DataFrame, key: str, order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Per column, count non-null keys whose duplicates conflict, and those that would lose a value to deduplication.

    A value is lost if it is null in the first row but present in a later one. Only rows with duplicate keys are
    compared, using aggregates, so duplicates are never self-joined or collected.
    """
    duplicates_df = join_lookup(
        df, find_duplicate_keys(df, [key]).select(key), key, "left_semi"
    )
    sort_key = quoted(order_by)
    checks = [expr(f"""named_struct(
                'conflict', count({value}) > 0 AND (count({value}) < count(*) OR min({value}) != max({value})),
                'lost', min({sort_key}) < min(if({value} IS NULL, NULL, {sort_key}))
            )""") for value in map(quoted, columns)]
    per_key_df = (
        duplicates_df.groupBy(key)
        .agg(array(*checks).alias("verdicts"))
        .select(posexplode("verdicts"))
    )
    results_df = per_key_df.select(
        get(constant(list(columns), "array<string>"), "pos").alias("column_name"),
        "col.*",
    )
    return (
        union_all([results_df, create_column_names_df(df.sparkSession, columns)])
        .groupBy("column_name")
        .agg(
            count_if("conflict").alias("conflicting_ids"),
            count_if("lost").alias("lost_values"),
        )
    )


def _count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*map(quoted, keys)).agg(count("*").alias("row_count"))


def _sum_row_counts(condition: Column | None = None) -> Column:
    row_counts = (
        col("row_count") if condition is None else when(condition, col("row_count"))
    )
    return coalesce(F.sum(row_counts), lit(0))


def _duplicate_count() -> Column:
    return _sum_row_counts() - count_if(col("row_count") > 0)
