"""DataFrame reshaping helpers: unions, unpivoting, per-column aggregation and top-N ranking."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    lit,
    posexplode,
    row_number,
)

from wardflow.functions.columns import column, constant, quoted


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan. Example ``schema``: ``"name: string, size: bigint"``."""
    return spark.range(1, numPartitions=1).select(
        inline(constant(list(rows), f"array<struct<{schema}>>"))
    )


def create_column_names_df(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name``. Union it with unpivoted data to keep columns with no rows in a report."""
    return create_literal_df(
        spark, [{"column_name": name} for name in columns], "column_name: string"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``source_column`` that labels each row with its source."""
    return union_all(
        df.select(lit(label).alias(source_column), "*") for label, df in dfs.items()
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, so a single aggregation can cover all of them."""
    return df.unpivot(
        [quoted(name) for name in id_columns],
        [quoted(name) for name in columns],
        "column_name",
        "value",
    )


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column with ``column_name``, a 1-based ``ordinal``, ``total_rows`` and each aggregate.

    Uses a single scan regardless of the number of columns. Every column gets a row even if the input is empty.
    """
    input_cols = [column(name) for name in columns]
    aggregated_df = df.agg(
        count("*").alias("total_rows"),
        constant(list(columns), "array<string>").alias("column_name"),
        *(
            array(*map(aggregate, input_cols)).alias(name)
            for name, aggregate in aggregates.items()
        ),
    )
    exploded_df = aggregated_df.select(
        "total_rows", posexplode(arrays_zip("column_name", *aggregates))
    )
    return exploded_df.select("col.*", (col("pos") + 1).alias("ordinal"), "total_rows")


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank_no``. Each task keeps only its local top N, avoiding a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))
    )
