"""Column profiling. Each profile uses a fixed number of scans, regardless of the number of columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    equal_null,
    isnotnull,
    lit,
    min_by,
    nanvl,
    negative,
    struct,
    to_json,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
)

from wardflow.functions.columns import column, constant, quoted
from wardflow.functions.numbers import is_finite
from wardflow.operators.cleaning import get_columns_by_kind, map_columns
from wardflow.operators.frames import (
    unpivot_columns,
    create_column_names_df,
    aggregate_per_column,
    create_literal_df,
    top_n_rows,
    union_all,
)
from wardflow.operators.quantiles import SUMMARY_STATS, describe_numeric
from wardflow.operators.ranking import with_row_number
from wardflow.schema import MISSING_PLACEHOLDER


def schema_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's position, data type and non-null count, and the number of columns with that type."""
    data_types = [df.schema[name].dataType.simpleString() for name in columns]
    type_counts = [data_types.count(data_type) for data_type in data_types]
    return aggregate_per_column(df, columns, non_null_count=count).select(
        "column_name",
        "ordinal",
        element_at(constant(data_types, "array<string>"), col("ordinal")).alias(
            "data_type"
        ),
        "non_null_count",
        element_at(constant(type_counts, "array<int>"), col("ordinal")).alias(
            "columns_of_type"
        ),
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``null_count``."""
    return missing_rates(df, columns).select(
        "column_name", col("missing_count").alias("null_count")
    )


def missing_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count, fraction and percentage. The last two are null for empty input."""
    missing_count = col("total_rows") - col("present")
    missing_fraction = try_divide(missing_count, "total_rows")
    return aggregate_per_column(df, columns, present=count).select(
        "column_name",
        missing_count.alias("missing_count"),
        missing_fraction.alias("missing_fraction"),
        (100 * missing_fraction).alias("missing_percent"),
    )


def count_sentinels(
    df: DataFrame, columns: Sequence[str], marker: str = MISSING_PLACEHOLDER
) -> DataFrame:
    """Return each column's ``sentinel_count``, the number of values equal to ``marker``. Only text columns are read."""
    text_columns = get_columns_by_kind(df, "text", columns)
    text_df = df.selectExpr(
        *(quoted(name) if name in text_columns else "string(NULL)" for name in columns)
    ).toDF(*columns)
    sentinel = lit(marker)
    counts_df = aggregate_per_column(
        text_df,
        columns,
        sentinel_count=lambda value: count_if(equal_null(value, sentinel)),
    )
    return counts_df.select("column_name", "sentinel_count")


def count_negatives(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``negative_count`` of each column that contains negative values."""
    counts_df = aggregate_per_column(
        df, columns, negative_count=lambda value: count_if(value < 0)
    )
    return counts_df.filter("negative_count > 0").select(
        "column_name", "negative_count"
    )


def top_columns(profile_df: DataFrame, metric: str, n: int) -> DataFrame:
    """Return the top ``n`` profile rows by ``metric`` with their ``rank_no``, breaking ties by column name."""
    return top_n_rows(profile_df, [desc(metric), "column_name"], n)


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    clean_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return the ``row_count`` of each ``value`` per column, including null. The columns must have the same type.

    ``clean_fn`` is applied to the distinct values after an initial count, which is far cheaper than cleaning every row.
    """
    counts_df = (
        unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    if not clean_fn:
        return counts_df
    cleaned_df = counts_df.withColumn("value", clean_fn(col("value")))
    return cleaned_df.groupBy("column_name", "value").agg(
        F.sum("row_count").alias("row_count")
    )


def most_frequent() -> Column:
    """Return an aggregate over :func:`value_counts` for the non-null mode. Ties resolve to the smallest value."""
    return min_by(
        "value", when(isnotnull("value"), struct(negative("row_count"), "value"))
    )


def rank_by_frequency(counts_df: DataFrame) -> DataFrame:
    """Add a per-column ``rank_no`` to :func:`value_counts` output, ordered by descending frequency and then by value."""
    ranked_df = with_row_number(
        counts_df, ["column_name"], [desc("row_count"), "value"], "rank_no"
    )
    return ranked_df.withColumn("rank_no", col("rank_no").cast("int"))


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count, mode (the smallest value on a tie) and mode frequency."""
    counts_df = union_all(
        [
            value_counts(df, columns).filter("value IS NOT NULL"),
            create_column_names_df(df.sparkSession, columns),
        ]
    )
    return counts_df.groupBy("column_name").agg(
        coalesce(F.sum("row_count"), lit(0)).alias("non_null_count"),
        count("value").alias("distinct_count"),
        most_frequent().alias("top_value"),
        F.max("row_count").alias("top_count"),
    )


def describe_all(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return summary statistics for text and numeric columns in a single DataFrame."""
    summary_specs = [
        (describe_text, get_columns_by_kind(df, "text", columns)),
        (describe_numeric, get_columns_by_kind(df, "numeric", columns)),
    ]
    return union_all(describe(df, names) for describe, names in summary_specs if names)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column of any DataFrame, with counts and statistics for its ``kind``: number, text or other.

    NaN is treated as null. Numeric summary statistics exclude infinite values.
    """
    numeric_columns = get_columns_by_kind(df, "numeric")
    text_columns = get_columns_by_kind(df, "text")
    kind_by_column = dict.fromkeys(numeric_columns, "number") | dict.fromkeys(
        text_columns, "text"
    )
    metadata_rows = [
        {
            "column_name": name,
            "ordinal": ordinal,
            "kind": kind_by_column.get(name, "other"),
        }
        for ordinal, name in enumerate(df.columns, start=1)
    ]
    metadata_df = create_literal_df(
        df.sparkSession,
        metadata_rows,
        "column_name: string, ordinal: int, kind: string",
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("row_count"))), lit(0))

    value, kind = col("value"), F.max("kind")
    is_negative = value.startswith("-") & (value != "-Infinity")
    counts_df = value_counts(
        df.select(*map(_to_lossless_string, df.schema)), df.columns
    )
    profile_df = (
        union_all([counts_df, metadata_df])
        .groupBy("column_name")
        .agg(
            F.max("ordinal").alias("ordinal"),
            kind.alias("kind"),
            count_rows_where(lit(True)).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            when(kind == "text", count_rows_where(value == MISSING_PLACEHOLDER)).alias(
                "sentinel_count"
            ),
            when(kind == "text", most_frequent()).alias("top_value"),
            when(
                kind == "text", F.max(when(value.isNotNull(), col("row_count")))
            ).alias("top_count"),
            when(kind == "number", count_rows_where(is_negative)).alias(
                "negative_count"
            ),
        )
    )
    if not numeric_columns:
        return profile_df.withColumns(
            dict.fromkeys(SUMMARY_STATS, lit(None).cast("double"))
        )
    finite_df = map_columns(
        df,
        numeric_columns,
        lambda number: when(is_finite(number.cast("double")), number.cast("double")),
    )
    return profile_df.join(
        describe_numeric(finite_df, numeric_columns).select(
            "column_name", *SUMMARY_STATS
        ),
        "column_name",
        "left",
    )


def _to_lossless_string(field: StructField) -> Column:
    """Convert a column to strings that are equal only for equal values, so all types can be counted together."""
    value = column(field.name)
    match field.dataType:
        case DoubleType() | FloatType():
            # Adding zero normalizes -0.0 to 0.0.
            value = nanvl(value, lit(None)) + 0.0
        case BinaryType():
            value = F.hex(value)
        case ArrayType() | MapType() | StructType():
            value = to_json(value)
        case data_type if data_type.typeName() == "timestamp":
            value = unix_micros(value)
    return value.cast("string").alias(field.name)
