"""Jobs that profile the columns of the extract: types, missing values, distributions and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, lit

from wardflow.functions.columns import array_of
from wardflow.functions.text import is_missing
from wardflow.operators import outliers, profiling, quantiles, sketches
from wardflow.operators.encounters import (
    deduplicate_encounters,
    has_diagnoses,
    has_usable_diagnoses,
    staging_category_columns,
)
from wardflow.operators.frames import union_with_source
from wardflow.schema import FIELDS, INTEGER_FIELDS, MEASURE_FIELDS, ROW_ID, TEXT_FIELDS
from wardflow.sources.inputs import read_any_table, encounters

WORST_COLUMNS = 30

SIDE_TABLES = ("encounter_feed", "risk_scores", "discharge_codes")


def preview_encounters(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first records of the extract in file order."""
    return encounters(spark, data_dir).orderBy(ROW_ID).limit(count)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of the extract with their ordinal position, data type and non-null count."""
    return profiling.schema_profile(encounters(spark, data_dir), FIELDS)


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every raw field: exact statistics for numeric fields, distinct counts and top values for text."""
    return profiling.describe_all(encounters(spark, data_dir), FIELDS)


def profile_any_table(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SIDE_TABLES
) -> DataFrame:
    """Profile every column of the given Parquet or CSV tables, regardless of schema."""
    return union_with_source(
        {
            name: profiling.profile_table(read_any_table(spark, data_dir, name))
            for name in tables
        },
        "table_name",
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the eight measures over deduplicated encounters."""
    return quantiles.describe_numeric(
        deduplicate_encounters(encounters(spark, data_dir)), MEASURE_FIELDS
    )


def sentinel_counts(
    spark: SparkSession, data_dir: str, count: int = WORST_COLUMNS
) -> DataFrame:
    """Rank the fields by how often they contain the sentinel value ``?``."""
    counts_df = profiling.count_sentinels(encounters(spark, data_dir), FIELDS)
    return profiling.top_columns(counts_df, "sentinel_count", count)


def null_counts(
    spark: SparkSession, data_dir: str, count: int = WORST_COLUMNS
) -> DataFrame:
    """Rank the fields by null count."""
    return profiling.top_columns(
        profiling.null_counts(encounters(spark, data_dir), FIELDS), "null_count", count
    )


def missing_rates(
    spark: SparkSession, data_dir: str, count: int = WORST_COLUMNS
) -> DataFrame:
    """Rank the fields by the fraction of missing values that the models will have to impute.

    Text fields are packed into a bitmask so that deduplication processes one bit per field instead of the full string.
    """
    text_values = array_of(reversed(TEXT_FIELDS), "string")
    missing_bitmask = aggregate(
        text_values,
        lit(0).cast("bigint"),
        lambda acc, value: 2 * acc + is_missing(value).cast("int"),
    )
    deduped_df = deduplicate_encounters(
        encounters(spark, data_dir).withColumn("missing", missing_bitmask)
    )
    unpack_exprs = [
        f"nullif(getbit(missing, {bit_index}), 1) AS {name}"
        for bit_index, name in enumerate(TEXT_FIELDS)
    ]
    rates_df = profiling.missing_rates(
        deduped_df.selectExpr(*INTEGER_FIELDS, *unpack_exprs), FIELDS
    )
    return profiling.top_columns(rates_df, "missing_count", count)


def negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid negative values per measure over deduplicated encounters, omitting measures that have none."""
    return profiling.count_negatives(
        deduplicate_encounters(encounters(spark, data_dir)), MEASURE_FIELDS
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw values of every text field by frequency, including null, to find variants that cleaning must handle."""
    return profiling.rank_by_frequency(
        profiling.value_counts(encounters(spark, data_dir), TEXT_FIELDS)
    )


def staging_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the staged race, gender and lab result values by frequency, to verify that no placeholders remain."""
    category_columns = staging_category_columns()
    staged_df = (
        encounters(spark, data_dir)
        .filter(has_diagnoses())
        .withColumns(category_columns)
    )
    counts_df = profiling.value_counts(staged_df, list(category_columns))
    return profiling.rank_by_frequency(counts_df).withColumnRenamed("value", "category")


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and IQR outlier bounds of the measures in the staging table."""
    return outliers.with_iqr_bounds(
        quantiles.compute_quartiles(
            encounters(spark, data_dir).filter(has_diagnoses()), MEASURE_FIELDS
        )
    )


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and IQR outlier bounds of the staged measures in a single scan with constant memory."""
    quartiles_df = sketches.approx_quartiles(
        encounters(spark, data_dir).filter(has_diagnoses()), MEASURE_FIELDS
    )
    return outliers.with_iqr_bounds(quartiles_df).drop("iqr")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every field, to check keys and size encodings without a shuffle."""
    return sketches.approx_cardinality(encounters(spark, data_dir), FIELDS)


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that are outliers in at least one measure."""
    staged_df = encounters(spark, data_dir).filter(has_diagnoses())
    return outliers.summarize_outliers(
        outliers.flag_outliers(
            staged_df, outliers.fit_outlier_bounds(staged_df, MEASURE_FIELDS)
        )
    )


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers per measure among rows with usable diagnoses."""
    usable_df = encounters(spark, data_dir).filter(has_usable_diagnoses())
    return outliers.count_outliers(
        outliers.flag_outliers(
            usable_df, outliers.fit_outlier_bounds(usable_df, MEASURE_FIELDS)
        ),
        MEASURE_FIELDS,
    )
