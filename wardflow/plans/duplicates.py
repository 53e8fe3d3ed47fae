"""Jobs that detect duplicate keys and records, remove them and report the effects of deduplication."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, min_by, when

from wardflow.operators import keys
from wardflow.operators.dedup import deduplicate_unordered
from wardflow.operators.encounters import (
    is_readmitted_within_30d,
    deduplicate_encounters,
    has_diagnoses,
    has_usable_diagnoses,
)
from wardflow.operators.frames import create_column_names_df, union_all
from wardflow.operators.sketches import approx_frequent_values
from wardflow.schema import ENCOUNTER_ID, FIELDS, ID_FIELDS, ROW_ID
from wardflow.sources.inputs import encounters

_CLEANED_TABLES = ["raw", "staging", "analytics", "model_ready"]


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encounter IDs that appear more than once in the extract."""
    return keys.find_duplicate_keys(encounters(spark, data_dir), [ENCOUNTER_ID])


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that are exact duplicates across all 50 fields."""
    return keys.count_duplicate_rows(encounters(spark, data_dir), FIELDS)


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of encounter and patient IDs, along with the total row count."""
    return keys.key_cardinality(encounters(spark, data_dir), ID_FIELDS)


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find hot keys (placeholder patients, runaway retries) with at least ``min_share`` of rows, in bounded memory."""
    hot_keys = approx_frequent_values(encounters(spark, data_dir), ID_FIELDS, min_share)
    return hot_keys.withColumnsRenamed(
        {"value": "key_value", "row_count": "count_estimate"}
    )


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the encounter ID for nulls and duplicates in the raw extract and in the output of each cleaning stage."""
    key_counts = (
        encounters(spark, data_dir)
        .groupBy(ENCOUNTER_ID)
        .agg(count("*").alias("raw"), count_if(has_diagnoses()).alias("staging"))
    )
    stage_counts = key_counts.withColumns(
        {"analytics": least("staging", lit(1)), "model_ready": least("raw", lit(1))}
    )
    unpivoted = stage_counts.unpivot(
        ENCOUNTER_ID, _CLEANED_TABLES, "column_name", "row_count"
    )
    counts_by_table = union_all(
        [unpivoted, create_column_names_df(spark, _CLEANED_TABLES)]
    ).withColumnRenamed("column_name", "table_name")
    return keys.key_integrity_from_counts(counts_by_table, ENCOUNTER_ID, ["table_name"])


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw encounters, keeping the first record of each in file order."""
    return deduplicate_encounters(encounters(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate encounters independently of file order, keeping one whole record per ID and its occurrence count."""
    return deduplicate_unordered(
        encounters(spark, data_dir).drop(ROW_ID), [ENCOUNTER_ID]
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each field, count the encounters with conflicting duplicates and the values lost by keeping the first row."""
    non_key_columns = [name for name in FIELDS if name != ENCOUNTER_ID]
    return keys.duplicate_conflicts(
        encounters(spark, data_dir), ENCOUNTER_ID, ROW_ID, non_key_columns
    )


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the analytics, analysis and model-ready tables by counting raw rows by which tables retain them."""
    # The filters split an encounter's rows into at most three groups. Deduplication can only keep a group's first row.
    filter_groups = (
        encounters(spark, data_dir)
        .withColumn("label", is_readmitted_within_30d())
        .groupBy(
            ENCOUNTER_ID,
            has_diagnoses().alias("staged"),
            has_usable_diagnoses().alias("in_basic"),
        )
        .agg(
            count("*").alias("rows"),
            F.sum("label").alias("labels"),
            F.min(ROW_ID).alias("first_row"),
            min_by("label", ROW_ID).cast("bigint").alias("first_label"),
        )
    )
    encounter_window = Window.partitionBy(ENCOUNTER_ID)
    first_row = col("first_row")
    with_membership = filter_groups.withColumns(
        {
            "in_analytics": first_row.eqNullSafe(
                F.min(when(col("staged"), first_row)).over(encounter_window)
            ),
            "in_model_ready": first_row == F.min(first_row).over(encounter_window),
        }
    )
    first_and_duplicate_counts = with_membership.selectExpr(
        "in_basic",
        """stack(2, in_analytics, in_model_ready, 1L, first_label, false, false, rows - 1, labels - first_label)
           AS (in_analytics, in_model_ready, rows, labels)""",
    )
    return (
        first_and_duplicate_counts.filter("rows > 0")
        .groupBy("in_analytics", "in_basic", "in_model_ready")
        .agg(F.sum("rows").alias("row_count"), F.sum("labels").alias("readmissions"))
    )
