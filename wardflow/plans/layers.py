"""Jobs that build the warehouse layers: raw, staging (including outlier flags) and analytics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardflow.operators.encounters import (
    deduplicate_encounters,
    build_staging,
    build_minimal_staging,
)
from wardflow.operators.frames import union_all
from wardflow.operators.keys import require_unique
from wardflow.operators.outliers import (
    flag_outliers,
    fit_outlier_bounds,
    summarize_outliers,
)
from wardflow.plans.loading import RAW_TABLE, load_batches
from wardflow.schema import ENCOUNTER_ID, LINEAGE_COLUMNS, MEASURE_FIELDS, ROW_ID
from wardflow.sources import inputs
from wardflow.sources.warehouse import ANALYTICS, LAYERS, RAW, STAGING, Warehouse

STAGING_TABLE = "staging_clean"
OUTLIER_TABLE = "staging_outliers"
ANALYTICS_TABLE = "analytics_final"

_ORIGIN = (ROW_ID, *LINEAGE_COLUMNS)


def staging_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with encounters that have three diagnoses, normalized categories and the 30-day label."""
    return publish_staging(
        build_staging(inputs.encounters(spark, data_dir)), Warehouse(spark, output_dir)
    )


def staging_first_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with a minimally cleaned version that preserves source placeholders and padding."""
    return publish_staging(
        build_minimal_staging(inputs.encounters(spark, data_dir)),
        Warehouse(spark, output_dir),
    )


def analytics_final(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the analytics table: staged encounters with outlier flags, one row per encounter."""
    return publish_analytics(
        build_staging(inputs.encounters(spark, data_dir)), Warehouse(spark, output_dir)
    )


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all three layers from the landing files and return the analytics table.

    Each table is replaced only after it is fully written, so an interrupted rebuild is safe to rerun.
    """
    warehouse = Warehouse(spark, output_dir)
    raw_df = load_batches(inputs.landing_lines(spark, data_dir), warehouse)
    analytics_df = publish_analytics(
        publish_staging(build_staging(raw_df), warehouse), warehouse
    )
    warehouse.report(
        "layer_audit",
        tables=[row.asDict() for row in audit_layers(warehouse).collect()],
    )
    return analytics_df


def layer_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all three layers from the extract and return the column and row counts of each stored table."""
    warehouse = Warehouse(spark, output_dir)
    raw_df = warehouse.replace_table(inputs.encounters(spark, data_dir), RAW, RAW_TABLE)
    publish_analytics(publish_staging(build_staging(raw_df), warehouse), warehouse)
    return audit_layers(warehouse)


def publish_staging(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    stored_df = warehouse.replace_table(staged, STAGING, STAGING_TABLE)
    warehouse.report(STAGING_TABLE, rows=stored_df.count())
    return stored_df


def publish_analytics(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Flag outliers across all staged rows, including duplicates, then publish the first row per encounter."""
    flagged_df = warehouse.replace_table(
        flag_outliers(staged, fit_outlier_bounds(staged, MEASURE_FIELDS)),
        STAGING,
        OUTLIER_TABLE,
    )
    deduped_df = deduplicate_encounters(
        flagged_df, order_by=[name for name in _ORIGIN if name in flagged_df.columns]
    )
    uniqueness_check = partial(require_unique, key=ENCOUNTER_ID)
    analytics_df = warehouse.replace_table(
        deduped_df, ANALYTICS, ANALYTICS_TABLE, check=uniqueness_check
    )
    flagged_count, staged_count = summarize_outliers(flagged_df).first()
    warehouse.report(
        ANALYTICS_TABLE,
        flagged_rows=flagged_count,
        staged_rows=staged_count,
        final_rows=analytics_df.count(),
    )
    return analytics_df


def audit_layers(warehouse: Warehouse) -> DataFrame:
    """Return column and row counts for every table in the three layers, excluding the row ID and lineage columns."""

    def summarize_table(layer: str, table_name: str) -> DataFrame:
        table_df = warehouse.table(layer, table_name)
        return table_df.agg(
            lit(table_name).alias("table_name"),
            lit(layer).alias("layer"),
            lit(len(table_df.drop(*_ORIGIN).columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    return union_all(
        summarize_table(layer, table_name)
        for layer in LAYERS
        for table_name in warehouse.names(layer)
    )
