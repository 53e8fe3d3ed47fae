"""Jobs that list, validate and load the CSV files in the landing area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_element_at,
)

from wardflow.functions.columns import constant
from wardflow.operators import cleaning, landing
from wardflow.operators.frames import union_all
from wardflow.operators.joins import join_lookup
from wardflow.schema import (
    FIELDS,
    INPUT_SCHEMAS,
    LINEAGE_COLUMNS,
    MEASURE_FIELDS,
    RECORD_SCHEMA,
    ROW_ID,
)
from wardflow.session import materialize, repartition_if_small
from wardflow.sources import csv, inputs
from wardflow.sources.records import CODECS
from wardflow.sources.warehouse import MONITORING, QUARANTINE, RAW, Warehouse

RAW_TABLE = "raw"


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files with their line and byte counts, for reconciliation against sender-reported totals."""
    return landing.manifest(
        inputs.landing_lines(spark, data_dir), ["batch_id", "file_name"]
    )


def load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every line that would cause a strict load to reject its batch, along with the reason."""
    invalid_df = landing.find_invalid_lines(
        inputs.landing_lines(spark, data_dir), RECORD_SCHEMA
    )
    return Warehouse(spark, output_dir).replace_table(
        invalid_df, QUARANTINE, "bad_lines"
    )


def strict_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw table with the landing records, rejecting any batch that contains an invalid line.

    A corrupt batch may be incomplete in ways that line-level validation cannot detect, so none of it is loaded.
    """
    return load_batches(
        inputs.landing_lines(spark, data_dir), Warehouse(spark, output_dir)
    )


def load_batches(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate all lines, record rejected batches in the quarantine layer, and write the rest to the raw table."""
    invalid_df = landing.find_invalid_lines(lines_df, RECORD_SCHEMA)
    summary_df = invalid_df.groupBy("batch_id").agg(
        count("*").alias("bad_lines"),
        F.min(struct("file_name", "line_no", "reason")).alias("first_bad_line"),
    )
    rejected_df = warehouse.replace_table(summary_df, QUARANTINE, "refused_batches")
    quarantine_path = warehouse.current(QUARANTINE, "refused_batches")
    warehouse.report(
        "strict_load", refused_batches=rejected_df.count(), listed_in=quarantine_path
    )

    accepted_df = join_lookup(
        repartition_if_small(lines_df, "line_no"),
        rejected_df.select("batch_id"),
        "batch_id",
        "left_anti",
    )
    return warehouse.replace_table(
        landing.map_fields_to_columns(landing.split_lines(accepted_df), RECORD_SCHEMA),
        RAW,
        RAW_TABLE,
    )


def landing_area_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw table with all files under the landing directory, regardless of name, depth or compression.

    The files contain ``row_id`` and the 50 fields, and quoted values may span lines. A malformed record or unreadable
    file fails the load before any table is replaced, with an error that names the file. The ``loaded_files`` table
    lists each file's stored size and record count.
    """
    landing_root = inputs.landing_path(data_dir)
    warehouse = Warehouse(spark, output_dir)
    relative_path = csv.relative_file_path(spark, landing_root)
    records_df = csv.read_records(spark, landing_root)
    codec = try_element_at(
        constant(CODECS, "map<string, string>"),
        lower(regexp_extract(relative_path, r"\.(\w+)\z", 1)),
    )
    record_counts_df = records_df.groupBy("file_path", "file_size").agg(
        count_if(col("record_no") > 1).alias("records")
    )
    record_counts_df = materialize(record_counts_df)

    # Path parsing is expensive, so do it once per file rather than once per record.
    file_metadata_df = record_counts_df.select(
        "file_path",
        regexp_replace(relative_path, r"/?[^/]*\z", "").alias("folder"),
        coalesce(codec, lit("none")).alias("compression"),
    )
    parsed_df = csv.parse_typed_records(
        join_lookup(records_df, file_metadata_df, "file_path"),
        INPUT_SCHEMAS["encounters"],
    )
    raw_df = warehouse.replace_table(
        parsed_df.select(ROW_ID, "folder", "compression", *FIELDS), RAW, RAW_TABLE
    )

    # Empty files produce no rows, so they only appear in the file listing.
    listing_df = spark.createDataFrame(
        [(file,) for file in csv.scan_files(spark, landing_root).inputFiles()],
        "file_path string",
    )
    grouped_by_path = union_all([record_counts_df, listing_df]).groupBy(
        relative_path.alias("path")
    )
    file_stats_df = grouped_by_path.agg(
        F.max("file_size").alias("stored_bytes"), F.sum("records").alias("records")
    )
    loaded_files_df = warehouse.replace_table(
        file_stats_df.fillna(0), MONITORING, "loaded_files"
    )
    totals_df = loaded_files_df.selectExpr(
        "count(*) AS files",
        "sum(stored_bytes) AS stored_bytes",
        "sum(records) AS records",
    )
    warehouse.report("landing_area_load", **totals_df.first().asDict())
    return raw_df


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the eight measures from every complete landing line, coercing non-numeric values to null."""
    records_df = landing.parse_complete_records(
        repartition_if_small(inputs.landing_lines(spark, data_dir), "line_no"), FIELDS
    )
    return cleaning.coerce_numeric(
        records_df.select(*LINEAGE_COLUMNS, *MEASURE_FIELDS), MEASURE_FIELDS
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each hospital quality file from all of its lines."""
    return landing.infer_schemas(inputs.hospital_lines(spark, data_dir), ["file_name"])
