"""Jobs that clean a table and export it as CSV for people and tools outside Spark. Each returns what it wrote."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from wardflow.functions.numbers import parse_integer, range_midpoint
from wardflow.operators import keys, landing, profiling
from wardflow.operators.cleaning import (
    coerce_numeric,
    get_columns_by_kind,
    map_columns,
    sentinel_to_null,
    clean_strings,
)
from wardflow.operators.encounters import (
    clean_extract,
    clean_for_analysis,
    clean_for_models,
    deduplicate_encounters,
    has_usable_diagnoses,
    model_ready,
)
from wardflow.operators.frames import create_literal_df
from wardflow.operators.outliers import (
    ANY_OUTLIER_COLUMN,
    outlier_flag_columns,
    flag_outliers,
    fit_outlier_bounds,
)
from wardflow.schema import (
    CODE_FIELDS,
    ENCOUNTER_ID,
    FIELDS,
    HOSPITAL_FIELDS,
    ID_FIELDS,
    LAB_RESULT_FIELDS,
    LINEAGE_COLUMNS,
    MEASURE_FIELDS,
    MISSING_VALUE_MARKERS,
    MISSING_PLACEHOLDER,
    ROW_ID,
)
from wardflow.session import (
    run_concurrently,
    materialize,
    scratch_table,
    repartition_if_small,
)
from wardflow.sources import csv, inputs
from wardflow.sources.warehouse import CURRENT, Warehouse

MODEL_READY_EXPORT = "clean_model_ready"

MAX_MISSING_FRACTION = 0.4


def clean_basic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the encounters cleaned for analysis, with age as a number and one flag for an outlier in any measure."""
    flagged, figures = _clean_and_flag_outliers(inputs.encounters(spark, data_dir))
    cleaned = flagged.drop(*outlier_flag_columns(MEASURE_FIELDS)).withColumn(
        "age", range_midpoint(col("age"))
    )
    return _export_with_metrics(
        Warehouse(spark, output_dir), cleaned, "clean_basic", figures
    )


def clean_flagged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the encounters cleaned for analysis, with an outlier flag for each measure."""
    flagged, figures = _clean_and_flag_outliers(inputs.encounters(spark, data_dir))
    return _export_with_metrics(
        Warehouse(spark, output_dir), flagged, "clean_flagged", figures
    )


def clean_model_ready(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the table that every model reads: one labelled row per encounter, with missing values as nulls."""
    raw = inputs.encounters(spark, data_dir)
    # The figures are taken from the rows on their way into the files, so the deduplication runs once.
    seen = Observation()
    negatives = [count_if(col(name) < 0).alias(name) for name in MEASURE_FIELDS]
    cleaned = model_ready(raw).observe(
        seen,
        count("*").alias("rows"),
        count_if(isnull(ENCOUNTER_ID)).alias("null_ids"),
        *negatives
    )
    warehouse = Warehouse(spark, output_dir)
    export = partial(warehouse.export_csv, cleaned, MODEL_READY_EXPORT)
    written, before = run_concurrently(
        spark, [export, keys.check_key_integrity(raw, ENCOUNTER_ID).first]
    )
    after = seen.get
    removed = before.row_count - after["rows"]
    warehouse.report(
        MODEL_READY_EXPORT,
        removed_repeats=removed,
        negative_measures={name: after[name] for name in MEASURE_FIELDS if after[name]},
        null_ids=after["null_ids"],
        repeated_ids=before.repeated_rows - removed,
    )
    return written


def clean_any_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "extract",
    order_by: str = ROW_ID,
) -> DataFrame:
    """Export the model-ready form of a Parquet or CSV ``table`` that has other columns than the usual 50 fields."""
    return export_clean_extract(
        inputs.read_any_table(spark, data_dir, table),
        order_by,
        Warehouse(spark, output_dir),
    )


def export_clean_extract(
    extract: DataFrame, order_by: str, warehouse: Warehouse
) -> DataFrame:
    """Export :func:`clean_extract`, and report on whichever ids, measures and other columns it has."""
    cleaned = scratch_table(clean_extract(extract, order_by))

    def figures() -> dict:
        ids = [name for name in ID_FIELDS if name in extract.columns]
        counts = keys.key_cardinality(
            map_columns(extract, ids, lambda key: key.cast("string")), ids
        ).collect()
        measures = get_columns_by_kind(cleaned, "numeric", MEASURE_FIELDS)
        negatives = (
            profiling.count_negatives(cleaned, measures).collect() if measures else []
        )
        missing = profiling.missing_rates(cleaned, cleaned.columns).select(
            "column_name", "missing_fraction"
        )
        return {
            "distinct_ids": {row.column_name: row.distinct_count for row in counts},
            "removed_repeats": next(
                row.repeated_rows for row in counts if row.column_name == ENCOUNTER_ID
            ),
            "negative_measures": dict.fromkeys(measures, 0) | dict(negatives),
            "missing_shares": dict(missing.collect()),
        }

    return _export_with_metrics(warehouse, cleaned, "clean_extract", figures)


def model_ready_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the model-ready table straight from the landed files, saving what can be saved of damaged deliveries.

    Lines with the wrong number of fields are skipped, and values that do not fit their column become null.
    """
    lines = inputs.landing_lines(spark, data_dir)
    text = landing.parse_complete_records(
        repartition_if_small(lines, "line_no"),
        FIELDS,
        (*MISSING_VALUE_MARKERS, MISSING_PLACEHOLDER),
    )
    records = scratch_table(
        coerce_numeric(
            map_columns(text, [*ID_FIELDS, *CODE_FIELDS], parse_integer), MEASURE_FIELDS
        )
    )
    cleaned = clean_for_models(
        deduplicate_encounters(records, LINEAGE_COLUMNS), marks=()
    )

    def figures() -> dict:
        integrity = keys.check_key_integrity(records, ENCOUNTER_ID).first()
        skipped = landing.data_lines(lines).count() - integrity.row_count
        return {"skipped_lines": skipped, "removed_repeats": integrity.repeated_rows}

    return _export_with_metrics(
        Warehouse(spark, output_dir), cleaned, "model_ready_from_files", figures
    )


def clean_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the discharge codes with tidy descriptions. Repeated rows are reported but stay."""
    cleaned = clean_strings(
        inputs.discharge_codes(spark, data_dir), marks=MISSING_VALUE_MARKERS
    )
    repeats = keys.count_duplicate_rows(cleaned, cleaned.columns)
    return _export_with_metrics(
        Warehouse(spark, output_dir),
        cleaned,
        "clean_lookup",
        lambda: repeats.first().asDict(),
    )


def clean_hospital_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the hospital quality files as one table, with plain column names and tidy text."""
    records = landing.parse_records_by_header(
        inputs.hospital_lines(spark, data_dir), HOSPITAL_FIELDS
    )
    cleaned = clean_strings(records, records.drop(*LINEAGE_COLUMNS).columns, marks=())
    return Warehouse(spark, output_dir).export_csv(cleaned, "clean_hospital_quality")


def clean_multiline_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export hospital quality files whose quoted values hold line breaks, with their records numbered in order."""
    folder = inputs.hospital_path(data_dir)
    records = csv.read_records(spark, folder).withColumn(
        "file_name", csv.relative_file_path(spark, folder)
    )
    origin = ["file_name", "record_no"]
    named = landing.parse_records_by_header(
        records.select(*origin, "line_no", "line_text"), HOSPITAL_FIELDS
    ).drop("line_no")
    cleaned = clean_strings(named, named.drop(*origin).columns, marks=())
    numbered = cleaned.withColumn("record_no", col("record_no") - 1)
    return Warehouse(spark, output_dir).export_csv(numbered, "clean_multiline_files")


def cleaning_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the four routine exports side by side, and account for the records that each read and wrote.

    Written records are counted in the files themselves.
    """
    root = Warehouse(spark, output_dir).root
    encounters = inputs.encounters(spark, data_dir)
    inputs_by_job = {
        clean_flagged: encounters,
        clean_model_ready: encounters,
        clean_lookup: inputs.discharge_codes(spark, data_dir),
        clean_hospital_quality: landing.data_lines(
            inputs.hospital_lines(spark, data_dir), skip_empty=True
        ),
    }

    def run(job: Callable[..., DataFrame], records: DataFrame) -> dict:
        written = job(spark, data_dir, root)
        return {
            "job_name": job.__name__,
            "rows_read": records.count(),
            "rows_written": written.count(),
            "column_count": len(written.drop(ROW_ID, *LINEAGE_COLUMNS).columns),
        }

    accounts = run_concurrently(
        spark, [partial(run, job, records) for job, records in inputs_by_job.items()]
    )
    return create_literal_df(
        spark,
        accounts,
        "job_name: string, rows_read: bigint, rows_written: bigint, column_count: int",
    )


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_missing: float = MAX_MISSING_FRACTION,
) -> DataFrame:
    """Store the extract without the fields that are mostly missing, and return the verdict on each field.

    The lab results always stay, since a missing one says that the test was not done.
    """
    raw = inputs.encounters(spark, data_dir)
    dropped = (col("missing_fraction") > max_missing) & ~col("column_name").isin(
        *LAB_RESULT_FIELDS
    )
    rates = profiling.missing_rates(
        sentinel_to_null(raw, ("", MISSING_PLACEHOLDER)), FIELDS
    ).drop("missing_percent")
    verdicts = materialize(rates.withColumn("dropped", coalesce(dropped, lit(False))))
    sparse = [verdict.column_name for verdict in verdicts.filter("dropped").collect()]
    Warehouse(spark, output_dir).replace_table(
        raw.drop(*sparse), CURRENT, "dense_encounters"
    )
    return verdicts


def _clean_and_flag_outliers(raw: DataFrame) -> tuple[DataFrame, Callable[[], dict]]:
    """The rows cleaned for analysis with their outlier flags, and a function that counts those flags."""
    usable = raw.filter(has_usable_diagnoses())
    flags = partial(
        flag_outliers,
        fences=fit_outlier_bounds(usable, MEASURE_FIELDS),
        null_as_false=True,
    )

    def figures() -> dict:
        counts = flags(usable).agg(
            count("*"),
            *map(count_if, [ANY_OUTLIER_COLUMN, *outlier_flag_columns(MEASURE_FIELDS)])
        )
        total_rows, rows_flagged, *outliers = counts.first()
        return {
            "total_rows": total_rows,
            "rows_flagged": rows_flagged,
            "outliers": dict(zip(MEASURE_FIELDS, outliers)),
        }

    return flags(clean_for_analysis(repartition_if_small(raw, ROW_ID))), figures


def _export_with_metrics(
    warehouse: Warehouse, df: DataFrame, name: str, figures: Callable[[], dict]
) -> DataFrame:
    """Export ``df`` while its ``figures`` are computed, from a few input columns instead of the wide CSV files."""
    written, report = run_concurrently(
        warehouse.spark, [partial(warehouse.export_csv, df, name), figures]
    )
    warehouse.report(name, **report)
    return written
