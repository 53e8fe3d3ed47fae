"""Streaming jobs that maintain the raw, staged, deduplicated, outlier-flagged and scored record tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, min_by
from pyspark.sql.types import StructType

from wardflow.models.learners import fit_tree
from wardflow.models.risk_model import RiskModel, prepare_labeled_rows
from wardflow.operators import landing
from wardflow.operators.encounters import (
    clean_for_models,
    has_diagnoses,
    model_ready,
    build_staging,
)
from wardflow.operators.evaluation import apply_threshold
from wardflow.operators.outliers import OutlierBounds, flag_outliers, fit_outlier_bounds
from wardflow.schema import (
    ENCOUNTER_ID,
    FIELDS,
    INPUT_SCHEMAS,
    MEASURE_FIELDS,
    MESSAGE_ID,
    RECORD_SCHEMA,
)
from wardflow.session import repartition_if_small
from wardflow.sources import inputs
from wardflow.sources.csv import with_line_numbers, with_file_position
from wardflow.sources.storage import escape_glob
from wardflow.sources.warehouse import (
    CURRENT,
    MODELS,
    QUARANTINE,
    REPORTS,
    SCORES,
    Warehouse,
)
from wardflow.streaming.messages import deduplicate_messages
from wardflow.streaming.runner import (
    append_to_parquet,
    run_foreach_batch,
    read_stream,
    create_stream_reader,
)


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest encounter files as they arrive, quarantining invalid lines and loading the rest of each batch."""
    warehouse = Warehouse(spark, output_dir)
    has_line_numbers = inputs.table_exists(spark, data_dir, "landing_lines")
    if has_line_numbers:
        source_df = read_stream(spark, data_dir, "landing_lines")
    else:
        landing_dir = escape_glob(inputs.landing_path(data_dir))
        source_df = with_file_position(
            create_stream_reader(spark).text(landing_dir, recursiveFileLookup=True)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            batch_df
            if has_line_numbers
            else inputs.to_landing_lines(with_line_numbers(batch_df), data_dir)
        )
        valid_df = landing.parse_valid_records(
            landing.validate_lines(
                repartition_if_small(lines_df, "line_no"), RECORD_SCHEMA
            ),
            RECORD_SCHEMA,
        )
        warehouse.append(valid_df, CURRENT, "landed_encounters", batch_id)
        warehouse.append(
            landing.find_invalid_lines(lines_df, RECORD_SCHEMA),
            QUARANTINE,
            "landed_lines",
            batch_id,
        )

    run_foreach_batch(
        source_df, warehouse, "landed_encounters", write_batch, "append", interval
    )
    schema = StructType([*INPUT_SCHEMAS["landing_lines"][:-1], *RECORD_SCHEMA])
    return warehouse.table(CURRENT, "landed_encounters", if_absent=schema)


def stream_staging_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean incoming messages that have diagnoses and append each to a staging table exactly once."""
    staged_df = build_staging(
        read_stream(spark, data_dir, "encounter_feed").drop("sent_at")
    )
    return append_to_parquet(
        deduplicate_messages(staged_df),
        Warehouse(spark, output_dir),
        CURRENT,
        "staged_messages",
        interval,
    )


def stream_keep_first(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table with the first message and the delivery count for each encounter.

    "First" means the lowest ``message_id``, even if it arrives late. Each micro-batch upserts only the changed rows.
    """
    warehouse = Warehouse(spark, output_dir)
    record_expr = f"struct({', '.join([*FIELDS, MESSAGE_ID])})"
    first_messages_df = (
        read_stream(spark, data_dir, "encounter_feed")
        .groupBy(ENCOUNTER_ID)
        .agg(
            min_by(expr(record_expr), MESSAGE_ID).alias("first"),
            count("*").alias("deliveries"),
        )
        .select("first.*", "deliveries")
    )

    def upsert_batch(changes_df: DataFrame, _: int) -> None:
        warehouse.upsert(changes_df, CURRENT, "first_messages", ENCOUNTER_ID)

    run_foreach_batch(
        first_messages_df, warehouse, "first_messages", upsert_batch, "update", interval
    )
    return warehouse.table(
        CURRENT, "first_messages", if_absent=first_messages_df.schema
    )


def stream_outlier_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Flag outliers in incoming messages. The first run fits bounds on the staged extract; later runs reuse them."""
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.versions(REPORTS, "stream_fences"):
        staged_df = inputs.encounters(spark, data_dir).filter(has_diagnoses())
        warehouse.report(
            "stream_fences", **fit_outlier_bounds(staged_df, MEASURE_FIELDS)
        )
    bounds = {
        name: OutlierBounds(*values)
        for name, values in warehouse.read_report("stream_fences").items()
    }
    messages_df = read_stream(spark, data_dir, "encounter_feed").select(
        MESSAGE_ID, ENCOUNTER_ID, *MEASURE_FIELDS
    )
    flags_df = deduplicate_messages(
        flag_outliers(messages_df, bounds).drop(*MEASURE_FIELDS)
    )
    return append_to_parquet(flags_df, warehouse, CURRENT, "message_outliers", interval)


def stream_risk_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming messages with a shallow decision tree. The first run trains and saves it; later runs reuse it."""
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.versions(MODELS, "stream_tree"):
        train_df = prepare_labeled_rows(model_ready(inputs.encounters(spark, data_dir)))
        RiskModel.fit(train_df, fit_tree).publish(warehouse, "stream_tree")
    messages_df = clean_for_models(read_stream(spark, data_dir, "encounter_feed"))
    scored_df = RiskModel.published(warehouse, "stream_tree").score(
        messages_df, [MESSAGE_ID, ENCOUNTER_ID]
    )
    predictions_df = apply_threshold(
        deduplicate_messages(scored_df), strictly_above=True
    )
    return append_to_parquet(
        predictions_df, warehouse, SCORES, "message_scores", interval
    )
