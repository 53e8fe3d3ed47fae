"""Streaming jobs that maintain daily monitoring tables. Late records update the aggregates for their event date.

These tables have only one row per day, or per day and model, so each micro-batch replaces the whole table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, least, to_date

from wardflow.functions.columns import count_equal
from wardflow.operators.encounters import has_usable_diagnoses
from wardflow.operators.evaluation import (
    apply_threshold,
    binary_metrics,
    filter_evaluable_rows,
)
from wardflow.schema import (
    ENCOUNTER_ID,
    MEASURE_FIELDS,
    MESSAGE_ID,
    MISSING_PLACEHOLDER,
    TEXT_FIELDS,
)
from wardflow.sources.warehouse import MONITORING, Warehouse
from wardflow.streaming.messages import deduplicate_messages
from wardflow.streaming.runner import run_foreach_batch, read_stream


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute daily counts of ``?`` placeholders and of messages with null IDs, missing diagnoses or negative measures."""
    quality_checks = {
        "null_ids": isnull(ENCOUNTER_ID),
        "missing_diagnoses": ~has_usable_diagnoses(),
        "negative_measures": least(*MEASURE_FIELDS) < 0,
    }
    check_results_df = read_stream(spark, data_dir, "encounter_feed").select(
        MESSAGE_ID,
        to_date("sent_at").alias("sent_day"),
        *(condition.alias(name) for name, condition in quality_checks.items()),
        count_equal(TEXT_FIELDS, MISSING_PLACEHOLDER).alias("sentinel_cells"),
    )
    daily_df = (
        deduplicate_messages(check_results_df)
        .groupBy("sent_day")
        .agg(
            count("*").alias("messages"),
            *(count_if(name).alias(name) for name in quality_checks),
            F.sum("sentinel_cells").alias("sentinel_cells"),
        )
    )
    return _upsert_daily_table(
        daily_df, Warehouse(spark, output_dir), "daily_quality", interval
    )


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute each model's daily confusion matrix and metrics to monitor model drift."""
    scores_df = filter_evaluable_rows(
        read_stream(spark, data_dir, "risk_scores")
    ).withColumn("scored_day", to_date("scored_at"))
    daily_df = binary_metrics(apply_threshold(scores_df), ["model_name", "scored_day"])
    return _upsert_daily_table(
        daily_df, Warehouse(spark, output_dir), "daily_metrics", interval
    )


def _upsert_daily_table(
    daily_df: DataFrame, warehouse: Warehouse, name: str, interval: str | None
) -> DataFrame:
    def write_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.replace_table(batch_df, MONITORING, name)

    run_foreach_batch(daily_df, warehouse, name, write_batch, "complete", interval)
    return warehouse.table(MONITORING, name, if_absent=daily_df.schema)
