"""Tests for large-input code paths, triggered on small inputs by lowering the size thresholds."""

import pytest

from tests.comparison import assert_matches_sql, get_reference_sql
from wardflow.cli import discover_jobs
from wardflow.operators import joins, ranking, vocabulary

JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "describe_all",
        "describe_scores",
        "roc_auc",
        "repeat_patients",
        "staging_value_counts",
        "label_encode",
    ]
    + ["patient_history_features", "paired_auc_test"],
)
def test_matches_sql_when_groups_are_split_into_slices(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 17)
    assert_matches_sql(
        JOBS[name](spark, awkward_data), awkward_data, get_reference_sql(JOBS[name])
    )


@pytest.mark.parametrize(
    "name", ["metrics_by_subgroup", "duplicate_conflicts", "strict_load"]
)
def test_matches_sql_when_lookup_exceeds_broadcast_threshold(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(
        JOBS[name](spark, awkward_data), awkward_data, get_reference_sql(JOBS[name])
    )


@pytest.mark.parametrize(
    "name", ["label_encode", "one_hot_encode", "assemble_features"]
)
def test_matches_sql_when_vocabulary_is_too_large_to_collect(
    spark, small_data, monkeypatch, name
):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_VALUES", 100)
    assert_matches_sql(
        JOBS[name](spark, small_data), small_data, get_reference_sql(JOBS[name])
    )


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by removing its shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["metrics_by_subgroup", "describe_scores", "dedup_by_key"]
)
def test_recomputes_same_result_after_executor_loss(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    result_df = JOBS[name](spark, awkward_data)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_matches_sql(result_df, awkward_data, get_reference_sql(JOBS[name]))
