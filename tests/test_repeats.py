"""Tests for deduplicating tables that are too large for a full sort."""

import pytest
from pyspark.sql.functions import desc

from tests.comparison import assert_matches_sql, get_reference_sql
from wardflow.cli import discover_jobs
from wardflow.operators import dedup
from wardflow.operators.dedup import deduplicate_wide_table, keep_first, overlay
from wardflow.sources import inputs


@pytest.fixture
def sorted_rows(monkeypatch) -> list[int]:
    """Force the large-table path and record the number of rows each deduplication sorts."""
    row_counts = []

    def keep_first_spy(df, keys, order_by):
        row_counts.append(df.count())
        return keep_first(df, keys, order_by)

    monkeypatch.setattr(dedup, "MAX_SORTED_ROWS", 0)
    monkeypatch.setattr(dedup, "keep_first", keep_first_spy)
    return row_counts


@pytest.mark.parametrize("words", [1, dedup.BITMAP_WORDS])
def test_keeps_first_row_per_key_with_null_keys_exact_duplicates_and_hash_collisions(
    spark, monkeypatch, sorted_rows, words
):
    monkeypatch.setattr(dedup, "BITMAP_WORDS", words)
    df = spark.range(1000).selectExpr(
        "id", "CASE WHEN id < 980 THEN id WHEN id < 990 THEN id % 5 END AS k"
    )
    df = df.union(df.filter("id IN (7, 999)"))
    actual = deduplicate_wide_table(df, ["k"], [desc("id")]).collect()
    assert (
        sorted(actual) == sorted(keep_first(df, ["k"], [desc("id")]).collect())
        and len(actual) == 981
    )
    assert sorted_rows[0] > 28 if words == 1 else sorted_rows == [28]


@pytest.mark.parametrize("key", ["id % 2000", "if(id % 4 = 0, id, NULL)"])
def test_sort_partition_size_is_bounded_when_most_rows_have_duplicate_keys(
    spark, monkeypatch, key
):
    input_df = spark.range(4000, numPartitions=1).selectExpr(
        "id", f"{key} AS k", "map(id, 1) AS notes"
    )
    partition_sizes = []

    def keep_first_spy(df, keys, order_by):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return keep_first(df, keys, order_by)

    monkeypatch.setattr(dedup, "MAX_SORTED_ROWS", 0)
    monkeypatch.setattr(dedup, "MAX_TASK_ROWS", 500)
    monkeypatch.setattr(dedup, "keep_first", keep_first_spy)
    assert sorted(deduplicate_wide_table(input_df, ["k"], ["id"]).collect()) == sorted(
        keep_first(input_df, ["k"], ["id"]).collect()
    )
    assert sum(partition_sizes) >= 3000 and max(partition_sizes) < 600


@pytest.mark.parametrize("words", [1, dedup.BITMAP_WORDS])
def test_overlay_anti_joins_only_candidate_rows(spark, monkeypatch, words):
    base_df = spark.range(1000).selectExpr("nullif(id, 0) AS k", "'old' AS v")
    first_changes_df = spark.createDataFrame(
        [(None, "a"), (5, "a"), (2000, "a")], base_df.schema
    )
    second_changes_df = spark.createDataFrame([(5, "b"), (6, "b")], base_df.schema)
    anti_join_counts = []
    original_join = type(base_df).join

    def join_spy(df, other, on, how):
        if how == "left_anti":
            anti_join_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(dedup, "MAX_SORTED_ROWS", 0)
    monkeypatch.setattr(dedup, "BITMAP_WORDS", words)
    monkeypatch.setattr(type(base_df), "join", join_spy)
    actual = overlay(base_df, [first_changes_df, second_changes_df], "k").collect()
    assert len(actual) == 1001 and dict(actual) == dict(base_df.collect()) | {
        None: "a",
        5: "b",
        6: "b",
        2000: "a",
    }
    assert 3 < anti_join_counts[0] < 200 if words == 1 else anti_join_counts == [3]


@pytest.mark.parametrize(
    "name",
    [
        "dedup_keep_first",
        "analytics_final",
        "assemble_features",
        "engineered_features",
        "layer_audit",
        "cleaning_run",
        "clean_model_ready",
    ],
)
def test_job_sorts_only_duplicate_records(spark, small_data, sorted_rows, name):
    job = discover_jobs()[name]
    assert_matches_sql(job(spark, small_data), small_data, get_reference_sql(job))
    assert 0 < max(sorted_rows) < inputs.encounters(spark, small_data).count() / 5
