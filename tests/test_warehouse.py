"""Tests for atomic warehouse writes, idempotent reruns and replays, and job reports."""

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests import tables
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from wardflow.errors import DataQualityError
from wardflow.operators.keys import require_unique
from wardflow.plans import cleaning, layers, loading, loading_sql, profiling_sql
from wardflow.sources import inputs
from wardflow.sources import warehouse as warehouse_module
from wardflow.sources.storage import Storage


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.replace_table(spark.range(3), "raw", "t")
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99, "lost the disk").isNull()
    )
    with pytest.raises(Exception, match="lost the disk"):
        warehouse.replace_table(failing_df, "raw", "t")
    assert warehouse.table("raw", "t").count() == 3

    warehouse.replace_table(
        warehouse.table("raw", "t").withColumn("more", lit(1)), "raw", "t"
    )
    assert warehouse.table("raw", "t").columns == ["id", "more"]
    assert warehouse.superseded("raw", "t") == warehouse.versions("raw", "t")[:1]


def test_table_that_fails_validation_is_not_published(spark, warehouse):
    with pytest.raises(DataQualityError, match="occurs 2 times"):
        warehouse.replace_table(
            spark.range(2).selectExpr("7 AS id"),
            "raw",
            "t",
            lambda df: require_unique(df, "id"),
        )
    assert warehouse.names("raw") == []
    with pytest.raises(FileNotFoundError):
        warehouse.table("raw", "t")


def test_upserts_match_dict_updates_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_SETS", 2)
    expected = {}
    for step, keys in enumerate([(1, 2, None), (2, 3), (None, 2), (4,), (), (1, 4)]):
        changes = dict.fromkeys(keys, step)
        warehouse.upsert(
            spark.createDataFrame(list(changes.items()), "k int, step int"),
            "current",
            "t",
            "k",
        )
        expected |= changes
        assert_same_rows(warehouse.table("current", "t").collect(), expected.items())
    assert (
        warehouse.superseded("current", "t") == warehouse.versions("current", "t")[:4]
    )


def test_replayed_micro_batch_is_appended_once(spark, warehouse):
    for batch_id in (0, 1, 1, 2):
        warehouse.append(spark.range(2), "current", "t", batch_id)
    assert warehouse.table("current", "t").count() == 6
    assert warehouse.superseded("current", "t") == []


def test_appends_are_compacted_and_read_opens_two_metadata_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "PARTS_PER_MERGE", 3)
    for batch_id in range(23):
        warehouse.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            "current",
            "t",
            batch_id,
        )
    assert len(warehouse.superseded("current", "t")) == 23 - 5

    opened_paths = []
    original_read_text = Storage.read_text
    monkeypatch.setattr(
        Storage,
        "read_text",
        lambda storage, path: opened_paths.append(path)
        or original_read_text(storage, path),
    )
    assert (
        sorted(row.id for row in warehouse.table("current", "t").collect())
        == list(range(23))
        and len(opened_paths) == 2
    )


def test_temporary_folder_is_deleted_without_affecting_parent(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("stays")
    with Storage(spark).temporary_folder(str(tmp_path), "work") as temp_dir:
        Storage(spark).write_text(f"{temp_dir}/note.txt", "goes")
    assert [path.name for path in tmp_path.iterdir()] == ["mine.txt"]


def test_warehouse_rebuild_is_idempotent(spark, awkward_data, warehouse):
    first_run_rows = layers.warehouse_rebuild(
        spark, awkward_data, warehouse.root
    ).collect()
    audit_report = warehouse.read_report("layer_audit")
    assert_same_rows(
        layers.warehouse_rebuild(spark, awkward_data, warehouse.root).collect(),
        first_run_rows,
    )
    assert warehouse.read_report("layer_audit") == audit_report
    assert [table["column_count"] for table in audit_report["tables"]] == [
        50,
        47,
        56,
        56,
    ]

    assert_matches_sql(
        warehouse.table("raw", "raw"), awkward_data, loading_sql.STRICT_LOAD
    )
    rejected_batch_ids = {
        row.batch_id
        for row in warehouse.table("quarantine", "refused_batches").collect()
    }
    assert (
        rejected_batch_ids
        == {row.batch_id for row in loading.load_rejects(spark, awkward_data).collect()}
        == {2, 3}
    )
    assert warehouse.read_report("analytics_final")["final_rows"] == len(first_run_rows)
    warehouse.create_views()
    assert spark.sql("SELECT * FROM analytics_analytics_final").count() == len(
        first_run_rows
    )


def test_staging_clean_overwrites_initial_staging_table(spark, awkward_data, warehouse):
    initial_df = layers.staging_first_version(spark, awkward_data, warehouse.root)
    layers.staging_clean(spark, awkward_data, warehouse.root)
    assert (
        len(warehouse.table("staging", "staging_clean").columns)
        == len(initial_df.columns) + 1
    )
    assert warehouse.read_report("staging_clean") == {"rows": initial_df.count()}


def test_cleaning_rerun_overwrites_exports(spark, awkward_data, warehouse):
    first_run_rows = cleaning.cleaning_run(
        spark, awkward_data, warehouse.root
    ).collect()
    assert (
        cleaning.cleaning_run(spark, awkward_data, warehouse.root).collect()
        == first_run_rows
    )
    assert warehouse.names("exports") == sorted(row.job_name for row in first_run_rows)

    outlier_counts = {
        name: count
        for name, count, _ in fetch_sql_rows(awkward_data, profiling_sql.OUTLIER_COUNTS)
    }
    assert warehouse.read_report("clean_flagged")["outliers"] == outlier_counts
    assert warehouse.read_report("clean_model_ready") == {
        "removed_repeats": first_run_rows[1].rows_read - first_run_rows[1].rows_written,
        "negative_measures": dict(
            fetch_sql_rows(awkward_data, profiling_sql.NEGATIVE_COUNTS)
        ),
        "null_ids": 1,
        "repeated_ids": 0,
    }


def test_only_sparse_columns_are_dropped(spark, small_data, warehouse):
    report_rows = (
        cleaning.drop_sparse_columns(spark, small_data, warehouse.root)
        .filter("dropped")
        .collect()
    )
    sparse_columns = [row.column_name for row in report_rows]
    assert sparse_columns == ["weight", "payer_code", "medical_specialty"]
    expected_df = inputs.encounters(spark, small_data).drop(*sparse_columns)
    assert_same_rows(
        warehouse.table("current", "dense_encounters").collect(), expected_df.collect()
    )
