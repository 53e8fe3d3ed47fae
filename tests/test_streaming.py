"""Tests that streaming output is unaffected by arrival order, micro-batch boundaries, restarts and replays."""

from pathlib import Path

import pytest

from tests import tables
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    get_reference_sql,
)
from wardflow.plans import loading_sql
from wardflow.streaming import ingest, ingest_sql, monitors, runner

INPUT_TABLE_BY_JOB = {
    ingest.stream_landing_ingest: "landing_lines",
    ingest.stream_staging_clean: "encounter_feed",
    ingest.stream_keep_first: "encounter_feed",
    ingest.stream_outlier_flags: "encounter_feed",
    monitors.stream_daily_quality: "encounter_feed",
    monitors.stream_daily_metrics: "risk_scores",
}


def delete_last_commit(warehouse) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    (commits_dir,) = Path(warehouse.root).glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", INPUT_TABLE_BY_JOB)
def test_output_is_unaffected_by_late_data_and_crash_recovery(
    spark, awkward_data, warehouse, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    edge_case_tables = tables.make_edge_case_tables()
    table_name = INPUT_TABLE_BY_JOB[job]
    data_dir = tables.write_tables(
        tmp_path / "data", {"encounters": edge_case_tables["encounters"]}
    )

    def write_input_file(part: int) -> None:
        tables.write_table(
            Path(data_dir, f"{table_name}.parquet", f"{part}.parquet"),
            table_name,
            edge_case_tables[table_name][part::3],
        )

    write_input_file(2)
    job(spark, data_dir, warehouse.root)
    delete_last_commit(warehouse)
    write_input_file(1)
    write_input_file(0)
    assert_matches_sql(
        job(spark, data_dir, warehouse.root), awkward_data, get_reference_sql(job)
    )
    assert all(
        spark.conf.get(conf_key, None) is None for conf_key in runner.STATE_SETTINGS
    )


def test_every_landing_line_is_loaded_or_quarantined(
    spark, awkward_data, warehouse, tmp_path
):
    lines = tables.make_edge_case_tables()["landing_lines"]
    for batch_ids in ({3, 10}, {1, 2}):
        tables.write_line_files(
            tmp_path / "landing",
            [line for line in lines if line["batch_id"] in batch_ids],
        )
        loaded_df = ingest.stream_landing_ingest(spark, str(tmp_path), warehouse.root)
    assert_matches_sql(loaded_df, awkward_data, ingest_sql.STREAM_LANDING_INGEST)
    assert_matches_sql(
        warehouse.table("quarantine", "landed_lines"),
        awkward_data,
        loading_sql.LOAD_REJECTS,
    )


def test_restart_reuses_outlier_bounds_when_extract_changes(
    spark, awkward_data, warehouse, tmp_path
):
    edge_case_tables = tables.make_edge_case_tables()
    for part, extract in enumerate(
        [edge_case_tables["encounters"], [{"row_id": 1, **tables.make_encounter()}]]
    ):
        tables.write_tables(tmp_path, {"encounters": extract})
        messages = edge_case_tables["encounter_feed"][part::2]
        tables.write_table(
            tmp_path / f"encounter_feed.parquet/{part}.parquet",
            "encounter_feed",
            messages,
        )
        flagged_df = ingest.stream_outlier_flags(spark, str(tmp_path), warehouse.root)
    assert_matches_sql(flagged_df, awkward_data, ingest_sql.STREAM_OUTLIER_FLAGS)


def test_scoring_resumes_with_persisted_model(spark, awkward_data, warehouse, tmp_path):
    edge_case_tables = tables.make_edge_case_tables()
    feed_dir = tmp_path / "encounter_feed.parquet"
    tables.write_tables(tmp_path, {"encounters": edge_case_tables["encounters"]})
    tables.write_table(
        feed_dir / "1.parquet", "encounter_feed", edge_case_tables["encounter_feed"]
    )
    initial_scores = ingest.stream_risk_scoring(
        spark, str(tmp_path), warehouse.root
    ).collect()
    messages = fetch_sql_rows(
        awkward_data, "SELECT DISTINCT message_id, encounter_id FROM encounter_feed"
    )
    assert_same_rows([row[:2] for row in initial_scores], messages)
    assert all(row.prediction == (row.score > 0.5) for row in initial_scores)

    # Resend the same records with different IDs and outcomes, and empty the training data to rule out retraining.
    overrides = {"encounter_id": 0, "patient_nbr": 0, "readmitted": "<30"}
    resent_messages = [
        {**row, **overrides, "message_id": row["message_id"] + 1000}
        for row in edge_case_tables["encounter_feed"]
    ]
    tables.write_tables(tmp_path, {"encounters": []})
    tables.write_table(
        feed_dir / "2.parquet",
        "encounter_feed",
        edge_case_tables["encounter_feed"] + resent_messages,
    )
    expected = initial_scores + [
        (row.message_id + 1000, 0, row.score, row.prediction) for row in initial_scores
    ]
    assert_same_rows(
        ingest.stream_risk_scoring(spark, str(tmp_path), warehouse.root).collect(),
        expected,
    )
