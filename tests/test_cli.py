"""Tests for the CLI and the Spark session helpers."""

from types import SimpleNamespace

import pytest

from wardflow import cli
from wardflow.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    get_shared_scratch_dir,
)


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main(args)


def test_writes_and_prints_job_result(command, awkward_data, warehouse, capsys):
    command(
        "null_counts",
        "--data",
        awkward_data,
        "--output",
        warehouse.root,
        "--set",
        "count=2",
    )
    result_df = warehouse.table("results", "null_counts")
    assert {row.column_name for row in result_df.collect()} == {
        "examide",
        "num_procedures",
    }
    assert "examide" in capsys.readouterr().out


def test_passes_output_dir_to_job_that_writes_its_own_outputs(
    command, awkward_data, warehouse
):
    command("clean_lookup", "--data", awkward_data, "--output", warehouse.root)
    assert (warehouse.names("exports"), warehouse.names("results")) == (
        ["clean_lookup"],
        [],
    )


def test_rejects_unknown_parameter(command, capsys):
    with pytest.raises(SystemExit):
        command("null_counts", "--data", "anywhere", "--set", "rows=2")
    assert "no parameter rows" in capsys.readouterr().err


def test_help_lists_every_job(command, capsys):
    with pytest.raises(SystemExit):
        command("--help")
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_scratch_dir_uses_configured_checkpoint_dir(spark):
    assert get_shared_scratch_dir(spark) == spark.conf.get(CHECKPOINT_DIR_KEY)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_scratch_dir(cluster_session)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in range(4)], limit=2
    ) == [0, 1, 2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
