"""Tests that every job with an exact result matches its reference SQL on typical, edge-case and empty tables."""

from tests.comparison import assert_matches_sql, get_reference_sql
from tests.runs import Run, parametrize_runs
from wardflow.cli import discover_jobs

JOBS_WITH_SQL = [job for job in discover_jobs().values() if get_reference_sql(job)]


@parametrize_runs(
    *(
        Run(job, dataset)
        for dataset in ("small_data", "awkward_data", "empty_data")
        for job in JOBS_WITH_SQL
    )
)
def test_job_matches_reference_sql(run):
    assert_matches_sql(run.result, run.data_dir, get_reference_sql(run.job), run.rows)
