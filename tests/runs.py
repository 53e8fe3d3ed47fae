"""Helpers for declaring the job runs that a test depends on.

On small tables, job runtime is dominated by Spark planning and scheduling. All runs in a test module are therefore
submitted when the first one is needed and execute several at a time. The ``run`` fixture waits for the test's own run
to finish and returns it.
"""

import inspect
from collections.abc import Callable
from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrame, Row

from wardflow.sources.warehouse import Warehouse


@dataclass(eq=False)
class Run:
    """A job, the name of the fixture that provides its data directory, and any extra job parameters."""

    job: Callable[..., DataFrame]
    data: str
    parameters: dict = field(default_factory=dict)

    def execute(self, data_dir: str, warehouse: Warehouse) -> "FinishedRun":
        output_kwargs = (
            {"output_dir": warehouse.root}
            if "output_dir" in inspect.signature(self.job).parameters
            else {}
        )
        result_df = self.job(
            warehouse.spark, data_dir, **output_kwargs, **self.parameters
        )
        return FinishedRun(
            self.job, data_dir, warehouse, result_df, result_df.collect()
        )


@dataclass
class FinishedRun:
    job: Callable[..., DataFrame]
    data_dir: str
    warehouse: Warehouse
    result: DataFrame
    rows: list[Row]


def parametrize_runs(*runs: Run):
    """Parametrize a test over the given runs, passing each through the ``run`` fixture."""
    return pytest.mark.parametrize(
        "run", runs, indirect=True, ids=lambda run: f"{run.job.__name__}-{run.data}"
    )
