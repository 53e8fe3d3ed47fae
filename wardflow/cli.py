"""Command-line interface: ``python -m wardflow <job> --data DIR [--output DIR] [--set NAME=VALUE ...]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wardflow.plans import (
    cleaning,
    cohorts,
    duplicates,
    evaluation,
    features,
    layers,
    loading,
    merging,
    profiling,
    training,
    tuning,
    upkeep,
)
from wardflow.session import build_session
from wardflow.sources.warehouse import RESULTS, Warehouse
from wardflow.streaming import ingest, monitors

JOB_MODULES = (
    loading,
    layers,
    cleaning,
    merging,
    profiling,
    duplicates,
    cohorts,
    features,
    training,
    tuning,
    upkeep,
    evaluation,
    ingest,
    monitors,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions defined in ``modules`` whose first parameters are ``spark, data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the selected job from ``modules`` and print the first rows of its result."""
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, job_params = jobs[args.job], dict(args.set)
    unknown_params = job_params.keys() - _get_job_parameters(job).keys()
    if unknown_params:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown_params))}")
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    if job_writes_output:
        job_params["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardflow").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.partition("=")[::2] for setting in args.conf)
    )
    result_df = job(spark, args.data, **job_params)
    if args.output and not job_writes_output:
        result_df = Warehouse(spark, args.output).replace_table(
            result_df, RESULTS, args.job
        )
    result_df.show(args.show, truncate=40)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, metavar="DIR", help="the folder of the input tables"
    )
    common.add_argument(
        "--output",
        metavar="DIR",
        help="the warehouse to store tables, models and reports in",
    )
    common.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    common.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, as JSON",
    )

    parser = argparse.ArgumentParser(
        prog="wardflow", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        defaults = ", ".join(
            f"{param}={json.dumps(value)}"
            for param, value in _get_job_parameters(job).items()
        )
        epilog = f"Parameters: {defaults}" if defaults else None
        subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
            epilog=epilog,
        )
    return parser


def _get_job_parameters(job: Callable) -> dict[str, object]:
    """Return the job-specific parameters and their defaults, excluding ``spark``, ``data_dir`` and ``output_dir``."""
    params = list(inspect.signature(job).parameters.values())[2:]
    return {param.name: param.default for param in params if param.name != "output_dir"}


def _assignment(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string (e.g. for paths)."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
