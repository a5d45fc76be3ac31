"""The command line: list the batch jobs, or run one of them."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime

from fitwright import plans
from fitwright.session import build_session
from fitwright.sources.tables import JobOutput


def discover_jobs() -> dict[str, Callable]:
    """Collect the ``JOBS`` of every module in :mod:`fitwright.plans`, keyed by job name."""
    names = [
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        job.__name__: job
        for name in names
        for job in getattr(importlib.import_module(name), "JOBS", ())
    }


def parse_options(job: Callable, assignments: Sequence[str]) -> dict:
    """Parse ``name=value`` strings into keyword arguments for a job.

    Each value is parsed as a string, an ISO date or JSON, depending on the parameter's type. A dataclass parameter,
    such as ``training``, takes a JSON object with the fields to override.
    """
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    options = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no option {name}; it has: {', '.join(parameters) or 'none'}"
            )
        parameter = parameters[name]
        types = (parameter.annotation, *typing.get_args(parameter.annotation))
        if is_dataclass(parameter.default):
            options[name] = replace(parameter.default, **json.loads(raw_value))
        elif datetime in types or date in types:
            options[name] = (datetime if datetime in types else date).fromisoformat(
                raw_value
            )
        else:
            options[name] = (
                raw_value
                if parameter.annotation in (str, str | None)
                else json.loads(raw_value)
            )
    if missing := [
        name
        for name, param in parameters.items()
        if param.default is param.empty and name not in options
    ]:
        raise ValueError(f"{job.__name__} needs --set for: {', '.join(missing)}")
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command-line interface."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.action == "list":
        for name, job in jobs.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    job = jobs[args.job]
    try:
        options = parse_options(job, args.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fitwright").setLevel(logging.INFO)
    spark = build_session(args.job, args.master)
    output = JobOutput(spark, args.job, args.output)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output.folder
    if (result := job(spark, args.input, **options)) is not None:
        output.write("result", result).show(truncate=40)
        print(f"The whole result is in {output.path('result')}")


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fitwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="action", required=True)
    subparsers.add_parser("list", help="name every job with its purpose")
    run_parser = subparsers.add_parser("run", help="run one job and write its result")
    run_parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the names that list prints"
    )
    run_parser.add_argument(
        "input", help="the data folder, or the files that an ingestion job reads"
    )
    run_parser.add_argument(
        "--output",
        help="the folder for results; by default a new one in spark.checkpoint.dir",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser
