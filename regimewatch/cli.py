"""Command-line interface: ``python -m regimewatch --help``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from regimewatch import plans, streaming
from regimewatch.plans.end_to_end import resume_from_folder, run_from_folder
from regimewatch.plans.ingest import ingest_folder, load_csv_folder
from regimewatch.runtime import get_session
from regimewatch.streaming.workbooks import watch_folder

Job = Callable[..., DataFrame]

FOLDER_COMMANDS: dict[str, Job] = {
    "run": run_from_folder,
    "resume": resume_from_folder,
    "ingest": ingest_folder,
    "load_csv": load_csv_folder,
    "watch": watch_folder,
}
_ARGUMENT_PARSERS = {int: int, datetime: datetime.fromisoformat}


def discover_table_jobs() -> dict[str, Job]:
    """Return the batch and streaming jobs by name: public functions that map ``(spark, data_dir)`` to a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module.name
                    and not name.startswith("_")
                    and _is_table_job(function)
                ):
                    jobs[name] = function
    return jobs


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: dict[str, Job] | None = None,
) -> None:
    """Run the selected job, then preview its result or write it to Parquet. Defaults to the early-warning jobs."""
    arguments = vars(
        _build_parser(jobs or FOLDER_COMMANDS | discover_table_jobs()).parse_args(argv)
    )
    job = arguments.pop("job")
    result_path = arguments.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("regimewatch").setLevel(logging.INFO)

    result = job(
        spark or get_session(f"regimewatch {job.__name__}"),
        **_build_job_kwargs(job, arguments),
    )
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=False)


def _build_job_kwargs(job: Job, arguments: dict) -> dict:
    """Build the job's keyword arguments, grouping flags such as ``--forest-max-depth`` into settings dataclasses."""
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(settings := parameter.default):
            overrides = {
                field.name: arguments.pop(f"{name}_{field.name}")
                for field in fields(settings)
            }
            arguments[name] = replace(settings, **overrides)
    return arguments


def _is_table_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="regimewatch", description="Regime detection and early warning on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--result", metavar="PATH", help="store the returned table as new Parquet"
        )
        subparser.set_defaults(job=job)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif is_dataclass(parameter.default):
        for field in inspect.signature(type(parameter.default)).parameters.values():
            _add_argument(parser, field.replace(name=f"{parameter.name}_{field.name}"))
    elif parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.annotation == Sequence[str] | None:
        parser.add_argument(flag, nargs="*")
    else:
        arg_type = _ARGUMENT_PARSERS.get(parameter.annotation, str)
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )
