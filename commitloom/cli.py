"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from commitloom import models, plans, streaming
from commitloom.sources.inputs import resolve_table_path
from commitloom.sources.schemas import SCHEMAS
from commitloom.sources.tables import publish
from commitloom.streaming import StreamOptions

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for package in (plans, streaming, models)
    for name, job in inspect.getmembers(package, inspect.isfunction)
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
    tables: Collection[str] = SCHEMAS,
) -> None:
    """Run the job selected on the command line and show the first rows of its result."""
    args = vars(_build_parser(jobs, tables).parse_args(argv))
    job = jobs[args["job"]]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("commitloom").setLevel(logging.INFO)

    stream_option_names = {field.name for field in fields(StreamOptions)} & args.keys()
    job_args = args | {
        "spark": SparkSession.builder.appName(
            f"commitloom {job.__name__}"
        ).getOrCreate(),
        "data": _resolve_table_paths(tables, args["data"], args["table"]),
        "options": StreamOptions(**{name: args[name] for name in stream_option_names}),
    }
    result_df = job(
        **{name: job_args[name] for name in inspect.signature(job).parameters}
    )
    if args["save"]:
        result_df = publish(result_df, args["save"])
    result_df.show(args["show"], truncate=60)


def _resolve_table_paths(
    tables: Collection[str], data_dir: str | None, overrides: list[tuple[str, str]]
) -> dict[str, str]:
    defaults = (
        {table: resolve_table_path(data_dir, table) for table in tables}
        if data_dir
        else {}
    )
    return defaults | dict(overrides)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]], tables: Collection[str]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="commitloom", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.add_argument(
            "--data", metavar="FOLDER", help="holds <table>.parquet for each input"
        )
        command.add_argument(
            "--table",
            metavar="NAME=PATH",
            type=partial(_named_location, tables),
            action="append",
            default=[],
            help="the location of one input; may be repeated",
        )
        command.add_argument(
            "--save", metavar="PATH", help="publish the result as a table"
        )
        command.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_parameter(command, parameter)
    return parser


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "options":
        command.add_argument(
            "--restart", metavar="FOLDER", help="keeps the progress and the state"
        )
        command.add_argument("--max-files-per-batch", metavar="N", type=int)
        command.add_argument(
            "--trigger-interval", metavar="TIME", help="keep running at this pace"
        )
        command.add_argument(
            "--event-time", metavar="COLUMN", help="dates the requests"
        )
        command.add_argument(
            "--heartbeats", metavar="FOLDER", help='of heartbeats, or "clock"'
        )
        command.add_argument(
            "--pause",
            dest="input_ends",
            action="store_false",
            help="more input will follow",
        )
    elif parameter.name == "output":
        command.add_argument(
            flag, metavar="FOLDER", required=True, help="gets the job's tables"
        )
    elif parameter.default is None:
        command.add_argument(flag, metavar="PATH")
    elif parameter.default is parameter.empty:
        command.add_argument(
            flag, metavar="N", type=parameter.annotation, required=True
        )
    else:
        arg_type = parameter.annotation
        default = parameter.default
        command.add_argument(
            flag, metavar="N", type=arg_type, default=default, help=f"default {default}"
        )


def _named_location(tables: Collection[str], text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in tables or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a NAME of {', '.join(tables)}"
        )
    return name, path
