"""CLI with one subcommand per job, plus `view` to run a single statement on a permanent view."""

import argparse
import inspect
import typing
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from waybook.errors import WaybookError
from waybook.functions.money import amount
from waybook.jobs import JOBS, Job
from waybook.session import build_session
from waybook.sources.tables import Database
from waybook.views.command import run_view_command, build_view_parser

# Help text for shared options. Job-specific options are documented in the job's description.
OPTION_HELP = {
    "output": "folder for the job's stored tables; give the same one again to go on from there",
    "view_name": "leave the view published under this name",
    "store": 'where the view is kept: "catalog" or a folder, instead of the session',
    "every": 'keep running, with a batch this often, such as "1 minute"',
    "max_files": "most files of each input in one batch",
}


def main(argv: list[str] | None = None, jobs: dict[str, Job] = JOBS) -> None:
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        run(spark, args)
    except (WaybookError, ValueError) as error:
        parser.exit(1, f"waybook: {error}\n")
    finally:
        spark.stop()


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == "view":
        result = run_view_command(spark, args)
    else:
        job = args.function
        source = args.source or Database(args.database)
        result = job(
            spark, source, **{o.name: getattr(args, o.name) for o in _options(job)}
        )
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)


def build_parser(jobs: dict[str, Job] = JOBS) -> argparse.ArgumentParser:
    run_parser = argparse.ArgumentParser(add_help=False)
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    common = argparse.ArgumentParser(add_help=False, parents=[run_parser])
    source = common.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source", metavar="FOLDER", help="folder with <table>.parquet inputs"
    )
    source.add_argument("--database", help="catalog database with the input tables")

    parser = argparse.ArgumentParser(
        prog="waybook", description="Shipment reporting on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    summary = "Run one statement on the view."
    commands.add_parser("view", parents=[build_view_parser(), run_parser], help=summary)

    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = commands.add_parser(
            name, parents=[common], help=summary, description=description
        )
        command.set_defaults(function=job)
        job_options = command.add_argument_group("options of this job")
        for option in _options(job):
            flag = "--" + option.name.replace("_", "-")
            job_options.add_argument(
                flag, default=option.default, **_argparse_kwargs(option)
            )
    return parser


def _options(job: Job) -> list[inspect.Parameter]:
    """Return the job's CLI parameters. Keyword-only ones are reserved for calls from other jobs."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [
        parameter
        for parameter in parameters
        if parameter.kind != parameter.KEYWORD_ONLY
    ]


def _argparse_kwargs(option: inspect.Parameter) -> dict:
    """Build `add_argument` keyword arguments from an option's type annotation and default."""
    types = typing.get_args(option.annotation) or (option.annotation,)
    is_tuple = typing.get_origin(option.annotation) is tuple
    default = " ".join(map(str, option.default)) if is_tuple else option.default
    kwargs = {
        "help": (
            OPTION_HELP.get(option.name) if default is None else f"default: {default}"
        )
    }
    if bool in types:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    converters = {Decimal: amount, date: date.fromisoformat, int: int, float: float}
    converter = next(
        (converter for type_, converter in converters.items() if type_ in types), str
    )
    return kwargs | {"type": converter, "nargs": "+" if is_tuple else None}
