"""Command-line interface: ``tillhouse <job> <data_dir> [options]``.

A job's options are the parameters of its function, and its help text is the function's docstring.
"""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from tillhouse.jobs import get_file_jobs, get_database_jobs
from tillhouse.session import build_session
from tillhouse.sources.jdbc import Database
from tillhouse.streaming.runner import RateLimit

# Read credentials from the environment to keep them out of shell history and process lists.
CREDENTIAL_ENV_VARS = {
    "user": "TILLHOUSE_JDBC_USER",
    "password": "TILLHOUSE_JDBC_PASSWORD",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run a job, then show the first rows of its result or save the full result as Parquet."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    n_rows = options.pop("show")
    spark = SparkSession.getActiveSession() or build_session()
    if "interval" in options:
        options["pace"] = RateLimit(
            options.pop("files_per_chunk"), options.pop("interval")
        )
    jdbc_args = [options.pop(name, None) for name in ("connections", "text_hash")]
    if url := options.pop("jdbc_url", None):
        credentials = {
            key: os.environ[var]
            for key, var in CREDENTIAL_ENV_VARS.items()
            if var in os.environ
        }
        options["database"] = Database(spark, url, credentials, *jdbc_args)

    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=40)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to the warehouse jobs."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    jobs = jobs or {**get_file_jobs(), **get_database_jobs()}
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result here as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.name == "pace":
        command.add_argument(
            "--files-per-chunk", type=int, help="the most files in one chunk"
        )
        command.add_argument(
            "--interval", help="keep running at this interval, e.g. '30 seconds'"
        )
    elif parameter.name == "database":
        help_text = f"the login comes from {' and '.join(CREDENTIAL_ENV_VARS.values())}"
        command.add_argument(
            "--jdbc-url", required=default is parameter.empty, help=help_text
        )
        command.add_argument(
            "--connections",
            type=int,
            default=Database.connections,
            help="default: %(default)s",
        )
        command.add_argument(
            "--text-hash", metavar="SQL", help="hashes a text, e.g. 'CRC32({0})'"
        )
    elif default is parameter.empty:
        command.add_argument(parameter.name)
    elif isinstance(default, bool):
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        command.add_argument(
            flag,
            type=_get_type_converter(parameter.annotation),
            nargs="+" if isinstance(default, tuple) else None,
            default=default,
            help="default: %(default)s",
        )


def _get_type_converter(annotation: str) -> Callable[[str], object]:
    """Return a converter for the annotated type. Optional types parse ``none`` as None."""
    type_names = annotation.split(" | ")
    target_type = {"int": int, "float": float}.get(type_names[0], str)

    def value(text: str) -> object:
        return None if text == "none" and "None" in type_names else target_type(text)

    return value
