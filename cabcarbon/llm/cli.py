"""CLI for running a corpus job on a directory of tables and writing the result as Parquet."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cabcarbon.llm import queries
from cabcarbon.session import build_session
from cabcarbon.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def build_parser(job: Job | None = None) -> argparse.ArgumentParser:
    """Build a parser for ``job`` or, if omitted, one with a subcommand per entry in ``JOBS``."""
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--source", required=True, help="the folder of the input tables"
    )
    io_parser.add_argument(
        "--output", required=True, help="a new folder for the result"
    )
    if job:
        parser = argparse.ArgumentParser(description=job.__doc__, parents=[io_parser])
        parser.set_defaults(job=job)
        return parser
    parser = argparse.ArgumentParser(prog="python -m cabcarbon.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, query in JOBS.items():
        subparsers.add_parser(
            name, help=query.__doc__, parents=[io_parser]
        ).set_defaults(job=query)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    job: Job | None = None,
) -> int:
    """Run a job. Return exit code 2 if an input table is missing or the output already exists."""
    args = build_parser(job).parse_args(argv)
    spark = spark or build_session()
    if FileSystem(spark, args.output).exists(args.output):
        log.error("%s exists already", args.output)
        return 2
    try:
        args.job(spark, args.source).write.parquet(args.output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.error("%s", error.getMessage())
        return 2
    return 0
