"""Command-line interface for listing and running built-in queries and running deployment jobs."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from emotally.deployment import Deployment
from emotally.errors import EmotallyError
from emotally.plans.registry import all_queries
from emotally.session import create_session
from emotally.settings import Settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.handler(arguments)
    except EmotallyError as error:
        print(f"emotally: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emotally", description="Emote analytics for live chat."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        handler=_list
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over an archive"
    )
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    query_parser.add_argument("--data", required=True, help="the folder of raw tables")
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, a few rows are shown"
    )
    query_parser.add_argument(
        "--format", default="parquet", help="the result's file format"
    )
    query_parser.set_defaults(handler=_query)

    job_subparsers = subparsers.add_parser("run", help="run a job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, method in vars(Deployment).items():
        if inspect.isfunction(method) and not name.startswith("_"):
            job_parser = job_subparsers.add_parser(
                name.replace("_", "-"), help=_get_docstring_summary(method)
            )
            job_parser.add_argument(
                "--settings", required=True, help="the deployment's TOML file"
            )
            job_parser.add_argument(
                "--once", action="store_true", help="end when the input is used up"
            )
            job_parser.set_defaults(handler=_run, job=method, days=[])
            if "first_day" in inspect.signature(method).parameters:
                job_parser.add_argument(
                    "--days",
                    required=True,
                    nargs=2,
                    type=date.fromisoformat,
                    metavar=("FIRST", "LAST"),
                )
    return parser


def _list(arguments: argparse.Namespace) -> None:
    sys.stdout.write(
        "".join(
            f"{name:28}{_get_docstring_summary(query)}\n"
            for name, query in all_queries().items()
        )
    )


def _query(arguments: argparse.Namespace) -> None:
    result = all_queries()[arguments.name](
        create_session(arguments.name), arguments.data
    )
    if arguments.output:
        result.write.format(arguments.format).save(arguments.output)
    else:
        result.show(truncate=60)


def _run(arguments: argparse.Namespace) -> None:
    settings = Settings.load(arguments.settings)
    spark = create_session(f"emotally {arguments.job.__name__}")
    arguments.job(Deployment(spark, settings, arguments.once), *arguments.days)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
