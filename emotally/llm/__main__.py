"""Run one corpus query over a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from emotally.llm import queries
from emotally.session import create_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m emotally.llm", description=__doc__)
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    parser.add_argument("data", metavar="DATA", help="the folder of the tables")
    parser.add_argument("output", metavar="OUTPUT", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](create_session(args.name), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
