"""Run one of the text queries: ``python -m skyledger.llm NAME --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from skyledger.llm import queries
from skyledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its result as Parquet."""
    members = inspect.getmembers(queries, inspect.isfunction)
    jobs = {
        name: function
        for name, function in members
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="skyledger.llm", description=queries.__doc__)
    parser.add_argument("name", choices=jobs)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    args = parser.parse_args(argv)
    jobs[args.name](build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
