"""Run one corpus operator over a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from freshjoin.llm import queries
from freshjoin.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("freshjoin.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=query.__doc__
            )
            subparser.add_argument(
                "data_dir", help="folder with documents.parquet and its labels"
            )
            subparser.add_argument("output", help="new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(session_builder().getOrCreate(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
