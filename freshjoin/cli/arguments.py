"""Shared CLI argument definitions and the top-level parser."""

import argparse
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Any, NamedTuple

from freshjoin.cli.places import LOGIN_VARIABLES, Places
from freshjoin.functions.time import utc_now
from freshjoin.models import MODELS

Command = Callable[[Places, argparse.Namespace], object]


class Argument(NamedTuple):
    name: str
    settings: Mapping[str, Any]


def make_argument(name: str, help_text: str | None = None, **settings: Any) -> Argument:
    """Create an argument definition whose `settings` are passed to `add_argument`."""
    return Argument(name, {"help": help_text, **settings})


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


MODEL = make_argument("model", choices=list(MODELS))
CATALOG = make_argument("database", "name of the catalog database")
URL = make_argument(
    "url", "JDBC URL; the login is read from " + " and ".join(LOGIN_VARIABLES.values())
)
WRITES = make_argument("writes", "Parquet file or folder of writes")
WAREHOUSE = make_argument(
    "--warehouse", "folder for stored tables and progress", required=True
)
SOURCE = make_argument(
    "--source",
    "folder of Parquet tables, JDBC URL or catalog:NAME (default: the warehouse)",
)
TARGET = make_argument(
    "--target", "JDBC URL or catalog:NAME of the wide table (default: the warehouse)"
)
EVENTS = make_argument(
    "--events",
    "Parquet file or folder, JDBC URL or catalog:NAME (default: the warehouse's queue)",
)
TABLE_NAME = make_argument(
    "--table-name",
    "what a relational database calls a table, like shop_orders=orders; can be repeated",
    type=_pair,
    action="append",
    default=[],
    metavar="USUAL=ACTUAL",
)
RUN_AT = make_argument(
    "--run-at", "UTC time to stamp (default: now)", type=datetime.fromisoformat
)
ONCE = make_argument(
    "--once", "process what has arrived, then stop", action="store_true"
)
FILES_PER_BATCH = make_argument(
    "--files-per-batch", "default: all files that have arrived", type=int
)
SEED = make_argument("--seed", type=int, default=42)
OUTPUT = make_argument("--output", "new folder for the whole result, as Parquet")


def build_parser(
    commands: Mapping[Command, Sequence[Argument]],
) -> argparse.ArgumentParser:
    """Build the parser, using each handler's name and docstring as its subcommand name and help."""
    parser = argparse.ArgumentParser(
        "freshjoin", description="Keep joined tables current."
    )
    parser.add_argument(
        "--conf",
        help="a Spark setting, which wins over the library's own; can be repeated",
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for handler, arguments in commands.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument.name, **argument.settings)
        subparser.set_defaults(run=handler, run_at=utc_now())
    return parser
