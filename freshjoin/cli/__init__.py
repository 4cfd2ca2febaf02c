"""Run the jobs from the command line: `python -m freshjoin COMMAND --help`."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freshjoin.cli.arguments import build_parser
from freshjoin.cli.commands import COMMANDS
from freshjoin.cli.places import Places
from freshjoin.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser(COMMANDS).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("freshjoin").setLevel(logging.INFO)
    spark = session_builder().config(map=dict(args.conf)).getOrCreate()
    result = args.run(Places(spark, args), args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)
