from typing import Any, NamedTuple

ITEM_COUNT = 60_000
LAST_DECILE_START = "2025-04-01 00:00:00"
"""A tenth of each table's rows changed after this time."""


class Cost(NamedTuple):
    result: Any
    shuffled: int
    shuffled_rows: int
    written: int
    written_rows: int


def discard(df):
    df.write.format("noop").mode("overwrite").save()
