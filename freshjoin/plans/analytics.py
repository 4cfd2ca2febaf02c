"""The analytics table of order lines appended by the sync, and its maintenance jobs."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, when

from freshjoin.models import SHOP, Frames
from freshjoin.models.columns import BOOLEAN, LONG, required, make_schema
from freshjoin.operators.counts import find_duplicate_keys, with_counts
from freshjoin.operators.flatten import build_wide_table
from freshjoin.operators.grouping import split_for_grouping
from freshjoin.operators.key_bits import prefilter_by_keys
from freshjoin.operators.merge import get_latest_per_key, union_all
from freshjoin.plans.joined import detect_drift
from freshjoin.runtime import ScratchSpace
from freshjoin.sources.parts import Part
from freshjoin.sources.stored import PartitionedTable
from freshjoin.sources.tables import TableSet

LINE_COLUMNS = SHOP.joined_schema.names
ORDER_KEY = ("order_id", "created_at")


class AnalyticsTable(PartitionedTable):
    """Order lines. `history()` returns every appended line and `read()` the latest per item.

    Two metadata columns follow the line columns: `by_lookback`, true if the line was found only by
    a sync's lookback, and `version_count`, the number of appended lines that the row represents.

    Files are partitioned by order month. They are not bucketed, because that would shuffle every
    full row and separate the lines of an order, which compress well together.
    """

    is_bucketed = False
    compression = "zstd"
    plain_columns = (SHOP.joined_key, *ORDER_KEY, "customer_name")
    section = "coalesce(100 * year(created_at) + month(created_at), 0)"

    def __init__(self, spark: SparkSession, path: str):
        schema = make_schema(
            *SHOP.joined_schema,
            required("by_lookback", BOOLEAN),
            required("version_count", LONG),
        )
        defaults = {"by_lookback": False, "version_count": 1}
        super().__init__(spark, path, schema, [SHOP.joined_key], defaults)

    def _fold(self, parts: Sequence[Part], target: Part) -> int:
        """Compact `parts` to the latest line per item, sorted by order key within and across files
        so that lookups by order can skip files. The sort spans months and buckets, so `target` is
        neither partitioned nor bucketed."""
        duplicate_keys = find_duplicate_keys(
            self._history(parts).select(*self.key, "version_count")
        )
        # With the item as the last sort key, the lines of a huge order can span several files.
        sort_keys = [*ORDER_KEY, *self.key]
        with ScratchSpace(self.spark) as scratch:
            lines = with_counts(
                self._current(parts).drop("version_count"), scratch.keep(duplicate_keys)
            )
            sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(
                *sort_keys
            )
            metrics = self._write(self._as_stored(sorted_lines, target), target.name)
        self._folder.publish(target)
        return metrics["rows"]


def backfill(
    source: TableSet, table: AnalyticsTable, start: date, end: date, run_at: datetime
) -> int:
    """Reload the orders placed in [`start`, `end`) and return the number of lines loaded.

    All stored lines in that range are removed, whether or not they still exist in the source. Only
    the affected monthly partitions are rewritten, unless the table is compacted and must first be
    repartitioned by month. The sync cursor is neither read nor updated.
    """
    lower_bound, upper_bound = (
        f"TIMESTAMP_NTZ '{day:%Y-%m-%d}'" for day in (start, end)
    )
    in_range = f"created_at >= {lower_bound} AND created_at < {upper_bound}"
    frames = source.read()
    frames["orders"] = frames["orders"].filter(in_range)
    days = map(date.fromordinal, range(start.toordinal(), end.toordinal()))
    months = {str(100 * day.year + day.month) for day in days}
    with ScratchSpace(source.spark) as scratch:
        ids = frames["orders"].select("id")
        frames["order_items"] = prefilter_by_keys(
            frames["order_items"], "order_id", ids, scratch
        )
        lines = build_wide_table(SHOP, frames, run_at)
        return table.replace_partitions(months, lines, ~expr(in_range))


def get_latest_per_order(lines: DataFrame) -> DataFrame:
    """Deduplicate `lines` by order and creation time, as a store with that key would.

    Keeps the most recently synced row, breaking ties by highest item id. `items_hidden` counts the
    other items under that key, which such a store loses; this is why `AnalyticsTable` is keyed by
    item.
    """
    hidden_count = (count_distinct(SHOP.joined_key) - 1).alias("items_hidden")
    order_by = ["synced_at", SHOP.joined_key]
    splits = split_for_grouping(lines.select(LINE_COLUMNS), "order_id")
    latest = union_all(
        get_latest_per_key(df, ORDER_KEY, order_by, hidden_count) for df in splits
    )
    return latest.select(*LINE_COLUMNS, "items_hidden")


def find_missed_changes(frames: Frames, lines: DataFrame) -> DataFrame:
    """Return the items that are `missing`, `extra` or `stale` in `lines` compared to the source.

    Polling cannot detect a change that left `updated_at` old or null, or a line that dropped out
    of the join.
    """
    problem = when(col("drift") == "changed", "stale").otherwise(col("drift"))
    return detect_drift(SHOP, frames, lines).select(
        SHOP.joined_key, problem.alias("problem")
    )
