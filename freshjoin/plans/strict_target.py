"""Validate rows for an analytics table with non-nullable columns and unsigned 32-bit integers."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from freshjoin.functions.conditions import UNSIGNED_32_MAX, fits_unsigned_32
from freshjoin.functions.labels import all_matching_labels
from freshjoin.functions.time import wall_clock
from freshjoin.models import SHOP
from freshjoin.models.columns import TEXT, required, make_schema
from freshjoin.operators.key_bits import KeyBitmap, should_use_bitmap
from freshjoin.plans.analytics import AnalyticsTable
from freshjoin.plans.joined import TOMBSTONE_COLUMN
from freshjoin.runtime import ScratchSpace
from freshjoin.sources.tables import KeyedSink, Sink

log = logging.getLogger(__name__)

REJECTED_LINE_SCHEMA = make_schema(*SHOP.joined_schema, required("bad_columns", TEXT))

_MIN_TIMESTAMP = datetime(1970, 1, 1)
_MAX_TIMESTAMP = _MIN_TIMESTAMP + timedelta(seconds=UNSIGNED_32_MAX)


def invalid_columns() -> Column:
    """Return the comma-separated columns that violate the target's constraints; empty if none."""
    checked_columns = [
        name
        for name in SHOP.joined_schema.names
        if name not in (SHOP.joined_key, "synced_at")
    ]
    is_invalid = {name: col(name).isNull() for name in checked_columns}
    is_invalid["order_id"] |= ~fits_unsigned_32("order_id")
    is_invalid["quantity"] |= ~fits_unsigned_32("quantity")
    is_invalid["created_at"] |= ~col("created_at").between(
        wall_clock(_MIN_TIMESTAMP), wall_clock(_MAX_TIMESTAMP)
    )
    return all_matching_labels(is_invalid)


@dataclass(frozen=True)
class ValidatingSink:
    """An order sync sink that writes valid lines to the target and quarantines invalid ones."""

    target: Sink
    quarantine: KeyedSink

    def append(self, rows: DataFrame) -> int:
        """Route each line to either the target or the quarantine, and return the total count.

        An item's previous line is deleted from the other table. The exception is an append-only
        target, which retains it as the item's last valid line.
        """
        with ScratchSpace(rows.sparkSession) as scratch:
            # Both outputs must come from a single read, as the sources may change concurrently.
            flagged = rows.withColumn("bad_columns", invalid_columns())
            staged = scratch.keep(flagged, **AnalyticsTable.write_options())
            valid = staged.filter("bad_columns = ''")
            invalid = staged.filter("bad_columns != ''")
            if isinstance(self.target, KeyedSink):
                loaded = self.target.upsert(
                    _union_with_tombstones(valid, invalid), delete_flag=TOMBSTONE_COLUMN
                )
            else:
                loaded = self.target.append(valid)
            corrected = _filter_by_items(
                valid, self.quarantine.read().select(SHOP.joined_key), scratch
            )
            rejected = self.quarantine.upsert(
                _union_with_tombstones(invalid, corrected), delete_flag=TOMBSTONE_COLUMN
            )
        log.info("loaded %d lines and quarantined %d", loaded, rejected)
        return loaded + rejected


def _filter_by_items(
    lines: DataFrame, item_ids: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Semi-join `lines` to `item_ids`, avoiding a shuffle if the ids fit in a bitmap."""
    if should_use_bitmap(item_ids) and (bitmap := KeyBitmap.of(item_ids, scratch)).fits:
        return bitmap.matching(lines, SHOP.joined_key)
    return lines.join(item_ids, SHOP.joined_key, "left_semi")


def _union_with_tombstones(upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    deletes = deletes.withColumn(TOMBSTONE_COLUMN, lit(True))
    return upserts.withColumn(TOMBSTONE_COLUMN, lit(False)).unionByName(deletes)
