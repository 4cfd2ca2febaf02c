"""Order sync reports: change causes, fanout, unmatched rows and lookback windows."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from freshjoin.functions.conditions import or_zero
from freshjoin.functions.labels import first_matching_label
from freshjoin.functions.time import wall_clock
from freshjoin.models import SHOP, Frames
from freshjoin.operators.flatten import flatten, lacks_ancestor, last_changed_at
from freshjoin.operators.key_bits import (
    KeyBitmap,
    bitmap_bit_mask,
    should_use_bitmap,
    bitmap_word_index,
)
from freshjoin.operators.merge import union_all, union_with_label
from freshjoin.operators.narrowing import prune_to_leaves
from freshjoin.operators.writes import filter_valid_writes
from freshjoin.runtime import ScratchSpace, run_concurrently, materialize

LOOKBACK_HOURS = (1, 6, 24, 72, 168)

_CAUSES = {
    "item_changed": "order_items",
    "order_changed": "orders",
    "customer_changed": "customers",
    "product_changed": "products",
}
_DIMENSIONS = ("customers", "products")


def _is_changed(table: str, cursor: datetime) -> Column:
    return (col(f"{table}.updated_at") > wall_clock(cursor)).eqNullSafe(True)


def _line_and_order_counts() -> list[Column]:
    return [
        count("*").alias("line_count"),
        count_distinct("orders.id").alias("order_count"),
    ]


def count_change_causes(frames: Frames, cursor: datetime) -> DataFrame:
    """Count lines and orders, grouped by which of the four source rows changed after `cursor`."""
    flags = [_is_changed(table, cursor).alias(flag) for flag, table in _CAUSES.items()]
    return flatten(SHOP, frames).groupBy(flags).agg(*_line_and_order_counts())


def compute_change_fanout(frames: Frames, cursor: datetime) -> DataFrame:
    """Count the lines and orders referencing each customer and product changed after `cursor`.

    `sole_cause_count` counts the lines that are synced only because of that change.
    """
    changed_row_count = sum(
        _is_changed(table, cursor).cast("int") for table in SHOP.table_names
    )
    dimension_refs = [
        struct(
            lit(table).alias("source_table"),
            col(f"{table}.id").alias("row_id"),
            _is_changed(table, cursor).alias("is_cause"),
        )
        for table in _DIMENSIONS
    ]
    fanout = (
        flatten(SHOP, frames)
        .select(
            "orders.id",
            (changed_row_count == 1).alias("has_one_cause"),
            inline(array(*dimension_refs)),
        )
        .filter("is_cause")
        .groupBy("source_table", col("row_id").alias("id"))
        .agg(
            *_line_and_order_counts(),
            count_if("has_one_cause").alias("sole_cause_count"),
        )
    )
    changed_ids = {
        table: frames[table].filter(col("updated_at") > wall_clock(cursor)).select("id")
        for table in _DIMENSIONS
    }
    return (
        union_with_label(changed_ids, "source_table")
        .join(fanout, ["source_table", "id"], "left")
        .select("source_table", "id", *map(or_zero, fanout.columns[2:]))
    )


def find_unmatched_rows(frames: Frames) -> DataFrame:
    """Find items and orders dropped by the order line join, with the first matching `reason`."""
    reason = first_matching_label(
        {
            "null_order": col("order_items.order_id").isNull(),
            "missing_order": col("orders.id").isNull(),
            "null_customer": col("orders.customer_id").isNull(),
            "missing_customer": col("customers.id").isNull(),
            "null_product": col("order_items.product_id").isNull(),
        },
        "missing_product",
    )
    with ScratchSpace(frames["orders"].sparkSession) as scratch:
        candidates = _prune_to_orphan_items(frames, scratch)
        orphan_items = flatten(SHOP, candidates, "left").filter(lacks_ancestor(SHOP))
        unmatched = {
            "order_items": orphan_items.select(
                "order_items.id", reason.alias("reason")
            ),
            "orders": _find_empty_orders(frames).select(
                "id", lit("no_items").alias("reason")
            ),
        }
        return materialize(union_with_label(unmatched, "source_table"))


def _prune_to_orphan_items(frames: Frames, scratch: ScratchSpace) -> Frames:
    """Prune `frames`, keeping at least the orphan items and their existing ancestors."""
    items = frames["order_items"]
    if not should_use_bitmap(items):
        return frames
    ancestor_names = [table.name for table in SHOP.ancestors]
    id_bitmaps = run_concurrently(
        items.sparkSession,
        lambda name: KeyBitmap.of(frames[name].select("id"), scratch),
        ancestor_names,
    )
    if not all(bitmap.fits for bitmap in id_bitmaps.values()):
        return frames
    orphan_orders = (
        id_bitmaps["customers"].others(frames["orders"], "customer_id").select("id")
    )
    flagged = KeyBitmap.of(orphan_orders, scratch).mark(
        items, "order_id", "lacks_customer"
    )
    flagged = id_bitmaps["orders"].mark(flagged, "order_id", "has_order")
    flagged = id_bitmaps["products"].mark(flagged, "product_id", "has_product")
    orphan_items = flagged.filter(
        "lacks_customer OR NOT has_order OR NOT has_product"
    ).select(items.columns)
    return prune_to_leaves(SHOP, frames, scratch.gather(orphan_items), scratch)


def _find_empty_orders(frames: Frames) -> DataFrame:
    """Find orders without items. A bitmap lets tasks hold a bit, not a row, per non-empty order."""
    by_word = frames["order_items"].groupBy(bitmap_word_index("order_id").alias("word"))
    order_bitmap = by_word.agg(bit_or(bitmap_bit_mask("order_id")).alias("bits"))
    has_items = (bitmap_word_index("id") == col("word")) & (
        col("bits").bitwiseAND(bitmap_bit_mask("id")) != 0
    )
    return frames["orders"].join(order_bitmap, has_items, "left_anti")


def compare_lookbacks(
    frames: Frames,
    writes: DataFrame,
    cursor: datetime,
    lookback_hours: Sequence[int] = LOOKBACK_HOURS,
) -> DataFrame:
    """Compare lookback windows by late-write coverage and reprocessing cost.

    `safe_writes` counts the upserts sent less than the lookback after their `updated_at`, which a
    sync cannot miss regardless of when it runs; the rest are `writes_at_risk`. `lines_resent`
    counts the lines that a sync from `cursor` would send only because of the lookback.
    """
    upserts = (
        filter_valid_writes(SHOP, writes)
        .select("write_id", "sent_at", "updated_at")
        .distinct()
    )
    age = wall_clock(cursor) - last_changed_at(SHOP)
    delays_and_ages = union_all(
        [
            upserts.selectExpr("write_id", "sent_at - updated_at AS delay"),
            flatten(SHOP, frames)
            .select(age.alias("age"))
            .filter("age >= INTERVAL '0' SECOND"),
        ]
    )

    def build_report_row(lookback: int) -> Column:
        lookback_interval = lit(timedelta(hours=lookback))
        safe_count = count_if(col("delay") < lookback_interval)
        return struct(
            lit(lookback).alias("lookback_hours"),
            safe_count.alias("safe_writes"),
            (count("write_id") - safe_count).alias("writes_at_risk"),
            count_if(col("age") < lookback_interval).alias("lines_resent"),
        )

    return delays_and_ages.agg(
        array(*map(build_report_row, lookback_hours)).alias("rows")
    ).select(inline("rows"))
