"""Build order lines from a stream of new orders and a stream of new items."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from freshjoin.functions.time import utc_now
from freshjoin.models import SHOP
from freshjoin.operators.flatten import build_wide_table
from freshjoin.operators.joins import join_parents
from freshjoin.operators.key_bits import KeyBitmap, should_use_bitmap
from freshjoin.operators.merge import upsert
from freshjoin.operators.narrowing import prune_ancestors
from freshjoin.operators.writes import to_table_schema, union_tables
from freshjoin.runtime import ScratchSpace
from freshjoin.sources.stored import KeyedTable, UnbucketedTable
from freshjoin.sources.tables import KeyedSink, Source
from freshjoin.streaming.runner import SYNC_INTERVAL, start_foreach_batch


def join_order_streams(
    orders: DataFrame,
    items: DataFrame,
    customers: Source,
    products: Source,
    target: KeyedSink,
    state_dir: str,
    interval: timedelta | None = SYNC_INTERVAL,
    compact_every: int = 200,
) -> StreamingQuery:
    """Write an order line to `target` once both its item and its order arrive, with any delay.

    Because the delay is unbounded, Spark's stream-stream join would keep every item in state
    indefinitely, with all of an order's items in one task. Instead, `state_dir` holds the
    checkpoint, the orders seen so far and only the items whose order has not arrived yet. Both
    state tables are compacted every `compact_every` micro-batches.
    """
    spark = orders.sparkSession
    # Orders are joined to customers first, so bucketing by ID would not help. `updated_at` is unused.
    order_schema = SHOP.table("orders").schema
    unused_cols = {"updated_at": None}
    seen_orders = UnbucketedTable(
        spark, f"{state_dir}/seen_orders", order_schema, ["id"], unused_cols
    )
    pending_items = KeyedTable(
        spark, f"{state_dir}/waiting_items", SHOP.leaf.schema, ["id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        seen_orders.upsert(batch.filter("source_table = 'orders'").drop(*unused_cols))
        new_items = to_table_schema(
            SHOP.leaf, batch.filter("source_table = 'order_items'")
        )
        # When a batch is replayed, some of its items are already in the pending table.
        candidates = upsert(
            new_items.withColumn("has_waited", lit(False)),
            pending_items.read().withColumn("has_waited", lit(True)),
            ["id"],
        )
        frames = {
            "customers": customers.read(),
            "products": products.read(),
            "orders": seen_orders.read(),
        }
        with ScratchSpace(spark) as scratch:
            frames = prune_ancestors(
                SHOP, frames | {"order_items": candidates}, scratch
            )
            target.upsert(build_wide_table(SHOP, frames, utc_now()))
            # Update the pending items only after the order lines are committed.
            flagged_items = _with_ready_flag(candidates, frames["orders"], scratch)
            pending_items.upsert(
                flagged_items.filter("is_ready = has_waited"), delete_flag="is_ready"
            )
        if (batch_id + 1) % compact_every == 0:
            seen_orders.compact()
            pending_items.compact()

    combined = union_tables(
        SHOP, {"orders": orders, "order_items": items.filter("order_id IS NOT NULL")}
    )
    return start_foreach_batch(
        combined, process_batch, f"{state_dir}/checkpoint", interval
    )


def _with_ready_flag(
    items: DataFrame, orders: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add an `is_ready` column indicating whether each item's order exists in `orders`.

    Uses a bitmap of the order IDs where possible. Otherwise joins against the missing order IDs,
    which are usually few enough to broadcast.
    """
    if (
        should_use_bitmap(ids := orders.select("id"))
        and (bitmap := KeyBitmap.of(ids, scratch)).fits
    ):
        return bitmap.mark(items, "order_id", "is_ready")
    referenced_ids = items.select("order_id").distinct()
    missing_ids = referenced_ids.join(
        orders.selectExpr("id AS order_id"), "order_id", "left_anti"
    )
    missing_orders = scratch.gather(missing_ids).withColumn("is_ready", lit(False))
    return join_parents(items, {"order_id": missing_orders}, "left").fillna(
        {"is_ready": True}
    )
