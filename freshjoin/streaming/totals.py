"""Streaming aggregations. Neither job uses a watermark: late rows count in their event-time hour."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from freshjoin.functions.time import to_epoch_hour, from_epoch_hour
from freshjoin.models import SHOP
from freshjoin.models.changes import INSERT, UPDATE
from freshjoin.models.columns import TIMESTAMP, LONG, TEXT, required, make_schema
from freshjoin.operators.narrowing import prune_ancestors
from freshjoin.plans.sales_totals import SalesTotals
from freshjoin.reports.sales import build_sales_facts
from freshjoin.runtime import ScratchSpace
from freshjoin.sources.stored import KeyedTable
from freshjoin.sources.tables import TableSet
from freshjoin.streaming.runner import (
    LISTEN_INTERVAL,
    SYNC_INTERVAL,
    start_foreach_batch,
)


class EventRates(KeyedTable):
    """Counts of change events per UTC hour and source table."""

    def __init__(self, spark: SparkSession, path: str):
        metric_cols = ("event_count", "insert_count", "update_count", "last_event_id")
        key_schema = make_schema(
            required("hour_start", TIMESTAMP), required("source_table", TEXT)
        )
        schema = make_schema(
            *key_schema, *(required(name, LONG) for name in metric_cols)
        )
        super().__init__(spark, path, schema, key_schema.names)


def count_events(
    events: DataFrame,
    rates: EventRates,
    checkpoint: str,
    interval: timedelta | None = LISTEN_INTERVAL,
) -> StreamingQuery:
    """Aggregate an event stream into hourly counts and upsert them into `rates`.

    State is one row per hour and table, regardless of event volume. Each micro-batch overwrites
    the affected hours with their cumulative counts, so replays are idempotent.
    """
    hour = from_epoch_hour(to_epoch_hour(col("created_at"))).alias("hour_start")
    counts = events.groupBy(hour, "source_table").agg(
        count("*").alias("event_count"),
        count_if(col("op") == INSERT).alias("insert_count"),
        count_if(col("op") == UPDATE).alias("update_count"),
        F.max("id").alias("last_event_id"),
    )
    return start_foreach_batch(
        counts,
        lambda batch, _batch_id: rates.upsert(batch),
        checkpoint,
        interval,
        "update",
    )


def aggregate_sales(
    items: DataFrame,
    source: TableSet,
    totals: SalesTotals,
    checkpoint: str,
    interval: timedelta | None = SYNC_INTERVAL,
) -> StreamingQuery:
    """Add a stream of new order items to `totals`, joining each batch to the other shop tables.

    Batches are identified by batch ID, so `totals` is tied to `checkpoint`: to start over, use new
    paths for both. Using a new checkpoint with existing totals raises `BatchConflictError`.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        frames = source.read([table.name for table in SHOP.ancestors]) | {
            SHOP.leaf.name: batch
        }
        with ScratchSpace(source.spark) as scratch:
            totals.add(
                build_sales_facts(prune_ancestors(SHOP, frames, scratch)),
                batch_id,
                made_from=batch,
            )

    return start_foreach_batch(items, process_batch, checkpoint, interval)
