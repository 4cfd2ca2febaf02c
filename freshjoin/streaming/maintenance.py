"""Incrementally maintain a wide table from an event stream, from a write stream, or by polling."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freshjoin.functions.time import utc_now
from freshjoin.operators.writes import filter_valid_writes
from freshjoin.plans.change_queue import ChangeQueue, StoredQueue, TrackedQueue
from freshjoin.plans.joined import refresh
from freshjoin.plans.order_sync import NO_LOOKBACK, SyncState, sync_orders
from freshjoin.plans.replica import Replica
from freshjoin.plans.view_maintenance import drain, process_events, start_from
from freshjoin.runtime import ScratchSpace
from freshjoin.sources.tables import KeyedSink, Sink, TableSet
from freshjoin.streaming.runner import (
    LISTEN_INTERVAL,
    SYNC_INTERVAL,
    has_started,
    run_periodically,
    start_foreach_batch,
)


def process_event_stream(
    events: DataFrame,
    source: TableSet,
    view: KeyedSink,
    queue: TrackedQueue,
    checkpoint: str,
    interval: timedelta | None = LISTEN_INTERVAL,
) -> StreamingQuery:
    """Process pending events from `queue`'s event stream as they arrive.

    Each micro-batch rereads the sources, upserts the affected view rows and then acknowledges its
    events. Progress is tracked by file rather than by ID or time, so late events are never dropped.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        process_events(source, view, queue, queue.pending_among(batch), utc_now())

    return start_foreach_batch(events, process_batch, checkpoint, interval)


def watch_queue(
    source: TableSet,
    view: KeyedSink,
    queue: StoredQueue,
    checkpoint: str,
    interval: timedelta | None = LISTEN_INTERVAL,
) -> StreamingQuery:
    """Like `process_event_stream`, but drain the queue whenever another job commits to it."""

    def process_batch(_batch: DataFrame, _batch_id: int) -> None:
        drain(source, view, queue, utc_now())

    return start_foreach_batch(
        queue.events.commit_stream(), process_batch, checkpoint, interval
    )


def poll_queue(
    source: TableSet,
    view: KeyedSink,
    queue: ChangeQueue,
    checkpoint: str,
    interval: timedelta = LISTEN_INTERVAL,
) -> StreamingQuery:
    """Drain a queue that cannot be streamed, such as a database table, every `interval`."""
    return run_periodically(
        source.spark,
        lambda: drain(source, view, queue, utc_now()),
        checkpoint,
        interval,
    )


def apply_write_stream(
    writes: DataFrame,
    snapshot: TableSet,
    replica: Replica,
    target: KeyedSink,
    checkpoint: str,
    interval: timedelta | None = SYNC_INTERVAL,
) -> StreamingQuery:
    """Apply a stream of inserts and updates to `replica` and refresh the affected `target` rows.

    The first run bootstraps the replica from `snapshot` and builds the target from it. After every
    micro-batch the target matches a full rebuild: a row is added when its last missing ancestor
    arrives and removed when it no longer joins. Deletes in the stream are ignored.
    """
    if not has_started(replica.spark, checkpoint):
        start_from(snapshot, replica, target, utc_now())

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with ScratchSpace(replica.spark) as scratch:
            valid_writes, metrics = scratch.measure(batch)
            if metrics["rows"]:
                replica.apply_upserts(valid_writes)
                refresh(replica, target, valid_writes, utc_now(), prune=True)

    return start_foreach_batch(
        filter_valid_writes(replica.model, writes), process_batch, checkpoint, interval
    )


def poll_orders(
    source: TableSet,
    target: Sink,
    state: SyncState,
    checkpoint: str,
    lookback: timedelta = NO_LOOKBACK,
    interval: timedelta = SYNC_INTERVAL,
) -> StreamingQuery:
    """Run the order sync immediately and then every `interval`, for a shop with no write log."""

    def sync() -> None:
        sync_orders(source, target, state, utc_now(), lookback)

    return run_periodically(source.spark, sync, checkpoint, interval)
