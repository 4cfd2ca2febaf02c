"""Derive change events from a write log or snapshots, and detect uncaptured changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from freshjoin.functions.labels import first_matching_label
from freshjoin.models import Frames, Model
from freshjoin.models.changes import INSERT, ROW_KEY, UPDATE
from freshjoin.operators.merge import union_with_label
from freshjoin.operators.ordered import add_row_numbers
from freshjoin.operators.writes import union_tables, filter_valid_writes
from freshjoin.plans.change_queue import ChangeQueue
from freshjoin.runtime import ScratchSpace


def capture_writes(model: Model, writes: DataFrame, queue: ChangeQueue) -> range:
    """Publish one event per valid insert or update, in `write_id` order, and return the event ids.

    No-op writes and superseded writes also produce events.
    """
    changes = filter_valid_writes(model, writes).select(
        "write_id", *ROW_KEY, "op", "updated_at"
    )
    return publish_changes(queue, changes.distinct(), ["write_id"])


def capture_snapshots(
    model: Model, old: Frames, new: Frames, queue: ChangeQueue
) -> range:
    """Publish one event per row inserted or updated in `new`, and return the event ids."""
    return publish_changes(queue, diff_snapshots(model, old, new))


def capture_missing_events(model: Model, frames: Frames, queue: ChangeQueue) -> range:
    """Publish events for the rows reported by `find_uncaptured_rows`, and return the event ids."""
    op = when(col("problem") == "no_event", INSERT).otherwise(UPDATE)
    uncaptured = find_uncaptured_rows(model, frames, queue.events.read()).withColumn(
        "op", op
    )
    return publish_changes(queue, uncaptured.withColumnRenamed("id", "pk_id"))


def publish_changes(
    queue: ChangeQueue,
    changes: DataFrame,
    order_by: Sequence[str] = ("pk_id", "source_table"),
) -> range:
    """Publish `changes` ordered by `order_by`, with `updated_at` as the event time, and return the
    event ids."""
    with ScratchSpace(changes.sparkSession) as scratch:
        events = scratch.keep(changes.withColumnRenamed("updated_at", "created_at"))
        return queue.publish(add_row_numbers(events, order_by))


def diff_snapshots(model: Model, old: Frames, new: Frames) -> DataFrame:
    """Return the net inserts and updates between two snapshots as `source_table`, `pk_id`, `op` and
    the new `updated_at`. Full rows are compared, so a change need not have touched `updated_at`.
    """
    changes = {}
    for table in model.tables:
        row_struct = struct(*table.log_columns)
        before = old[table.name].select("id", row_struct.alias("before"))
        changes[table.name] = (
            new[table.name]
            .join(before, "id", "left")
            .filter(~row_struct.eqNullSafe(col("before")))
            .select(
                col("id").alias("pk_id"),
                when(col("before").isNull(), INSERT).otherwise(UPDATE).alias("op"),
                "updated_at",
            )
        )
    return union_with_label(changes, "source_table")


def find_uncaptured_rows(model: Model, frames: Frames, events: DataFrame) -> DataFrame:
    """Return the rows whose latest change has no event, which an incremental refresh would miss.

    `problem` is `no_event`, or `newer_than_events` if the row changed after `last_event_at`.
    """
    last_events = events.groupBy("source_table", col("pk_id").alias("id")).agg(
        F.max("created_at").alias("last_event_at")
    )
    problem = first_matching_label(
        {
            "no_event": col("last_event_at").isNull(),
            "newer_than_events": col("updated_at") > col("last_event_at"),
        }
    )
    return (
        union_tables(model, frames)
        .join(last_events, ["source_table", "id"], "left")
        .select(
            "source_table",
            "id",
            problem.alias("problem"),
            "updated_at",
            "last_event_at",
        )
        .filter(col("problem").isNotNull())
    )
