"""The change queue: events, and the acknowledgements that mark them as processed."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from freshjoin.functions.time import instant
from freshjoin.models.changes import QUEUE_SCHEMA
from freshjoin.models.columns import TIMESTAMP, LONG, TEXT, required, make_schema
from freshjoin.operators.ordered import get_top_n
from freshjoin.plans.joined import TOMBSTONE_COLUMN
from freshjoin.sources.catalog import VersionedTable
from freshjoin.sources.database import DatabaseTable
from freshjoin.sources.stored import StoredTable
from freshjoin.sources.tables import KeyedSink, Source

ACKNOWLEDGEMENT_SCHEMA = make_schema(
    required("id", LONG), required("acknowledged_at", TIMESTAMP)
)


@dataclass(frozen=True)
class BatchReport:
    events_processed: int
    rows_upserted: int


def pending(events: DataFrame) -> DataFrame:
    """Return the events with a null `processed_at`, regardless of `error`."""
    return events.filter(col("processed_at").isNull())


class ChangeQueue(ABC):
    """The consumer interface of a change queue.

    Events are acknowledged individually rather than up to a high-water mark, because an event from
    a slow transaction can arrive after higher ids have been processed.
    """

    def __init__(self, events: Source):
        self.events = events

    def read(self) -> DataFrame:
        """Return all events. Acknowledged events have their acknowledgement time as `processed_at`
        and a null `error`."""
        return self.events.read()

    def pending(self) -> DataFrame:
        """Return the unprocessed events."""
        return pending(self.read())

    def is_drained(self) -> bool:
        """Return whether the queue has no pending events."""
        return self.pending().isEmpty()

    def next_batch(self, size: int) -> DataFrame:
        """Return the `size` pending events with the lowest ids, or all if there are fewer."""
        if size < 1:
            raise ValueError("a batch must have room for at least one event")
        return get_top_n(self.pending(), ["id"], size)

    @abstractmethod
    def acknowledge(self, batch: DataFrame, run_at: datetime) -> int:
        """Mark pending events as processed at `run_at`, and return their count."""

    def complete(
        self,
        batch: DataFrame,
        view: KeyedSink,
        refreshed_df: DataFrame,
        run_at: datetime,
    ) -> BatchReport:
        """Upsert a batch's rows from `compute_refreshed_rows`, then acknowledge its events. A
        failure between the two steps only causes the next run to reprocess the batch.
        """
        rows_upserted = view.upsert(refreshed_df, delete_flag=TOMBSTONE_COLUMN)
        return BatchReport(self.acknowledge(batch, run_at), rows_upserted)

    def note_drained(self, highest_id: int) -> None:
        """Record that a snapshot of all pending events, up to `highest_id`, has been processed."""

    def publish(self, changes: DataFrame) -> range:
        """Append pending events after the highest id, and return their assigned ids.

        `changes` must have `source_table`, `pk_id`, `op`, `created_at`, and a consecutive
        `position` starting at 1. Concurrent writers are not supported.
        """
        highest_id = self._highest_id()
        new_events = changes.withColumns(
            {
                "id": col("position") + highest_id,
                "processed_at": lit(None).cast(TIMESTAMP),
                "error": lit(None).cast(TEXT),
            }
        )
        return range(highest_id + 1, highest_id + 1 + self.events.append(new_events))

    def _highest_id(self) -> int:
        return self.events.read().agg(F.max("id")).first()[0] or 0


class InPlaceQueue(ChangeQueue):
    """A queue whose table is updated in place, so all readers see which events are processed."""

    events: DatabaseTable | VersionedTable

    def acknowledge(self, batch: DataFrame, run_at: datetime) -> int:
        return self.events.update(batch, _processed_assignments(run_at))


class DatabaseQueue(InPlaceQueue):
    """A queue table populated by a database, usually through triggers."""

    events: DatabaseTable

    def complete(
        self,
        batch: DataFrame,
        view: KeyedSink,
        refreshed_df: DataFrame,
        run_at: datetime,
    ) -> BatchReport:
        """Upsert and acknowledge, in a single transaction if the view is in the same database."""
        database = self.events.database
        if not (isinstance(view, DatabaseTable) and view.database == database):
            return super().complete(batch, view, refreshed_df, run_at)
        with (
            view.staged_upsert(refreshed_df, TOMBSTONE_COLUMN) as upsert,
            self.events.staged_update(batch, _processed_assignments(run_at)) as update,
        ):
            database.execute(*upsert.statements, *update.statements)
        return BatchReport(update.rows, upsert.rows)


class TrackedQueue(ChangeQueue):
    """A queue with read-only events. Acknowledging a batch appends its ids to a separate table, so
    the cost scales with the batch size rather than the queue size."""

    def __init__(self, events: Source, acknowledgements: StoredTable):
        super().__init__(events)
        self._acknowledgements = acknowledgements

    def read(self) -> DataFrame:
        """Return all events, adding `acknowledged_at` for those that this consumer acknowledged."""
        acknowledged = self._acknowledgements.read()
        return (
            self.events.read()
            .join(acknowledged, "id", "left")
            .withColumn("processed_at", coalesce("acknowledged_at", "processed_at"))
            .withColumn("error", when(col("acknowledged_at").isNull(), col("error")))
            .select(*QUEUE_SCHEMA.names, "acknowledged_at")
        )

    def pending(self) -> DataFrame:
        return pending(self.events.read()).join(
            self._acknowledgements.read(), "id", "left_anti"
        )

    def pending_among(self, events: DataFrame) -> DataFrame:
        """Filter newly arrived `events` to those that are still unprocessed."""
        unprocessed = pending(events)
        if not self._acknowledgements.exists():
            return unprocessed
        # Ids mostly increase, so this filter lets the scan skip nearly all older acknowledgements.
        is_recent = col("id") >= unprocessed.agg(F.min("id")).scalar()
        return unprocessed.join(
            self._acknowledgements.read().filter(is_recent), "id", "left_anti"
        )

    def acknowledge(self, batch: DataFrame, run_at: datetime) -> int:
        return self._acknowledgements.append(
            batch.withColumn("acknowledged_at", instant(run_at))
        )


class StoredQueue(TrackedQueue):
    """A queue whose events are stored by this library, so jobs can also publish to it.

    Events never arrive below the highest id. Once the queue has been drained, its history can
    therefore be skipped, and a long-running job scans only the newer events.
    """

    events: StoredTable

    def __init__(self, events: StoredTable, acknowledgements: StoredTable):
        super().__init__(events, acknowledgements)
        self._drained_through: int | None = None

    def pending(self) -> DataFrame:
        return self.pending_among(self._recent_events())

    def is_drained(self) -> bool:
        events = self._recent_events()
        if not self.pending_among(events).isEmpty():
            return False
        (self._drained_through,) = events.agg(F.max("id")).first()
        return True

    def note_drained(self, highest_id: int) -> None:
        self._drained_through = highest_id

    def compact(self) -> int:
        """Merge the acknowledgements into the events, so that finding pending events needs only a
        filter. No events are removed. Do not run concurrently with publishers or consumers.
        """
        event_count = self.events.replace(self.read())
        self._acknowledgements.replace(self._acknowledgements.read().limit(0))
        return event_count

    def _recent_events(self) -> DataFrame:
        events = self.events.read()
        start_id = self._drained_through
        return events if start_id is None else events.filter(col("id") >= start_id)

    def _highest_id(self) -> int:
        if not self.events.exists():
            return 0
        return self._recent_events().agg(F.max("id")).first()[0] or 0


def _processed_assignments(run_at: datetime) -> dict[str, Column | None]:
    return {"processed_at": instant(run_at), "error": None}
