"""Run both pipelines on Spark catalog tables, which SQL users can query after every step."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from freshjoin.models import CHAIN, SHOP, Frames
from freshjoin.models.changes import QUEUE_NAME
from freshjoin.operators.writes import to_table_schema, filter_by_table
from freshjoin.plans.capture import publish_changes
from freshjoin.plans.change_queue import BatchReport, InPlaceQueue
from freshjoin.plans.edits import build_text_updates
from freshjoin.plans.joined import rebuild
from freshjoin.plans.order_sync import NO_LOOKBACK, SyncRun, SyncState, sync_orders
from freshjoin.plans.view_maintenance import DRAIN_BATCH_SIZE, drain
from freshjoin.runtime import ScratchSpace, run_concurrently
from freshjoin.sources.catalog import CatalogDatabase
from freshjoin.sources.tables import TableSet

CHAIN_TABLES = (*map(CHAIN.full_name, CHAIN.table_names), QUEUE_NAME, CHAIN.joined_name)


class CatalogChain:
    """The five chain tables, their `change_queue` and their `joined_view`, in one database."""

    def __init__(self, spark: SparkSession, database: str):
        self._spark = spark
        self._database = CatalogDatabase(spark, database)

    def set_up(self, location: str, buckets: int | None = None) -> None:
        """Create the database and tables if missing; see `CatalogDatabase.create_tables`."""
        self._database.create_tables(location, CHAIN_TABLES, CHAIN_TABLES, buckets)

    def load(self, frames: Frames, events: DataFrame) -> dict[str, int]:
        """Overwrite the chain tables and the queue, and return the row count of each."""
        dfs = {CHAIN.full_name(name): df for name, df in frames.items()} | {
            QUEUE_NAME: events
        }
        tables = {name: self._database.editable(name) for name in dfs}
        return run_concurrently(
            self._spark, lambda name: tables[name].replace(dfs[name]), dfs
        )

    def rebuild(self, run_at: datetime) -> int:
        """Fully recompute the view and return its row count."""
        view = self._database.editable(CHAIN.joined_name)
        return rebuild(self._database.tables(CHAIN), view, run_at)

    def update_texts(self, writes: DataFrame, run_at: datetime) -> int:
        """Update the rows, then enqueue their change events, like `edits.update_texts`."""
        frames = self._database.tables(CHAIN).read()
        with ScratchSpace(self._spark) as scratch:
            updates = scratch.keep(build_text_updates(frames, writes, run_at))
            counts = run_concurrently(
                self._spark, lambda name: self._apply(name, updates), frames
            )
            publish_changes(self._queue(), updates, ["write_id"])
        return sum(counts.values())

    def drain(
        self, run_at: datetime, batch_size: int = DRAIN_BATCH_SIZE
    ) -> list[BatchReport]:
        """Refresh the view rows impacted by pending events, and mark the events as processed."""
        view = self._database.editable(CHAIN.joined_name)
        return drain(
            self._database.tables(CHAIN), view, self._queue(), run_at, batch_size
        )

    def _queue(self) -> InPlaceQueue:
        return InPlaceQueue(self._database.editable(QUEUE_NAME))

    def _apply(self, name: str, updates: DataFrame) -> int:
        table = self._database.editable(CHAIN.full_name(name))
        table_updates = filter_by_table(updates, name).join(
            table.last_writes(), "id", "left"
        )
        newer_updates = table_updates.filter(
            "last_write_id IS NULL OR last_write_id < write_id"
        )
        return table.upsert(
            to_table_schema(CHAIN.table(name), newer_updates, "write_id")
        )


class CatalogAnalytics:
    """All synced lines in `order_analytics`; the latest per item in `order_analytics_current`."""

    def __init__(self, spark: SparkSession, database: str):
        self._spark = spark
        self._database = CatalogDatabase(spark, database)

    def set_up(self, location: str) -> None:
        """Create the database, `order_analytics` and `order_analytics_current` if missing."""
        self._database.create_tables(location, [SHOP.joined_name])
        self._database.create_current_lines()

    def sync(
        self, source: TableSet, run_at: datetime, lookback: timedelta = NO_LOOKBACK
    ) -> SyncRun:
        """Run the order sync once, storing its cursor under the database location."""
        location = self._spark.catalog.getDatabase(self._database.name).locationUri
        state = SyncState(self._spark, f"{location}/_order_sync_runs")
        return sync_orders(
            source, self._database.table(SHOP.joined_name), state, run_at, lookback
        )
