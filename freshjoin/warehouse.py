"""Standard storage layout for all tables, job state and checkpoints under one root directory."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from freshjoin.models import CHAIN, SHOP, Model
from freshjoin.models.changes import QUEUE_NAME, QUEUE_SCHEMA
from freshjoin.plans.analytics import AnalyticsTable
from freshjoin.plans.change_queue import (
    ACKNOWLEDGEMENT_SCHEMA,
    StoredQueue,
    TrackedQueue,
)
from freshjoin.plans.checked_load import REJECTED_WRITE_SCHEMA
from freshjoin.plans.live_sync import LiveProgress
from freshjoin.plans.order_sync import SyncState
from freshjoin.plans.replica import Replica
from freshjoin.plans.sales_totals import (
    BY_CITY_AND_CATEGORY,
    BY_HOUR_AND_CATEGORY,
    SalesTotals,
)
from freshjoin.plans.strict_target import REJECTED_LINE_SCHEMA
from freshjoin.runtime import get_shared_folder, make_unique_name
from freshjoin.sources.folder import Folder
from freshjoin.sources.parts import PartFolder
from freshjoin.sources.stored import KeyedTable, StoredTable, UnbucketedTable
from freshjoin.sources.tables import Source, TableSet
from freshjoin.streaming.intake import LandingZone
from freshjoin.streaming.totals import EventRates

SOURCE_QUEUE = "source_queue"


@dataclass(frozen=True)
class Warehouse:
    """Provides access to tables by role. All state is under `root` and is created on first write."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Return an empty warehouse at a unique path in the cluster's shared directory."""
        return cls(spark, f"{get_shared_folder(spark)}/{make_unique_name('warehouse')}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return self.path(f"checkpoints/{job_name}")

    def replica(self, model: Model) -> Replica:
        return Replica(self.spark, model, self.path(model.full_name("tables")))

    def copy_of(self, source: TableSet, names: Iterable[str] | None = None) -> Replica:
        """Load the `source` tables in `names` (all by default) into the replica and return it."""
        replica = self.replica(source.model)
        replica.load(source.read(names))
        return replica

    def landing(self, model: Model) -> LandingZone:
        return LandingZone(self.spark, model, self.path(model.full_name("landing")))

    def analytics(self) -> AnalyticsTable:
        return AnalyticsTable(self.spark, self.path(SHOP.joined_name))

    def view(self) -> KeyedTable:
        return self.joined(CHAIN)

    def joined(self, model: Model) -> KeyedTable:
        """Return the model's wide table."""
        if model is SHOP:
            return self.analytics()
        path = self.path(model.joined_name)
        return KeyedTable(self.spark, path, model.joined_schema, [model.joined_key])

    def sync_state(self) -> SyncState:
        return SyncState(self.spark, self.path("order_sync_runs"))

    def live_sync_progress(self) -> LiveProgress:
        return LiveProgress(self.spark, self.path("live_sync_runs"))

    def queue(self) -> StoredQueue:
        """Return the change queue stored in this warehouse."""
        events = StoredTable(self.spark, self.path(QUEUE_NAME), QUEUE_SCHEMA)
        return StoredQueue(events, self.acknowledgements(QUEUE_NAME))

    def consumer_of(self, events: Source, name: str = SOURCE_QUEUE) -> TrackedQueue:
        """Return a consumer for an external queue. Only its acknowledgements are stored here."""
        return TrackedQueue(events, self.acknowledgements(name))

    def refused_lines(self) -> KeyedTable:
        return UnbucketedTable(
            self.spark,
            self.path("refused_lines"),
            REJECTED_LINE_SCHEMA,
            [SHOP.joined_key],
        )

    def refused_writes(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path("refused_writes"), REJECTED_WRITE_SCHEMA, ["write_id"]
        )

    def sales_by_city(self) -> SalesTotals:
        return SalesTotals(self.spark, self.path("sales_by_city"), BY_CITY_AND_CATEGORY)

    def sales_by_hour(self) -> SalesTotals:
        return SalesTotals(self.spark, self.path("sales_by_hour"), BY_HOUR_AND_CATEGORY)

    def event_rates(self) -> EventRates:
        return EventRates(self.spark, self.path("event_rates"))

    def unused_folders(self) -> list[str]:
        """List the superseded parts of top-level tables, which a retention job may delete."""
        names = Folder(self.spark, self.root).names()
        return [
            path
            for name in names
            for path in PartFolder(self.spark, self.path(name)).unused()
        ]

    def acknowledgements(self, queue_name: str = SOURCE_QUEUE) -> StoredTable:
        return StoredTable(
            self.spark,
            self.path(f"{queue_name}_acknowledgements"),
            ACKNOWLEDGEMENT_SCHEMA,
        )
