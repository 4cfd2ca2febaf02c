"""Ingest a stream of writes exactly once, routing each write to its landing table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from freshjoin.functions.conditions import is_one_of
from freshjoin.models import Model
from freshjoin.models.changes import INSERT, OPERATIONS
from freshjoin.operators.merge import union_with_label
from freshjoin.operators.writes import deduplicate_writes
from freshjoin.runtime import ScratchSpace, run_concurrently
from freshjoin.sources.stored import StoredTable
from freshjoin.streaming.runner import SYNC_INTERVAL, start_foreach_batch

QUARANTINE = "quarantine"


class LandingZone:
    """A directory with one landing table per source table and a quarantine for invalid writes."""

    def __init__(self, spark: SparkSession, model: Model, folder: str):
        self._spark = spark
        self._model = model
        self.tables = {
            name: StoredTable(spark, f"{folder}/{name}", model.write_schema)
            for name in (*model.table_names, QUARANTINE)
        }

    def read(self) -> DataFrame:
        """Return all ingested writes with a `destination` column."""
        frames = {name: table.read() for name, table in self.tables.items()}
        return union_with_label(frames, "destination")

    def land(self, writes: DataFrame) -> dict[str, int]:
        """Append writes that have not been ingested yet and return the row count per destination.

        Writes are deduplicated against the landing tables. Unlike stateful streaming deduplication,
        this needs no watermark, so data can arrive arbitrarily late.
        """
        deduplicated = deduplicate_writes(writes).withColumn(
            "destination", self._destination()
        )
        with ScratchSpace(self._spark) as scratch:
            routed = scratch.keep(deduplicated)
            # Write IDs are mostly increasing, so this filter skips nearly all existing files.
            is_recent = col("write_id") >= routed.agg(F.min("write_id")).scalar()

            def append_new_writes(name: str) -> int:
                existing = self.tables[name].read().filter(is_recent)
                incoming = routed.filter(col("destination") == name)
                return self.tables[name].append(
                    incoming.join(existing, "write_id", "left_anti")
                )

            return run_concurrently(self._spark, append_new_writes, self.tables)

    def compact(self) -> int:
        """Compact every landing table and return the total row count."""
        return sum(table.compact() for table in self.tables.values())

    def _destination(self) -> Column:
        """Route writes by table, quarantining unknown tables or ops and non-inserts without a key."""
        is_known = is_one_of("source_table", self._model.table_names) & is_one_of(
            "op", OPERATIONS
        )
        has_key = col("pk_id").isNotNull() | (col("op") == INSERT)
        return when(is_known & has_key, col("source_table")).otherwise(QUARANTINE)


def land_writes(
    writes: DataFrame,
    landing: LandingZone,
    checkpoint: str,
    interval: timedelta | None = SYNC_INTERVAL,
) -> StreamingQuery:
    """Start a query that ingests a stream of writes into the landing zone."""
    return start_foreach_batch(
        writes, lambda batch, _batch_id: landing.land(batch), checkpoint, interval
    )
