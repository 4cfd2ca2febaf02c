"""Sync from a database that is receiving concurrent writes.

Parallel JDBC reads do not share a transaction, so a snapshot of four active tables is inconsistent:
it can contain a new item without its order. Pushing the join down as a single statement would be
consistent, but would send every order line through one connection.

Instead, the inconsistent snapshot is reconciled by replaying the database's write log. Rows written
during the snapshot are overwritten with their logged image, and all other rows were unchanged
throughout. The result is the exact state at one point in time after the snapshot. Subsequent runs
read only the log.

This requires applications to log each write to the `shop_writes` table in the same transaction.
Transactions may commit in any order; `write_id`s only need to increase across writes to one row.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freshjoin.models import SHOP
from freshjoin.models.columns import LONG, required, make_schema
from freshjoin.operators.lookup import filter_by_keys
from freshjoin.plans.joined import rebuild
from freshjoin.plans.replica import Replica
from freshjoin.plans.view_maintenance import follow_writes_and_deletes
from freshjoin.runtime import ScratchSpace
from freshjoin.sources.database import Database, DatabaseTable
from freshjoin.sources.journal import Journal
from freshjoin.sources.stored import StoredTable
from freshjoin.sources.tables import KeyedSink

log = logging.getLogger(__name__)

MAX_READ_ATTEMPTS = 10


@dataclass(frozen=True)
class LiveRun:
    """Result of a run. The target reflects a point in time when `position` was the max write id."""

    run_at: datetime
    position: int | None
    rows_written: int


class LiveProgress:
    """Checkpoint state: the run history and the ids of all applied writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.runs = Journal(spark, path)
        self.applied = StoredTable(
            spark, f"{path}_writes", make_schema(required("write_id", LONG))
        )


def sync_live(
    database: Database,
    replica: Replica,
    target: KeyedSink,
    progress: LiveProgress,
    run_at: datetime,
) -> LiveRun:
    """Sync `replica` and `target` to a consistent database state and save the log position."""
    write_log = database.table(SHOP.write_log_name, SHOP.write_schema)
    last_run = progress.runs.last()
    rows_written = 0
    with ScratchSpace(database.spark) as scratch:
        if last_run is None:
            snapshot_ids, position = _find_unapplied_write_ids(
                write_log, progress, None, scratch
            )
            progress.applied.append(snapshot_ids)
            replica.load(database.tables(SHOP).read())
        else:
            position = last_run["position"]
        pending_ids, position = _find_unapplied_write_ids(
            write_log, progress, position, scratch
        )
        writes = scratch.keep(
            filter_by_keys(write_log.read(), "write_id", pending_ids, scratch)
        )
        if last_run is None:
            replica.apply_upserts(writes)
            replica.apply_deletes(writes)
            rows_written = rebuild(replica, target, run_at)
        elif not pending_ids.isEmpty():
            rows_written = follow_writes_and_deletes(replica, target, writes, run_at)
        progress.applied.append(pending_ids)
    run = LiveRun(run_at, position, rows_written)
    progress.runs.add(asdict(run))
    log.info("wrote %d lines; the target is as of write %s", rows_written, position)
    return run


def _find_unapplied_write_ids(
    write_log: DatabaseTable,
    progress: LiveProgress,
    position: int | None,
    scratch: ScratchSpace,
) -> tuple[DataFrame, int | None]:
    """Return the log's unapplied write ids and its max write id, as of a single point in time.

    The log is counted in a single statement. The ids read in parallel are consistent with that
    point in time if they and the applied ids add up to that count. Ids below `position` are read
    only when some are missing, which indicates a late-committing transaction.
    """
    for _ in range(MAX_READ_ATTEMPTS):
        log_stats = write_log.span()
        applied = progress.applied.read().filter(col("write_id") >= log_stats.lowest)
        recent = (
            applied if position is None else applied.filter(col("write_id") > position)
        )
        ids = write_log.read(after=position, through=log_stats.highest).select(
            "write_id"
        )
        ids, metrics = scratch.measure(ids.join(recent, "write_id", "left_anti"))
        seen_count = applied.count() + metrics["rows"]
        if seen_count == log_stats.rows:
            return ids, log_stats.highest
        if seen_count < log_stats.rows:
            position = None
    raise RuntimeError(
        "transactions kept committing amid each read of the write log; run again"
    )
