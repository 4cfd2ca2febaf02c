"""Incremental order sync: poll the shop for changes and append the lines to the analytics table.

The *cursor* is the high-water mark of `updated_at`. It is computed from the data before the order
lines are read, and saved after they are written. A failed run is therefore retried in full by the
next one, and the analytics table deduplicates the replayed lines by key.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from freshjoin.functions.time import wall_clock, format_timestamp_seconds, to_naive_utc
from freshjoin.models import SHOP, Frames
from freshjoin.models.columns import LONG, TIMESTAMP_NTZ, optional, make_schema
from freshjoin.operators.flatten import flatten, project_wide_rows
from freshjoin.operators.lookup import MAX_IN_LIST_KEYS
from freshjoin.operators.merge import union_all
from freshjoin.operators.narrowing import (
    join_requires_shuffle,
    narrow_to_changes,
    narrow_to_many_changes,
)
from freshjoin.runtime import ScratchSpace, materialize
from freshjoin.sizes import is_in_database
from freshjoin.sources.journal import Journal
from freshjoin.sources.tables import Sink, TableSet

log = logging.getLogger(__name__)

INITIAL_CURSOR = datetime(1970, 1, 1)
NO_LOOKBACK = timedelta(0)

_OLD, _LATE, _NEW = range(3)

_RUN_SCHEMA = make_schema(
    optional("run_at", TIMESTAMP_NTZ),
    optional("cursor_before", TIMESTAMP_NTZ),
    optional("cursor_after", TIMESTAMP_NTZ),
    optional("rows_fetched", LONG),
)


class ChangeSummary(NamedTuple):
    """Summary of the source rows that changed after a cutoff time."""

    rows: int
    newest: datetime
    """The max `updated_at` of the changed rows, or the cutoff if nothing changed."""


@dataclass(frozen=True)
class SyncRun:
    """Result of a single sync run."""

    run_at: datetime
    cursor_before: datetime
    cursor_after: datetime
    rows_fetched: int


class SyncState:
    """The persisted cursor and run history."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)

    def cursor(self) -> datetime:
        """Return the cursor for the next run, or `INITIAL_CURSOR` if none is saved."""
        record = self._journal.last()
        return (
            datetime.fromisoformat(record["cursor_after"]) if record else INITIAL_CURSOR
        )

    def set_cursor(self, timestamp: str) -> None:
        """Manually set the cursor to a timestamp such as `2025-06-27 00:00:00`."""
        self._journal.add(
            {"cursor_after": to_naive_utc(datetime.fromisoformat(timestamp.strip()))}
        )

    def record(self, run: SyncRun) -> None:
        """Save a run's cursor together with its metrics."""
        self._journal.add(asdict(run))

    def runs(self) -> DataFrame:
        """Return one row per recorded run. `cursor_text` is `cursor_after` at second precision."""
        return (
            self._journal.read(_RUN_SCHEMA)
            .filter(col("run_at").isNotNull())
            .withColumn("cursor_text", format_timestamp_seconds(col("cursor_after")))
            .select(
                "run_at", "cursor_before", "cursor_after", "cursor_text", "rows_fetched"
            )
        )


def sync_orders(
    source: TableSet,
    target: Sink,
    state: SyncState,
    run_at: datetime,
    lookback: timedelta = NO_LOOKBACK,
) -> SyncRun:
    """Append the order lines that changed since the saved cursor, then advance the cursor.

    Args:
        source: the four shop tables, from files, the catalog or a database.
        lookback: the window to reread before the cursor, to catch changes committed later than
            their timestamp. The cursor itself never moves back.
    """
    cursor, frames = state.cursor(), source.read()
    changes = summarize_changes(frames, _lookback_start(cursor, lookback))
    rows_fetched = 0
    if changes.rows:
        with ScratchSpace(source.spark) as scratch:
            frames = _prune_to_changed_lines(
                frames, cursor - lookback, changes, scratch
            )
            rows_fetched = target.append(
                get_changed_lines(frames, cursor, run_at, lookback)
            )
    run = SyncRun(
        to_naive_utc(run_at), cursor, max(cursor, changes.newest), rows_fetched
    )
    state.record(run)
    log.info("synced %d lines; the cursor is at %s", rows_fetched, run.cursor_after)
    return run


def preview_sync(
    source: TableSet,
    state: SyncState,
    run_at: datetime,
    lookback: timedelta = NO_LOOKBACK,
) -> DataFrame:
    """Dry run: return the lines that `sync_orders` would append, without advancing the cursor."""
    cursor, frames = state.cursor(), source.read()
    since = _lookback_start(cursor, lookback)
    with ScratchSpace(source.spark) as scratch:
        frames = _prune_to_changed_lines(
            frames, since, summarize_changes(frames, since), scratch
        )
        return materialize(get_changed_lines(frames, cursor, run_at, lookback))


def summarize_changes(
    frames: Frames, since: datetime = INITIAL_CURSOR
) -> ChangeSummary:
    """Return the count and max `updated_at` of rows changed after `since`, across all tables.

    The filter enables file skipping or a database index scan, so a run with no changes is cheap.
    """
    times = union_all(df.select("updated_at") for df in frames.values())
    count, latest = (
        times.filter(_changed_after(since))
        .agg(F.count("*"), F.max("updated_at"))
        .first()
    )
    return ChangeSummary(count, latest or since)


def get_changed_lines(
    frames: Frames,
    cursor: datetime,
    run_at: datetime,
    lookback: timedelta = NO_LOOKBACK,
) -> DataFrame:
    """Return lines whose item, order, customer or product changed after `cursor - lookback`.

    The bound is exclusive. `by_lookback` flags lines included only because of the lookback.
    """
    # Timestamps compress poorly, so only the comparison result is carried through the joins.
    recency = when(_changed_after(cursor), _NEW).when(
        _changed_after(cursor - lookback), _LATE
    )
    tagged_frames = {
        name: df.withColumn("_recency", recency.otherwise(_OLD))
        for name, df in frames.items()
    }
    max_recency = greatest(*(f"{name}._recency" for name in SHOP.table_names))
    changed = flatten(SHOP, tagged_frames).filter(max_recency != _OLD)
    return project_wide_rows(
        SHOP, changed, run_at, (max_recency == _LATE).alias("by_lookback")
    )


def _changed_after(since: datetime) -> Column:
    return col("updated_at") > wall_clock(since)


def _lookback_start(cursor: datetime, lookback: timedelta) -> datetime:
    if lookback < NO_LOOKBACK:
        raise ValueError("lookback must not be negative")
    return cursor - lookback


def _prune_to_changed_lines(
    frames: Frames, since: datetime, changes: ChangeSummary, scratch: ScratchSpace
) -> Frames:
    """Prune `frames` to a superset of the rows needed for the lines changed after `since`.

    A predicate spanning four tables cannot be pushed below the join. Finding each table's changes
    first keeps the bulk of unchanged rows out of every shuffle. Database sources are queried by key
    for small change sets; for large ones, each table is scanned once.
    """
    is_initial_load = since <= INITIAL_CURSOR
    if is_initial_load or changes.rows > MAX_IN_LIST_KEYS:
        remote_tables = [
            name for name in reversed(frames) if is_in_database(frames[name])
        ]
        # Read children before parents, so a newly inserted child never appears orphaned.
        frames = frames | {name: scratch.keep(frames[name]) for name in remote_tables}
    if is_initial_load or not join_requires_shuffle(SHOP, frames):
        return frames
    is_changed = _changed_after(since)
    changed_ids = {
        t.name: frames[t.name].filter(is_changed).select("id") for t in SHOP.ancestors
    }
    prune_fn = (
        narrow_to_many_changes if changes.rows > MAX_IN_LIST_KEYS else narrow_to_changes
    )
    return prune_fn(SHOP, frames, changed_ids, scratch, is_changed)
