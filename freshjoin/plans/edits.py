"""Bulk `INSERT`, `UPDATE`, `MERGE` and `DELETE` operations on a replica.

Each operation is a single commit and is idempotent: a write that was already applied, or is older
than one applied to the same row, is a no-op. Events are published after their rows are stored.
"""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from freshjoin.functions.conditions import is_one_of
from freshjoin.functions.time import instant, wall_clock
from freshjoin.models import CHAIN, SHOP, Frames
from freshjoin.models.changes import DELETE, INSERT, ROW_KEY, UPDATE
from freshjoin.operators.deletes import resolve_restrict_deletes
from freshjoin.operators.merge import get_latest_per_key, union_all, get_updated_rows
from freshjoin.operators.ordered import collect_table_stats, add_running_totals
from freshjoin.operators.writes import (
    deduplicate_writes,
    filter_by_table,
    union_tables,
    filter_valid_writes,
)
from freshjoin.plans.capture import capture_writes, publish_changes
from freshjoin.plans.change_queue import ChangeQueue
from freshjoin.plans.replica import Replica
from freshjoin.runtime import ScratchSpace, materialize

log = logging.getLogger(__name__)


class MergeResult(NamedTuple):
    rows_written: int
    table: DataFrame
    """The full merged table, with a `merge_action` of `inserted`, `updated` or `kept`."""


def insert_with_new_ids(
    shop: Replica, writes: DataFrame, run_at: datetime
) -> DataFrame:
    """Apply the inserts that have no primary key, and return them with their generated `new_id`.

    Each table's ids are consecutive in `write_id` order. They start above all stored ids and all
    keys in `writes`, so that a keyed write applied later cannot collide with them. Null timestamps
    default to `run_at`. An insert that was already applied is skipped and keeps its id.
    """
    keyless = writes.filter(f"op = '{INSERT}' AND pk_id IS NULL")
    inserts = deduplicate_writes(
        keyless.filter(is_one_of("source_table", SHOP.table_names))
    )
    assigned_ids = shop.assigned_ids()
    now = wall_clock(run_at)
    used_ids = {
        name: union_all([df, filter_by_table(writes, name)])
        for name, df in shop.ids().items()
    }
    is_order = col("source_table") == "orders"
    timestamps = {
        "created_at": when(is_order, coalesce("created_at", now)),
        "updated_at": coalesce("updated_at", now),
    }
    with ScratchSpace(shop.spark) as scratch:
        new_inserts = scratch.keep(
            inserts.join(assigned_ids, "write_id", "left_anti").withColumns(timestamps)
        )
        shop.insert_new(assign_new_ids(new_inserts, used_ids))
    stored = shop.assigned_ids().join(
        inserts.select("write_id", "source_table"), "write_id"
    )
    return stored.select(
        "write_id", "source_table", "new_id", "created_at", "updated_at"
    )


def assign_new_ids(inserts: DataFrame, used_ids: Frames) -> DataFrame:
    """Add a sequential `new_id` by `write_id`, after each table's highest `id` in `used_ids`."""
    stats = collect_table_stats(used_ids)
    table_filters = {name: col("source_table") == name for name in used_ids}
    counters = {
        f"_nth_{name}": condition.cast("int")
        for name, condition in table_filters.items()
    }
    id_exprs = (
        when(table_filters[name], col(f"_nth_{name}") + stats[name].highest_id)
        for name in used_ids
    )
    numbered = add_running_totals(inserts, ["write_id"], counters)
    return numbered.withColumn("new_id", coalesce(*id_exprs)).drop(*counters)


def update_texts(
    chain: Replica, writes: DataFrame, run_at: datetime, queue: ChangeQueue
) -> int:
    """Apply the latest text update to each stored chain row, setting `updated_at` to `run_at`.

    Parent keys are unchanged, and updates to missing rows are ignored. Returns the number of rows
    updated. An event is published for every matched row, even on a retry, which recovers from a
    run that failed before publishing.
    """
    with ScratchSpace(chain.spark) as scratch:
        updates = scratch.keep(build_text_updates(chain.read(), writes, run_at))
        newer_updates = chain.not_superseded(updates, updates)
        rows_updated = chain.upsert(newer_updates.withColumnRenamed("pk_id", "id"))
        publish_changes(queue, updates, ["write_id"])
    return rows_updated


def build_text_updates(
    frames: Frames, writes: DataFrame, run_at: datetime
) -> DataFrame:
    """Return the latest update with non-null text for each stored chain row as a full-row write."""
    updates = writes.filter(f"op = '{UPDATE}' AND row_value IS NOT NULL")
    latest = get_latest_per_key(
        updates.drop("parent_id", "updated_at"), ROW_KEY, ["write_id"]
    )
    stored = union_tables(CHAIN, frames).withColumnRenamed("id", "pk_id")
    return get_updated_rows(
        stored, latest.withColumn("updated_at", instant(run_at)), ROW_KEY
    )


def merge_writes(
    replica: Replica,
    table_name: str,
    writes: DataFrame,
    queue: ChangeQueue | None = None,
) -> MergeResult:
    """Merge the latest insert or update of each row into one table, without checking foreign keys.

    If `queue` is given, an event is published for each valid insert or update of that table.
    """
    table_writes = filter_valid_writes(replica.model, writes).filter(
        is_one_of("source_table", [table_name])
    )
    existing = replica.read([table_name])[table_name].selectExpr(
        "id", "'updated' AS merge_action"
    )
    rows_written = replica.apply_upserts(table_writes)
    if queue is not None:
        capture_writes(replica.model, table_writes, queue)
    log.info("merged %d rows into %s", rows_written, table_name)
    written_ids = filter_by_table(table_writes, table_name).select("id").distinct()
    actions = written_ids.join(existing, "id", "left").fillna(
        {"merge_action": "inserted"}
    )
    merged = replica.read([table_name])[table_name].join(actions, "id", "left")
    return MergeResult(rows_written, merged.fillna({"merge_action": "kept"}))


def delete_unless_referenced(replica: Replica, writes: DataFrame) -> DataFrame:
    """Apply the deletes in `writes`, rejecting those that would orphan a child row.

    Returns `source_table` and `pk_id` of each row to be deleted, with the `outcome` and
    `blocking_rows` described in `resolve_restrict_deletes`. Deletes of missing rows are also
    recorded, in case the insert arrives late. A delete that is older than its row is ignored.
    """
    deletes = filter_valid_writes(replica.model, writes, [DELETE])
    latest_deletes = deletes.groupBy(*ROW_KEY).agg(F.max("write_id").alias("write_id"))
    with ScratchSpace(replica.spark) as scratch:
        candidates = scratch.keep(
            replica.not_superseded(latest_deletes, deletes, or_repeated=True)
        )
        outcomes = materialize(
            resolve_restrict_deletes(replica.model, replica.read(), candidates)
        )
        write_ids = candidates.withColumnRenamed("pk_id", "id")
        replica.delete(
            outcomes.filter("outcome != 'refused'").join(
                write_ids, ["source_table", "id"]
            )
        )
    return outcomes.withColumnRenamed("id", "pk_id")
