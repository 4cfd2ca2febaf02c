"""Insert chain rows, including entire subtrees, with auto-generated primary keys."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, when

from freshjoin.functions.conditions import is_one_of
from freshjoin.functions.time import instant
from freshjoin.models import CHAIN, Frames
from freshjoin.models.changes import INSERT, ROW_KEY
from freshjoin.operators.joins import join_parents
from freshjoin.operators.lookup import filter_by_keys
from freshjoin.operators.merge import union_all
from freshjoin.operators.writes import deduplicate_writes
from freshjoin.plans.capture import publish_changes
from freshjoin.plans.change_queue import ChangeQueue
from freshjoin.plans.edits import assign_new_ids
from freshjoin.plans.replica import Replica
from freshjoin.runtime import ScratchSpace, materialize


def insert_subtrees(
    chain: Replica, writes: DataFrame, queue: ChangeQueue, run_at: datetime
) -> DataFrame:
    """Apply the inserts in `writes` in a single commit and publish a change event for each row.

    Producers cannot know the generated ids, so `pk_id` is only a temporary id and may be null or
    duplicated. `parent_id` references an existing row or, failing that, the first accepted insert
    into the parent table with that temporary id. Inserts with a null `row_value` or an unresolved
    parent are rejected. Ids are assigned in `write_id` order. Replays are idempotent: an insert
    that was already applied keeps its id and adds no row.

    Returns:
        One row per insert with `write_id`, `source_table` and the persisted `new_id`, `parent_id`,
        `row_value` and `updated_at`. The last four are null for rejected inserts.
    """
    is_insert = (col("op") == INSERT) & is_one_of("source_table", CHAIN.table_names)
    existing_ids = chain.assigned_ids().select("write_id", "new_id")
    with ScratchSpace(chain.spark) as scratch:
        inserts, metrics = scratch.measure(
            deduplicate_writes(writes.filter(is_insert)).join(
                existing_ids, "write_id", "left"
            ),
            "count(new_id) AS repeated",
        )
        accepted = _get_accepted_inserts(chain.read(), inserts, scratch)
        new_rows = scratch.keep(
            assign_new_ids(accepted.filter("new_id IS NULL"), chain.ids())
        )
        chain.insert_new(scratch.keep(_resolve_parent_ids(new_rows, accepted, run_at)))

        results = inserts.select("write_id", "source_table")
        results = materialize(results.join(chain.assigned_ids(), "write_id", "left"))
    events = results.filter("new_id IS NOT NULL").selectExpr(
        "*", "new_id AS pk_id", f"'{INSERT}' op"
    )
    if metrics["repeated"]:
        # Replayed inserts already have events, unless the previous run failed before publishing.
        events = events.join(queue.events.read(), [*ROW_KEY, "op"], "left_anti")
    publish_changes(queue, events, ["write_id"])
    return results


def _get_accepted_inserts(
    frames: Frames, inserts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the accepted inserts, with `parent_write_id` set if the parent is also an insert."""
    accepted_by_table: Frames = {}
    for table in CHAIN.tables:
        rows = inserts.filter(
            f"source_table = '{table.name}' AND row_value IS NOT NULL"
        )
        for fk in table.foreign_keys:
            parent_ids = rows.select("parent_id").distinct()
            existing_parents = filter_by_keys(
                frames[fk.parent].select("id"), "id", parent_ids, scratch
            )
            candidates = union_all(
                [
                    existing_parents,
                    accepted_by_table[fk.parent].selectExpr("pk_id id", "write_id"),
                ]
            )
            parent_write_id = when(
                every(col("write_id").isNotNull()), F.min("write_id")
            )
            parents = candidates.groupBy(col("id").alias("parent_id"))
            parents = parents.agg(parent_write_id.alias("parent_write_id"))
            rows = scratch.keep(
                join_parents(rows, {"parent_id": parents}, row_id="write_id")
            )
        accepted_by_table[table.name] = rows
    return union_all(accepted_by_table.values())


def _resolve_parent_ids(
    new_rows: DataFrame, accepted: DataFrame, run_at: datetime
) -> DataFrame:
    """Replace temporary parent ids with their generated ids and set `updated_at` to `run_at`."""
    rows_with_ids = union_all([new_rows, accepted.filter("new_id IS NOT NULL")])
    parents = rows_with_ids.selectExpr(
        "write_id AS parent_write_id", "new_id AS new_parent_id"
    )
    return join_parents(
        new_rows, {"parent_write_id": parents}, "left", row_id="write_id"
    ).withColumns(
        {
            "parent_id": coalesce("new_parent_id", "parent_id"),
            "updated_at": instant(run_at),
        }
    )
