"""Build, refresh and audit a model's wide table. Shared by the shop and chain models."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from freshjoin.functions.labels import first_matching_label
from freshjoin.models import Frames, Model
from freshjoin.operators.checksums import group_id_expr, find_mismatched_groups
from freshjoin.operators.flatten import (
    flatten,
    build_wide_table,
    lacks_ancestor,
    project_wide_rows,
)
from freshjoin.operators.impact import find_impacted_rows, join_deltas
from freshjoin.operators.key_bits import KeyBitmap, should_use_bitmap
from freshjoin.operators.merge import diff_tables, union_all
from freshjoin.operators.narrowing import prune_to_leaves
from freshjoin.operators.writes import get_latest_upserts
from freshjoin.runtime import ScratchSpace, materialize
from freshjoin.sources.tables import KeyedSink, TableSet

TOMBSTONE_COLUMN = "is_gone"


def rebuild(source: TableSet, target: KeyedSink, run_at: datetime) -> int:
    """Fully recompute the wide table and return its row count.

    Readers see the old data until the rebuild completes, and continue to see it if it fails.
    """
    return target.replace(build_wide_table(source.model, source.read(), run_at))


def refresh(
    source: TableSet,
    target: KeyedSink,
    changes: DataFrame,
    run_at: datetime,
    prune: bool = False,
    deleted_leaves: DataFrame | None = None,
) -> int:
    """Recompute the rows impacted by `changes` in one commit, and return the number written.

    Rows are computed from the current sources regardless of the change type, so duplicate or
    out-of-order changes are safe, and reparenting a row also updates its subtree.

    Args:
        changes: events or writes; only `source_table` and `pk_id` are read.
        prune: delete impacted rows that no longer join, instead of leaving them unchanged.
        deleted_leaves: the `id`s of additional leaves whose rows should be deleted.
    """
    with ScratchSpace(source.spark) as scratch:
        upserts = compute_refreshed_rows(source, changes, run_at, scratch, prune)
        if deleted_leaves is not None:
            upserts = union_all(
                [upserts, build_tombstones(source.model, deleted_leaves)]
            )
        return target.upsert(upserts, delete_flag=TOMBSTONE_COLUMN)


def compute_refreshed_rows(
    source: TableSet,
    changes: DataFrame,
    run_at: datetime,
    scratch: ScratchSpace,
    prune: bool = False,
) -> DataFrame:
    """Return the rows for `refresh` to upsert, with deletes flagged in `TOMBSTONE_COLUMN`."""
    model = source.model
    impacted = find_impacted_rows(
        model, source.read(), changes, scratch, "left" if prune else "inner"
    )
    is_tombstone = lacks_ancestor(model) if prune else lit(False)
    return project_wide_rows(
        model, impacted, run_at, is_tombstone.alias(TOMBSTONE_COLUMN)
    )


def build_tombstones(model: Model, leaves: DataFrame) -> DataFrame:
    """Build tombstones that, when upserted, delete the `id`s in `leaves` from the wide table."""
    nulls = (
        lit(None).cast(f.dataType).alias(f.name) for f in model.joined_schema.fields[1:]
    )
    return leaves.select(
        col("id").alias(model.joined_key), *nulls, lit(True).alias(TOMBSTONE_COLUMN)
    )


def build_change_feed(model: Model, before: Frames, writes: DataFrame) -> DataFrame:
    """Return the wide table's deltas from inserts and updates, for downstream aggregates or copies.

    Retracted rows have `weight` -1 and added rows have 1, so an updated row appears twice. No-op
    updates are omitted.
    """
    with ScratchSpace(writes.sparkSession) as scratch:
        upserts = scratch.keep(get_latest_upserts(model, writes))
        deltas = join_deltas(model, before, upserts, scratch)
        net_deltas = deltas.groupBy(model.joined_columns()).agg(
            F.sum("weight").alias("weight")
        )
        return materialize(net_deltas.filter("weight != 0"))


def detect_drift(model: Model, frames: Frames, stored: DataFrame) -> DataFrame:
    """Return the keys for which the stored wide table differs from a rebuild from `frames`.

    `drift` is `missing` for an expected row that is not stored, `extra` for an unexpected row, and
    `changed` for a row that differs in `changed_columns`. `synced_at` is not compared.
    """
    conditions = {"missing": col("old").isNull(), "extra": col("new").isNull()}
    drift_type = first_matching_label(conditions, "changed").alias("drift")
    with ScratchSpace(stored.sparkSession) as scratch:
        diff = _diff_against_rebuild(model, frames, stored, scratch)
        return materialize(diff.select(model.joined_key, drift_type, "changed_columns"))


def repair_drift(source: TableSet, target: KeyedSink, run_at: datetime) -> int:
    """Fix everything `detect_drift` reports in one commit, and return the number of rows written.

    This reads more than a rebuild but writes only the incorrect rows, so downstream consumers that
    read incrementally by `synced_at` do not receive the whole table again.
    """
    model = source.model
    with ScratchSpace(source.spark) as scratch:
        corrections = _diff_against_rebuild(
            model, source.read(), target.read(), scratch
        ).select(
            model.joined_key,
            "new.*",
            model.time_literal(run_at).alias("synced_at"),
            col("new").isNull().alias(TOMBSTONE_COLUMN),
        )
        return target.upsert(corrections, delete_flag=TOMBSTONE_COLUMN)


def _diff_against_rebuild(
    model: Model, frames: Frames, stored: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Diff `stored` against a rebuild. Large tables shuffle full rows only on checksum mismatch."""
    if should_use_bitmap(stored) and should_use_bitmap(
        leaves := frames[model.leaf.name]
    ):
        group_id = group_id_expr(model)
        mismatched = KeyBitmap.of(
            find_mismatched_groups(model, frames, stored, scratch), scratch
        )
        if mismatched.fits:
            leaves = scratch.gather(mismatched.matching(leaves, group_id))
            frames = prune_to_leaves(model, frames, leaves, scratch)
            stored = mismatched.matching(stored, group_id)
    expected = flatten(model, frames).select(model.joined_columns())
    return diff_tables(stored, expected, model.joined_key, expected.columns[1:])
