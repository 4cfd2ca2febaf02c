"""Compute how changes to the source tables affect their join.

Large tables are first filtered to the affected rows, regardless of the batch size. If all ancestors
can be broadcast, the changed rows are simply flagged and the flags are carried through the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from freshjoin.models import Frames, Model
from freshjoin.models.changes import ROW_KEY
from freshjoin.operators.flatten import flatten, in_any_table
from freshjoin.operators.narrowing import join_requires_shuffle, narrow_to_changes
from freshjoin.operators.writes import to_table_schema, filter_by_table
from freshjoin.runtime import ScratchSpace
from freshjoin.sizes import fits_broadcast


def get_changed_ids(model: Model, changes_df: DataFrame) -> Frames:
    """Return the IDs referenced by events or writes for each table, ignoring unknown tables.

    Large batches are deduplicated, since repeated keys could skew a join.
    """
    keys_df = changes_df.selectExpr(*ROW_KEY)
    if not fits_broadcast(keys_df):
        keys_df = keys_df.distinct()
    return {name: filter_by_table(keys_df, name) for name in model.table_names}


def find_impacted_rows(
    model: Model,
    frames: Frames,
    changes_df: DataFrame,
    scratch: ScratchSpace,
    how: str = "inner",
) -> DataFrame:
    """Return the rows of `flatten` whose leaf row or any ancestor is referenced by `changes_df`.

    `changes_df` contains events or writes and is read once per table.
    """
    changed_ids = get_changed_ids(model, changes_df)
    if _needs_prefilter(model, frames, changes_df):
        return flatten(
            model, narrow_to_changes(model, frames, changed_ids, scratch), how
        )
    flagged_frames = _flag_matching_rows(frames, changed_ids, "is_changed")
    return flatten(model, flagged_frames, how).filter(in_any_table(model, "is_changed"))


def join_deltas(
    model: Model, stored_frames: Frames, upserts_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the rows that the upserts remove from `flatten` (`weight` -1) or add (`weight` 1).

    The old and new versions of each row go through a single join. A joined row containing a
    replaced row existed only before the upserts, and one containing a written row exists only
    after. One containing both never existed, and one containing neither is unchanged.

    Args:
        upserts_df: at most one write per row; see `get_latest_upserts`.
    """
    changed_ids = get_changed_ids(model, upserts_df)
    upsert_frames = {
        t.name: to_table_schema(t, filter_by_table(upserts_df, t.name))
        for t in model.tables
    }
    versions = {
        name: stored_frames[name]
        .withColumn("is_written", lit(False))
        .unionByName(df.withColumn("is_written", lit(True)))
        for name, df in upsert_frames.items()
    }
    if _needs_prefilter(model, stored_frames, upserts_df):
        versions = narrow_to_changes(model, versions, changed_ids, scratch)
    is_replaced = expr("is_changed AND NOT is_written")
    flagged_frames = _flag_matching_rows(versions, changed_ids, "is_changed")
    versions = {
        name: df.withColumn("is_replaced", is_replaced)
        for name, df in flagged_frames.items()
    }
    added, removed = (
        in_any_table(model, flag_col).cast("int")
        for flag_col in ("is_written", "is_replaced")
    )
    return (
        flatten(model, versions)
        .withColumn("weight", added - removed)
        .filter("weight != 0")
    )


def _needs_prefilter(model: Model, frames: Frames, changes_df: DataFrame) -> bool:
    return join_requires_shuffle(model, frames) or not fits_broadcast(
        changes_df.selectExpr(*ROW_KEY)
    )


def _flag_matching_rows(frames: Frames, ids: Frames, flag_col: str) -> Frames:
    """Add `flag_col` to each frame, indicating whether the row's ID is in its table's `ids`."""
    return {
        name: frames[name].withColumn(flag_col, col("id").isin(ids[name]))
        for name in ids
    }
