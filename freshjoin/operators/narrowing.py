"""Prune large tables to the rows affected by a change before joining them.

Changed ids are propagated down the foreign keys to the leaves, using only key columns. If few
leaves are impacted, their keys are traced back up, so that the remaining columns are joined only
for the required ancestors. Each step filters a table without shuffling it; see `lookup`.
"""

from pyspark.sql import Column, DataFrame

from freshjoin.models import Frames, Model
from freshjoin.operators.key_bits import KeyBitmap, prefilter_by_keys, should_use_bitmap
from freshjoin.operators.lookup import filter_by_any_key, filter_by_keys
from freshjoin.runtime import ScratchSpace
from freshjoin.sizes import (
    get_broadcast_threshold,
    fits_broadcast,
    estimate_size_in_bytes,
)

SELECTIVE_CHILD_FRACTION = 0.25
"""Children larger than this fraction of their parent table are not selective enough to prune it."""

MAX_MATERIALIZED_FRACTION = 0.1
"""Above this fraction of the leaves, filter with a bitmap on each read instead of materializing."""


def join_requires_shuffle(model: Model, frames: Frames) -> bool:
    """Return whether the join needs a shuffle, which makes narrowing worthwhile. If all ancestors
    can be broadcast, the join is a single scan."""
    return not all(fits_broadcast(frames[table.name]) for table in model.ancestors)


def narrow_to_changes(
    model: Model,
    frames: Frames,
    changed: Frames,
    scratch: ScratchSpace,
    *conditions: Column,
) -> Frames:
    """Prune `frames` to the rows from `find_impacted_leaves` and a superset of their ancestors."""
    leaves = scratch.gather(
        find_impacted_leaves(model, frames, changed, scratch, *conditions)
    )
    return prune_to_leaves(model, frames, leaves, scratch)


def narrow_to_many_changes(
    model: Model,
    frames: Frames,
    changed: Frames,
    scratch: ScratchSpace,
    *conditions: Column,
) -> Frames:
    """Like `narrow_to_changes`, but count the impacted leaves and materialize them only if few.

    If ids are duplicated, a leaf that shares its id with an impacted leaf may also be kept.
    """
    leaves = frames[model.leaf.name]
    impacted = find_impacted_leaves(model, frames, changed, scratch, *conditions)
    if should_use_bitmap(leaves):
        bitmap = KeyBitmap.of(impacted.select("id"), scratch)
        if bitmap.fits and bitmap.is_distinct:
            impacted = bitmap.matching(leaves, "id")
            if bitmap.count > MAX_MATERIALIZED_FRACTION * leaves.count():
                return prune_to_leaves(model, frames, impacted, scratch)
    return prune_to_leaves(model, frames, scratch.gather(impacted), scratch)


def prune_to_leaves(
    model: Model, frames: Frames, leaves: DataFrame, scratch: ScratchSpace
) -> Frames:
    """Prune `frames` to `leaves`, which should be cheap to read, and a superset of their ancestors.

    If too many rows of an ancestor table are needed to materialize them, it is filtered on read.
    """
    pruned = prune_ancestors(model, frames | {model.leaf.name: leaves}, scratch)
    for table in reversed(model.tables):
        for key in table.foreign_keys:
            if (parents := pruned[key.parent]) is frames[key.parent]:
                ids = pruned[table.name].select(key.column)
                pruned[key.parent] = prefilter_by_keys(parents, "id", ids, scratch)
    return pruned


def find_impacted_leaves(
    model: Model,
    frames: Frames,
    changed: Frames,
    scratch: ScratchSpace,
    *conditions: Column,
) -> DataFrame:
    """Return each leaf row that changed or descends from a changed row, exactly once.

    The traversal reads each table once, regardless of how many rows changed. It follows the
    children's foreign keys, so a changed row may have been deleted, but the rows between it and
    the leaf must still exist.

    Args:
        changed: the changed `id`s of each table. The leaf table's entry is optional.
        conditions: additional predicates that mark a leaf as changed.
    """
    impacted: Frames = {}
    for table in model.ancestors:
        impacted[table.name] = changed[table.name]
        for key in table.foreign_keys:
            edges = frames[table.name].selectExpr("id", key.column)
            children = filter_by_keys(edges, key.column, impacted[key.parent], scratch)
            impacted[table.name] = impacted[table.name].union(children.select("id"))

    ids_by_column = {
        key.column: impacted[key.parent] for key in model.leaf.foreign_keys
    }
    if model.leaf.name in changed:
        ids_by_column["id"] = changed[model.leaf.name]
    key_sets = {
        column: ids.distinct().toDF(column) for column, ids in ids_by_column.items()
    }
    return filter_by_any_key(frames[model.leaf.name], key_sets, scratch, *conditions)


def prune_ancestors(model: Model, frames: Frames, scratch: ScratchSpace) -> Frames:
    """Drop ancestor rows that no leaf references, in tables where this removes most rows.

    The leaves should be file-backed, such as a streaming micro-batch, so that their size is known.
    """
    pruned = dict(frames)
    for table in reversed(model.tables):
        for key in table.foreign_keys:
            children = pruned[table.name]
            parents = frames[key.parent]
            parent_bytes = estimate_size_in_bytes(parents)
            is_large = parent_bytes > get_broadcast_threshold(parents.sparkSession)
            if (
                is_large
                and estimate_size_in_bytes(children)
                <= SELECTIVE_CHILD_FRACTION * parent_bytes
            ):
                ids = children.select(key.column)
                pruned[key.parent] = scratch.gather(
                    filter_by_keys(parents, "id", ids, scratch)
                )
    return pruned
