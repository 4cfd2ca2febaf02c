"""Resolve deletes under cascade and restrict foreign key semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, bool_or, broadcast, when

from freshjoin.functions.labels import first_matching_label
from freshjoin.models import Frames, Model
from freshjoin.operators.joins import join_parents
from freshjoin.operators.lookup import filter_by_any_key
from freshjoin.operators.merge import union_all, union_with_label
from freshjoin.operators.writes import filter_by_table
from freshjoin.runtime import ScratchSpace
from freshjoin.sizes import fits_broadcast


def resolve_cascade_deletes(
    model: Model, frames: Frames, deletes_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Find the stored rows targeted by `deletes_df`, plus their descendants if the model cascades.

    Args:
        deletes_df: one row per `source_table` and `pk_id`, with its `first_write_id`.

    Returns:
        Each row's `source_table` and `id`; `is_direct`, whether a delete targets it directly; and
        the minimum `first_write_id` of the deletes that affect it.
    """
    deleted_frames: Frames = {}
    # Subsets of small tables can be broadcast; those of large ones must be materialized and measured.
    all_fit_broadcast = all(map(fits_broadcast, frames.values()))
    for table in model.tables:
        deletes_by_column = {"id": filter_by_table(deletes_df, table.name)}
        for fk in table.foreign_keys if model.deletes_cascade else ():
            parent_df = deleted_frames[fk.parent]
            deletes_by_column[fk.column] = (
                broadcast(parent_df) if all_fit_broadcast else parent_df
            )
        key_sets = {
            column: df.selectExpr(f"id AS {column}", f"first_write_id AS by_{column}")
            for column, df in deletes_by_column.items()
        }
        first_write_id = array_min(array(*(f"by_{column}" for column in key_sets)))
        affected_df = (
            filter_by_any_key(
                frames[table.name].selectExpr(*key_sets), key_sets, scratch
            )
            .withColumn("first_write_id", first_write_id)
            .selectExpr("id", "by_id IS NOT NULL AS is_direct", "first_write_id")
        )
        deleted_frames[table.name] = (
            affected_df if all_fit_broadcast else scratch.gather(affected_df)
        )
    return union_with_label(deleted_frames, "source_table")


def resolve_restrict_deletes(
    model: Model, frames: Frames, deletes_df: DataFrame
) -> DataFrame:
    """Resolve deletes that must not leave orphans, processing child tables before their parents.

    Args:
        deletes_df: one row per `source_table` and `pk_id`.

    Returns:
        Each delete's `source_table`, `id` and `outcome`: `absent` if the row does not exist,
        `refused` if remaining rows reference it (counted in `blocking_rows`), otherwise `deleted`.
    """
    requested_ids = {
        name: filter_by_table(deletes_df, name).select("id")
        for name in model.table_names
    }
    blocking_refs: dict[str, list[DataFrame]] = {name: [] for name in model.table_names}
    outcomes: Frames = {}
    for table in reversed(model.tables):
        df = frames[table.name]
        stored_df = df.join(requested_ids[table.name], "id", "left_semi")
        outcomes[table.name] = _resolve_delete_outcomes(
            requested_ids[table.name], stored_df, blocking_refs[table.name]
        )
        deleted_df = outcomes[table.name].filter("outcome = 'deleted'")
        for fk in table.foreign_keys:
            parents = {fk.column: requested_ids[fk.parent].toDF(fk.column)}
            referencing_df = join_parents(
                df.select("id", fk.column), parents, "left_semi"
            )
            remaining_df = referencing_df.join(deleted_df, "id", "left_anti")
            blocking_refs[fk.parent].append(
                remaining_df.selectExpr(f"{fk.column} AS id")
            )
    return union_with_label(outcomes, "source_table")


def _resolve_delete_outcomes(
    requested_df: DataFrame, stored_df: DataFrame, blocking_refs: list[DataFrame]
) -> DataFrame:
    flags_df = union_all(
        [
            requested_df.selectExpr("id", "false AS is_stored", "0 AS blocks"),
            stored_df.selectExpr("id", "true AS is_stored", "0 AS blocks"),
            *(
                df.selectExpr("id", "false AS is_stored", "1 AS blocks")
                for df in blocking_refs
            ),
        ]
    )
    is_stored = bool_or("is_stored")
    blocking_count = F.sum("blocks")
    outcome = first_matching_label(
        {"absent": ~is_stored, "refused": blocking_count > 0}, "deleted"
    )
    return flags_df.groupBy("id").agg(
        outcome.alias("outcome"),
        when(is_stored, blocking_count).otherwise(0).alias("blocking_rows"),
    )
