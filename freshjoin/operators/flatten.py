"""Denormalize a model by joining its leaf table to all ancestor tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, greatest

from freshjoin.models import Frames, Model
from freshjoin.operators.joins import join_parents
from freshjoin.sizes import get_broadcast_threshold, estimate_size_in_bytes


def flatten(model: Model, frames: Frames, how: str = "inner") -> DataFrame:
    """Join all tables into one row per leaf row, with columns qualified as `table.column`.

    `how="inner"` drops leaf rows with a missing ancestor; `how="left"` keeps them with nulls.

    Large ancestors are joined top-down, so the leaf table, which is the largest, is shuffled only
    to join its direct parents. Ancestors small enough to broadcast are joined last, which keeps
    their columns out of the shuffles.
    """
    # Exclude columns added by lookups to estimate the size of the base table.
    sizes = {
        t.name: estimate_size_in_bytes(frames[t.name].selectExpr(t.schema.names))
        for t in model.tables
    }
    aliased_frames = {name: frames[name].alias(name) for name in model.table_names}
    leaf_name = model.leaf.name
    broadcast_tables = _find_small_ancestors(
        model, sizes, get_broadcast_threshold(aliased_frames[leaf_name].sparkSession)
    )

    for table in model.tables:
        large_parents = {
            fk.column: aliased_frames[fk.parent].selectExpr(
                "*", f"{fk.parent}.id AS {fk.column}"
            )
            for fk in table.foreign_keys
            if fk.parent not in broadcast_tables
        }
        if large_parents:
            aliased_frames[table.name] = join_parents(
                aliased_frames[table.name], large_parents, how
            )

    flat_df = aliased_frames[leaf_name]
    for table in reversed(model.tables):
        for fk in table.foreign_keys:
            if fk.parent in broadcast_tables:
                join_condition = expr(f"{table.name}.{fk.column} = {fk.parent}.id")
                flat_df = flat_df.join(
                    broadcast(aliased_frames[fk.parent]), join_condition, how
                )
    return flat_df


def _find_small_ancestors(
    model: Model, sizes: dict[str, int], threshold: int
) -> set[str]:
    """Return the ancestor tables within `threshold` whose own ancestors are all within it too."""
    small_tables: set[str] = set()
    for table in model.ancestors:
        if sizes[table.name] <= threshold and all(
            fk.parent in small_tables for fk in table.foreign_keys
        ):
            small_tables.add(table.name)
    return small_tables


def in_any_table(model: Model, flag_col: str) -> Column:
    """Return whether the boolean `flag_col` is true in any source row of a flattened row."""
    return expr(" OR ".join(f"{name}.{flag_col}" for name in model.table_names))


def last_changed_at(model: Model) -> Column:
    """Return the latest `updated_at` of a flattened row's source rows; null only if all are null."""
    return greatest(*(f"{name}.updated_at" for name in model.table_names))


def lacks_ancestor(model: Model) -> Column:
    """Return whether a row of `flatten(how="left")` would be dropped by the inner join."""
    return expr(" OR ".join(f"{table.name}.id IS NULL" for table in model.ancestors))


def project_wide_rows(
    model: Model, flat_df: DataFrame, run_at: datetime, *extra_columns: Column
) -> DataFrame:
    """Project flattened rows to the model's wide table schema, setting `synced_at` to `run_at`."""
    synced_at = model.time_literal(run_at).alias("synced_at")
    return flat_df.select(*model.joined_columns(), synced_at, *extra_columns)


def build_wide_table(model: Model, frames: Frames, run_at: datetime) -> DataFrame:
    """Build the model's full wide table from `frames`."""
    return project_wide_rows(model, flatten(model, frames), run_at)
