"""Convert a write log to table rows, and table rows to the log schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from freshjoin.functions.conditions import is_one_of
from freshjoin.models import Frames, Model, Table
from freshjoin.models.changes import DELETE, ROW_KEY, UPSERTS
from freshjoin.operators.key_bits import KeyBitmap, should_use_bitmap
from freshjoin.operators.merge import get_latest_per_key, union_with_label, upsert
from freshjoin.runtime import run_concurrently


def deduplicate_writes(writes: DataFrame) -> DataFrame:
    """Deduplicate redelivered writes by `write_id`."""
    return writes.dropDuplicates(["write_id"])


def has_required_columns(model: Model) -> Column:
    """Build a predicate for writes that target a model table and have no null required columns."""

    def build_predicate(table: Table) -> str:
        not_null_checks = (f"{name} IS NOT NULL" for name in table.required_log_columns)
        return " AND ".join([f"source_table = '{table.name}'", *not_null_checks])

    return expr(" OR ".join(map(build_predicate, model.tables)))


def filter_valid_writes(
    model: Model, writes: DataFrame, ops: Sequence[str] = UPSERTS
) -> DataFrame:
    """Return the valid writes whose operation is in `ops`. Table and operation names must match
    exactly, the key must be non-null, and inserts and updates must have all required columns.
    """
    return (
        writes.filter(is_one_of("op", ops))
        .filter(is_one_of("source_table", model.table_names))
        .filter("pk_id IS NOT NULL")
        .filter(is_one_of("op", [DELETE]) | has_required_columns(model))
    )


def get_latest_upserts(model: Model, writes: DataFrame) -> DataFrame:
    """Return the valid insert or update with the highest `write_id` for each row."""
    return get_latest_per_key(filter_valid_writes(model, writes), ROW_KEY, ["write_id"])


def apply_upserts(model: Model, frames: Frames, upserts: DataFrame) -> Frames:
    """Apply `upserts` to `frames`. Expects at most one write per row; see `get_latest_upserts`."""
    upserts_by_table = {
        t.name: to_table_schema(t, filter_by_table(upserts, t.name))
        for t in model.tables
    }

    def upsert_table(name: str) -> DataFrame:
        target_df = frames[name]
        source_df = upserts_by_table[name]
        if should_use_bitmap(target_df) and should_use_bitmap(
            ids := source_df.select("id")
        ):
            return KeyBitmap.of(ids).others(target_df, "id").unionByName(source_df)
        return upsert(target_df, source_df, ["id"])

    return run_concurrently(upserts.sparkSession, upsert_table, upserts_by_table)


def filter_by_table(changes: DataFrame, table_name: str) -> DataFrame:
    """Return the events or writes for one table, with the target row's primary key as `id`."""
    payload_columns = [name for name in changes.columns if name not in ("id", *ROW_KEY)]
    return changes.filter(f"source_table = '{table_name}'").selectExpr(
        "pk_id AS id", *payload_columns
    )


def union_tables(model: Model, frames: Frames, *extra_columns: str) -> DataFrame:
    """Union several tables, selecting `source_table`, `id`, the log columns and `extra_columns`."""
    log_frames = {
        name: to_log_schema(model.table(name), df, *extra_columns)
        for name, df in frames.items()
    }
    union_df = union_with_label(log_frames, "source_table")
    present_columns = [name for name in model.log_columns if name in union_df.columns]
    return union_df.selectExpr("source_table", "id", *present_columns, *extra_columns)


def to_log_schema(table: Table, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `id`, the other columns of `table` aliased to their log names, and `extra_columns`."""
    aliases = (f"{name} AS {log_name}" for name, log_name in table.log_columns.items())
    return df.selectExpr("id", *aliases, *extra_columns)


def to_table_schema(table: Table, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `id`, the log columns aliased to their names in `table`, and `extra_columns`."""
    aliases = (f"{log_name} AS {name}" for name, log_name in table.log_columns.items())
    return df.selectExpr("id", *aliases, *extra_columns)
