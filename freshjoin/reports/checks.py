"""Integrity checks for a model's tables and write log. Each returns the violations it finds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from freshjoin.functions.conditions import fits_unsigned_32
from freshjoin.models import CHAIN, SHOP, Frames, Model
from freshjoin.models.changes import INSERT, OPERATIONS, QUEUE_NAME, ROW_KEY, UPSERTS
from freshjoin.operators.frequent import find_frequent_values
from freshjoin.operators.integrity import (
    find_key_violations,
    find_orphans,
    find_value_violations,
)
from freshjoin.operators.merge import union_all, union_with_label
from freshjoin.operators.writes import union_tables

HOT_KEY_FRACTION = 0.01

_ANALYTICS_REQUIRED_COLUMNS = {
    "customers": ("name", "city"),
    "products": ("name", "category"),
    "orders": ("created_at",),
    "order_items": ("quantity", "price"),
}
_ANALYTICS_UNSIGNED_COLUMNS = {"orders": "id", "order_items": "quantity"}


def find_constraint_violations(model: Model, frames: Frames) -> DataFrame:
    """Find violations of the model's primary key, NOT NULL and foreign key constraints.

    Returns `table_name`, `row_id`, `column_name` and `problem`, which is one of `duplicate`,
    `null` or `missing_parent`.
    """
    violations = {}
    for table in model.tables:
        df = frames[table.name]
        rules = {
            f.name: col(f.name).isNotNull() for f in table.schema if not f.nullable
        }
        duplicates = find_key_violations(df, ["id"]).filter("problem = 'duplicate'")
        violations[model.full_name(table.name)] = union_all(
            [
                duplicates.selectExpr("id AS row_id", "'id' AS column_name", "problem"),
                find_value_violations(df, "id", rules).withColumn(
                    "problem", lit("null")
                ),
            ]
        )
    orphans = missing_parents(model, frames).withColumn(
        "problem", lit("missing_parent")
    )
    all_violations = union_all([union_with_label(violations, "table_name"), orphans])
    return all_violations.select("table_name", "row_id", "column_name", "problem")


def find_primary_key_conflicts(
    model: Model, frames: Frames, writes: DataFrame
) -> DataFrame:
    """Find ids that would be duplicated or null after applying all inserts in `writes`."""
    existing_keys = union_tables(model, frames).selectExpr(
        "source_table", "id AS pk_id"
    )
    is_insert = (col("op") == INSERT) & col("source_table").isin(model.table_names)
    inserts = writes.filter(is_insert).select(*ROW_KEY, "write_id").distinct()
    all_keys = union_all([existing_keys, inserts])
    conflicts = find_key_violations(
        all_keys, ROW_KEY, F.max("write_id").alias("last_write_id")
    )
    return conflicts.select(
        concat(lit(model.full_name("")), "source_table").alias("table_name"),
        col("pk_id").alias("id"),
        "problem",
        "copies",
        "last_write_id",
    )


def missing_parents(model: Model, frames: Frames) -> DataFrame:
    """Find rows whose non-null foreign key has no parent, across all of the model's foreign keys."""
    return union_all(
        find_orphans(frames[table.name], key.column, frames[key.parent]).select(
            lit(model.full_name(table.name)).alias("table_name"),
            "row_id",
            lit(key.column).alias("column_name"),
            "missing_id",
        )
        for table in model.tables
        for key in table.foreign_keys
    )


def find_hot_keys(
    model: Model, frames: Frames, min_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Find the highest-fanout parents, referenced by at least `min_fraction` of a table's rows."""
    hot_keys = {
        model.full_name(table.name): find_frequent_values(
            frames[table.name],
            {key.column: col(key.column) for key in table.foreign_keys},
            min_fraction,
        )
        for table in model.tables
        if table.foreign_keys
    }
    return union_with_label(hot_keys, "table_name").withColumnRenamed(
        "value", "parent_id"
    )


def find_nulls_in_shop(frames: Frames) -> DataFrame:
    """Find nulls in shop columns that feed required columns of a strictly typed analytics table."""
    violations = {
        SHOP.full_name(name): find_value_violations(
            frames[name], "id", {c: col(c).isNotNull() for c in columns}
        )
        for name, columns in _ANALYTICS_REQUIRED_COLUMNS.items()
    }
    return union_with_label(violations, "table_name").drop("bad_value")


def find_nulls_in_writes(model: Model, writes: DataFrame) -> DataFrame:
    """Find nulls in the primary key or required columns of inserts and updates."""
    required_by = {"pk_id": model.table_names}
    for table in model.tables:
        for column in table.required_log_columns:
            required_by.setdefault(column, []).append(table.name)
    rules = {
        column: col(column).isNotNull() | ~col("source_table").isin(tables)
        for column, tables in required_by.items()
    }
    return _find_write_log_violations(
        model, writes.filter(col("op").isin(*UPSERTS)), rules
    ).drop("bad_value")


def find_invalid_shop_values(frames: Frames) -> DataFrame:
    """Find order ids and quantities outside the unsigned 32-bit range."""
    violations = {
        SHOP.full_name(name): find_value_violations(
            frames[name], "id", {column: fits_unsigned_32(column)}
        )
        for name, column in _ANALYTICS_UNSIGNED_COLUMNS.items()
    }
    return union_with_label(violations, "table_name")


def find_invalid_write_values(model: Model, writes: DataFrame) -> DataFrame:
    """Find unknown tables, unknown operations and out-of-range quantities in a write log."""
    rules = _build_allowed_value_rules(model, OPERATIONS)
    if "quantity" in model.write_schema.names:
        rules["quantity"] = fits_unsigned_32("quantity")
    return _find_write_log_violations(model, writes, rules)


def find_invalid_queue_values(events: DataFrame) -> DataFrame:
    """Find events with an unknown table or an operation other than insert or update."""
    violations = find_value_violations(
        events, "id", _build_allowed_value_rules(CHAIN, UPSERTS)
    )
    return union_with_label({QUEUE_NAME: violations}, "table_name")


def _build_allowed_value_rules(model: Model, ops: Sequence[str]) -> dict[str, Column]:
    return {
        "source_table": col("source_table").isin(model.table_names),
        "op": col("op").isin(*ops),
    }


def _find_write_log_violations(
    model: Model, writes: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    """Find violations in a write log. Redeliveries are deduplicated last, when few rows remain."""
    violations = find_value_violations(writes, "write_id", rules).distinct()
    return union_with_label({model.write_log_name: violations}, "table_name")
