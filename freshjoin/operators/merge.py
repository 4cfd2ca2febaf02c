"""Combine sets of rows by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct, when

from freshjoin.functions.labels import all_that_hold


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of all frames, matched by column name. A column that a frame lacks is null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_labelled(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """`union_all`, with a first column `label` that tells which frame a row came from."""
    return union_all(
        rows.select(lit(name).alias(label), "*") for name, rows in frames.items()
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """For each key, the whole row that comes last by `order`, and any `totals` over its rows.

    It is an aggregation, so each task sends on one row per key however often the key repeats.
    """
    others = ", ".join(name for name in rows.columns if name not in key)
    latest = expr(f"max_by(struct({others}), struct({', '.join(order)})) AS _latest")
    grouped = rows.groupBy(*key).agg(latest, *totals)
    return grouped.selectExpr(*key, "_latest.*", *grouped.columns[len(key) + 1 :])


def without_keys(
    rows: DataFrame, others: DataFrame, key: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Those of `rows` whose key is not in `others`."""
    keys = others.selectExpr(*(f"{name} AS _other_{name}" for name in key))
    equals = "<=>" if nulls_match else "="
    same_key = " AND ".join(f"{name} {equals} _other_{name}" for name in key)
    return rows.join(keys, expr(same_key), "left_anti")


def upsert(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """`stored`, with each row of `changes` added or put in place of the row that has its key."""
    return without_keys(stored, changes, key).unionByName(changes)


def updated_rows(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """The stored rows that `updates` names, with the columns of `updates` set, also to null.

    `updates` has one row per key. A key that is not stored gives no row.
    """
    assigned = [name for name in updates.columns if name not in key]
    return stored.drop(*assigned).join(updates, list(key))


def differences(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """One row per key on which two tables disagree. Nulls equal nulls and text compares exactly.

    `old` and `new` are structs of the key's `columns`, or null where the key is absent. If it is in
    both tables, `changed_columns` lists the columns that differ, joined by commas.
    """
    before = old.select(key, struct(*columns).alias("old"))
    after = new.select(key, struct(*columns).alias("new"))
    differs = {
        name: expr(f"old.{name} IS DISTINCT FROM new.{name}") for name in columns
    }
    is_in_both = expr("old IS NOT NULL AND new IS NOT NULL")
    return (
        before.join(after, key, "full")
        .filter("old IS DISTINCT FROM new")
        .withColumn("changed_columns", when(is_in_both, all_that_hold(differs)))
    )
