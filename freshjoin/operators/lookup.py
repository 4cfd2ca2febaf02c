"""Filter a table by key sets, which are usually small but can be of any size.

Spark cannot estimate how many keys a filter or join will yield, so it would shuffle the whole table.
For large tables, the key sets are therefore measured first. Small sets are pushed down as predicates
for file skipping or database index lookups. Medium sets are broadcast. Larger sets use a Bloom
filter, so few non-matching rows reach the subsequent salted join. Multiple large sets would need one
join each, so they are broadcast as exact bitmaps if they are compact enough; see `key_bits`.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, when

from freshjoin.operators import bloom
from freshjoin.operators.joins import join_parents
from freshjoin.operators.key_bits import KeyBitmap
from freshjoin.operators.merge import union_all
from freshjoin.runtime import ScratchSpace, run_concurrently
from freshjoin.sizes import (
    get_broadcast_threshold,
    fits_broadcast,
    is_in_database,
    reads_one_table,
)

MAX_IN_LIST_KEYS = 1_000
"""Maximum number of keys in a single `IN` list."""

MAX_PUSHDOWN_KEYS = 50 * MAX_IN_LIST_KEYS
"""Maximum number of keys pushed down to a database as `IN` lists. Larger sets use a range."""


class _Keys(NamedTuple):
    """A key set with a known size and range."""

    column: str
    rows: DataFrame
    count: int
    lowest: int | None
    highest: int | None
    values: list[int] | None
    """The collected keys, if there are few enough to inline in `IN` lists."""

    @classmethod
    def measure(
        cls,
        key_col: str,
        keys_df: DataFrame,
        max_inline_keys: int,
        scratch: ScratchSpace,
    ) -> "_Keys":
        if not (reads_one_table(keys_df) and fits_broadcast(keys_df)):
            range_exprs = f"min({key_col}) AS lowest", f"max({key_col}) AS highest"
            keys_df, stats = scratch.measure(keys_df.distinct(), *range_exprs)
            if stats["rows"] > max_inline_keys:
                return cls(
                    key_col,
                    keys_df,
                    stats["rows"],
                    stats["lowest"],
                    stats["highest"],
                    None,
                )
        values_df = keys_df.coalesce(1).agg(collect_set(key_col).alias("v"))
        values_expr = f"if(size(v) <= {max_inline_keys}, sort_array(v), NULL)"
        (summary,) = values_df.selectExpr(
            "size(v)", "array_min(v)", "array_max(v)", values_expr
        ).collect()
        return cls(key_col, keys_df, *summary)

    def conditions(self) -> list[Column]:
        """Return pushdown predicates that together cover the keys: `IN` lists, or else a range."""
        if self.values is None:
            return [col(self.column).between(self.lowest, self.highest)]
        batches = batched(map(str, self.values), MAX_IN_LIST_KEYS)
        return [expr(f"{self.column} IN ({', '.join(batch)})") for batch in batches]


def filter_by_keys(
    df: DataFrame, key_col: str, keys_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the rows whose `key_col` is in `keys_df`, one integer column (duplicates allowed)."""
    df, key_sets, is_exact = _prune_scan(df, {key_col: keys_df.toDF(key_col)}, scratch)
    row_id = "id" if "id" in df.columns else key_col
    return df if is_exact else join_parents(df, key_sets, "left_semi", row_id)


def filter_by_any_key(
    df: DataFrame,
    key_sets: Mapping[str, DataFrame],
    scratch: ScratchSpace,
    *extra_conditions: Column,
) -> DataFrame:
    """Return each row that matches any key set or any of `extra_conditions`, exactly once.

    Args:
        key_sets: maps columns of `df` to their distinct keys, in a column of the same name. Other
            columns of a key set are added to the result, and are null where it does not match.
    """
    df, key_sets, is_exact = _prune_scan(df, key_sets, scratch, *extra_conditions)
    if is_exact and all(len(keys_df.columns) == 1 for keys_df in key_sets.values()):
        return df
    flag_cols = {column: f"_matches_{column}" for column in key_sets}
    flagged_key_sets = {
        c: keys_df.selectExpr("*", f"true AS {flag_cols[c]}")
        for c, keys_df in key_sets.items()
    }
    matches = _any_of([*map(col, flag_cols.values()), *extra_conditions])
    return (
        join_parents(df, flagged_key_sets, "left")
        .filter(matches)
        .drop(*flag_cols.values())
    )


def _prune_scan(
    df: DataFrame,
    key_sets: Mapping[str, DataFrame],
    scratch: ScratchSpace,
    *extra_conditions: Column,
) -> tuple[DataFrame, Mapping[str, DataFrame], bool]:
    """Filter out rows that cannot match. Return the pruned DataFrame, the key sets with known
    sizes, and whether the filter is exact (all remaining rows match)."""
    if fits_broadcast(df):
        return df, key_sets, False
    spark = df.sparkSession
    max_inline_keys = (
        MAX_PUSHDOWN_KEYS if (is_remote := is_in_database(df)) else MAX_IN_LIST_KEYS
    )
    key_stats = run_concurrently(
        spark,
        lambda name: _Keys.measure(name, key_sets[name], max_inline_keys, scratch),
        key_sets,
    )
    key_sets = {column: keys.rows for column, keys in key_stats.items()}
    predicates = [
        *(condition for keys in key_stats.values() for condition in keys.conditions()),
        *extra_conditions,
    ]
    range_cols = [column for column, keys in key_stats.items() if keys.values is None]
    if is_remote:
        fetched_df = union_all(
            df.filter(condition) for condition in predicates or [lit(False)]
        )
        df = scratch.keep(fetched_df.distinct() if len(predicates) > 1 else fetched_df)
    else:
        df = df.filter(_any_of(predicates))
    large_set_cols = [
        column for column in range_cols if not fits_broadcast(key_sets[column])
    ]
    exceeds_bloom_limit = any(
        key_stats[column].count > bloom.MAX_KEYS for column in large_set_cols
    )
    if not range_cols or exceeds_bloom_limit or get_broadcast_threshold(spark) < 0:
        return df, key_sets, not range_cols

    flag_cols = {column: f"_may_match_{column}" for column in large_set_cols}
    cols_to_pack = large_set_cols if len(key_sets) > 1 else []
    bitmaps = run_concurrently(
        spark, lambda c: KeyBitmap.of(key_sets[c].select(c), scratch), cols_to_pack
    )
    bitmap_cols = [column for column, bitmap in bitmaps.items() if bitmap.fits]
    for column, flag_col in flag_cols.items():
        keys = key_stats[column]
        if column in bitmap_cols:
            df = bitmaps[column].mark(df, column, flag_col)
        else:
            df = bloom.with_bloom_filter_flag(
                df, column, keys.rows, keys.count, flag_col
            )
    # Use a subquery: unlike a join, Spark pushes it below any shuffle that `df` itself needs.
    subquery_filters = (
        col(c).isin(key_sets[c].select(c))
        for c in range_cols
        if c not in large_set_cols
    )
    in_list_filters = (
        _any_of(keys.conditions())
        for c, keys in key_stats.items()
        if c not in range_cols
    )
    matches = _any_of(
        [
            *in_list_filters,
            *subquery_filters,
            *map(col, flag_cols.values()),
            *extra_conditions,
        ]
    )
    df = df.filter(matches)
    if len(large_set_cols) == len(key_sets) == 1:
        # Make the join key depend on the filter so Spark cannot push the caller's semi join below it.
        df = df.withColumn(large_set_cols[0], when(matches, col(large_set_cols[0])))
    return df.drop(*flag_cols.values()), key_sets, large_set_cols == bitmap_cols


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
