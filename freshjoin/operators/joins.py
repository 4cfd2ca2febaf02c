"""Many-to-one joins that handle skew, where one parent has a large fraction of the child rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from freshjoin.operators.frequent import find_frequent_values
from freshjoin.sizes import fits_broadcast, get_parallelism

MIN_HOT_KEY_FRACTION = 0.001
"""Keys with a smaller fraction of the rows are left to Spark's adaptive skew join."""

SALT_BUCKETS_PER_TASK = 16
"""Salt buckets per task's worth of rows. Several are needed as buckets go to tasks at random."""

_JoinKey = tuple[str, ...]
_HotKeys = dict[int, list[int]]
"""Hashes of hot key values, keyed by their number of salt buckets."""

_ROW_HASH = "_row_hash"
_SALT = "_salt"


def join_parents(
    child_df: DataFrame,
    parents: Mapping[str | _JoinKey, DataFrame],
    how: str = "inner",
    row_id: str = "id",
) -> DataFrame:
    """Join `child_df` to one or more parent tables.

    Parent tables are broadcast if small enough. The rest use a shuffle join in which hot keys,
    including null, are salted across many tasks. Detecting hot keys takes one extra pass over the
    join key columns of `child_df`, which should therefore be cheap to read.

    Args:
        parents: the parent tables, keyed by the join column or columns shared with `child_df`.
        how: `inner`, `left`, `left_semi` or `left_anti`.
        row_id: a column that identifies each child row.
    """
    parents_by_key = {
        (key,) if isinstance(key, str) else key: parent_df
        for key, parent_df in parents.items()
    }
    if fits_broadcast(child_df):
        for key, parent_df in parents_by_key.items():
            child_df = child_df.join(parent_df, list(key), how)
        return child_df

    shuffle_keys = [
        key
        for key, parent_df in parents_by_key.items()
        if not fits_broadcast(parent_df)
    ]
    hot_keys = _find_hot_keys(
        child_df, [key for key in shuffle_keys if row_id not in key]
    )
    joined_df = child_df.withColumn(_ROW_HASH, xxhash64(row_id))
    # Run broadcast joins last to keep their columns out of the shuffles.
    for key, parent_df in sorted(
        parents_by_key.items(), key=lambda item: item[0] not in shuffle_keys
    ):
        if key in hot_keys:
            joined_df = _salted_join(joined_df, parent_df, key, how, hot_keys[key])
        else:
            joined_df = joined_df.join(
                parent_df if key in shuffle_keys else broadcast(parent_df),
                list(key),
                how,
            )
    return joined_df.drop(_ROW_HASH)


def _find_hot_keys(
    child_df: DataFrame, join_keys: Sequence[_JoinKey]
) -> dict[_JoinKey, _HotKeys]:
    """Find values with at least half a task's worth of rows; at most 2,000 per join key."""
    hot_keys: dict[_JoinKey, _HotKeys] = {}
    if join_keys:
        num_tasks = get_parallelism(child_df.sparkSession)
        keys_by_name = {",".join(key): key for key in join_keys}
        hashes = {name: xxhash64(*key) for name, key in keys_by_name.items()}
        for row in find_frequent_values(
            child_df, hashes, max(MIN_HOT_KEY_FRACTION, 0.5 / num_tasks)
        ).collect():
            min_buckets = (
                SALT_BUCKETS_PER_TASK * num_tasks * row.approx_rows / row.total_rows
            )
            # Round up to a power of two so that each row needs only a few set lookups.
            num_buckets = 2 ** math.ceil(math.log2(min_buckets))
            hot_keys.setdefault(keys_by_name[row.column_name], {}).setdefault(
                num_buckets, []
            ).append(row.value)
    return hot_keys


def _salted_join(
    child_df: DataFrame,
    parent_df: DataFrame,
    join_key: _JoinKey,
    how: str,
    hot_keys: _HotKeys,
) -> DataFrame:
    """Join by replicating each hot parent per salt bucket and assigning each child to one bucket."""
    # Cast to the child's types, since equal values only hash equally if their types match.
    key_hash = xxhash64(
        *(col(name).try_cast(child_df.schema[name].dataType) for name in join_key)
    )
    num_buckets = coalesce(
        *(when(key_hash.isin(hashes), n) for n, hashes in hot_keys.items()), lit(1)
    )
    salted_df = child_df.withColumn(_SALT, pmod(_ROW_HASH, num_buckets).cast("int"))
    replicated_df = parent_df.withColumn(
        _SALT, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_key, _SALT], how).drop(_SALT)
