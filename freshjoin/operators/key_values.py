"""Look up one numeric value per integer key without shuffling the large table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    sort_array,
    struct,
)

from freshjoin.operators import key_bits
from freshjoin.operators.joins import join_parents
from freshjoin.operators.key_bits import (
    bitmap_bit_mask,
    should_use_bitmap,
    bitmap_word_index,
)
from freshjoin.runtime import ScratchSpace

MAX_PACKED_VALUES = 1 << 23
"""Maximum number of values to broadcast: 64 MB, the same size as the largest `KeyBitmap`."""


def join_values(
    df: DataFrame, lookup_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Inner join `df` to `lookup_df`, whose columns are a join key followed by a numeric value.

    The values of 64 adjacent keys are packed into one row, using far less memory than one row per
    key. Falls back to a shuffle join if the keys are duplicated, too numerous or too sparse.
    """
    key_col, value_col = lookup_df.columns
    if should_use_bitmap(lookup_df) and should_use_bitmap(df):
        ordered_values = sort_array(collect_list(struct(key_col, value_col)))[
            value_col
        ].alias("_values")
        grouped = lookup_df.groupBy(bitmap_word_index(key_col).alias("_word"))
        packed_df = grouped.agg(
            bit_or(bitmap_bit_mask(key_col)).alias("_bits"), ordered_values
        )
        agg_exprs = (
            "sum(bit_count(_bits)) AS keys",
            "coalesce(sum(size(_values)), 0) AS given",
        )
        packed_df, stats = scratch.measure(packed_df, *agg_exprs)
        can_broadcast = (
            stats["rows"] <= key_bits.MAX_BLOCKS and stats["given"] <= MAX_PACKED_VALUES
        )
        if can_broadcast and stats["keys"] == stats["given"]:
            return _join_packed(df, packed_df, key_col, value_col)
    return join_parents(df, {key_col: lookup_df})


def _join_packed(
    df: DataFrame, packed_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    has_value = (bitmap_word_index(key_col) == col("_word")) & (
        col("_bits").bitwiseAND(bitmap_bit_mask(key_col)) != 0
    )
    index_expr = f"bit_count(_bits & ~shiftleft(-1L, int({key_col} & 63)))"
    joined_df = df.join(broadcast(packed_df), has_value)
    return joined_df.selectExpr(*df.columns, f"_values[{index_expr}] AS {value_col}")
