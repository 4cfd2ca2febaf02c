"""Exact bitmaps of integer keys for filtering a large table without shuffling it.

Adjacent keys are packed into one row, so hundreds of millions of sequential IDs can be broadcast.
The packed size is measured, and sets too large to broadcast fall back to a shuffle join.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, broadcast, col, expr, shiftright, when

from freshjoin.operators import bloom
from freshjoin.operators.merge import anti_join
from freshjoin.runtime import ScratchSpace
from freshjoin.sizes import get_broadcast_threshold, fits_broadcast, is_in_database

MAX_BLOCKS = 1 << 20
"""Maximum number of rows in a broadcast bitmap. Each row is a block of 512 adjacent keys."""

_WORDS_PER_BLOCK = 8


def should_use_bitmap(df: DataFrame) -> bool:
    """Return whether broadcasting is enabled but `df` is too large to broadcast directly."""
    if df.isStreaming or get_broadcast_threshold(df.sparkSession) < 0:
        return False
    return not fits_broadcast(df) and not is_in_database(df)


def bitmap_word_index(key_col: str) -> Column:
    """Return the index of the 64-bit word that contains the key."""
    return expr(f"shiftright(bigint({key_col}), 6)")


def bitmap_bit_mask(key_col: str) -> Column:
    """Return the mask for the key's bit within the word at `bitmap_word_index`."""
    return expr(f"shiftleft(1L, int({key_col} & 63))")


def _block_index(key_col: str) -> Column:
    return shiftright(bitmap_word_index(key_col), 3)


def _word_offset_in_block(key_col: str) -> Column:
    return bitmap_word_index(key_col).bitwiseAND(_WORDS_PER_BLOCK - 1).cast("int")


@dataclass(frozen=True)
class KeyBitmap:
    """A set of integer keys stored as a bitmap. Null is never a member."""

    keys: DataFrame
    blocks: DataFrame
    count: int
    fits: bool
    """Whether the bitmap can be broadcast, which `matching` and `mark` require."""
    is_distinct: bool
    """Whether all input keys were unique and non-null."""

    @classmethod
    def of(cls, keys_df: DataFrame, scratch: ScratchSpace | None = None) -> Self:
        """Build and measure a bitmap in one job from a single integer column (duplicates allowed).

        Without `scratch` to materialize the bitmap, every action that uses it rereads `keys_df`.
        """
        keys_df = keys_df.toDF("_key")
        words = (
            bit_or(
                when(
                    _word_offset_in_block("_key") == offset, bitmap_bit_mask("_key")
                ).otherwise(0)
            )
            for offset in range(_WORDS_PER_BLOCK)
        )
        blocks_df = keys_df.groupBy(_block_index("_key").alias("_block")).agg(
            array(*words).alias("_words"), F.count("*").alias("_given")
        )
        bit_count_expr = " + ".join(
            f"bit_count(_words[{offset}])" for offset in range(_WORDS_PER_BLOCK)
        )
        agg_exprs = f"sum({bit_count_expr}) AS keys", "sum(_given) AS given"
        if scratch is None:
            (stats,) = blocks_df.selectExpr("count(*) AS rows", *agg_exprs).collect()
        else:
            blocks_df, stats = scratch.measure(blocks_df, *agg_exprs)
        can_broadcast = stats["rows"] <= MAX_BLOCKS
        is_distinct = stats["keys"] == stats["given"]
        return cls(
            keys_df,
            blocks_df.drop("_given"),
            stats["keys"] or 0,
            can_broadcast,
            is_distinct,
        )

    def matching(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows whose `key_col` is in the set."""
        return self._join(df, key_col, "left_semi")

    def mark(self, df: DataFrame, key_col: str, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` indicating whether `key_col` is in the set."""
        flagged_df = self._join(df, key_col, "left").withColumn(
            flag_col, col("_block").isNotNull()
        )
        return flagged_df.drop("_block", "_words")

    def others(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows whose `key_col` is not in the set. Supports sets of any size."""
        if self.fits:
            return self._join(df, key_col, "left_anti")
        keys_df = self.keys.toDF(key_col)
        if self.count > bloom.MAX_KEYS:
            return anti_join(df, keys_df, [key_col])
        flagged_df = bloom.with_bloom_filter_flag(
            df, key_col, keys_df, self.count, "_may_match"
        )
        # Make the join key depend on the filter so Spark cannot push the anti join below it.
        join_key = expr(f"if(_may_match, {key_col}, NULL)")
        candidates_df = flagged_df.filter("_may_match").withColumn("_key", join_key)
        unmatched_df = anti_join(candidates_df, self.keys, ["_key"]).drop("_key")
        return (
            flagged_df.filter("_may_match IS NOT TRUE")
            .unionByName(unmatched_df)
            .drop("_may_match")
        )

    def _join(self, df: DataFrame, key_col: str, how: str) -> DataFrame:
        if not self.fits:
            raise ValueError("the keys are too scattered to be broadcast")
        is_set = (
            col("_words")[_word_offset_in_block(key_col)].bitwiseAND(
                bitmap_bit_mask(key_col)
            )
            != 0
        )
        in_block = _block_index(key_col) == col("_block")
        return df.join(broadcast(self.blocks), in_block & is_set, how)


def prefilter_by_keys(
    df: DataFrame, key_col: str, keys_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Filter `df` to the keys in `keys_df` if a broadcast bitmap applies; otherwise return it as is."""
    if should_use_bitmap(df) and not is_in_database(keys_df):
        bitmap = KeyBitmap.of(keys_df, scratch)
        if bitmap.fits:
            return bitmap.matching(df, key_col)
    return df
