"""A Bloom filter in built-in functions, for key sets that are too large to broadcast themselves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

MAX_WORDS = 1 << 22
"""The filter has at most this many rows of 64 bits, which bounds its broadcast."""

KEYS_PER_WORD = 4
"""Lets about one in 200 other keys through."""

MAX_KEYS = 24 * MAX_WORDS
"""With more, the filter would let over a third of all other keys through."""


def with_bloom_filter_flag(
    table: DataFrame, column: str, keys: DataFrame, count: int, flag: str
) -> DataFrame:
    """Add the column `flag`, without a shuffle of `table`. It is true wherever `column` is among
    the `count` values that `keys` has under the same name, and for a few other rows."""
    words = min(count // KEYS_PER_WORD + 1, MAX_WORDS)
    hashed = xxhash64(col(column).cast("bigint"))
    word = shiftrightunsigned(hashed, 24) % words
    bits = _bloom_bit_mask(hashed)
    bloom = keys.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
    return (
        table.join(broadcast(bloom), word == col("_word"), "left")
        .withColumn(flag, col("_bits").bitwiseAND(bits) == bits)
        .drop("_word", "_bits")
    )


def _bloom_bit_mask(hashed: Column) -> Column:
    bits = lit(0)
    for shift in (0, 6, 12, 18):
        place = shiftright(hashed, shift).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(call_function("shiftleft", lit(1).cast("bigint"), place))
    return bits
