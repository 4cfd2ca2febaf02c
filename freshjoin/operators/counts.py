"""Count key occurrences and attach the counts to wide rows without shuffling those rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from freshjoin.operators.key_bits import KeyBitmap, should_use_bitmap

MAX_DIGITS = 4
"""Maximum bit length of counts that are broadcast, using one key bitmap per bit."""

_KEYS_PER_GROUP = 16


def find_duplicate_keys(counts_df: DataFrame) -> DataFrame:
    """Return the keys whose total count exceeds 1, along with that total.

    Adjacent keys are grouped together to keep hash tables small even though most keys are unique.

    Args:
        counts_df: two columns: integer keys (duplicates allowed) and their counts.
    """
    key_col, count_col = counts_df.columns
    group_size = _KEYS_PER_GROUP
    sum_exprs = (
        f"sum(if(pmod({key_col}, {group_size}) = {offset}, {count_col}, 0))"
        for offset in range(group_size)
    )
    return (
        counts_df.groupBy(expr(f"{key_col} - pmod({key_col}, {group_size}) AS _first"))
        .agg(array(*map(expr, sum_exprs)).alias("_sums"))
        .selectExpr("_first", f"posexplode(_sums) AS (_place, {count_col})")
        .filter(f"{count_col} > 1")
        .selectExpr(f"_first + _place AS {key_col}", count_col)
    )


def with_counts(df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Add each row's count from `duplicates_df` to `df`, defaulting to 1 for unmatched keys.

    Args:
        duplicates_df: a materialized two-column table of distinct integer keys and counts above 1.
    """
    key_col, count_col = duplicates_df.columns
    if should_use_bitmap(duplicates_df):
        extra_count = col(count_col) - 1
        num_bits = (duplicates_df.agg(F.max(extra_count)).first()[0] or 0).bit_length()
        if num_bits <= MAX_DIGITS:
            bitmaps = {
                bit_value: KeyBitmap.of(
                    duplicates_df.filter(extra_count.bitwiseAND(bit_value) != 0).select(
                        key_col
                    )
                )
                for bit_value in (1 << bit for bit in range(num_bits))
            }
            if all(bitmap.fits for bitmap in bitmaps.values()):
                df = df.withColumn(count_col, lit(1).cast("bigint"))
                for bit_value, bitmap in bitmaps.items():
                    updated_count = expr(
                        f"{count_col} + if(_has_digit, {bit_value}, 0)"
                    )
                    df = bitmap.mark(df, key_col, "_has_digit").withColumn(
                        count_col, updated_count
                    )
                return df.drop("_has_digit")
    return df.join(duplicates_df, key_col, "left").fillna({count_col: 1})
