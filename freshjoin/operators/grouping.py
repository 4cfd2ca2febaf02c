"""Group wide rows by a skewed key, where most groups are small and a few are very large."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from freshjoin.operators.frequent import find_frequent_values
from freshjoin.operators.joins import MIN_HOT_KEY_FRACTION
from freshjoin.sizes import fits_broadcast, get_parallelism


def split_for_grouping(df: DataFrame, key_col: str) -> list[DataFrame]:
    """Split `df` into DataFrames with disjoint `key_col` values, to be aggregated separately.

    Partial aggregation of small groups sorts a task's entire input for little gain, so they are
    repartitioned first. Hot keys are not repartitioned, so every task can reduce them map-side.
    """
    if fits_broadcast(df):
        return [df]
    min_fraction = max(MIN_HOT_KEY_FRACTION, 0.5 / get_parallelism(df.sparkSession))
    hot_hashes = [
        row.value
        for row in find_frequent_values(
            df, {key_col: xxhash64(key_col)}, min_fraction
        ).collect()
    ]
    is_hot = xxhash64(key_col).isin(hot_hashes)
    return [df.filter(~is_hot).repartition(key_col), df.filter(is_hot)]
