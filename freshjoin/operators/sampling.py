"""Deterministic sampling with an exact sample size."""

from pyspark.sql import DataFrame

from freshjoin.functions.draws import RandomColumnGenerator
from freshjoin.operators.ordered import get_top_n


def sample_exactly(df: DataFrame, n: int, seed: int, name: str = "sample") -> DataFrame:
    """Sample `n` rows uniformly without replacement, or return all rows if there are fewer.

    The sample depends only on `seed`, `name` and the row ids, not on row order or partitioning.
    """
    randomized_df = df.withColumn("_draw", RandomColumnGenerator(seed).number(name))
    return get_top_n(randomized_df, ["_draw", "id"], n).drop("_draw")
