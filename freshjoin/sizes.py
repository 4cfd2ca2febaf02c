"""Table size and cluster parallelism estimates for plan selection. None triggers a Spark job."""

import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession

BUCKET_BYTES = 64 << 20
MAX_MERGED_RESULTS = 64
"""Maximum number of partial results to merge in one task without an intermediate merge stage."""


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is derived from file sizes.

    It tends to overestimate: filters do not reduce it, most joins multiply it, and a source of
    unknown size, such as a database, is treated as infinitely large.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_bytes(df: DataFrame) -> int:
    """Return the total input size. Unlike `estimate_size_in_bytes`, it is not inflated by joins."""
    return sum(source.stats().sizeInBytes() for source in _sources(df))


def reads_one_table(df: DataFrame) -> bool:
    return len(_sources(df)) == 1


def is_in_database(df: DataFrame) -> bool:
    """Return whether `df` reads from a JDBC source, which every action would query again."""
    return any("JDBCRelation" in source.simpleString(0) for source in _sources(df))


def _sources(df: DataFrame) -> list[Any]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold."""
    return estimate_size_in_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_merge_group_count(spark: SparkSession) -> int:
    """Return the number of groups in which to merge partial results before the final merge."""
    num_tasks = get_parallelism(spark)
    return 1 if num_tasks <= MAX_MERGED_RESULTS else math.isqrt(num_tasks)


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate a suitable bucket count for a table built from `df`."""
    spark = df.sparkSession
    target_buckets = max(
        input_bytes(df) // BUCKET_BYTES, spark.sparkContext.defaultParallelism
    )
    return min(target_buckets, get_parallelism(spark))
