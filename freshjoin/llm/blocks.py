"""Block tables (one row per block of documents) and exact corpus-wide counts over them.

Some operators need a corpus-wide statistic for nearly every word. Exploding to one row per word
would shuffle many times the input size. Instead, each block of a few megabytes of text stores its
words in packed arrays and stays in its partition. Only its distinct keys are shuffled for
aggregation, and their totals are joined back.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from freshjoin.llm.arrays import (
    sizes_to_offsets,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from freshjoin.llm.tasks import Columns, map_large_rows
from freshjoin.sizes import get_parallelism
from freshjoin.sources.bucketed import BucketedFolder

KEYS_PER_SHARD = 1_000_000
"""Number of keys a task aggregates at a time."""

LARGE_ROW_OPTIONS = {
    # Keep row groups small: a Parquet reader loads a whole row group into memory, and by default
    # the writer checks its size only every 100 rows.
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

LocalCounts = tuple[np.ndarray, np.ndarray]
"""Distinct, uniformly distributed, ascending `uint64` keys, and one row of counts per counter."""


def store_blocks(blocks: DataFrame, path: str) -> DataFrame:
    """Assign `block` ids and write a bucketed table that `join_to_blocks` need not shuffle."""
    spark = blocks.sparkSession
    with_ids = blocks.withColumn("block", monotonically_increasing_id())
    with_ids = with_ids.withColumn("block_file", _writer_partition_id("block"))
    folder = BucketedFolder(spark, path, ["block_file"])
    folder.create(get_parallelism(spark))
    folder.append(with_ids, **LARGE_ROW_OPTIONS)
    return folder.read(with_ids.schema.toNullable().toDDL())


def join_to_blocks(blocks: DataFrame, other: DataFrame) -> DataFrame:
    """Left-join stored blocks with `other`, which must have at most one row per `block`."""
    right = other.withColumnRenamed("block", "other_block")
    # An equality on `block` would become a join key, so the keys would not match the bucketing.
    same_block = col("block").between(col("other_block"), col("other_block"))
    same_file = col("block_file") == _writer_partition_id("other_block")
    return blocks.join(right.hint("merge"), same_file & same_block, "left").drop(
        "other_block"
    )


def estimate_shard_count(blocks: DataFrame, max_keys_per_block: Column) -> int:
    """Estimate the number of shards needed from an upper bound on each block's key count."""
    total_keys = blocks.agg(F.sum(max_keys_per_block)).first()[0] or 0
    return max(-(-total_keys // KEYS_PER_SHARD), get_parallelism(blocks.sparkSession))


def count_across_blocks(
    blocks: DataFrame,
    count_block: Callable[[dict], LocalCounts],
    num_shards: int,
    summarise: Callable[[np.ndarray, np.ndarray], list[int]] | None = None,
) -> DataFrame:
    """Sum counts by key across all blocks. Use `totals_per_block` to group the result by block.

    Counts are pre-aggregated within each block, so frequent keys do not cause shard skew.

    Args:
        count_block: returns the keys and counts for one row of `blocks`.
        num_shards: the number of equal-width ranges to partition the key space into.
        summarise: computes summary statistics from a shard's distinct keys and their totals.

    Returns:
        `block`, `shard` and the packed `totals` of that block's keys in that shard. One row per
        shard also holds the shard's `summary`.
    """

    def partition_counts(row: dict) -> Iterator[Columns]:
        keys, counts = count_block(row)
        shard_ids, starts = np.unique(
            (keys >> 32) * np.uint64(num_shards) >> 32, return_index=True
        )
        if len(shard_ids):
            yield {
                "block": np.full(len(shard_ids), row["block"]),
                "shard": shard_ids.view(np.int64),
                "keys": [pack_sorted(part) for part in np.split(keys, starts[1:])],
                "counts": [pack(part) for part in np.split(counts, starts[1:], axis=1)],
            }

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        keys = [unpack_sorted(packed) for packed in shard["keys"].to_pylist()]
        counts = [
            unpack(packed).reshape(-1, len(block_keys))
            for packed, block_keys in zip(shard["counts"].to_pylist(), keys)
        ]
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.array(
            [np.bincount(inverse, weights) for weights in np.hstack(counts)], np.int64
        )
        block_totals = np.split(
            totals[:, inverse], sizes_to_offsets(list(map(len, keys)))[1:-1], axis=1
        )
        summaries = [summarise(unique_keys, totals) if summarise else None] + [None] * (
            len(keys) - 1
        )
        return (
            shard.select(["block", "shard"])
            .append_column("totals", pa.array([pack(part) for part in block_totals]))
            .append_column("summary", pa.array(summaries, pa.list_(pa.int64())))
        )

    return (
        map_large_rows(
            blocks,
            partition_counts,
            "block bigint, shard bigint, keys binary, counts binary",
        )
        .groupBy("shard")
        .applyInArrow(
            aggregate_shard,
            "block bigint, shard bigint, totals binary, summary array<bigint>",
        )
    )


def totals_per_block(shard_totals: DataFrame, output_col: str) -> DataFrame:
    """Collect the totals of each `block` into `output_col`, to be read by `unpack_totals`."""
    sorted_totals = sort_array(collect_list(struct("shard", "totals")))
    return shard_totals.groupBy("block").agg(sorted_totals["totals"].alias(output_col))


def unpack_totals(packed: pa.Array | None, num_counters: int) -> np.ndarray:
    """Return the corpus-wide counts of a block's keys, in the same shape as its local counts."""
    parts = [] if packed is None else packed.to_pylist()
    totals = (unpack(part).reshape(num_counters, -1) for part in parts)
    return np.hstack([np.empty((num_counters, 0), np.int64), *totals])


def _writer_partition_id(block_col: str) -> Column:
    """Extract the id of the partition that generated a block id.

    Blocks from the same partition share a bucket, so each task writes a single file.
    """
    return shiftright(block_col, 33)
