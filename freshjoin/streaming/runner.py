"""Run batch jobs from streaming queries using `foreachBatch`."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freshjoin.sources.folder import Folder

AVAILABLE_NOW = None
"""Pass as the trigger interval to process all available data and then stop."""

SYNC_INTERVAL = timedelta(seconds=30)
LISTEN_INTERVAL = timedelta(seconds=10)


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether a streaming query has ever been started with this checkpoint."""
    return bool(Folder(spark, checkpoint).names())


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID, immediately and then every `interval`.

    An interrupted micro-batch is replayed on restart, so `process_batch` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if interval is AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval.total_seconds()} seconds")
    return writer.foreachBatch(process_batch).start()


def run_periodically(
    spark: SparkSession, job: Callable[[], object], checkpoint: str, interval: timedelta
) -> StreamingQuery:
    """Run a batch job immediately and then every `interval`, managed as a streaming query."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return start_foreach_batch(
        ticks, lambda _batch, _batch_id: job(), checkpoint, interval
    )
