"""Queries that populate, consume and monitor the change queue."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freshjoin.functions.labels import event_payload
from freshjoin.models import CHAIN
from freshjoin.models.changes import BATCH_SIZE, ROW_KEY
from freshjoin.plans.capture import (
    capture_missing_events,
    capture_writes,
    find_uncaptured_rows,
)
from freshjoin.plans.change_queue import StoredQueue, pending
from freshjoin.queries.shared_sql import (
    PENDING_EVENTS_SQL,
    build_chain_union_sql,
    build_valid_chain_writes_sql,
    build_utc_hour_sql,
)
from freshjoin.queries.timeline import NEXT_DAY, SNAPSHOT_AT
from freshjoin.reports import queue as queue_reports
from freshjoin.reports.forecast import HOURS_PER_WEEK, forecast_hourly_events
from freshjoin.sources.parquet import ParquetFolder
from freshjoin.streaming.runner import AVAILABLE_NOW
from freshjoin.streaming.totals import count_events
from freshjoin.warehouse import Warehouse

FORECAST_HOURS = 2 * HOURS_PER_WEEK
FORECAST_START = SNAPSHOT_AT - timedelta(hours=FORECAST_HOURS)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).events().read()


def _copy_queue(spark: SparkSession, data_dir: str) -> StoredQueue:
    queue = Warehouse.fresh(spark).queue()
    queue.events.replace(_read_events(spark, data_dir))
    return queue


_MAX_ID_SQL = "(SELECT COALESCE(MAX(id), 0) FROM change_queue)"

CAPTURED_EVENTS_SQL = f"""
SELECT {_MAX_ID_SQL} + ROW_NUMBER() OVER (ORDER BY write_id) AS id,
       source_table, pk_id, op, updated_at AS created_at,
       concat_ws(':', source_table, pk_id, op) AS payload
FROM {build_valid_chain_writes_sql()}
"""


def captured_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the chain write log into a copy of the queue and return the new events."""
    queue = _copy_queue(spark, data_dir)
    event_ids = capture_writes(
        CHAIN, ParquetFolder(spark, data_dir).writes(CHAIN).read(), queue
    )
    new_events = queue.read().filter(col("id") >= event_ids.start)
    return new_events.select(
        "id", *ROW_KEY, "op", "created_at", event_payload().alias("payload")
    )


ROWS_WITHOUT_EVENT_SQL = f"""
SELECT stored.source_table, stored.id,
       CASE WHEN COUNT(event.id) = 0 THEN 'no_event' ELSE 'newer_than_events' END AS problem,
       updated_at, MAX(created_at) AS last_event_at
FROM {build_chain_union_sql("chain")} stored
LEFT JOIN change_queue event ON event.source_table = stored.source_table AND pk_id = stored.id
GROUP BY stored.source_table, stored.id, updated_at
HAVING COUNT(*) FILTER (created_at >= updated_at) = 0
"""


def rows_without_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chain rows whose latest change has no event in the queue."""
    frames = ParquetFolder(spark, data_dir).tables(CHAIN).read()
    return find_uncaptured_rows(CHAIN, frames, _read_events(spark, data_dir))


RESTORED_EVENTS_SQL = f"""
SELECT {_MAX_ID_SQL} + ROW_NUMBER() OVER (ORDER BY lost.id, source_table) AS id,
       source_table, lost.id AS pk_id,
       CASE problem WHEN 'no_event' THEN 'INSERT' ELSE 'UPDATE' END AS op, updated_at AS created_at
FROM ({ROWS_WITHOUT_EVENT_SQL}) lost
"""


def restored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing events into a copy of the queue and return them."""
    queue = _copy_queue(spark, data_dir)
    event_ids = capture_missing_events(
        CHAIN, ParquetFolder(spark, data_dir).tables(CHAIN).read(), queue
    )
    return (
        queue.read()
        .filter(col("id") >= event_ids.start)
        .select("id", *ROW_KEY, "op", "created_at")
    )


ACKNOWLEDGED_QUEUE_SQL = f"""
SELECT id, source_table, pk_id, op, created_at,
       CASE WHEN in_batch THEN TIMESTAMPTZ '{NEXT_DAY}+00' ELSE processed_at END AS processed_at,
       CASE WHEN NOT in_batch THEN error END AS error, in_batch
FROM (SELECT *, id IN (SELECT id FROM {PENDING_EVENTS_SQL} ORDER BY id LIMIT 1000) AS in_batch
      FROM change_queue)
"""


def acknowledged_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledge the oldest pending batch and return all events; `in_batch` flags that batch."""
    queue = Warehouse.fresh(spark).consumer_of(ParquetFolder(spark, data_dir).events())
    queue.acknowledge(queue.next_batch(BATCH_SIZE), NEXT_DAY)
    events = queue.read().withColumn("in_batch", col("acknowledged_at").isNotNull())
    return events.drop("acknowledged_at")


COMPACTED_QUEUE_SQL = f"SELECT * EXCLUDE (in_batch) FROM ({ACKNOWLEDGED_QUEUE_SQL})"


def compacted_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledge one batch in a copy of the queue, compact the queue and return its events."""
    queue = _copy_queue(spark, data_dir)
    queue.acknowledge(queue.next_batch(BATCH_SIZE), NEXT_DAY)
    queue.compact()
    return queue.events.read()


CHANGED_ROWS_SQL = f"""
SELECT event.source_table, pk_id, COUNT(*) AS event_count, MIN(event.id) AS first_event_id,
       MAX(event.id) AS last_event_id, BOOL_OR(op = 'INSERT') AS has_insert,
       stored.id IS NOT NULL AS row_exists, parent_id, row_value, updated_at
FROM {PENDING_EVENTS_SQL} event
LEFT JOIN {build_chain_union_sql("chain")} stored
  ON stored.source_table = event.source_table AND stored.id = pk_id
GROUP BY ALL
"""


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row that has pending events, with its current values."""
    frames = ParquetFolder(spark, data_dir).tables(CHAIN).read()
    return queue_reports.summarize_changed_rows(
        CHAIN, frames, pending(_read_events(spark, data_dir))
    )


BACKLOG_SQL = f"""
SELECT event.source_table, COUNT(*) AS total_events, COUNT(waiting.id) AS pending_events,
       COUNT(DISTINCT waiting.pk_id) AS pending_rows, COUNT(waiting.error) AS error_events,
       MIN(waiting.id) AS next_event_id, MIN(waiting.created_at) AS oldest_pending_at
FROM change_queue event LEFT JOIN {PENDING_EVENTS_SQL} waiting ON waiting.id = event.id GROUP BY 1
"""


def backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and age of each source table's backlog."""
    return queue_reports.backlog(_read_events(spark, data_dir))


HOURLY_BACKLOG_SQL = f"""
SELECT hour_start, SUM(created)::BIGINT AS created_events,
       SUM(processed)::BIGINT AS processed_events,
       (SUM(SUM(created - processed)) OVER (ORDER BY hour_start))::BIGINT AS backlog
FROM (SELECT {build_utc_hour_sql("created_at")} AS hour_start, 1 AS created, 0 AS processed
      FROM change_queue
      UNION ALL SELECT {build_utc_hour_sql("processed_at")}, 0, 1 FROM change_queue)
WHERE hour_start IS NOT NULL GROUP BY hour_start
"""


def hourly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of created and processed events, with the running backlog."""
    return queue_reports.compute_hourly_backlog(_read_events(spark, data_dir))


OVERTAKEN_EVENTS_SQL = """
SELECT id, source_table, pk_id, processed_at,
       MIN(processed_at) OVER (ORDER BY id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
           AS overtaken_at
FROM change_queue
QUALIFY overtaken_at < COALESCE(processed_at, TIMESTAMPTZ 'infinity')
"""


def overtaken_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were still pending when an event with a higher id was processed."""
    return queue_reports.find_out_of_order_events(_read_events(spark, data_dir))


EVENT_RATES_SQL = f"""
SELECT {build_utc_hour_sql("created_at")} AS hour_start, source_table, COUNT(*) AS event_count,
       COUNT(*) FILTER (op = 'INSERT') AS insert_count,
       COUNT(*) FILTER (op = 'UPDATE') AS update_count, MAX(id) AS last_event_id
FROM change_queue GROUP BY 1, 2
"""


def streamed_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue and return the persisted event counts by hour and source table."""
    warehouse = Warehouse.fresh(spark)
    events = ParquetFolder(spark, data_dir).events().stream()
    rates = warehouse.event_rates()
    count_events(
        events, rates, warehouse.checkpoint("count_events"), AVAILABLE_NOW
    ).awaitTermination()
    return rates.read()


def estimated_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and approximate distinct row counts by table and date, and overall."""
    return queue_reports.estimate_daily_distinct_rows(_read_events(spark, data_dir))


def estimated_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the processing delay by table and date."""
    return queue_reports.estimate_daily_delay(_read_events(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly event volume for the two weeks before the snapshot."""
    return forecast_hourly_events(
        _read_events(spark, data_dir), FORECAST_START, FORECAST_HOURS
    )
