"""Build and incrementally maintain the chain's joined view."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from freshjoin.models import CHAIN
from freshjoin.plans.in_catalog import CatalogChain
from freshjoin.plans.joined import build_change_feed, rebuild
from freshjoin.plans.view_maintenance import (
    follow_writes,
    follow_writes_and_deletes,
    ingest,
    start_from,
    status,
)
from freshjoin.queries.edits import UPDATED_CHAIN_SQL, WRITE_VERDICTS_SQL
from freshjoin.queries.shared_sql import (
    PENDING_EVENTS_SQL,
    VIEW_FIELDS,
    build_chain_after_writes_sql,
    build_impact_predicate,
    build_view_sql,
)
from freshjoin.queries.timeline import AFTER_WRITES, NEXT_DAY, SNAPSHOT_AT
from freshjoin.reports.impact import add_event_counts
from freshjoin.runtime import get_shared_folder, make_unique_name
from freshjoin.sizes import estimate_bucket_count
from freshjoin.sources.parquet import ParquetFolder
from freshjoin.streaming.maintenance import apply_write_stream, process_event_stream
from freshjoin.streaming.runner import AVAILABLE_NOW
from freshjoin.warehouse import Warehouse

REBUILT_VIEW_SQL = (
    f"SELECT *, TIMESTAMPTZ '{NEXT_DAY}+00' AS synced_at FROM {build_view_sql('chain')}"
)


def rebuilt_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored view after two daily rebuilds; the second fully overwrites the first."""
    source = ParquetFolder(spark, data_dir).tables(CHAIN)
    view = Warehouse.fresh(spark).view()
    for run_at in (SNAPSHOT_AT, NEXT_DAY):
        rebuild(source, view, run_at)
    return view.read()


STATUS_SQL = f"""
SELECT 'a' AS item, COUNT(*) AS row_count FROM chain_a
UNION ALL SELECT 'b', COUNT(*) FROM chain_b UNION ALL SELECT 'c', COUNT(*) FROM chain_c
UNION ALL SELECT 'd', COUNT(*) FROM chain_d UNION ALL SELECT 'e', COUNT(*) FROM chain_e
UNION ALL SELECT 'view', COUNT(*) FROM {build_view_sql("chain")}
UNION ALL SELECT 'queue_total', COUNT(*) FROM change_queue
UNION ALL SELECT 'queue_pending', COUNT(*) FROM {PENDING_EVENTS_SQL}
"""


def status_after_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the chain tables, the rebuilt view and the queue."""
    warehouse = Warehouse.fresh(spark)
    inputs = ParquetFolder(spark, data_dir)
    rebuild(inputs.tables(CHAIN), warehouse.view(), SNAPSHOT_AT)
    return status(
        inputs.tables(CHAIN), warehouse.view(), warehouse.consumer_of(inputs.events())
    )


VIEW_AFTER_WRITES_SQL = f"""
WITH {build_chain_after_writes_sql()},
refreshed AS (SELECT * FROM {build_view_sql("new")} WHERE {build_impact_predicate("usable")})
SELECT *, TIMESTAMPTZ '{AFTER_WRITES}+00' AS synced_at FROM refreshed
UNION ALL
SELECT *, TIMESTAMPTZ '{SNAPSHOT_AT}+00' FROM {build_view_sql("chain")} ANTI JOIN refreshed USING (e_id)
"""


def view_after_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view after propagating the write log's upserts through the tables and queue."""
    warehouse = Warehouse.fresh(spark)
    inputs = ParquetFolder(spark, data_dir)
    chain = warehouse.replica(CHAIN)
    view = warehouse.view()
    start_from(inputs.tables(CHAIN), chain, view, SNAPSHOT_AT)
    follow_writes(
        chain, view, warehouse.queue(), inputs.writes(CHAIN).read(), AFTER_WRITES
    )
    return view.read()


VIEW_AFTER_DELETES_SQL = f"""
WITH {build_chain_after_writes_sql(deletes=True)}
SELECT *, CASE WHEN {build_impact_predicate("usable")} THEN TIMESTAMPTZ '{AFTER_WRITES}+00'
               ELSE TIMESTAMPTZ '{SNAPSHOT_AT}+00' END AS synced_at
FROM {build_view_sql("new")}
"""


def view_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view after applying the write log's upserts and cascading deletes."""
    warehouse = Warehouse.fresh(spark)
    inputs = ParquetFolder(spark, data_dir)
    chain = warehouse.replica(CHAIN)
    view = warehouse.view()
    start_from(inputs.tables(CHAIN), chain, view, SNAPSHOT_AT)
    follow_writes_and_deletes(chain, view, inputs.writes(CHAIN).read(), AFTER_WRITES)
    return view.read()


VIEW_CHANGES_SQL = f"""
WITH {build_chain_after_writes_sql()}, earlier AS {build_view_sql("chain")}, later AS {build_view_sql("new")}
SELECT *, 1::BIGINT AS weight FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, -1 FROM (FROM earlier EXCEPT FROM later)
"""


def view_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of view rows removed and added by the write log's upserts."""
    inputs = ParquetFolder(spark, data_dir)
    return build_change_feed(
        CHAIN, inputs.tables(CHAIN).read(), inputs.writes(CHAIN).read()
    )


STREAMED_VIEW_SQL = f"WITH {build_chain_after_writes_sql()} SELECT {VIEW_FIELDS} FROM {build_view_sql('new')}"


def view_after_write_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view after consuming the write log as a stream."""
    warehouse = Warehouse.fresh(spark)
    inputs = ParquetFolder(spark, data_dir)
    apply_write_stream(
        inputs.writes(CHAIN).stream(),
        inputs.tables(CHAIN),
        warehouse.replica(CHAIN),
        warehouse.view(),
        warehouse.checkpoint("follow_chain"),
        AVAILABLE_NOW,
    ).awaitTermination()
    return warehouse.view().read()


IMPACTED_VIEW_ROWS_SQL = f"""
WITH pending AS {PENDING_EVENTS_SQL} SELECT * FROM {build_view_sql("chain")} WHERE {build_impact_predicate("pending")}
"""


def view_after_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows written to an initially empty view by consuming the queue as a stream."""
    warehouse = Warehouse.fresh(spark)
    inputs = ParquetFolder(spark, data_dir)
    process_event_stream(
        inputs.events().stream(),
        inputs.tables(CHAIN),
        warehouse.view(),
        warehouse.consumer_of(inputs.events()),
        warehouse.checkpoint("listen"),
        AVAILABLE_NOW,
    ).awaitTermination()
    return warehouse.view().read()


_EVENTS_PER_ROW = " + ".join(
    f"(SELECT COUNT(*) FROM events WHERE source_table = '{name}' AND pk_id = {name}_id)"
    for name in CHAIN.table_names
)
_ACCEPTED_WRITES = f"""(FROM chain_writes WHERE write_id IN (
    SELECT write_id FROM ({WRITE_VERDICTS_SQL}) WHERE verdict = 'accepted'))"""

INGESTED_VIEW_SQL = f"""
WITH {build_chain_after_writes_sql(deletes=True, writes=_ACCEPTED_WRITES)},
events AS (FROM usable WHERE op <> 'DELETE')
SELECT {VIEW_FIELDS},
       CASE WHEN event_count > 0 THEN TIMESTAMPTZ '{AFTER_WRITES}+00'
            ELSE TIMESTAMPTZ '{SNAPSHOT_AT}+00' END AS synced_at, event_count
FROM (SELECT *, {_EVENTS_PER_ROW} AS event_count FROM {build_view_sql("new")})
"""


def ingested_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, apply, enqueue and drain the writes; return the view with per-row event counts."""
    warehouse = Warehouse.fresh(spark)
    inputs = ParquetFolder(spark, data_dir)
    chain = warehouse.replica(CHAIN)
    view = warehouse.view()
    queue = warehouse.queue()
    start_from(inputs.tables(CHAIN), chain, view, SNAPSHOT_AT)
    writes = inputs.writes(CHAIN).read()
    ingest(chain, view, queue, warehouse.refused_writes(), writes, AFTER_WRITES)
    return add_event_counts(view.read(), queue.events.read())


_DRAINED_AT = AFTER_WRITES + timedelta(days=1)
_UPDATED_TABLES = ",".join(f"""new_{table.name}({", ".join(table.schema.names)}) AS (
    SELECT id, {", ".join(table.log_columns.values())} FROM updated
    WHERE source_table = '{table.name}')""" for table in CHAIN.tables)

CATALOG_VIEW_SQL = f"""
WITH updated AS ({UPDATED_CHAIN_SQL}), {_UPDATED_TABLES},
events AS (
    SELECT source_table, pk_id FROM {PENDING_EVENTS_SQL}
    UNION ALL SELECT source_table, pk_id FROM chain_writes
    WHERE op = 'UPDATE' AND row_value IS NOT NULL)
SELECT *, CASE WHEN {build_impact_predicate("events")} THEN TIMESTAMPTZ '{_DRAINED_AT}+00'
               ELSE TIMESTAMPTZ '{SNAPSHOT_AT}+00' END AS synced_at
FROM {build_view_sql("new")}
"""


def view_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `joined_view` from the catalog after a load, a rebuild, updates and a queue drain."""
    inputs = ParquetFolder(spark, data_dir)
    database = make_unique_name("catalog")
    chain = CatalogChain(spark, database)
    frames = inputs.tables(CHAIN).read()
    chain.set_up(
        f"{get_shared_folder(spark)}/{database}",
        estimate_bucket_count(frames[CHAIN.leaf.name]),
    )
    chain.load(frames, inputs.events().read())
    chain.rebuild(SNAPSHOT_AT)
    chain.update_texts(inputs.writes(CHAIN).read(), AFTER_WRITES)
    chain.drain(_DRAINED_AT)
    return spark.table(f"{database}.{CHAIN.joined_name}")
