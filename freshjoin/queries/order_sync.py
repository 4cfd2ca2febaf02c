"""Load the analytics table from the shop tables using batch polling or streaming."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from freshjoin.models import SHOP
from freshjoin.operators.flatten import build_wide_table
from freshjoin.operators.merge import union_with_label
from freshjoin.plans.analytics import LINE_COLUMNS
from freshjoin.plans.order_sync import preview_sync, sync_orders
from freshjoin.plans.strict_target import ValidatingSink
from freshjoin.queries.shared_sql import (
    LINE_FIELDS,
    build_order_lines_sql,
    build_shop_after_writes_sql,
)
from freshjoin.queries.timeline import LAST_SYNC_AT, SNAPSHOT_AT
from freshjoin.sources.parquet import ParquetFolder
from freshjoin.streaming.intake import land_writes
from freshjoin.streaming.maintenance import apply_write_stream
from freshjoin.streaming.order_lines import join_order_streams
from freshjoin.streaming.runner import AVAILABLE_NOW
from freshjoin.warehouse import Warehouse

FIRST_LOAD_SQL = f"""
SELECT {LINE_FIELDS}, TIMESTAMP '{SNAPSHOT_AT}' AS synced_at
FROM {build_order_lines_sql("shop")} WHERE changed_at > TIMESTAMP '1970-01-01'
"""


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial order sync, with no saved cursor, and return the analytics table."""
    warehouse = Warehouse.fresh(spark)
    source = ParquetFolder(spark, data_dir).tables(SHOP)
    sync_orders(source, warehouse.analytics(), warehouse.sync_state(), SNAPSHOT_AT)
    return warehouse.analytics().history().select(LINE_COLUMNS)


CHANGED_LINES_SQL = f"""
SELECT {LINE_FIELDS}, TIMESTAMP '{SNAPSHOT_AT}' AS synced_at
FROM {build_order_lines_sql("shop")} WHERE changed_at > TIMESTAMP '{LAST_SYNC_AT}'
"""


def sync_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that a sync from a saved cursor would append, without writing them."""
    source = ParquetFolder(spark, data_dir).tables(SHOP)
    state = Warehouse.fresh(spark).sync_state()
    state.set_cursor(str(LAST_SYNC_AT))
    return preview_sync(source, state, SNAPSHOT_AT).select(LINE_COLUMNS)


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines appended by two incremental syncs an hour apart; the second adds none."""
    warehouse = Warehouse.fresh(spark)
    source = ParquetFolder(spark, data_dir).tables(SHOP)
    warehouse.sync_state().set_cursor(str(LAST_SYNC_AT))
    for run_at in (SNAPSHOT_AT, SNAPSHOT_AT + timedelta(hours=1)):
        sync_orders(source, warehouse.analytics(), warehouse.sync_state(), run_at)
    return warehouse.analytics().history().select(LINE_COLUMNS)


CHECKED_LINES_SQL = f"""
SELECT order_item_id, order_id,
       CASE WHEN bad_columns = '' THEN 'analytics' ELSE 'quarantine' END AS destination, bad_columns
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN order_id NOT BETWEEN 0 AND 4294967295 THEN 'order_id' END,
        CASE WHEN customer_name IS NULL THEN 'customer_name' END,
        CASE WHEN city IS NULL THEN 'city' END,
        CASE WHEN product_name IS NULL THEN 'product_name' END,
        CASE WHEN category IS NULL THEN 'category' END,
        CASE WHEN COALESCE(quantity, -1) NOT BETWEEN 0 AND 4294967295 THEN 'quantity' END,
        CASE WHEN price IS NULL THEN 'price' END,
        CASE WHEN COALESCE(epoch(created_at), -1) NOT BETWEEN 0 AND 4294967295 THEN 'created_at' END
    ) AS bad_columns
    FROM {build_order_lines_sql("shop")})
"""


def checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all lines with schema validation and return their destinations and invalid columns."""
    warehouse = Warehouse.fresh(spark)
    frames = ParquetFolder(spark, data_dir).tables(SHOP).read()
    analytics = warehouse.analytics()
    quarantine = warehouse.refused_lines()
    ValidatingSink(analytics, quarantine).append(
        build_wide_table(SHOP, frames, SNAPSHOT_AT)
    )
    outputs = {"analytics": analytics.read(), "quarantine": quarantine.read()}
    routed_lines = union_with_label(outputs, "destination").fillna({"bad_columns": ""})
    return routed_lines.select(
        "order_item_id", "order_id", "destination", "bad_columns"
    )


LINES_AFTER_WRITES_SQL = f"""
WITH {build_shop_after_writes_sql("new")} SELECT {LINE_FIELDS} FROM {build_order_lines_sql("new")}
"""


def sync_write_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log as a stream and return the current order lines."""
    warehouse = Warehouse.fresh(spark)
    inputs = ParquetFolder(spark, data_dir)
    apply_write_stream(
        inputs.writes(SHOP).stream(),
        inputs.tables(SHOP),
        warehouse.replica(SHOP),
        warehouse.analytics(),
        warehouse.checkpoint("follow_shop"),
        AVAILABLE_NOW,
    ).awaitTermination()
    return warehouse.analytics().read().select(LINE_COLUMNS)


ALL_LINES_SQL = f"SELECT {LINE_FIELDS} FROM {build_order_lines_sql('shop')}"


def lines_from_two_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream join of orders and items and return the persisted order lines."""
    warehouse = Warehouse.fresh(spark)
    tables = ParquetFolder(spark, data_dir).tables(SHOP).tables
    join_order_streams(
        tables["orders"].stream(),
        tables["order_items"].stream(),
        tables["customers"],
        tables["products"],
        warehouse.analytics(),
        warehouse.checkpoint("join_order_streams"),
        AVAILABLE_NOW,
    ).awaitTermination()
    return warehouse.analytics().read().select(LINE_COLUMNS)


LANDED_WRITES_SQL = """
SELECT DISTINCT write_id,
       CASE WHEN source_table IN ('customers', 'products', 'orders', 'order_items')
                 AND (op = 'INSERT' OR op IN ('UPDATE', 'DELETE') AND pk_id IS NOT NULL)
            THEN source_table ELSE 'quarantine' END AS destination,
       source_table, op, pk_id, sent_at
FROM shop_writes
"""


def landed_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the write log into the landing zone and return each write with its destination."""
    warehouse = Warehouse.fresh(spark)
    writes = ParquetFolder(spark, data_dir).writes(SHOP).stream()
    landing = warehouse.landing(SHOP)
    land_writes(
        writes, landing, warehouse.checkpoint("land_shop"), AVAILABLE_NOW
    ).awaitTermination()
    return landing.read().select(
        "write_id", "destination", "source_table", "op", "pk_id", "sent_at"
    )
