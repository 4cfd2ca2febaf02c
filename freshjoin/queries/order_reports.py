"""Order sync diagnostics: which lines are synced and why, and which rows are dropped."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.models import SHOP
from freshjoin.plans.order_sync import summarize_changes
from freshjoin.queries.shared_sql import build_order_lines_sql, build_max_updated_at_sql
from freshjoin.queries.timeline import LAST_SYNC_AT
from freshjoin.reports import orders
from freshjoin.sources.parquet import ParquetFolder

_FLAGGED_LINES = f"""(
    SELECT *, (item_at > TIMESTAMP '{LAST_SYNC_AT}') IS TRUE AS item_changed,
              (order_at > TIMESTAMP '{LAST_SYNC_AT}') IS TRUE AS order_changed,
              (customer_at > TIMESTAMP '{LAST_SYNC_AT}') IS TRUE AS customer_changed,
              (product_at > TIMESTAMP '{LAST_SYNC_AT}') IS TRUE AS product_changed
    FROM {build_order_lines_sql("shop")})"""

CHANGE_CAUSES_SQL = f"""
SELECT item_changed, order_changed, customer_changed, product_changed,
       COUNT(*) AS line_count, COUNT(DISTINCT order_id) AS order_count
FROM {_FLAGGED_LINES} GROUP BY ALL
"""


def change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines and orders, grouped by which tables changed since the last sync."""
    frames = ParquetFolder(spark, data_dir).tables(SHOP).read()
    return orders.count_change_causes(frames, LAST_SYNC_AT)


CHANGE_FANOUT_SQL = f"""
WITH lines AS {_FLAGGED_LINES}
SELECT 'customers' AS source_table, id, COUNT(order_id) AS line_count,
       COUNT(DISTINCT order_id) AS order_count,
       COUNT(*) FILTER (NOT (item_changed OR order_changed OR product_changed)) AS sole_cause_count
FROM shop_customers LEFT JOIN lines ON customer_id = id
WHERE updated_at > TIMESTAMP '{LAST_SYNC_AT}' GROUP BY id
UNION ALL
SELECT 'products', id, COUNT(order_id), COUNT(DISTINCT order_id),
       COUNT(*) FILTER (NOT (item_changed OR order_changed OR customer_changed))
FROM shop_products LEFT JOIN lines ON product_id = id
WHERE updated_at > TIMESTAMP '{LAST_SYNC_AT}' GROUP BY id
"""


def change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines to resync for each changed customer or product."""
    frames = ParquetFolder(spark, data_dir).tables(SHOP).read()
    return orders.compute_change_fanout(frames, LAST_SYNC_AT)


JOIN_LOSSES_SQL = """
SELECT 'order_items' AS source_table, i.id,
       CASE WHEN i.order_id IS NULL THEN 'null_order' WHEN o.id IS NULL THEN 'missing_order'
            WHEN o.customer_id IS NULL THEN 'null_customer'
            WHEN c.id IS NULL THEN 'missing_customer'
            WHEN i.product_id IS NULL THEN 'null_product' ELSE 'missing_product' END AS reason
FROM shop_order_items i
LEFT JOIN shop_orders o ON i.order_id = o.id
LEFT JOIN shop_customers c ON o.customer_id = c.id
LEFT JOIN shop_products p ON i.product_id = p.id
WHERE c.id IS NULL OR p.id IS NULL
UNION ALL
SELECT 'orders', o.id, 'no_items'
FROM shop_orders o ANTI JOIN shop_order_items i ON i.order_id = o.id
"""


def join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items and orders dropped by the four-table join, with the reason for each."""
    return orders.find_unmatched_rows(
        ParquetFolder(spark, data_dir).tables(SHOP).read()
    )


LOOKBACK_TRADEOFF_SQL = f"""
WITH upserts AS (
    SELECT DISTINCT * FROM shop_writes
    WHERE op IN ('INSERT', 'UPDATE') AND pk_id IS NOT NULL
      AND source_table IN ('customers', 'products', 'orders', 'order_items')),
options AS (
    SELECT unnest([1, 6, 24, 72, 168]) AS lookback_hours, {build_max_updated_at_sql("shop")} AS newest)
SELECT lookback_hours, safe_writes, (SELECT COUNT(*) FROM upserts) - safe_writes AS writes_at_risk,
       lines_resent
FROM options,
     (SELECT COUNT(*) AS safe_writes FROM upserts
      WHERE updated_at > sent_at - to_hours(lookback_hours)),
     (SELECT COUNT(*) AS lines_resent FROM {build_order_lines_sql("shop")}
      WHERE changed_at > newest - to_hours(lookback_hours))
"""


def lookback_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lookback windows from one hour to one week by writes covered and lines resynced."""
    inputs = ParquetFolder(spark, data_dir)
    frames = inputs.tables(SHOP).read()
    cursor = summarize_changes(frames).newest
    return orders.compare_lookbacks(frames, inputs.writes(SHOP).read(), cursor)
