"""Sales reports and incrementally maintained sales aggregates."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.models import SHOP
from freshjoin.queries.shared_sql import (
    SALES_TOTALS,
    build_order_lines_sql,
    build_shop_after_writes_sql,
)
from freshjoin.reports.sales import (
    compute_daily_revenue,
    build_sales_facts,
    get_top_products_by_city,
)
from freshjoin.sources.parquet import ParquetFolder
from freshjoin.streaming.runner import AVAILABLE_NOW
from freshjoin.streaming.totals import aggregate_sales
from freshjoin.warehouse import Warehouse

DAILY_REVENUE_SQL = f"""
SELECT order_date, category, line_count, order_count, customer_count, units, revenue
FROM (
    SELECT created_at::DATE AS order_date, category, {SALES_TOTALS},
           COUNT(DISTINCT order_id) AS order_count, COUNT(DISTINCT customer_id) AS customer_count
    FROM {build_order_lines_sql("shop")} GROUP BY 1, 2)
"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by order date and product category."""
    return compute_daily_revenue(ParquetFolder(spark, data_dir).tables(SHOP).read())


TOP_PRODUCTS_SQL = f"""
SELECT city,
       (ROW_NUMBER() OVER (PARTITION BY city ORDER BY revenue DESC, product_id))::INT AS city_rank,
       product_id, product_name, units, revenue
FROM (SELECT city, product_id, product_name, {SALES_TOTALS}
      FROM {build_order_lines_sql("shop")} GROUP BY 1, 2, 3)
QUALIFY city_rank <= 10
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each city."""
    return get_top_products_by_city(ParquetFolder(spark, data_dir).tables(SHOP).read())


UPDATED_TOTALS_SQL = f"""
WITH {build_shop_after_writes_sql("new")},
earlier AS (SELECT city, category, {SALES_TOTALS} FROM {build_order_lines_sql("shop")} GROUP BY 1, 2),
later AS (SELECT city, category, {SALES_TOTALS} FROM {build_order_lines_sql("new")} GROUP BY 1, 2)
SELECT COALESCE(l.city, e.city) AS city, COALESCE(l.category, e.category) AS category,
       COALESCE(l.line_count, 0) AS line_count, COALESCE(l.units, 0) AS units,
       COALESCE(l.revenue, 0) AS revenue,
       COALESCE(l.revenue, 0) - COALESCE(e.revenue, 0) AS revenue_change
FROM earlier e FULL JOIN later l
  ON e.city IS NOT DISTINCT FROM l.city AND e.category IS NOT DISTINCT FROM l.category
"""


def updated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted totals by city and category, updated incrementally from the write log."""
    inputs = ParquetFolder(spark, data_dir)
    totals = Warehouse.fresh(spark).sales_by_city()
    snapshot = inputs.tables(SHOP).read()
    totals.add(build_sales_facts(snapshot), batch_no=0)
    totals.add_writes(snapshot, inputs.writes(SHOP).read(), batch_no=1)
    return totals.read_with_change(batch_no=1)


HOURLY_TOTALS_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour_start, category, {SALES_TOTALS}
FROM {build_order_lines_sql("shop")} GROUP BY 1, 2
"""


def streamed_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order items and return the persisted sales totals by hour and category."""
    warehouse = Warehouse.fresh(spark)
    source = ParquetFolder(spark, data_dir).tables(SHOP)
    items = source.tables["order_items"].stream()
    totals = warehouse.sales_by_hour()
    checkpoint = warehouse.checkpoint("total_sales")
    aggregate_sales(items, source, totals, checkpoint, AVAILABLE_NOW).awaitTermination()
    return totals.read()
