"""Sales metrics computed from order lines.

Revenue uses the exact decimal price. Sums ignore null quantities and prices but include negative
values (returns). A null city, category or date forms its own group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lit, row_number, when

from freshjoin.functions.time import floor_to_hour
from freshjoin.models import SHOP, Frames
from freshjoin.models.columns import LONG, REVENUE, required, make_schema
from freshjoin.operators.flatten import flatten

MEASURES = make_schema(
    required("line_count", LONG), required("units", LONG), required("revenue", REVENUE)
)


def build_sales_facts(frames: Frames) -> DataFrame:
    """Build the sales fact table: one row per order line, with its dimensions and measures."""
    return to_sales_facts(flatten(SHOP, frames), weight=lit(1))


def to_sales_facts(flattened: DataFrame, weight: Column) -> DataFrame:
    """Convert flattened rows to sales facts. A `weight` of -1 retracts the line from the totals."""
    placed_at = col("orders.created_at")
    quantity = col("order_items.quantity")
    revenue = quantity * col("order_items.price")
    return flattened.select(
        col("orders.id").alias("order_id"),
        col("customers.id").alias("customer_id"),
        col("products.id").alias("product_id"),
        col("products.name").alias("product_name"),
        "customers.city",
        "products.category",
        placed_at.cast("date").alias("order_date"),
        floor_to_hour(placed_at).alias("hour_start"),
        weight.alias("line_count"),
        (weight * quantity.cast(LONG)).alias("units"),
        when(weight > 0, revenue).otherwise(-revenue).alias("revenue"),
    )


def totals() -> list[Column]:
    """Return a sum expression for each field in `MEASURES`, with null sums coalesced to 0."""
    return [
        coalesce(F.sum(f.name), lit(0).cast(f.dataType)).alias(f.name) for f in MEASURES
    ]


def compute_daily_revenue(frames: Frames) -> DataFrame:
    """Return line, order and customer counts, units and revenue per order date and category.

    Each order has one customer, so a single sort is enough to count both at their first line. Two
    distinct counts would store every line in a hash table twice.
    """
    line_count, units, revenue = totals()
    window = Window.partitionBy("order_date", "category", "customer_id").orderBy(
        "order_id"
    )
    facts = build_sales_facts(frames).withColumn(
        "previous", lag("order_id").over(window)
    )
    order_count = expr("count_if(previous IS DISTINCT FROM order_id) AS order_count")
    customer_count = expr("count_if(previous IS NULL) AS customer_count")
    by_date_and_category = facts.groupBy("order_date", "category")
    return by_date_and_category.agg(
        line_count, order_count, customer_count, units, revenue
    )


def get_top_products_by_city(frames: Frames, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue in each city, breaking ties by lowest product id.

    Spark applies the rank limit before the window shuffle, so a large city's rows are not all sent
    to one task.
    """
    sales = (
        build_sales_facts(frames)
        .groupBy("city", "product_id", "product_name")
        .agg(*totals())
    )
    rank_window = Window.partitionBy("city").orderBy(desc("revenue"), "product_id")
    return (
        sales.withColumn("city_rank", row_number().over(rank_window))
        .filter(col("city_rank") <= top_n)
        .select("city", "city_rank", "product_id", "product_name", "units", "revenue")
    )
