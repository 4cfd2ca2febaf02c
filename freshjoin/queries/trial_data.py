"""Generate test data by seeding stored copies of the tables or by sampling the tables."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from freshjoin.models import CHAIN, SHOP
from freshjoin.operators.ordered import collect_table_stats
from freshjoin.operators.writes import union_tables
from freshjoin.plans.samples import sample_each_table, sample_whole_subtrees
from freshjoin.plans.seed import filter_by_ids, seed_chain, seed_dimensions, seed_orders
from freshjoin.queries.timeline import SNAPSHOT_AT
from freshjoin.sources.parquet import ParquetFolder
from freshjoin.warehouse import Warehouse

SEED = 42
SAMPLE_ROWS = 1_000
SAMPLE_FRACTION = Fraction(1, 10)

SEEDED_CHAIN_SQL = f"""
WITH roots AS (SELECT ROW_NUMBER() OVER () - 1 AS i FROM chain_a),
paths AS (
    SELECT i, j, (SELECT COALESCE(MAX(id), 0) FROM chain_a) + i + 1 AS a,
           (SELECT COALESCE(MAX(id), 0) FROM chain_b) + 2 * i + j + 1 AS b,
           (SELECT COALESCE(MAX(id), 0) FROM chain_c) + 2 * i + j + 1 AS c,
           (SELECT COALESCE(MAX(id), 0) FROM chain_d) + 2 * i + j + 1 AS d,
           (SELECT COALESCE(MAX(id), 0) FROM chain_e) + 2 * i + j + 1 AS e
    FROM (SELECT i, unnest([0, 1]) AS j FROM roots))
SELECT *, TIMESTAMPTZ '{SNAPSHOT_AT}+00' AS updated_at FROM (
    SELECT 'a' AS source_table, a AS id, NULL::BIGINT AS parent_id, 'a_' || i AS row_value
    FROM paths WHERE j = 0
    UNION ALL SELECT 'b', b, a, 'b_' || a || '_' || j FROM paths
    UNION ALL SELECT 'c', c, b, 'c_' || b FROM paths
    UNION ALL SELECT 'd', d, c, 'd_' || c FROM paths
    UNION ALL SELECT 'e', e, d, 'e_' || d FROM paths)
"""


def seeded_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double the number of roots in the chain and return all inserted rows."""
    warehouse = Warehouse.fresh(spark)
    chain = warehouse.copy_of(ParquetFolder(spark, data_dir).tables(CHAIN))
    ids = seed_chain(
        chain, warehouse.queue(), SNAPSHOT_AT, roots=chain.read(["a"])["a"].count()
    )
    return union_tables(CHAIN, filter_by_ids(chain.read(), ids))


def seeded_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double the number of customers and products and return the inserted rows."""
    table_names = ["customers", "products"]
    shop = Warehouse.fresh(spark).copy_of(
        ParquetFolder(spark, data_dir).tables(SHOP), table_names
    )
    row_counts = {
        name: stats.rows
        for name, stats in collect_table_stats(shop.read(table_names)).items()
    }
    ids = seed_dimensions(shop, SNAPSHOT_AT, SEED, **row_counts)
    return union_tables(SHOP, filter_by_ids(shop.read(ids), ids))


def seeded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double the number of orders and return the inserted items joined to their orders."""
    shop = Warehouse.fresh(spark).copy_of(ParquetFolder(spark, data_dir).tables(SHOP))
    ids = seed_orders(
        shop, SNAPSHOT_AT, SEED, orders=shop.read(["orders"])["orders"].count()
    )
    inserted = filter_by_ids(shop.read(ids), ids)
    items = inserted["order_items"].withColumnRenamed("id", "order_item_id")
    return items.join(
        inserted["orders"].withColumnRenamed("id", "order_id"), "order_id"
    ).select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "price",
        "created_at",
    )


def sampled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of each chain table."""
    frames = ParquetFolder(spark, data_dir).tables(CHAIN).read()
    return union_tables(CHAIN, sample_each_table(frames, SAMPLE_ROWS, SEED))


def sampled_subtrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the roots with all their descendants, also saving them as a separate chain."""
    frames = ParquetFolder(spark, data_dir).tables(CHAIN).read()
    target = ParquetFolder(spark, Warehouse.fresh(spark).path("sample"))
    sample = sample_whole_subtrees(CHAIN, frames, SAMPLE_FRACTION, SEED, target)
    return union_tables(CHAIN, sample, "root_id").withColumnRenamed("root_id", "a_id")
