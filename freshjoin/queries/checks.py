"""Data integrity checks for both models, their write logs and the change queue."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.models import CHAIN, MODELS, SHOP
from freshjoin.operators.merge import union_all
from freshjoin.reports import checks
from freshjoin.sources.parquet import ParquetFolder

_COMBINED_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{model.full_name(name)}' AS table_name, id, NULL::BIGINT AS write_id
    FROM {model.full_name(name)}
    UNION ALL SELECT DISTINCT '{model.full_name(name)}', pk_id, write_id
    FROM {model.write_log_name} WHERE op = 'INSERT' AND source_table = '{name}'"""
    for model in MODELS.values()
    for name in model.table_names
)

KEY_CONFLICTS_SQL = f"""
SELECT table_name, id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem,
       COUNT(*) AS copies, MAX(write_id) AS last_write_id
FROM ({_COMBINED_KEYS_SQL}) GROUP BY table_name, id HAVING id IS NULL OR COUNT(*) > 1
"""


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would be duplicated or null after applying the logged inserts."""
    inputs = ParquetFolder(spark, data_dir)
    return union_all(
        checks.find_primary_key_conflicts(
            m, inputs.tables(m).read(), inputs.writes(m).read()
        )
        for m in MODELS.values()
    )


MISSING_VALUES_SQL = """
WITH upserts AS (
    SELECT DISTINCT * FROM chain_writes
    WHERE op IN ('INSERT', 'UPDATE') AND source_table IN ('a', 'b', 'c', 'd', 'e'))
SELECT 'shop_customers' AS table_name, id AS row_id, 'name' AS column_name
FROM shop_customers WHERE name IS NULL
UNION ALL SELECT 'shop_customers', id, 'city' FROM shop_customers WHERE city IS NULL
UNION ALL SELECT 'shop_products', id, 'name' FROM shop_products WHERE name IS NULL
UNION ALL SELECT 'shop_products', id, 'category' FROM shop_products WHERE category IS NULL
UNION ALL SELECT 'shop_orders', id, 'created_at' FROM shop_orders WHERE created_at IS NULL
UNION ALL SELECT 'shop_order_items', id, 'quantity' FROM shop_order_items WHERE quantity IS NULL
UNION ALL SELECT 'shop_order_items', id, 'price' FROM shop_order_items WHERE price IS NULL
UNION ALL SELECT 'chain_writes', write_id, 'pk_id' FROM upserts WHERE pk_id IS NULL
UNION ALL SELECT 'chain_writes', write_id, 'row_value' FROM upserts WHERE row_value IS NULL
UNION ALL SELECT 'chain_writes', write_id, 'parent_id' FROM upserts
          WHERE parent_id IS NULL AND source_table <> 'a'
"""


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in columns required by the analytics table or a chain table."""
    inputs = ParquetFolder(spark, data_dir)
    shop_nulls = checks.find_nulls_in_shop(inputs.tables(SHOP).read())
    return shop_nulls.unionByName(
        checks.find_nulls_in_writes(CHAIN, inputs.writes(CHAIN).read())
    )


BAD_VALUES_SQL = """
SELECT 'change_queue' AS table_name, id AS row_id, 'source_table' AS column_name,
       source_table AS bad_value
FROM change_queue WHERE source_table NOT IN ('a', 'b', 'c', 'd', 'e')
UNION SELECT 'change_queue', id, 'op', op FROM change_queue WHERE op NOT IN ('INSERT', 'UPDATE')
UNION SELECT 'chain_writes', write_id, 'source_table', source_table FROM chain_writes
      WHERE source_table NOT IN ('a', 'b', 'c', 'd', 'e')
UNION SELECT 'chain_writes', write_id, 'op', op FROM chain_writes
      WHERE op NOT IN ('INSERT', 'UPDATE', 'DELETE')
UNION SELECT 'shop_writes', write_id, 'source_table', source_table FROM shop_writes
      WHERE source_table NOT IN ('customers', 'products', 'orders', 'order_items')
UNION SELECT 'shop_writes', write_id, 'op', op FROM shop_writes
      WHERE op NOT IN ('INSERT', 'UPDATE', 'DELETE')
UNION SELECT 'shop_writes', write_id, 'quantity', quantity::VARCHAR FROM shop_writes
      WHERE quantity < 0
UNION SELECT 'shop_orders', id, 'id', id::VARCHAR FROM shop_orders WHERE id < 0 OR id > 4294967295
UNION SELECT 'shop_order_items', id, 'quantity', quantity::VARCHAR FROM shop_order_items
      WHERE quantity < 0
"""


def bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside their allowed set or unsigned integer range."""
    inputs = ParquetFolder(spark, data_dir)
    return union_all(
        [
            checks.find_invalid_queue_values(inputs.events().read()),
            checks.find_invalid_shop_values(inputs.tables(SHOP).read()),
            *(
                checks.find_invalid_write_values(m, inputs.writes(m).read())
                for m in MODELS.values()
            ),
        ]
    )


ORPHANS_SQL = " UNION ALL ".join(
    f"""SELECT '{model.full_name(table.name)}' AS table_name, id AS row_id,
           '{key.column}' AS column_name, {key.column} AS missing_id
    FROM {model.full_name(table.name)}
    WHERE {key.column} IS NOT NULL
      AND {key.column} NOT IN (SELECT id FROM {model.full_name(key.parent)})"""
    for model in MODELS.values()
    for table in model.tables
    for key in table.foreign_keys
)


def orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose foreign key references a missing parent."""
    inputs = ParquetFolder(spark, data_dir)
    return union_all(
        checks.missing_parents(m, inputs.tables(m).read()) for m in MODELS.values()
    )


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that occur in at least 1% of a table's rows, with estimated counts."""
    inputs = ParquetFolder(spark, data_dir)
    return union_all(
        checks.find_hot_keys(m, inputs.tables(m).read()) for m in MODELS.values()
    )
