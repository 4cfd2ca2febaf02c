"""Apply the write logs to replicas of the source tables, one type of DML operation at a time."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.models import CHAIN, SHOP
from freshjoin.operators.writes import union_tables
from freshjoin.plans import edits
from freshjoin.plans.checked_load import validate_and_load
from freshjoin.plans.subtrees import insert_subtrees
from freshjoin.queries.shared_sql import DESCENDANTS_CTE, build_chain_union_sql
from freshjoin.queries.timeline import AFTER_WRITES
from freshjoin.sources.parquet import ParquetFolder
from freshjoin.warehouse import Warehouse

_SHOP_IDS = (
    "("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS source_table, id AS pk_id FROM shop_{name}"
        for name in SHOP.table_names
    )
    + ")"
)

ASSIGNED_IDS_SQL = f"""
WITH highest AS (
    SELECT source_table, COALESCE(MAX(pk_id), 0) AS id
    FROM (FROM {_SHOP_IDS} UNION ALL SELECT source_table, pk_id FROM shop_writes) GROUP BY 1)
SELECT write_id, source_table,
       highest.id + ROW_NUMBER() OVER (PARTITION BY source_table ORDER BY write_id) AS new_id,
       CASE WHEN source_table = 'orders' THEN COALESCE(created_at, TIMESTAMP '{AFTER_WRITES}') END
           AS created_at,
       COALESCE(updated_at, TIMESTAMP '{AFTER_WRITES}') AS updated_at
FROM (SELECT DISTINCT * FROM shop_writes) JOIN highest USING (source_table)
WHERE op = 'INSERT' AND pk_id IS NULL
  AND source_table IN ('customers', 'products', 'orders', 'order_items')
"""


def assigned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and default timestamps assigned to shop inserts without a primary key."""
    inputs = ParquetFolder(spark, data_dir)
    shop = Warehouse.fresh(spark).copy_of(inputs.tables(SHOP))
    return edits.insert_with_new_ids(shop, inputs.writes(SHOP).read(), AFTER_WRITES)


UPDATED_CHAIN_SQL = f"""
WITH updates AS (
    SELECT source_table, pk_id AS id, arg_max(row_value, write_id) AS text
    FROM chain_writes WHERE op = 'UPDATE' AND row_value IS NOT NULL GROUP BY 1, 2)
SELECT source_table, id, parent_id, COALESCE(text, row_value) AS row_value,
       CASE WHEN text IS NULL THEN updated_at ELSE TIMESTAMPTZ '{AFTER_WRITES}+00' END AS updated_at
FROM {build_chain_union_sql("chain")} LEFT JOIN updates USING (source_table, id)
"""


def updated_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged updates to `row_value` and return all chain rows."""
    warehouse = Warehouse.fresh(spark)
    inputs = ParquetFolder(spark, data_dir)
    chain = warehouse.copy_of(inputs.tables(CHAIN))
    edits.update_texts(
        chain, inputs.writes(CHAIN).read(), AFTER_WRITES, warehouse.queue()
    )
    return union_tables(CHAIN, chain.read())


MERGED_ITEMS_SQL = """
WITH images AS (
    SELECT DISTINCT ON (pk_id) pk_id AS id, order_id, product_id, quantity, price, updated_at
    FROM shop_writes
    WHERE source_table = 'order_items' AND op IN ('INSERT', 'UPDATE') AND pk_id IS NOT NULL
    ORDER BY write_id DESC)
SELECT *, 'kept' AS merge_action FROM shop_order_items ANTI JOIN images USING (id)
UNION ALL SELECT *, 'updated' FROM images SEMI JOIN shop_order_items USING (id)
UNION ALL SELECT *, 'inserted' FROM images ANTI JOIN shop_order_items USING (id)
"""


def merged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged inserts and updates by primary key and return all order items."""
    inputs = ParquetFolder(spark, data_dir)
    shop = Warehouse.fresh(spark).copy_of(inputs.tables(SHOP), ["order_items"])
    return edits.merge_writes(shop, "order_items", inputs.writes(SHOP).read()).table


CASCADED_ROWS_SQL = f"""
WITH RECURSIVE {DESCENDANTS_CTE}
SELECT descent.source_table, descent.id, BOOL_OR(descent.source_table = top_table) AS is_direct,
       MIN(write_id) AS first_write_id
FROM chain_writes w
JOIN {build_chain_union_sql("chain")} stored ON stored.source_table = w.source_table AND stored.id = pk_id
JOIN descent ON top_table = w.source_table AND top_id = pk_id
WHERE op = 'DELETE' GROUP BY 1, 2
"""


def cascaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged deletes and return the chain rows removed directly or by cascade."""
    inputs = ParquetFolder(spark, data_dir)
    chain = Warehouse.fresh(spark).copy_of(inputs.tables(CHAIN))
    return chain.apply_deletes(inputs.writes(CHAIN).read())


DELETE_OUTCOMES_SQL = f"""
WITH asked AS (
    SELECT DISTINCT source_table, pk_id FROM shop_writes
    WHERE op = 'DELETE' AND pk_id IS NOT NULL
      AND source_table IN ('customers', 'products', 'orders', 'order_items')),
items_left AS (
    FROM shop_order_items
    WHERE id NOT IN (SELECT pk_id FROM asked WHERE source_table = 'order_items')),
orders_left AS (
    FROM shop_orders WHERE id NOT IN (SELECT pk_id FROM asked WHERE source_table = 'orders')
                        OR id IN (SELECT order_id FROM items_left)),
uses(source_table, pk_id, n) AS (
    SELECT 'orders', order_id, COUNT(*) FROM items_left GROUP BY 2
    UNION ALL SELECT 'products', product_id, COUNT(*) FROM items_left GROUP BY 2
    UNION ALL SELECT 'customers', customer_id, COUNT(*) FROM orders_left GROUP BY 2),
stored AS (
    SELECT source_table, pk_id, COALESCE(n, 0) AS n
    FROM {_SHOP_IDS} LEFT JOIN uses USING (source_table, pk_id))
SELECT source_table, pk_id,
       CASE WHEN n IS NULL THEN 'absent' WHEN n > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       COALESCE(n, 0) AS blocking_rows
FROM asked LEFT JOIN stored USING (source_table, pk_id)
"""


def delete_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the shop deletes with ON DELETE RESTRICT semantics and return the outcome of each."""
    inputs = ParquetFolder(spark, data_dir)
    shop = Warehouse.fresh(spark).copy_of(inputs.tables(SHOP))
    return edits.delete_unless_referenced(shop, inputs.writes(SHOP).read())


def _build_verdicts_sql(table: str, parent: str | None) -> str:
    null_parent_sql = "parent_id IS NULL" if parent else "false"
    missing_parent_sql = (
        f"parent_id NOT IN (FROM known_{parent})" if parent else "false"
    )
    return f"""
    sound_{table} AS (
        SELECT *, CASE WHEN op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_op'
                       WHEN pk_id IS NULL THEN 'null_key'
                       WHEN op = 'DELETE' THEN NULL
                       WHEN row_value IS NULL OR {null_parent_sql} THEN 'null_column'
                       WHEN {missing_parent_sql} THEN 'missing_parent' END AS flaw
        FROM writes WHERE source_table = '{table}'),
    added_{table} AS (
        SELECT pk_id, MIN(write_id) AS write_id FROM sound_{table}
        WHERE op = 'INSERT' AND flaw IS NULL AND pk_id NOT IN (SELECT id FROM chain_{table})
        GROUP BY pk_id),
    known_{table} AS (SELECT id FROM chain_{table} UNION ALL SELECT pk_id FROM added_{table}),
    judged_{table} AS (
        SELECT write_id, source_table, op, pk_id, COALESCE(flaw, CASE
            WHEN op = 'INSERT' AND write_id NOT IN (SELECT write_id FROM added_{table})
                THEN 'duplicate_key'
            WHEN pk_id NOT IN (FROM known_{table}) THEN 'missing_row'
            ELSE 'accepted' END) AS verdict
        FROM sound_{table})"""


WRITE_VERDICTS_SQL = f"""
WITH writes AS (SELECT DISTINCT * FROM chain_writes),
{",".join(map(_build_verdicts_sql, CHAIN.table_names, [None, *CHAIN.table_names]))}
{" UNION ALL ".join(f"FROM judged_{name}" for name in CHAIN.table_names)}
UNION ALL
SELECT write_id, source_table, op, pk_id, 'bad_table' FROM writes
WHERE source_table NOT IN ('a', 'b', 'c', 'd', 'e')
"""


def write_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each chain write was applied or, if quarantined, the constraint it violated."""
    warehouse = Warehouse.fresh(spark)
    inputs = ParquetFolder(spark, data_dir)
    chain = warehouse.copy_of(inputs.tables(CHAIN))
    writes = inputs.writes(CHAIN).read()
    validation_results = validate_and_load(
        chain, writes, warehouse.refused_writes(), warehouse.queue()
    )
    return validation_results.select(
        "write_id", "source_table", "op", "pk_id", "verdict"
    )


def _build_new_rows_sql(table: str, parent: str | None) -> str:
    parent_id_sql = f"""COALESCE((SELECT id FROM chain_{parent} WHERE id = sent.parent_id),
        (SELECT MIN(new_id) FROM new_{parent} above WHERE above.pk_id = sent.parent_id))"""
    return f"""
    new_{table} AS (
        SELECT write_id, pk_id, {parent_id_sql if parent else "NULL::BIGINT"} AS linked_to,
               (SELECT COALESCE(MAX(id), 0) FROM chain_{table})
                   + ROW_NUMBER() OVER (ORDER BY write_id) AS new_id,
               row_value, TIMESTAMPTZ '{AFTER_WRITES}+00' AS updated_at
        FROM sent WHERE source_table = '{table}' AND row_value IS NOT NULL
          AND {f"{parent_id_sql} IS NOT NULL" if parent else "true"})"""


INSERTED_SUBTREES_SQL = f"""
WITH sent AS (
    SELECT DISTINCT * FROM chain_writes
    WHERE op = 'INSERT' AND source_table IN ('a', 'b', 'c', 'd', 'e')),
{",".join(map(_build_new_rows_sql, CHAIN.table_names, [None, *CHAIN.table_names]))}
SELECT write_id, source_table, new_id, linked_to AS parent_id, added.row_value, added.updated_at
FROM sent LEFT JOIN ({" UNION ALL ".join(f"FROM new_{name}" for name in CHAIN.table_names)}) added
USING (write_id)
"""


def inserted_subtrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged chain inserts and return their generated ids and resolved parent ids."""
    warehouse = Warehouse.fresh(spark)
    inputs = ParquetFolder(spark, data_dir)
    chain = warehouse.copy_of(inputs.tables(CHAIN))
    return insert_subtrees(
        chain, inputs.writes(CHAIN).read(), warehouse.queue(), AFTER_WRITES
    )
