"""DuckDB SQL fragments shared by multiple queries."""

from freshjoin.models import CHAIN, SHOP

LINE_FIELDS = """order_item_id, order_id, customer_name, city, product_name, category, quantity,
    price, created_at"""

VIEW_FIELDS = """e_id, d_id, c_id, b_id, a_id, a_name, value_b, value_c, value_d, value_e,
    source_updated_at"""

SALES_TOTALS = """COUNT(*) AS line_count, COALESCE(SUM(quantity), 0)::BIGINT AS units,
    COALESCE(SUM(revenue), 0)::DECIMAL(38, 2) AS revenue"""


def build_order_lines_sql(prefix: str) -> str:
    """Build an order lines subquery over the `prefix` tables, with source ids and timestamps."""
    return f"""(
    SELECT i.id AS order_item_id, o.id AS order_id, c.name AS customer_name, c.city,
           p.name AS product_name, p.category, i.quantity::BIGINT AS quantity,
           i.price::DOUBLE AS price, date_trunc('second', o.created_at) AS created_at,
           c.id AS customer_id, p.id AS product_id,
           i.quantity::DECIMAL(20, 0) * i.price AS revenue,
           i.updated_at AS item_at, o.updated_at AS order_at,
           c.updated_at AS customer_at, p.updated_at AS product_at,
           GREATEST(i.updated_at, o.updated_at, c.updated_at, p.updated_at) AS changed_at
    FROM {prefix}_order_items i, {prefix}_orders o, {prefix}_customers c, {prefix}_products p
    WHERE i.order_id = o.id AND o.customer_id = c.id AND i.product_id = p.id)"""


def build_max_updated_at_sql(prefix: str) -> str:
    """Build SQL for the latest `updated_at` in the `prefix` shop tables, floored at 1970-01-01."""
    max_subqueries = ", ".join(
        f"(SELECT MAX(updated_at) FROM {prefix}_{t})" for t in SHOP.table_names
    )
    return f"GREATEST(TIMESTAMP '1970-01-01', {max_subqueries})"


def build_shop_after_writes_sql(prefix: str, condition: str = "true") -> str:
    """Build CTEs for `<prefix>_writes`, the latest upsert per key among those matching `condition`,
    and for the four shop tables (`<prefix>_customers` etc.) with those upserts applied.
    """
    ctes = [
        f"""{prefix}_writes AS (
        SELECT * FROM shop_writes
        WHERE op IN ('INSERT', 'UPDATE') AND pk_id IS NOT NULL AND {condition}
        QUALIFY ROW_NUMBER() OVER (PARTITION BY source_table, pk_id ORDER BY write_id DESC) = 1)"""
    ]
    for table in SHOP.tables:
        from_clause = f"FROM {prefix}_writes WHERE source_table = '{table.name}'"
        ctes.append(f"""{prefix}_{table.name} AS (
            SELECT * FROM shop_{table.name} WHERE id NOT IN (SELECT pk_id {from_clause})
            UNION ALL SELECT pk_id, {", ".join(table.log_columns)} {from_clause})""")
    return ",\n".join(ctes)


USES_WRITTEN_ROW = """(
    order_item_id IN (SELECT pk_id FROM new_writes WHERE source_table = 'order_items')
    OR order_id IN (SELECT pk_id FROM new_writes WHERE source_table = 'orders')
    OR customer_id IN (SELECT pk_id FROM new_writes WHERE source_table = 'customers')
    OR product_id IN (SELECT pk_id FROM new_writes WHERE source_table = 'products'))"""


def build_view_sql(prefix: str) -> str:
    """Build a subquery that joins the `prefix` chain tables into view rows."""
    tables = ", ".join(f"{prefix}_{name} {name}" for name in CHAIN.table_names)
    updated_at_columns = ", ".join(f"{name}.updated_at" for name in CHAIN.table_names)
    return f"""(
    SELECT e.id AS e_id, d_id, c_id, b_id, a_id, name AS a_name, value_b, value_c, value_d, value_e,
           GREATEST({updated_at_columns}) AS source_updated_at
    FROM {tables}
    WHERE d_id = d.id AND c_id = c.id AND b_id = b.id AND a_id = a.id)"""


def build_impact_predicate(changes_table: str) -> str:
    """Build a predicate matching view rows whose leaf or any ancestor is in `changes_table`."""
    predicates = (
        f"{name}_id IN (SELECT pk_id FROM {changes_table} WHERE source_table = '{name}')"
        for name in CHAIN.table_names
    )
    return "(" + " OR ".join(predicates) + ")"


def build_chain_union_sql(prefix: str) -> str:
    """Build a subquery that unions the five `prefix` chain tables."""
    return f"""(
    SELECT 'a' AS source_table, id, NULL::BIGINT AS parent_id, name AS row_value, updated_at
    FROM {prefix}_a
    UNION ALL SELECT 'b', * FROM {prefix}_b UNION ALL SELECT 'c', * FROM {prefix}_c
    UNION ALL SELECT 'd', * FROM {prefix}_d UNION ALL SELECT 'e', * FROM {prefix}_e)"""


def build_valid_chain_writes_sql(
    deletes: bool = False, writes: str = "chain_writes"
) -> str:
    """Build a subquery of valid, deduplicated inserts, updates and, optionally, deletes."""
    return f"""(
    SELECT DISTINCT * FROM {writes}
    WHERE source_table IN ('a', 'b', 'c', 'd', 'e') AND pk_id IS NOT NULL
      AND (op = 'DELETE' AND {deletes}
           OR op IN ('INSERT', 'UPDATE') AND row_value IS NOT NULL
              AND (source_table = 'a' OR parent_id IS NOT NULL)))"""


def build_chain_after_writes_sql(
    deletes: bool = False, writes: str = "chain_writes"
) -> str:
    """Build CTEs `new_a` to `new_e`, applying the valid writes (CTE `usable`) without cascading."""
    ctes = [
        f"usable AS {build_valid_chain_writes_sql(deletes, writes)}",
        """winners AS (
        SELECT * FROM usable
        QUALIFY ROW_NUMBER() OVER (PARTITION BY source_table, pk_id ORDER BY write_id DESC) = 1)""",
    ]
    for table in CHAIN.tables:
        from_clause = f"FROM winners WHERE source_table = '{table.name}'"
        columns = ", ".join(table.log_columns.values())
        ctes.append(f"""new_{table.name} AS (
            SELECT * FROM chain_{table.name} WHERE id NOT IN (SELECT pk_id {from_clause})
            UNION ALL SELECT pk_id, {columns} {from_clause} AND op <> 'DELETE')""")
    return ",\n".join(ctes)


def build_utc_hour_sql(column: str) -> str:
    """Build an expression that truncates a timestamp to the UTC hour."""
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {column})))"


PENDING_EVENTS_SQL = "(SELECT * FROM change_queue WHERE processed_at IS NULL)"

DESCENDANTS_CTE = f"""descent(top_table, top_id, source_table, id) AS (
    SELECT source_table, id, source_table, id FROM {build_chain_union_sql("chain")}
    UNION
    SELECT chr(ascii(source_table) - 1), parent_id, source_table, id FROM {build_chain_union_sql("chain")}
    WHERE source_table <> 'a'
    UNION
    SELECT top_table, top_id, child.source_table, child.id
    FROM descent, {build_chain_union_sql("chain")} child
    WHERE child.source_table = chr(ascii(descent.source_table) + 1)
      AND child.parent_id = descent.id)"""
"""Recursive CTE `descent`, which pairs each stored row with its own key and every ancestor key."""
