"""Seed a replica with any number of synthetic rows with valid foreign keys.

New ids continue from each table's max id without gaps. Every value is a function of the seed and
the row id, so the output is deterministic regardless of partitioning.
"""

from datetime import datetime
from decimal import Decimal
from itertools import accumulate
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    concat,
    concat_ws,
    explode,
    lit,
)

from freshjoin.functions.draws import RandomColumnGenerator
from freshjoin.functions.labels import row_label
from freshjoin.functions.time import instant, wall_clock
from freshjoin.models import CHAIN, SHOP, Frames
from freshjoin.models.changes import INSERT
from freshjoin.operators.merge import union_with_label
from freshjoin.operators.ordered import (
    TableStats,
    collect_table_stats,
    zip_with_index,
    add_row_numbers,
)
from freshjoin.operators.writes import union_tables
from freshjoin.plans.change_queue import StoredQueue
from freshjoin.plans.replica import Replica
from freshjoin.sizes import get_parallelism

SHOP_ROWS = 100_000
CHAIN_ROOTS = 1_000
CHILDREN_PER_ROOT = 2
MIN_ROWS_PER_TASK = 20_000

# Value domains for seeded products and order items; ranges are inclusive.
CATEGORIES = ("tech", "fashion", "food", "sports")
ITEMS_PER_ORDER = (1, 5)
QUANTITIES = (1, 10)
PRICES = (Decimal("10.00"), Decimal("500.00"))

# Word lists for generating synthetic names.
_GIVEN_NAMES = """Ada Amir Bea Bruno Chen Clara Dara Diego Elif Emil Farah Finn Greta Hana Ines Ivo
    Jonas Kai Lena Malik Mira Nico Noor Olga Pavel Priya Rosa Sami Tariq Una Vera Yusuf""".split()
_INITIALS = [f"{letter}." for letter in ascii_uppercase]
_NAME_PREFIXES = """Alder Ash Birch Black Bram Cole Crane Dun Elm Fair Fen Glen Haw Hazel Kings Lark
    Lind Marsh Moor North Oak Pen Raven Red Rook Sand Stone Thorn Vale West Whit Wren""".split()
_SURNAME_SUFFIXES = (
    "by croft dale field hart land ley man more ridge smith son well wick wood".split()
)
_CITY_SUFFIXES = (
    "bridge burgh bury castle ford gate ham haven minster mouth port stead ton".split()
)
_PRODUCT_WORDS = (
    """anchor apron backpack basket blanket bottle cable candle charger compass cookie
    cushion drone glove hammock headset helmet honey jacket kettle keyboard lantern mat mitten
    monitor mug noodle olive paddle pepper racket router sandal scarf skate speaker sweater tablet
    tea tent thermos towel tripod umbrella waffle wallet whistle yogurt""".split()
)

NewIds = dict[str, range]
"""The range of ids added to each table."""


def seed_dimensions(
    shop: Replica,
    run_at: datetime,
    seed: int,
    customers: int = SHOP_ROWS,
    products: int = SHOP_ROWS,
) -> NewIds:
    """Insert synthetic customers and products."""
    counts = {"customers": customers, "products": products}
    ids = _next_ids(collect_table_stats(shop.read(counts)), counts)
    rng = RandomColumnGenerator(seed)

    def generate_name(salt: str, suffixes: list[str]) -> Column:
        return concat(
            rng.choice(salt, _NAME_PREFIXES), rng.choice(f"{salt} ending", suffixes)
        )

    given_names = (
        rng.choice("given name", _GIVEN_NAMES),
        rng.choice("initial", _INITIALS),
    )
    columns = {
        "customers": {
            "name": concat_ws(
                " ", *given_names, generate_name("family name", _SURNAME_SUFFIXES)
            ),
            "city": generate_name("city", _CITY_SUFFIXES),
        },
        "products": {
            "name": rng.choice("product name", _PRODUCT_WORDS),
            "category": rng.choice("category", CATEGORIES),
        },
    }
    audit_cols = {"updated_at": wall_clock(run_at)}
    frames = {
        name: _rows(shop.spark, ids[name]).withColumns(columns[name] | audit_cols)
        for name in ids
    }
    shop.upsert(union_tables(SHOP, frames))
    return ids


def seed_orders(
    shop: Replica, run_at: datetime, seed: int, orders: int = SHOP_ROWS
) -> NewIds:
    """Insert orders for existing customers, then order items that reference existing products.

    Nothing is inserted if there are no customers or no products.
    """
    frames = shop.read()
    rng = RandomColumnGenerator(seed)
    now = wall_clock(run_at)
    stats = collect_table_stats(frames)
    can_order = stats["customers"].rows > 0 and stats["products"].rows > 0
    ids = _next_ids(stats, {"orders": orders if can_order else 0, "order_items": 0})
    if not ids["orders"]:
        return ids

    def add_random_fk(df: DataFrame, column: str, table: str) -> DataFrame:
        """Add a random foreign key to `table`, sampled by row number because ids have gaps."""
        numbered = add_row_numbers(
            frames[table].selectExpr(f"id AS {column}"), [column]
        )
        position = rng.integer(column, 1, stats[table].rows)
        return df.withColumn("position", position).join(numbered, "position")

    order_ids = _rows(shop.spark, ids["orders"])
    orders_df = order_ids.withColumns({"created_at": now, "updated_at": now})
    shop.upsert(
        union_tables(
            SHOP, {"orders": add_random_fk(orders_df, "customer_id", "customers")}
        )
    )

    first_item_id = ids["order_items"].start
    item_count = rng.integer("item count", *ITEMS_PER_ORDER)
    item_cols = {
        "quantity": rng.integer("quantity", *QUANTITIES).cast("int"),
        "price": rng.amount("price", *PRICES),
        "updated_at": now,
    }
    item_order_id = explode(array_repeat("id", item_count.cast("int"))).alias(
        "order_id"
    )
    items = zip_with_index(
        order_ids.select(item_order_id), "id", first_item_id
    ).withColumns(item_cols)
    items = add_random_fk(items, "product_id", "products")
    rows_written = shop.upsert(union_tables(SHOP, {"order_items": items}))
    return ids | {"order_items": range(first_item_id, first_item_id + rows_written)}


def seed_chain(
    chain: Replica,
    queue: StoredQueue,
    run_at: datetime,
    roots: int = CHAIN_ROOTS,
    children_per_root: int = CHILDREN_PER_ROOT,
) -> NewIds:
    """Insert roots with `children_per_root` rows in `b` each, and one descendant per level below
    each `b` row. Then enqueue an insert event for every new row, parents first.

    Text values are `a_{i}`, `b_{parent}_{i}`, `c_{parent}`, `d_{parent}` and `e_{parent}`, where
    `i` is the zero-based index among the new roots, or among a root's children.
    """
    root, branch = CHAIN.tables[:2]
    counts = dict.fromkeys(CHAIN.table_names, roots * children_per_root) | {
        root.name: roots
    }
    ids = _next_ids(collect_table_stats(chain.read()), counts)
    frames = {}
    for table, offset in zip(CHAIN.tables, accumulate(counts.values(), initial=0)):
        index = col("id") - ids[table.name].start
        if table is root:
            parent_id, label_parts = lit(None), [index]
        elif table is branch:
            root_index = call_function("div", index, lit(children_per_root))
            parent_id = ids[root.name].start + root_index
            label_parts = [parent_id, index % children_per_root]
        else:
            parent_id = ids[table.parent_key.parent].start + index
            label_parts = [parent_id]
        frames[table.name] = _rows(chain.spark, ids[table.name]).select(
            "id",
            parent_id.cast("long").alias("parent_id"),
            row_label(lit(table.name), *label_parts).alias("row_value"),
            (index + offset + 1).alias("position"),
        )
    new_rows = union_with_label(frames, "source_table").withColumn(
        "updated_at", instant(run_at)
    )
    chain.upsert(new_rows)
    events = new_rows.withColumnsRenamed({"id": "pk_id", "updated_at": "created_at"})
    queue.publish(events.withColumn("op", lit(INSERT)))
    return ids


def filter_by_ids(frames: Frames, ids: NewIds) -> Frames:
    """Return the rows inserted by a seed job."""
    return {
        name: frames[name].filter(f"id >= {id_range.start} AND id < {id_range.stop}")
        for name, id_range in ids.items()
    }


def _next_ids(stats: dict[str, TableStats], counts: dict[str, int]) -> NewIds:
    if min(counts.values()) < 0:
        raise ValueError("the number of rows to add must not be negative")
    start_ids = {name: stats[name].highest_id + 1 for name in counts}
    return {
        name: range(start_ids[name], start_ids[name] + count)
        for name, count in counts.items()
    }


def _rows(spark: SparkSession, ids: range) -> DataFrame:
    num_partitions = min(max(len(ids) // MIN_ROWS_PER_TASK, 1), get_parallelism(spark))
    return spark.range(ids.start, ids.stop, numPartitions=num_partitions)
