"""Synthetic shop and chain datasets, small enough to verify results by hand."""

from datetime import datetime
from decimal import Decimal

T0, T1, T2 = (datetime(2025, 6, day, 12, 0, 0, 250) for day in (1, 2, 3))
RUN_1, RUN_2, RUN_3 = (datetime(2025, 7, day) for day in (1, 2, 3))
TEN = Decimal("10.00")

# Item 5's order has no customer, order 4 has no items, and items 1 and 7 yield duplicate lines.
SHOP_ROWS = {
    "shop_customers": [(1, "Ann", "Oslo", T0), (2, "Bo", None, T2)],
    "shop_products": [
        (1, "pen", "tech", T0),
        (2, "tea", "food", T2),
        (3, "cap", "fashion", T1),
    ],
    "shop_orders": [
        (1, 1, T0, T0),
        (2, 2, T1, T0),
        (3, None, T0, T2),
        (4, 1, T0, T2),
        (5, 1, T2, T2),
    ],
    "shop_order_items": [
        (1, 1, 1, 2, TEN, T0),
        (2, 1, 2, 1, Decimal("19.99"), T0),
        (3, 1, 3, 1, Decimal("500.00"), T0),
        (4, 2, 1, 10, Decimal("12.50"), None),
        (5, 3, 1, 1, TEN, T2),
        (6, 5, 1, 3, Decimal("15.00"), T0),
        (7, 1, 1, 2, TEN, T2),
    ],
}

# Root 1 has leaves 41 and 42; root 2 has leaves 43 and 44. IDs are unique across tables.
CHAIN_ROWS = {
    "chain_a": [(1, "first", T0), (2, "second", T0)],
    "chain_b": [(11, 1, "b", T0), (12, 1, "b", T0), (13, 2, "b", T0), (14, 2, "b", T0)],
    "chain_c": [(20 + i, 10 + i, "c", T0) for i in range(1, 5)],
    "chain_d": [(30 + i, 20 + i, "d", T0) for i in range(1, 5)],
    "chain_e": [(40 + i, 30 + i, "e", T0) for i in range(1, 5)],
}


def make_event(event_id, table, row_id, processed_at=None, error=None):
    return (event_id, table, row_id, "UPDATE", T1, processed_at, error)


def make_chain_write(write_id, table, op, row_id, parent_id=None, text="new"):
    return (
        write_id,
        table,
        op,
        row_id,
        parent_id,
        None if op == "DELETE" else text,
        T2,
    )


def make_shop_write(write_id, table, op, row_id, **values):
    header = {"write_id": write_id, "source_table": table, "op": op, "pk_id": row_id}
    return header | {"sent_at": RUN_1} | values
