"""The shop model: `customers <- orders <- order_items -> products`.

A *line* is an order item joined with its order, customer and product.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from freshjoin.functions.time import floor_to_second, wall_clock
from freshjoin.models.base import ForeignKey, Model, Table
from freshjoin.models.changes import WRITE_HEADER
from freshjoin.models.columns import (
    DOUBLE,
    INT,
    LONG,
    PRICE,
    TEXT,
    TIMESTAMP_NTZ,
    optional,
    required,
    make_schema,
)

_ID = required("id", LONG)
_NAME = optional("name", TEXT)
_CITY = optional("city", TEXT)
_CATEGORY = optional("category", TEXT)
_CUSTOMER_ID = optional("customer_id", LONG)
_ITEM_DETAILS = (
    optional("order_id", LONG),
    optional("product_id", LONG),
    optional("quantity", INT),
    optional("price", PRICE),
)
_CREATED_AT = optional("created_at", TIMESTAMP_NTZ)
_UPDATED_AT = optional("updated_at", TIMESTAMP_NTZ)


def _line_columns() -> list[Column]:
    return [
        expr("order_items.id AS order_item_id"),
        expr("order_items.order_id"),
        expr("customers.name AS customer_name"),
        expr("customers.city"),
        expr("products.name AS product_name"),
        expr("products.category"),
        expr("bigint(order_items.quantity) AS quantity"),
        expr("double(order_items.price) AS price"),
        floor_to_second(col("orders.created_at")).alias("created_at"),
    ]


SHOP = Model(
    name="shop",
    tables=(
        Table("customers", make_schema(_ID, _NAME, _CITY, _UPDATED_AT)),
        Table("products", make_schema(_ID, _NAME, _CATEGORY, _UPDATED_AT)),
        Table(
            "orders",
            make_schema(_ID, _CUSTOMER_ID, _CREATED_AT, _UPDATED_AT),
            (ForeignKey("customer_id", "customers"),),
        ),
        Table(
            "order_items",
            make_schema(_ID, *_ITEM_DETAILS, _UPDATED_AT),
            (ForeignKey("product_id", "products"), ForeignKey("order_id", "orders")),
        ),
    ),
    write_schema=make_schema(
        *WRITE_HEADER,
        _NAME,
        _CITY,
        _CATEGORY,
        _CUSTOMER_ID,
        *_ITEM_DETAILS,
        _CREATED_AT,
        _UPDATED_AT,
        required("sent_at", TIMESTAMP_NTZ),
    ),
    joined_name="order_analytics",
    joined_schema=make_schema(
        required("order_item_id", LONG),
        required("order_id", LONG),
        optional("customer_name", TEXT),
        _CITY,
        optional("product_name", TEXT),
        _CATEGORY,
        optional("quantity", LONG),
        optional("price", DOUBLE),
        _CREATED_AT,
        required("synced_at", TIMESTAMP_NTZ),
    ),
    joined_columns=_line_columns,
    time_literal=wall_clock,
    deletes_cascade=False,
    column_sources={
        "order_item_id": "order_items",
        "order_id": "order_items",
        "customer_name": "customers",
        "city": "customers",
        "product_name": "products",
        "category": "products",
        "quantity": "order_items",
        "price": "order_items",
        "created_at": "orders",
    },
)
