"""The chain model: `a <- b <- c <- d <- e`. Rows of `a` are *roots* and rows of `e` are *leaves*.

A *view row* is a leaf joined with its four ancestors.
"""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest

from freshjoin.functions.time import instant
from freshjoin.models.base import ForeignKey, Model, Table
from freshjoin.models.changes import WRITE_HEADER
from freshjoin.models.columns import (
    TIMESTAMP,
    LONG,
    TEXT,
    optional,
    required,
    make_schema,
)

_LEVELS = ("a", "b", "c", "d", "e")
_ID = required("id", LONG)
_UPDATED_AT = required("updated_at", TIMESTAMP)
_ROOT = Table(
    "a",
    make_schema(_ID, required("name", TEXT), _UPDATED_AT),
    logged_as={"name": "row_value"},
)


def _make_child_table(parent: str, name: str) -> Table:
    parent_id_col = f"{parent}_id"
    value_col = f"value_{name}"
    return Table(
        name,
        make_schema(
            _ID, required(parent_id_col, LONG), required(value_col, TEXT), _UPDATED_AT
        ),
        (ForeignKey(parent_id_col, parent),),
        logged_as={parent_id_col: "parent_id", value_col: "row_value"},
    )


def _view_columns() -> list[Column]:
    return [
        *(expr(f"{level}.id AS {level}_id") for level in reversed(_LEVELS)),
        expr("a.name AS a_name"),
        *(expr(f"{level}.value_{level}") for level in _LEVELS[1:]),
        greatest(*(f"{level}.updated_at" for level in _LEVELS)).alias(
            "source_updated_at"
        ),
    ]


CHAIN = Model(
    name="chain",
    tables=(
        _ROOT,
        *(_make_child_table(parent, name) for parent, name in pairwise(_LEVELS)),
    ),
    write_schema=make_schema(
        *WRITE_HEADER,
        optional("parent_id", LONG),
        optional("row_value", TEXT),
        _UPDATED_AT,
    ),
    joined_name="joined_view",
    joined_schema=make_schema(
        *(required(f"{level}_id", LONG) for level in reversed(_LEVELS)),
        required("a_name", TEXT),
        *(required(f"value_{level}", TEXT) for level in _LEVELS[1:]),
        required("source_updated_at", TIMESTAMP),
        required("synced_at", TIMESTAMP),
    ),
    joined_columns=_view_columns,
    time_literal=instant,
    deletes_cascade=True,
)
