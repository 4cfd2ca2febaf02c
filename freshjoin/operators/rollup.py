"""Aggregate a chain of tables from its leaves up to its roots."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from freshjoin.models import Frames, Model, Table


class Rollup(NamedTuple):
    rows: Frames
    """Each table's stored rows, as returned by `transform`."""

    totals: Frames
    """For each ancestor table, the child totals per `id`, whether or not that parent row exists."""


def roll_up(
    model: Model,
    frames: Frames,
    transform: Callable[[Table, DataFrame], DataFrame],
    aggregates: Mapping[str, Callable[[str], Column]],
    how: str = "inner",
) -> Rollup:
    """Aggregate totals bottom-up through a model in which every table has at most one foreign key.

    Children are aggregated before being joined to their parent, so all joins are one-to-one and
    skewed parent keys add no cost.

    Args:
        transform: takes a table's rows joined to their child totals and adds each row's own values.
        aggregates: maps each total's name to the function that aggregates it per parent.
        how: `left` keeps rows without children, with null totals; `inner` drops them.
    """
    result = Rollup({}, {})
    for table in reversed(model.tables):
        df = frames[table.name]
        if table is not model.leaf:
            df = df.join(result.totals[table.name], "id", how)
        df = result.rows[table.name] = transform(table, df)
        if table.foreign_keys:
            parent_id = col(table.parent_key.column)
            by_parent = df.filter(parent_id.isNotNull()).groupBy(parent_id.alias("id"))
            totals = (
                agg_func(name).alias(name) for name, agg_func in aggregates.items()
            )
            result.totals[table.parent_key.parent] = by_parent.agg(*totals)
    return result
