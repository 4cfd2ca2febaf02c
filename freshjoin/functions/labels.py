"""Expressions that build text labels for rows, events and check results."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when


def row_label(table: Column, *parts: Column) -> Column:
    """Label a generated row by joining `table` and `parts` with underscores, e.g. `b_7_0`."""
    return concat_ws("_", table, *(part.cast("string") for part in parts))


def event_payload() -> Column:
    """Format a change event as a string, e.g. `d:17:UPDATE`."""
    return concat_ws(":", "source_table", col("pk_id").cast("string"), "op")


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first true condition's label, or `otherwise`. Null conditions count as false."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions in order, or an empty string."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
