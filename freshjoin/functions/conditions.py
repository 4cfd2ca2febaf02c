"""Helpers for column predicates and null handling."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

UNSIGNED_32_MAX = 4_294_967_295


def is_one_of(column: str, names: Iterable[str]) -> Column:
    """Check whether `column` is in `names`, which must not need escaping (e.g. table names)."""
    quoted_names = ", ".join(f"'{name}'" for name in names)
    return expr(f"{column} IN ({quoted_names})")


def fits_unsigned_32(column: str) -> Column:
    """Check whether the value is in the unsigned 32-bit range. Null input returns null."""
    return expr(f"{column} >= 0 AND {column} <= {UNSIGNED_32_MAX}")


def or_zero(column: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return expr(f"coalesce({column}, 0) AS {column}")
