"""Find where a wide table differs from its sources, by sums of 64-bit hashes.

Rows are summed in groups, one for each value of the leaves' last foreign key. If every column of
the wide table comes from a single source table, no wide row is built: each table is hashed where it
lies, and little more than one checksum per group is shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from freshjoin.models import Frames, Model, Table
from freshjoin.models.base import ForeignKey
from freshjoin.operators.flatten import flatten
from freshjoin.operators.key_values import join_values
from freshjoin.operators.merge import differences, union_all
from freshjoin.runtime import Scratch

_SUMS = ("rows", "high", "low")


def group_of(model: Model) -> str:
    """A SQL expression for the group of a leaf or of a row of the wide table."""
    return f"coalesce({model.leaf.foreign_keys[-1].column}, 0)"


def unequal_groups(
    model: Model, frames: Frames, stored: DataFrame, scratch: Scratch
) -> DataFrame:
    """The `id`s of the groups in which `stored` differs from a rebuild out of `frames`."""
    if not model.column_sources:
        expected = flatten(model, frames).select(model.joined_columns())
        return _by_whole_rows(stored, expected, group_of(model))
    sums = _stored_sums(model, stored), _expected_sums(model, frames, scratch)
    return differences(*sums, "id", _SUMS).select("id")


def _stored_sums(model: Model, stored: DataFrame) -> DataFrame:
    columns = {name: col(name) for name in model.joined_schema.names[:-1]}

    def digest(table: Table) -> Column:
        above = (digest(model.table(key.parent)) for key in _hashed_keys(model, table))
        return xxhash64(_own_hash(model, table, columns), *above)

    parent = model.table(model.leaf.foreign_keys[-1].parent)
    hashed = stored.select(expr(group_of(model)), digest(model.leaf), digest(parent))
    return _summed(hashed.toDF("id", "own", "shared"), "own", "shared")


def _expected_sums(model: Model, frames: Frames, scratch: Scratch) -> DataFrame:
    columns = dict(zip(model.joined_schema.names, model.joined_columns()))
    hashed: Frames = {}
    for table in model.tables:
        links = [key.column for key in table.foreign_keys]
        own = _own_hash(model, table, columns).alias("_own")
        rows = frames[table.name].alias(table.name).select("id", *links, own)
        above = {f"_of_{key.column}": key for key in _hashed_keys(model, table)}
        for name, key in above.items():
            digests = hashed[key.parent].selectExpr(
                f"id AS {key.column}", f"digest AS {name}"
            )
            rows = join_values(rows, digests, scratch)
        hashed[table.name] = rows.select(
            "id", *links, xxhash64("_own", *above).alias("digest")
        )

    # The leaves of a group share their parent's digest, so it is added to their sum, not to each.
    link = model.leaf.foreign_keys[-1]
    leaves = hashed[model.leaf.name].selectExpr(f"{link.column} AS id", "digest")
    groups = _summed(leaves, "digest").join(
        hashed[link.parent].select("id", "digest"), "id"
    )
    totals = (
        f"{name} + rows * {half} AS {name}" for name, half in _halves("digest").items()
    )
    return groups.selectExpr("id", "rows", *totals)


def _hashed_keys(model: Model, table: Table) -> Sequence[ForeignKey]:
    """The keys to the parents whose digests go into that of a row of `table`."""
    return table.foreign_keys[:-1] if table is model.leaf else table.foreign_keys


def _own_hash(model: Model, table: Table, columns: Mapping[str, Column]) -> Column:
    own = (
        value
        for name, value in columns.items()
        if model.column_sources[name] == table.name
    )
    return _hash(lit(table.name), *own)


def _hash(*values: Column) -> Column:
    # A hash skips nulls, so it must be told where they are.
    return xxhash64(*(part for value in values for part in (value, value.isNull())))


def _halves(*digests: str) -> dict[str, str]:
    """The sums of the upper and of the lower 32 bits. Keeping them apart avoids an overflow."""
    return {
        "high": " + ".join(f"shiftright({name}, 32)" for name in digests),
        "low": " + ".join(f"({name} & 4294967295)" for name in digests),
    }


def _summed(rows: DataFrame, *digests: str) -> DataFrame:
    totals = (
        expr(f"sum({half}) AS {name}") for name, half in _halves(*digests).items()
    )
    return rows.groupBy("id").agg(count("*").alias("rows"), *totals)


def _by_whole_rows(stored: DataFrame, expected: DataFrame, group: str) -> DataFrame:
    digest = _hash(*map(col, expected.columns))
    signed = union_all(
        rows.select(expr(group), digest, lit(sign)).toDF("id", "digest", "sign")
        for rows, sign in ((stored, -1), (expected, 1))
    )
    differs = " OR ".join(
        f"sum(sign * {term}) != 0" for term in ("1", *_halves("digest").values())
    )
    return (
        signed.groupBy("id")
        .agg(expr(differs).alias("differs"))
        .filter("differs")
        .select("id")
    )
