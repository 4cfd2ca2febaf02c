"""A model describes a leaf table and the ancestors it references through many-to-one foreign keys.

Joins, impact analysis, refreshes and cascades are implemented generically against this metadata.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

Frames = dict[str, DataFrame]
"""A model's DataFrames, keyed by short table name."""


@dataclass(frozen=True)
class ForeignKey:
    """`column` references the `id` of `parent`. Its name must be unique across the model."""

    column: str
    parent: str


@dataclass(frozen=True, eq=False)
class Table:
    """A source table with primary key `id` and last-modified timestamp `updated_at`.

    `name` is the short name used in events and writes. `logged_as` maps column names to their
    names in the model's write log, where the two differ.
    """

    name: str
    schema: StructType
    foreign_keys: tuple[ForeignKey, ...] = ()
    logged_as: Mapping[str, str] = field(default_factory=dict)

    @property
    def log_columns(self) -> dict[str, str]:
        """Mapping from each column except `id` to its name in the write log."""
        return {
            name: self.logged_as.get(name, name)
            for name in self.schema.names
            if name != "id"
        }

    @property
    def required_log_columns(self) -> list[str]:
        """Write log columns that must be non-null in an insert or update of this table."""
        return [
            log_name
            for name, log_name in self.log_columns.items()
            if not self.schema[name].nullable
        ]

    @property
    def parent_key(self) -> ForeignKey:
        """The table's foreign key. The table must have exactly one."""
        (key,) = self.foreign_keys
        return key


@dataclass(frozen=True, eq=False)
class Model:
    """A set of source tables, their write log, and the denormalized table that joins them.

    Attributes:
        tables: source tables in topological order, parents first; the last is the leaf.
        write_schema: schema of the write log, which holds full new rows for all tables.
        joined_schema: schema of the denormalized table, which has one row per leaf row. Its first
            column is the leaf's id and its last is `synced_at`.
        joined_columns: returns the expressions for the denormalized columns before `synced_at`,
            referencing source columns as `table.column`.
        time_literal: converts a run timestamp to a literal of the model's timestamp type.
        deletes_cascade: whether deleting a row also deletes its descendants.
        column_sources: the source table of each of the `joined_columns`, provided that each depends
            on a single table. It lets an audit hash the source tables without joining their rows.
    """

    name: str
    tables: tuple[Table, ...]
    write_schema: StructType
    joined_name: str
    joined_schema: StructType
    joined_columns: Callable[[], list[Column]]
    time_literal: Callable[[datetime], Column]
    deletes_cascade: bool
    column_sources: Mapping[str, str] = field(default_factory=dict)

    @property
    def leaf(self) -> Table:
        return self.tables[-1]

    @property
    def ancestors(self) -> tuple[Table, ...]:
        return self.tables[:-1]

    @property
    def table_names(self) -> list[str]:
        return [table.name for table in self.tables]

    @property
    def log_columns(self) -> list[str]:
        """Write log columns that map to a source table column, in write log schema order."""
        mapped_columns = {
            name for table in self.tables for name in table.log_columns.values()
        }
        return [name for name in self.write_schema.names if name in mapped_columns]

    @property
    def joined_key(self) -> str:
        return self.joined_schema.names[0]

    @property
    def write_log_name(self) -> str:
        return self.full_name("writes")

    def table(self, name: str) -> Table:
        return self.tables[self.table_names.index(name)]

    def full_name(self, table_name: str) -> str:
        """Return the table's name in storage, e.g. `shop_orders`."""
        return f"{self.name}_{table_name}"
