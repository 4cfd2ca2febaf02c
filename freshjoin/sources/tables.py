"""Storage-agnostic source and sink interfaces, and schema validation."""

from collections.abc import Iterable, Mapping
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from freshjoin.models import Frames, Model
from freshjoin.models.columns import INT, LONG
from freshjoin.runtime import run_concurrently


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing or has an incompatible type."""


class Source(Protocol):
    def read(self) -> DataFrame:
        """Return the table's current rows."""


class Sink(Protocol):
    def append(self, rows: DataFrame) -> int:
        """Append `rows` to the table and return the number of rows written."""


@runtime_checkable
class KeyedSink(Source, Protocol):
    """A table with one row per key and atomic writes."""

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with `rows` and return the row count."""

    def upsert(self, rows: DataFrame, delete_flag: str | None = None) -> int:
        """Insert or update `rows` and return the number of rows written.

        Rows where the boolean column `delete_flag` is true delete their key instead.
        """


class TableSet(Protocol):
    """The source tables of a model."""

    spark: SparkSession
    model: Model

    def read(self, names: Iterable[str] | None = None) -> Frames:
        """Read the current state of the tables in `names`, or of all tables by default."""


class SeparateTables:
    """A `TableSet` backed by a separate source for each table."""

    def __init__(self, spark: SparkSession, model: Model, tables: Mapping[str, Source]):
        self.spark = spark
        self.model = model
        self.tables = tables

    def read(self, names: Iterable[str] | None = None) -> Frames:
        return run_concurrently(
            self.spark, lambda name: self.tables[name].read(), names or self.tables
        )


def conform_to_schema(
    rows: DataFrame, schema: StructType, source_name: str
) -> DataFrame:
    """Select the columns of `schema` from `rows` in order, widening `int` to `bigint` as needed.

    Raises:
        SchemaMismatch: reporting `source_name` and every missing or incompatible column.
    """
    actual_types = {field.name: field.dataType for field in rows.schema}
    errors = [
        f"{field.name} is {_describe_type(actual_types.get(field.name))}, expected {_describe_type(field.dataType)}"
        for field in schema
        if not _is_compatible_type(actual_types.get(field.name), field.dataType)
    ]
    if errors:
        raise SchemaMismatch(f"{source_name}: " + "; ".join(errors))
    columns = [
        (
            field.name
            if actual_types[field.name] == field.dataType
            else f"bigint({field.name}) {field.name}"
        )
        for field in schema
    ]
    return rows if columns == rows.columns else rows.selectExpr(*columns)


def _is_compatible_type(actual: DataType | None, expected: DataType) -> bool:
    return actual == expected or (actual, expected) == (INT, LONG)


def _describe_type(data_type: DataType | None) -> str:
    return data_type.simpleString() if data_type else "missing"
