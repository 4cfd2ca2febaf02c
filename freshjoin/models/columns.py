"""Helpers for declaring schemas without an active SparkSession."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
PRICE = DecimalType(18, 2)
REVENUE = DecimalType(38, 2)
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()


def required(name: str, data_type: DataType) -> StructField:
    """Return a non-nullable field."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Return a nullable field."""
    return StructField(name, data_type, nullable=True)


def make_schema(*fields: StructField) -> StructType:
    """Build a schema from the given fields."""
    return StructType(list(fields))
