"""Plain, immutable Parquet tables, validated against their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshjoin.models import Model
from freshjoin.models.changes import QUEUE_NAME, QUEUE_SCHEMA
from freshjoin.sources.folder import Folder
from freshjoin.sources.tables import SeparateTables, conform_to_schema

_MAX_FILE_AGE = "3650000d"
"""By default, a file stream silently skips files over a week older than the newest it has seen."""


@dataclass(frozen=True)
class ParquetTable:
    """A table stored as a single Parquet file or a folder of Parquet files."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the table. Raises `SchemaMismatch` instead of filling missing columns with nulls."""
        return conform_to_schema(
            self.spark.read.parquet(self.path), self.schema, self.path
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that also picks up files added to the folder later."""
        location = Folder(self.spark, self.path)
        if any(not name.startswith((".", "_")) for name in location.names()):
            self.read()
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if not location.is_file():
            return reader.parquet(self.path)
        # A file stream requires a folder or a glob, so match a single file with a glob.
        parent, separator, name = self.path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")


@dataclass(frozen=True)
class ParquetFolder:
    """A folder containing one `<table>.parquet` entry per input table."""

    spark: SparkSession
    path: str

    def table(self, name: str, schema: StructType) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{name}.parquet", schema)

    def tables(self, model: Model) -> SeparateTables:
        """Return the model's source tables."""
        tables = {
            table.name: self.table(model.full_name(table.name), table.schema)
            for table in model.tables
        }
        return SeparateTables(self.spark, model, tables)

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a new table and read it back. Fails if the table already exists."""
        path = self.table(name, df.schema).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def writes(self, model: Model) -> ParquetTable:
        """Return the model's write log table."""
        return self.table(model.write_log_name, model.write_schema)

    def events(self) -> ParquetTable:
        """Return the change queue's event table."""
        return self.table(QUEUE_NAME, QUEUE_SCHEMA)
