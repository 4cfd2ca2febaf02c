"""Parquet folders that use Spark bucketing to avoid a shuffle when joined on the bucket key."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from freshjoin.runtime import make_unique_name
from freshjoin.sources.folder import Folder

_BUCKETS_FILE = "_buckets"


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class BucketedFolder:
    """A folder of Parquet files bucketed and sorted by `key`.

    Spark supports bucketing only for catalog tables. The folder is registered for the duration of
    each call, so it needs no persistent metastore and leaves no catalog entries behind.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]

    def buckets(self) -> int | None:
        """Return the bucket count, or `None` if the folder is missing or not bucketed."""
        folder = Folder(self.spark, self.path)
        return (
            int(folder.read_text(_BUCKETS_FILE)) if folder.has(_BUCKETS_FILE) else None
        )

    def create(self, num_buckets: int) -> None:
        """Create an empty bucketed folder and record its bucket count."""
        Folder(self.spark, self.path).create_text(_BUCKETS_FILE, str(num_buckets))

    def append(
        self, rows: DataFrame, partition_col: str | None = None, **options: str
    ) -> None:
        """Append `rows`. Each task writes one file for every bucket present in its data.

        Args:
            partition_col: Optional column to partition by. Must be the last column of `rows`.
            options: Parquet writer options.
        """
        partition_clause = f"PARTITIONED BY ({partition_col})" if partition_col else ""
        schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
        with self._in_catalog(schema, options, partition_clause) as table:
            rows.write.insertInto(table)

    def read(self, schema: str, pattern: str = "") -> DataFrame:
        """Read the current rows, optionally only from subfolders matching the glob `pattern`."""
        with self._in_catalog(
            schema, {"recursiveFileLookup": "true"}, pattern=pattern
        ) as table:
            return self.spark.table(table)

    @contextmanager
    def _in_catalog(
        self,
        schema: str,
        options: dict[str, str],
        partition_clause: str = "",
        pattern: str = "",
    ) -> Iterator[str]:
        table = make_unique_name("bucketed")
        key = ", ".join(self.key)
        location = f"{Folder(self.spark, self.path).uri()}/{pattern}"
        pairs = [*options.items(), ("path", location)]
        sql_options = (
            f"{to_sql_literal(name)} = {to_sql_literal(value)}" for name, value in pairs
        )
        self.spark.sql(
            f"""CREATE TABLE {table} ({schema}) USING parquet OPTIONS ({", ".join(sql_options)})
            {partition_clause} CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets()} BUCKETS"""
        )
        try:
            yield table
        finally:
            # The table is external, so dropping it does not delete its files.
            self.spark.sql(f"DROP TABLE {table}")
