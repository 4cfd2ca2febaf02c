"""Parquet tables that support append, upsert and overwrite.

Each commit is one Spark write to a new part in the table's directory; see `parts`. Commits are
atomic, and their cost is proportional to the number of changed rows. A table supports a single
writer at a time, but compaction may run concurrently. Only `compact` merges parts, and committed
parts are never deleted; see `unused_folders`.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField, StructType

from freshjoin.models.columns import BOOLEAN, LONG, optional, required, make_schema
from freshjoin.operators.key_bits import KeyBitmap, should_use_bitmap
from freshjoin.operators.merge import get_latest_per_key, union_all, anti_join
from freshjoin.runtime import (
    NO_SUCCESS_FILE,
    run_concurrently,
    observe_row_count,
    with_settings,
)
from freshjoin.sizes import get_broadcast_threshold, estimate_bucket_count, input_bytes
from freshjoin.sources.bucketed import BucketedFolder
from freshjoin.sources.parts import DONE_SUFFIX, SECTION_COLUMN, Part, PartFolder
from freshjoin.sources.tables import conform_to_schema

Defaults = Mapping[str, bool | int | None]

MAX_PACKED_PARTS = 4
"""Maximum number of incremental parts to merge on read without a shuffle."""

_COMMIT = "_commit"
_DELETED = "_deleted"
_METADATA_FIELDS = (required(_COMMIT, LONG), optional(_DELETED, BOOLEAN))
_UNSORTED_SECTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
"""Lets a task write to several partitions concurrently instead of buffering and sorting its rows."""


class StoredTable:
    """An appendable Parquet table. `defaults` fills in columns missing from the written rows."""

    section: str | None = None
    """SQL expression for each row's partition value, if the table is partitioned."""

    compression: str | None = None
    """Overrides the session's Parquet codec. Spark chooses broadcast joins by file size, so avoid
    high-ratio codecs for tables that consist mostly of keys."""

    plain_columns: Sequence[str] = ()
    """Columns written without dictionary encoding because their values rarely repeat outside
    adjacent rows. The codec compresses them better, as dictionary indexes widen with file size."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        defaults: Defaults | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._folder = PartFolder(spark, path)
        self._defaults = {**(defaults or {}), _DELETED: None}

    @classmethod
    def write_options(cls) -> dict[str, str]:
        """Return the Parquet writer options for this table."""
        options = {
            f"parquet.enable.dictionary#{name}": "false" for name in cls.plain_columns
        }
        return options | ({"compression": cls.compression} if cls.compression else {})

    def exists(self) -> bool:
        """Return whether the table has any commits. A nonexistent table reads as empty."""
        return bool(self._folder.current())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        return self._current(self._folder.current())

    def history(self) -> DataFrame:
        """Return every row added since the table was last overwritten or compacted."""
        return self._history(self._folder.current())

    def append(self, rows: DataFrame) -> int:
        """Append `rows` and return the row count. An empty batch creates no commit."""
        return self._commit(
            rows, self._folder.new_commit(), not self.exists(), skip_empty=True
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with `rows` and return the row count."""
        return self._commit(
            rows, self._folder.new_commit(replaces_all=True), is_base=True
        )

    def compact(self) -> int:
        """Rewrite the table as a single part and return its row count."""
        parts = self._folder.current()
        return self._fold(parts, self._folder.stand_in_for(parts)) if parts else 0

    def commit_stream(self) -> DataFrame:
        """Return a stream that triggers an empty micro-batch whenever there are new commits."""
        return self.spark.readStream.text(self._folder.child(f"*{DONE_SUFFIX}"))

    def unused_folders(self) -> list[str]:
        """List superseded parts. A retention job may delete them and their commit markers once no
        reader is using them."""
        return self._folder.unused()

    def _history(self, parts: Sequence[Part]) -> DataFrame:
        return _drop_tombstones(
            self._scan(self._folder.paths(parts).values(), self.schema)
        )

    def _current(self, parts: Sequence[Part]) -> DataFrame:
        return self._history(parts)

    def _fold(self, parts: Sequence[Part], target_part: Part) -> int:
        return self._commit(self._current(parts), target_part, is_base=True)

    def _bucket_key(self) -> list[str]:
        """Return the bucketing columns of the base (oldest) part, which holds most of the data."""
        return []

    def _scan(self, paths: Collection[str], schema: StructType) -> DataFrame:
        schema = make_schema(*schema, *_METADATA_FIELDS)
        if not paths:
            return self.spark.sql(
                f"SELECT {', '.join(_literal_column_sql(f, None) for f in schema)} LIMIT 0"
            )
        reader = self.spark.read.schema(schema)
        return reader.parquet(*map(self._folder.child, paths), recursiveFileLookup=True)

    def _commit(
        self, rows: DataFrame, part: Part, is_base: bool, skip_empty: bool = False
    ) -> int:
        bucket_key = self._bucket_key() if is_base else []
        metrics = self._write(
            self._as_stored(rows, part), part.name, self.section, bucket_key
        )
        if skip_empty and metrics["rows"] == 0:
            self._folder.discard(part.name)
        else:
            self._folder.publish(part)
        return metrics["rows"] - metrics["gone"]

    def _as_stored(self, rows: DataFrame, part: Part) -> DataFrame:
        """Fill in missing columns. Null defaults are omitted, since absent columns read as null."""
        defaults = {**self._defaults, _COMMIT: part.last}
        missing = {
            name: value for name, value in defaults.items() if name not in rows.columns
        }
        null_cols = {name for name, value in missing.items() if value is None}
        fields = [
            field
            for field in (*self.schema, *_METADATA_FIELDS)
            if field.name not in null_cols
        ]
        default_exprs = (
            _literal_column_sql(f, missing[f.name]) for f in fields if f.name in missing
        )
        return conform_to_schema(
            rows.selectExpr("*", *default_exprs),
            make_schema(*fields),
            self._folder.path,
        )

    def _write(
        self,
        rows: DataFrame,
        name: str,
        partition_expr: str | None = None,
        key: Sequence[str] = (),
    ) -> dict[str, int]:
        """Write a new subdirectory, bucketed by `key` unless it is small enough to broadcast.

        Returns the write metrics: `rows` is the total row count and `gone` the tombstone count.
        """
        path = self._folder.child(name)
        is_large = (key or partition_expr) and input_bytes(
            rows
        ) > get_broadcast_threshold(self.spark)
        num_buckets = estimate_bucket_count(rows) if key and is_large else None
        if num_buckets:
            rows = rows.repartition(num_buckets, *key)
        elif is_large:
            rows = with_settings(rows, _UNSORTED_SECTIONS)
        is_tombstone = _DELETED if _DELETED in rows.columns else "false"
        rows, observation = observe_row_count(rows, f"count_if({is_tombstone}) AS gone")
        if partition_expr:
            rows = rows.withColumn(SECTION_COLUMN, expr(partition_expr))
        partition_col = SECTION_COLUMN if partition_expr else None
        options = NO_SUCCESS_FILE | self.write_options()
        if num_buckets:
            folder = BucketedFolder(self.spark, path, key)
            folder.create(num_buckets)
            folder.append(rows, partition_col, **options)
        else:
            rows.write.options(**options).parquet(path, partitionBy=partition_col)
        return observation.get


class KeyedTable(StoredTable):
    """A merge-on-read table whose `read` returns the latest row for each key.

    Keys must be unique within a single write, although duplicate deletes are allowed.
    """

    is_bucketed = True
    """If false, the base part is written without a shuffle, and reads profile the changed keys in
    order to filter it. This requires a single non-null integer key column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        defaults: Defaults | None = None,
    ):
        super().__init__(spark, path, schema, defaults)
        self.key = list(key)
        self._has_null_keys = any(schema[name].nullable for name in key)

    def upsert(self, rows: DataFrame, delete_flag: str | None = None) -> int:
        """Insert or update `rows` and return the number of rows written.

        Rows where the boolean column `delete_flag` is true delete their key instead.
        """
        return self.append(
            rows.withColumnRenamed(delete_flag, _DELETED) if delete_flag else rows
        )

    def _bucket_key(self) -> list[str]:
        # Null-safe joins cannot use bucketing.
        return self.key if self.is_bucketed and not self._has_null_keys else []

    def _current(self, parts: Sequence[Part]) -> DataFrame:
        return self._latest(parts, self.schema, self.key)

    def _latest(
        self,
        parts: Sequence[Part],
        schema: StructType,
        key: list[str],
        section: str | None = None,
    ) -> DataFrame:
        """Return the latest row per key, shuffling only the changes and not the base part."""
        paths = self._folder.paths(parts, section)
        base_path = paths.pop(parts[0], None) if parts else None
        rows = self._scan_base(base_path, schema, key, is_section=section is not None)
        if paths:
            changes = self._scan(paths.values(), schema)
            if self.is_bucketed or not should_use_bitmap(changes):
                unchanged = anti_join(rows, changes, key, self._has_null_keys)
            elif (merged := self._layered(rows, paths, schema)) is not None:
                return _drop_tombstones(merged)
            else:
                unchanged = KeyBitmap.of(changes.select(key)).others(rows, *key)
            if len(paths) > 1 or any(part.replaces for part in paths):
                changes = get_latest_per_key(changes, key, [_COMMIT])
            rows = unchanged.unionByName(changes)
        return _drop_tombstones(rows)

    def _layered(
        self, rows: DataFrame, paths: Mapping[Part, str], schema: StructType
    ) -> DataFrame | None:
        """Apply the parts to `rows` in order via key bitmaps; return `None` if a shuffle is needed."""
        if len(paths) > MAX_PACKED_PARTS or any(part.replaces for part in paths):
            return None
        deltas = {part: self._scan([paths[part]], schema) for part in sorted(paths)}
        bitmaps = run_concurrently(
            self.spark, lambda p: KeyBitmap.of(deltas[p].select(self.key)), deltas
        )
        if not all(bitmap.fits and bitmap.is_distinct for bitmap in bitmaps.values()):
            return None
        for part, changes in deltas.items():
            rows = bitmaps[part].others(rows, *self.key).unionByName(changes)
        return rows

    def _scan_base(
        self, path: str | None, schema: StructType, key: list[str], is_section: bool
    ) -> DataFrame:
        if path is None:
            return self._scan([], schema)
        name, _, pattern = (path, "", "") if is_section else path.partition("/")
        folder = BucketedFolder(self.spark, self._folder.child(name), key)
        if folder.buckets() is None:
            return self._scan([path], schema)
        return folder.read(
            make_schema(*schema, *_METADATA_FIELDS).toNullable().toDDL(), pattern
        )


class UnbucketedTable(KeyedTable):
    """A keyed table that is written without a shuffle; see `is_bucketed`."""

    is_bucketed = False


class PartitionedTable(KeyedTable):
    """A keyed table, partitioned by `section`, that supports overwriting individual partitions."""

    def replace_partitions(
        self, names: Collection[str], rows: DataFrame, keep_condition: Column
    ) -> int:
        """Atomically overwrite the named partitions with `rows`, including those with no new rows.

        Existing rows in those partitions are retained only if they match `keep_condition`. Other
        partitions are neither read nor written. Returns the row count of `rows`.
        """
        parts = self._folder.current()
        if parts and not self._folder.sections(parts[0]):
            self._commit(
                self._history(parts[:1]), self._folder.stand_in_for(parts[:1]), True
            )
            parts = self._folder.current()
        existing = {
            name
            for part in parts
            for name in self._folder.sections(part)
            if name in names
        }
        paths = [
            path
            for name in existing
            for path in self._folder.paths(parts, name).values()
        ]
        retained = self._scan(paths, self.schema).filter(keep_condition | col(_DELETED))

        part = self._folder.new_commit()._replace(replaces=frozenset(existing))
        self._commit(
            union_all([retained, self._as_stored(rows, part)]), part, is_base=not parts
        )
        return (
            self._scan([part.name], self.schema)
            .filter(col(_COMMIT) == part.last)
            .count()
        )


class SectionedTable(KeyedTable):
    """A group of keyed tables that are committed together atomically.

    The first key column holds a small set of plain names, the *sections*. Each section has its own
    subdirectory in every part and its own bucket count, and may use a subset of the columns.
    """

    compression = "zstd"

    @property
    def section(self) -> str:
        return self.key[0]

    def read_sections(
        self, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Read the given columns of each requested section from one consistent snapshot."""
        parts = self._folder.current()
        return {
            name: self._read_section(parts, name, cols)
            for name, cols in columns.items()
        }

    def replace_sections(self, sections: Mapping[str, DataFrame]) -> int:
        """Overwrite the table from one DataFrame per section, which avoids sorting by section."""
        return self._commit_sections(
            sections, self._folder.new_commit(replaces_all=True)
        )

    def _bucket_key(self) -> list[str]:
        return []

    def _read_section(
        self, parts: Sequence[Part], name: str, columns: Sequence[str]
    ) -> DataFrame:
        schema = make_schema(*(self.schema[column] for column in columns))
        return self._latest(parts, schema, self.key[1:], name)

    def _fold(self, parts: Sequence[Part], target_part: Part) -> int:
        names = {name for part in parts for name in self._folder.sections(part)}
        columns = [name for name in self.schema.names if name != self.section]
        sections = {name: self._read_section(parts, name, columns) for name in names}
        return self._commit_sections(sections, target_part)

    def _commit_sections(self, sections: Mapping[str, DataFrame], part: Part) -> int:
        def write_section(name: str) -> int:
            rows = self._as_stored(
                sections[name].withColumn(self.section, lit(name)), part
            )
            return self._write(
                rows, f"{part.name}/{SECTION_COLUMN}={name}", key=self.key[1:]
            )["rows"]

        row_counts = run_concurrently(self.spark, write_section, sections)
        if row_counts:
            self._folder.publish(part)
        return sum(row_counts.values())


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(f"{_DELETED} IS NOT TRUE").drop(_COMMIT, _DELETED)


def _literal_column_sql(field: StructField, value: bool | int | None) -> str:
    literal = "NULL" if value is None else value
    return f"CAST({literal} AS {field.dataType.simpleString()}) AS {field.name}"
