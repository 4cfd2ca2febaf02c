"""A persisted replica of a model's source tables, kept in sync from its write log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from freshjoin.models import Frames, Model
from freshjoin.models.changes import DELETE, ROW_KEY
from freshjoin.models.columns import (
    BOOLEAN,
    LONG,
    TEXT,
    optional,
    required,
    make_schema,
)
from freshjoin.operators.deletes import resolve_cascade_deletes
from freshjoin.operators.joins import join_parents
from freshjoin.operators.merge import get_latest_per_key, union_all
from freshjoin.operators.writes import (
    to_log_schema,
    to_table_schema,
    filter_valid_writes,
)
from freshjoin.runtime import ScratchSpace
from freshjoin.sources.stored import SectionedTable

_KEY = ["source_table", "id"]
_ASSIGNED_IDS = "assigned_ids"
"""An extra section, keyed by `write_id`, that records the id assigned to each keyless insert."""


class Replica:
    """The source tables, stored as sections of a single table so that they update atomically.

    Each row records the write that produced it, and deleted rows leave a tombstone. A write is
    ignored if it or a later write has already been applied to its row, so writes may arrive late,
    more than once, and in batches of any size.
    """

    def __init__(self, spark: SparkSession, model: Model, path: str):
        self.spark = spark
        self.model = model
        nullable_fields = [
            *(
                optional(name, model.write_schema[name].dataType)
                for name in model.log_columns
            ),
            optional("write_id", LONG),
            optional("first_write_id", LONG),
            optional("new_id", LONG),
        ]
        schema = make_schema(
            required("source_table", TEXT),
            required("id", LONG),
            required("is_removed", BOOLEAN),
            *nullable_fields,
        )
        defaults = {"is_removed": False} | {
            field.name: None for field in nullable_fields
        }
        self._rows = SectionedTable(spark, path, schema, _KEY, defaults)

    def exists(self) -> bool:
        """Return whether the replica has been loaded or written to."""
        return self._rows.exists()

    def read(self, names: Iterable[str] | None = None) -> Frames:
        """Read a consistent snapshot of the tables in `names`, or of all tables by default."""
        tables = [self.model.table(name) for name in names or self.model.table_names]
        columns = {
            t.name: ["id", "is_removed", *t.log_columns.values()] for t in tables
        }
        stored = self._rows.read_sections(columns)
        return {
            t.name: to_table_schema(t, stored[t.name].filter("NOT is_removed"))
            for t in tables
        }

    def ids(self) -> Frames:
        """Return each table's `id`s, including those of deleted rows, which must not be reused."""
        return self._rows.read_sections(dict.fromkeys(self.model.table_names, ["id"]))

    def removed_rows(self) -> DataFrame:
        """Return the rows deleted by `apply_deletes` and not restored by a later write.

        See `resolve_cascade_deletes`. These rows are persisted with the delete itself, so deleted
        leaves can be removed from a view at any later time.
        """
        deleted = self._rows.read().filter("first_write_id IS NOT NULL")
        return deleted.selectExpr(
            *_KEY, "write_id IS NOT NULL AS is_direct", "first_write_id"
        )

    def removed_by(self, writes: DataFrame) -> DataFrame:
        """Return the `removed_rows` caused by the deletes in `writes`."""
        deletes = filter_valid_writes(self.model, writes, [DELETE])
        delete_ids = {
            "first_write_id": deletes.selectExpr(
                "write_id AS first_write_id"
            ).distinct()
        }
        deleted_rows = self.removed_rows()
        return join_parents(deleted_rows, delete_ids, "left_semi").select(
            deleted_rows.columns
        )

    def assigned_ids(self) -> DataFrame:
        """Return every insert stored by `insert_new`: `write_id`, `new_id`, and the log columns
        as of insert time. Later changes to the row do not affect this record."""
        columns = ["new_id", *self.model.log_columns]
        (assignments,) = self._rows.read_sections(
            {_ASSIGNED_IDS: ["id", *columns]}
        ).values()
        return assignments.selectExpr("id AS write_id", *columns)

    def insert_new(self, inserts: DataFrame) -> int:
        """Store inserts under their `new_id`, and record the id assignments in the same commit.

        `inserts` is evaluated twice. Returns the number of rows inserted.
        """
        new_rows = inserts.withColumnRenamed("new_id", "id")
        assignments = inserts.withColumnRenamed("write_id", "id")
        assignments = assignments.withColumn("source_table", lit(_ASSIGNED_IDS))
        return self._rows.upsert(union_all([new_rows, assignments])) // 2

    def load(self, frames: Frames) -> int:
        """Overwrite the replica with `frames` and return the row count."""
        sections = {
            name: to_log_schema(self.model.table(name), df)
            for name, df in frames.items()
        }
        return self._rows.replace_sections(sections)

    def upsert(self, df: DataFrame) -> int:
        """Upsert rows in the schema produced by `union_tables`, and return the row count."""
        return self._rows.upsert(df)

    def delete(self, keys: DataFrame) -> int:
        """Delete rows by `source_table` and `id` as of `write_id`, ignoring foreign keys."""
        return self._rows.upsert(
            keys.selectExpr(*_KEY, "write_id", "true AS is_removed")
        )

    def compact(self) -> int:
        """Compact all changes into the tables, so that reads are plain scans again."""
        return self._rows.compact()

    def apply_upserts(self, writes: DataFrame) -> int:
        """Apply the valid inserts and updates, and return the number of rows written.

        For each key, the write with the highest `write_id` inserts or replaces the entire row.
        """
        valid = filter_valid_writes(self.model, writes).withColumnRenamed("pk_id", "id")
        applied = self._written_since(writes).withColumn("is_applied", lit(True))
        latest = get_latest_per_key(
            union_all([valid, applied]), _KEY, ["write_id", "is_applied"]
        )
        return self.upsert(latest.filter("is_applied IS NULL"))

    def apply_deletes(self, writes: DataFrame) -> DataFrame:
        """Apply the valid deletes, including any cascades the model defines.

        Returns the `removed_rows` caused by these deletes, even when they are replayed.
        """
        deletes = filter_valid_writes(self.model, writes, [DELETE])
        deletes_by_key = deletes.groupBy(*ROW_KEY).agg(
            F.min("write_id").alias("first_write_id"),
            F.max("write_id").alias("write_id"),
        )
        with ScratchSpace(self.spark) as scratch:
            pending_deletes = scratch.keep(self.not_superseded(deletes_by_key, deletes))
            if not pending_deletes.isEmpty():
                self._remove(pending_deletes, scratch)
        return self.removed_by(deletes)

    def _remove(self, deletes: DataFrame, scratch: ScratchSpace) -> None:
        direct_deletes = deletes.selectExpr("source_table", "pk_id AS id", "write_id")
        resolved = resolve_cascade_deletes(self.model, self.read(), deletes, scratch)
        already_deleted = self.removed_rows().join(direct_deletes, _KEY, "left_semi")
        # Also write tombstones for unmatched deletes, in case the row's insert arrives late.
        tombstones = resolved.unionByName(already_deleted).join(
            direct_deletes, _KEY, "full"
        )
        self._rows.upsert(tombstones.withColumn("is_removed", lit(True)))

    def not_superseded(
        self, candidates: DataFrame, writes: DataFrame, or_repeated: bool = False
    ) -> DataFrame:
        """Filter `candidates`, derived from `writes`, to those newer than their stored row. With
        `or_repeated`, also keep replays of the last write applied to the row."""
        applied = self._written_since(writes).groupBy(*_KEY).max("write_id")
        joined = candidates.join(
            applied.toDF(*ROW_KEY, "applied_id"), list(ROW_KEY), "left"
        )
        should_apply = (
            f"applied_id IS NULL OR applied_id {'<=' if or_repeated else '<'} write_id"
        )
        return joined.filter(should_apply).drop("applied_id")

    def _written_since(self, writes: DataFrame) -> DataFrame:
        """Return the keys and `write_id`s of row versions at or after the earliest of `writes`.

        Write ids are mostly increasing, so the scan can skip nearly all stored files.
        """
        is_recent = col("write_id") >= writes.agg(F.min("write_id")).scalar()
        return self._rows.history().filter(is_recent).select(*_KEY, "write_id")
