"""Load chain writes under the constraints that a relational database would enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from freshjoin.functions.labels import first_matching_label
from freshjoin.models import CHAIN, Frames
from freshjoin.models.changes import DELETE, INSERT, OPERATIONS, ROW_KEY
from freshjoin.models.columns import TEXT, required, make_schema
from freshjoin.operators.joins import join_parents
from freshjoin.operators.merge import union_all, union_with_label
from freshjoin.operators.writes import (
    deduplicate_writes,
    filter_by_table,
    has_required_columns,
    union_tables,
    filter_valid_writes,
)
from freshjoin.plans.capture import capture_writes
from freshjoin.plans.change_queue import ChangeQueue
from freshjoin.plans.replica import Replica
from freshjoin.runtime import ScratchSpace, materialize
from freshjoin.sources.tables import Sink

ACCEPTED = "accepted"
REJECTED_WRITE_SCHEMA = make_schema(*CHAIN.write_schema, required("verdict", TEXT))

_PARENT_KEY = ("parent_table", "parent_id")


def validate_and_load(
    chain: Replica, writes: DataFrame, quarantine: Sink, queue: ChangeQueue
) -> DataFrame:
    """Validate all writes, quarantine the rejected ones and apply the rest, with cascading deletes.

    An event is then published to `queue` for each accepted insert and update, even if a later write
    supersedes it. Returns the deduplicated writes with their `verdict`; see `validate_writes`.
    """
    with ScratchSpace(chain.spark) as scratch:
        validated = materialize(validate_writes(chain.read(), writes, scratch))
    is_accepted = col("verdict") == ACCEPTED
    quarantine.append(validated.filter(~is_accepted))
    chain.apply_upserts(validated.filter(is_accepted))
    chain.apply_deletes(validated.filter(is_accepted))
    capture_writes(CHAIN, validated.filter(is_accepted), queue)
    return validated


def validate_writes(
    frames: Frames, writes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate `writes` and add a `verdict`: the first rule violated, or `accepted`.

    Constraints apply to the batch as a whole, as if they were deferred to the end of a
    transaction: a row is known if it is stored or has an accepted insert anywhere in `writes`.
    Rejecting a new parent therefore also rejects its new descendants.
    """
    parent_table = coalesce(
        *(
            when(col("source_table") == t.name, t.parent_key.parent)
            for t in CHAIN.tables[1:]
        )
    )
    deduplicated = scratch.keep(
        deduplicate_writes(writes).withColumn("parent_table", parent_table)
    )
    known_rows = scratch.keep(_find_known_rows(frames, deduplicated, scratch))
    known_parents = known_rows.select(*ROW_KEY, lit(True)).toDF(
        *_PARENT_KEY, "has_parent"
    )
    lookups = {ROW_KEY: known_rows, _PARENT_KEY: known_parents}
    enriched = join_parents(deduplicated, lookups, "left", row_id="write_id")

    is_insert = col("op") == INSERT
    is_upsert = col("op") != DELETE
    is_orphan = col("parent_table").isNotNull() & col("has_parent").isNull()
    key_exists = col("is_stored") | (col("first_insert") < col("write_id"))
    rules = {
        "bad_table": ~col("source_table").isin(CHAIN.table_names),
        "bad_op": ~col("op").isin(*OPERATIONS),
        "null_key": col("pk_id").isNull(),
        "null_column": is_upsert & ~has_required_columns(CHAIN),
        "missing_parent": is_upsert & is_orphan,
        "duplicate_key": is_insert & key_exists,
        "missing_row": ~is_insert & col("is_stored").isNull(),
    }
    return enriched.select(
        *writes.columns, first_matching_label(rules, ACCEPTED).alias("verdict")
    )


def _find_known_rows(
    frames: Frames, writes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the known rows referenced by `writes`, each with an `is_stored` flag and
    `first_insert`, the `write_id` of its earliest insert with a known parent."""
    referenced_keys = (
        writes.select(*ROW_KEY).union(writes.select(*_PARENT_KEY)).distinct()
    )
    all_stored = union_tables(CHAIN, frames).select(
        "source_table", col("id").alias("pk_id")
    )
    stored = scratch.gather(
        all_stored.join(referenced_keys, list(ROW_KEY), "left_semi")
    )

    inserts = filter_valid_writes(CHAIN, writes, [INSERT])
    inserted: Frames = {}
    for table in CHAIN.tables:
        df = filter_by_table(inserts, table.name).select("id", "parent_id", "write_id")
        for key in table.foreign_keys:
            ids = union_all(
                [filter_by_table(stored, key.parent), inserted[key.parent].select("id")]
            )
            parents = {"parent_id": ids.toDF("parent_id")}
            df = join_parents(df, parents, "left_semi", row_id="write_id")
        inserted[table.name] = df.groupBy("id").agg(F.min("write_id").alias("write_id"))

    all_inserted = union_with_label(inserted, "source_table").withColumnRenamed(
        "id", "pk_id"
    )
    return (
        union_all([stored, all_inserted])
        .groupBy(*ROW_KEY)
        .agg(
            bool_or(col("write_id").isNull()).alias("is_stored"),
            F.min("write_id").alias("first_insert"),
        )
    )
