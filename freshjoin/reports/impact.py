"""Impact analysis for changes to the chain.

An event *impacts* the stored leaves that are, or descend from, the row it references. That row need
not exist any more, but the rows between it and the leaf must. No report builds event-leaf pairs,
because of skew: a single root can have a third of all events and a third of all leaves.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    nvl2,
    pmod,
    struct,
    xxhash64,
)

from freshjoin.functions.conditions import is_one_of, or_zero
from freshjoin.models import CHAIN, Frames, Table
from freshjoin.models.changes import BATCH_SIZE, ROW_KEY
from freshjoin.operators.impact import get_changed_ids
from freshjoin.operators.joins import join_parents
from freshjoin.operators.merge import union_all, union_with_label
from freshjoin.operators.narrowing import find_impacted_leaves
from freshjoin.operators.ordered import add_row_numbers
from freshjoin.operators.rollup import roll_up
from freshjoin.operators.writes import filter_by_table
from freshjoin.runtime import ScratchSpace, materialize


def _aggregate_events_by_row(events: DataFrame, aggregate: Column) -> Frames:
    """Aggregate events by `id` for each table, in a single pass over the events."""
    aggregated = materialize(events.groupBy(*ROW_KEY).agg(aggregate))
    return {name: filter_by_table(aggregated, name) for name in CHAIN.table_names}


def find_leaves_to_refresh(frames: Frames, events: DataFrame) -> DataFrame:
    """Return the `e_id` of each impacted leaf. With few events, no large table is shuffled."""
    with ScratchSpace(events.sparkSession) as scratch:
        changed_ids = get_changed_ids(CHAIN, scratch.keep(events.select(*ROW_KEY)))
        leaves = find_impacted_leaves(CHAIN, frames, changed_ids, scratch)
        return materialize(leaves.selectExpr(f"id AS {CHAIN.joined_key}"))


def summarize_impacted_leaves(frames: Frames, events: DataFrame) -> DataFrame:
    """Return each impacted leaf with its event count and a flag per source table (`via_a` etc.)."""
    root, *intermediate_tables, leaf = CHAIN.tables
    changes = _aggregate_events_by_row(events, count("*").alias("events"))
    direct_counts = {
        name: df.withColumnRenamed("events", name) for name, df in changes.items()
    }

    # Propagate counts top-down: each row gets its own and its ancestors', one column per table.
    counts = direct_counts[root.name]
    for table in intermediate_tables:
        join_key = table.parent_key.column
        parents = {join_key: counts.withColumnRenamed("id", join_key)}
        inherited = join_parents(frames[table.name].select("id", join_key), parents)
        counts = inherited.drop(join_key).join(direct_counts[table.name], "id", "full")

    join_key = leaf.parent_key.column
    counts_by_join_key = {
        join_key: counts.withColumnRenamed("id", join_key),
        "id": direct_counts[leaf.name],
    }
    return (
        join_parents(
            frames[leaf.name].select("id", join_key), counts_by_join_key, "left"
        )
        .select(
            col("id").alias(CHAIN.joined_key),
            *(col(name).isNotNull().alias(f"via_{name}") for name in direct_counts),
            sum(or_zero(name) for name in direct_counts).alias("event_count"),
        )
        .filter(col("event_count") > 0)
    )


def summarize_descendant_leaves(frames: Frames) -> Frames:
    """Return `leaf_count`, `min_e_id` and `max_e_id` for every `id` that has leaves, by table."""

    def init_leaf_metrics(table: Table, df: DataFrame) -> DataFrame:
        if table is not CHAIN.leaf:
            return df
        return df.selectExpr(
            "*", "1L AS leaf_count", "id AS min_e_id", "id AS max_e_id"
        )

    aggregations = {"leaf_count": F.sum, "min_e_id": F.min, "max_e_id": F.max}
    rollup = roll_up(CHAIN, frames, init_leaf_metrics, aggregations)
    return rollup.totals | {
        CHAIN.leaf.name: rollup.rows[CHAIN.leaf.name].select("id", *aggregations)
    }


def compute_event_fanout(frames: Frames, events: DataFrame) -> DataFrame:
    """Return each event with the count and the min and max id of the leaves it impacts."""
    fanout = union_with_label(
        summarize_descendant_leaves(frames), "source_table"
    ).withColumnRenamed("id", "pk_id")
    enriched = join_parents(events.select("id", *ROW_KEY), {ROW_KEY: fanout}, "left")
    return enriched.select(
        "id", *ROW_KEY, or_zero("leaf_count"), "min_e_id", "max_e_id"
    )


def compute_work_per_batch(
    frames: Frames, events: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split `events` into batches in id order and compute the refresh cost of each.

    `leaf_hits` is the cost of recomputing one event at a time, and `leaf_count` is the cost of
    recomputing each impacted leaf once.
    """
    numbered = add_row_numbers(events.select("id", *ROW_KEY), ["id"])
    batch_no = expr(f"(position - 1) div {batch_size:d} + 1 AS batch_no")
    batch_changes = materialize(
        numbered.groupBy(batch_no, *ROW_KEY).agg(
            F.min("id").alias("first_event_id"),
            F.max("id").alias("last_event_id"),
            count("*").alias("event_count"),
        )
    )
    return (
        union_all([batch_changes, _compute_batch_fanout(frames, batch_changes)])
        .groupBy("batch_no")
        .agg(
            F.min("first_event_id").alias("first_event_id"),
            F.max("last_event_id").alias("last_event_id"),
            F.sum("event_count").alias("event_count"),
            count("event_count").alias("changed_rows"),
            coalesce(F.sum("leaf_hits"), lit(0)).alias("leaf_hits"),
            coalesce(F.sum("leaf_count"), lit(0)).alias("leaf_count"),
        )
    )


def _compute_batch_fanout(frames: Frames, batch_changes: DataFrame) -> DataFrame:
    """Return partial `leaf_hits` and `leaf_count` aggregates that sum to each batch's totals.

    Subtrees are either nested or disjoint, so the distinct count of impacted leaves under a row
    is its full leaf count if the batch references it, and otherwise the sum over its children.
    """
    leaf_stats = summarize_descendant_leaves(frames)
    child_fanouts: list[DataFrame] = []
    for table in reversed(CHAIN.tables):
        direct_fanout = (
            filter_by_table(batch_changes, table.name)
            .join(leaf_stats[table.name], "id")
            .selectExpr(
                "batch_no",
                "id",
                "leaf_count AS whole",
                "leaf_count * event_count AS leaf_hits",
            )
        )
        fanout = (
            union_all([direct_fanout.withColumn("leaf_count", lit(0)), *child_fanouts])
            .groupBy("batch_no", "id")
            .agg(
                F.sum("leaf_hits").alias("leaf_hits"),
                coalesce(F.max("whole"), F.sum("leaf_count")).alias("leaf_count"),
            )
        )
        # Left join so that the counts of a missing row still roll up, under a null parent.
        child_fanouts = [
            fanout.join(frames[table.name].select("id", key.column), "id", "left")
            .drop("id")
            .withColumnRenamed(key.column, "id")
            for key in table.foreign_keys
        ]
    return fanout.drop("id")


def compute_subtree_sizes(frames: Frames) -> DataFrame:
    """Compute the size and latest update time of each non-leaf row's subtree."""

    def add_subtree_metrics(table: Table, df: DataFrame) -> DataFrame:
        if table is CHAIN.leaf:
            return df.selectExpr(
                "*",
                "0L AS descendant_count",
                "1L AS leaf_count",
                "updated_at AS newest_updated_at",
            )
        counts = {
            name: or_zero(name)
            for name in ("child_count", "descendant_count", "leaf_count")
        }
        max_updated_at = greatest("updated_at", "newest_updated_at")
        return df.withColumns(counts | {"newest_updated_at": max_updated_at})

    aggregations = {
        "child_count": lambda _name: count("*"),
        "descendant_count": lambda name: count("*") + F.sum(name),
        "leaf_count": F.sum,
        "newest_updated_at": F.max,
    }
    rolled_up = roll_up(CHAIN, frames, add_subtree_metrics, aggregations, "left").rows
    levels = {
        table.name: rolled_up[table.name].select("id", *aggregations)
        for table in CHAIN.ancestors
    }
    return union_with_label(levels, "source_table")


def compute_staleness_by_root(frames: Frames, events: DataFrame) -> DataFrame:
    """Compute each root's total and stale view row counts and its earliest impacting event time."""
    changes = _aggregate_events_by_row(events, F.min("created_at").alias("changed_at"))

    def add_staleness_metrics(table: Table, df: DataFrame) -> DataFrame:
        if table is CHAIN.leaf:
            df = df.selectExpr(
                "*",
                "1L AS view_rows",
                "0L AS stale_rows",
                "timestamp(NULL) AS stale_since",
            )
        return df.join(changes[table.name], "id", "left").withColumns(
            {
                "stale_rows": nvl2("changed_at", "view_rows", "stale_rows"),
                "stale_since": least("stale_since", "changed_at"),
            }
        )

    aggregations = {"view_rows": F.sum, "stale_rows": F.sum, "stale_since": F.min}
    rollup = roll_up(CHAIN, frames, add_staleness_metrics, aggregations)
    return (
        frames["a"]
        .select("id")
        .join(rollup.rows["a"].select("id", *aggregations), "id", "left")
        .withColumnRenamed("id", "a_id")
        .fillna(0, ["view_rows", "stale_rows"])
    )


def estimate_refresh_size(
    frames: Frames, events: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Estimate how many view rows `events` would rewrite, per table and for `all` tables combined.

    Compare the estimate with `leaf_total` to choose between a refresh and a rebuild. A hash-based
    sample of leaves is joined to its ancestors, which avoids large shuffles. The sample size
    depends only on `tolerance`: the error exceeds that fraction of all leaves with probability
    at most 1e-9.
    """
    leaves = frames[CHAIN.leaf.name]
    leaf_total = leaves.count()
    # Derive the sample size from Hoeffding's bound.
    sample_fraction = min(1.0, math.log(2e9) / (2 * tolerance**2) / max(leaf_total, 1))
    is_sampled = pmod(xxhash64("id"), lit(1 << 52)) < sample_fraction * (1 << 52)
    paths = materialize(_sample_paths_to_root(frames, leaves.filter(is_sampled)))

    events = events.filter(is_one_of("source_table", CHAIN.table_names)).select(
        *ROW_KEY
    )
    changed_keys = events.join(broadcast(paths), list(ROW_KEY), "left_semi").distinct()
    impacted = paths.join(broadcast(changed_keys), list(ROW_KEY)).groupBy("leaf")
    impacted = impacted.agg(collect_set("source_table").alias("hit_by"))

    def build_report_row(name: str, tables: list[str]) -> Column:
        estimate = count_if(arrays_overlap("hit_by", lit(tables))) / sample_fraction
        return struct(
            lit(name).alias("event_source"),
            count_if(col("source_table").isin(tables)).alias("pending_events"),
            lit(leaf_total).cast("bigint").alias("leaf_total"),
            least(F.round(estimate), lit(leaf_total))
            .cast("bigint")
            .alias("approx_view_rows"),
        )

    scopes = {name: [name] for name in CHAIN.table_names} | {"all": CHAIN.table_names}
    report_rows = array(
        *(build_report_row(name, tables) for name, tables in scopes.items())
    )
    return (
        union_all([impacted, events])
        .agg(report_rows.alias("reports"))
        .select(inline("reports"))
    )


def add_event_counts(view: DataFrame, events: DataFrame) -> DataFrame:
    """Add `event_count`, the number of `events` referencing a view row's leaf or its ancestors."""
    counts = {
        f"{name}_id": df.toDF(f"{name}_id", f"events_on_{name}")
        for name, df in _aggregate_events_by_row(
            events, count("*").alias("events")
        ).items()
    }
    total_expr = " + ".join(
        f"coalesce(events_on_{name}, 0)" for name in CHAIN.table_names
    )
    enriched = join_parents(view, counts, "left", row_id=CHAIN.joined_key)
    return enriched.selectExpr(*view.columns, f"{total_expr} AS event_count")


def _sample_paths_to_root(frames: Frames, sample: DataFrame) -> DataFrame:
    """Return the keys on each complete leaf-to-root path for a bounded sample of leaves."""
    paths = sample.selectExpr(f"id AS {CHAIN.joined_key}", CHAIN.leaf.parent_key.column)
    for table in reversed(CHAIN.ancestors):
        key_columns = [
            f"id AS {table.name}_id",
            *(key.column for key in table.foreign_keys),
        ]
        paths = (
            frames[table.name]
            .selectExpr(*key_columns)
            .join(broadcast(paths), f"{table.name}_id")
        )
    key_structs = ", ".join(
        f"('{name}' source_table, {name}_id pk_id)" for name in CHAIN.table_names
    )
    return paths.selectExpr(
        f"{CHAIN.joined_key} AS leaf", f"inline(array({key_structs}))"
    )
