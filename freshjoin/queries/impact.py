"""Impact analysis of pending events on the chain, and subtree statistics for its rows."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.models import CHAIN, Frames
from freshjoin.models.changes import BATCH_SIZE
from freshjoin.plans.change_queue import pending
from freshjoin.queries.shared_sql import (
    DESCENDANTS_CTE,
    PENDING_EVENTS_SQL,
    build_chain_union_sql,
    build_view_sql,
)
from freshjoin.reports import impact
from freshjoin.sources.parquet import ParquetFolder
from freshjoin.warehouse import Warehouse

_LEAF_HITS_CTES = f"""{DESCENDANTS_CTE},
hits AS (
    SELECT event.*, descent.id AS e_id
    FROM {PENDING_EVENTS_SQL} event JOIN descent ON top_table = event.source_table AND top_id = event.pk_id
    WHERE descent.source_table = 'e')"""


def _read_chain_and_backlog(
    spark: SparkSession, data_dir: str
) -> tuple[Frames, DataFrame]:
    inputs = ParquetFolder(spark, data_dir)
    return inputs.tables(CHAIN).read(), pending(inputs.events().read())


REACHED_LEAVES_SQL = f"""
WITH RECURSIVE {_LEAF_HITS_CTES}
SELECT e_id, BOOL_OR(source_table = 'a') AS via_a, BOOL_OR(source_table = 'b') AS via_b,
       BOOL_OR(source_table = 'c') AS via_c, BOOL_OR(source_table = 'd') AS via_d,
       BOOL_OR(source_table = 'e') AS via_e, COUNT(*) AS event_count
FROM hits GROUP BY e_id
"""


def reached_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf rows impacted by pending events, flagged by the events' source tables."""
    return impact.summarize_impacted_leaves(*_read_chain_and_backlog(spark, data_dir))


NEXT_BATCH_LEAVES_SQL = f"""
WITH RECURSIVE {_LEAF_HITS_CTES}
SELECT DISTINCT e_id FROM hits WHERE id IN (SELECT id FROM {PENDING_EVENTS_SQL} ORDER BY id LIMIT 1000)
"""


def next_batch_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf rows that the next batch would refresh, without acknowledging it."""
    inputs = ParquetFolder(spark, data_dir)
    batch = Warehouse.fresh(spark).consumer_of(inputs.events()).next_batch(BATCH_SIZE)
    return impact.find_leaves_to_refresh(inputs.tables(CHAIN).read(), batch)


REACH_PER_EVENT_SQL = f"""
WITH RECURSIVE {_LEAF_HITS_CTES}
SELECT event.id, event.source_table, event.pk_id,
       COUNT(e_id) AS leaf_count, MIN(e_id) AS min_e_id, MAX(e_id) AS max_e_id
FROM {PENDING_EVENTS_SQL} event LEFT JOIN hits ON hits.id = event.id GROUP BY ALL
"""


def reach_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leaf rows impacted by each pending event."""
    return impact.compute_event_fanout(*_read_chain_and_backlog(spark, data_dir))


WORK_PER_BATCH_SQL = f"""
WITH RECURSIVE {_LEAF_HITS_CTES},
batched AS (SELECT *, (ROW_NUMBER() OVER (ORDER BY id) + 999) // 1000 AS batch_no FROM {PENDING_EVENTS_SQL})
SELECT batch_no, MIN(event.id) AS first_event_id, MAX(event.id) AS last_event_id,
       COUNT(DISTINCT event.id) AS event_count,
       COUNT(DISTINCT (event.source_table, event.pk_id)) AS changed_rows,
       COUNT(e_id) AS leaf_hits, COUNT(DISTINCT e_id) AS leaf_count
FROM batched event LEFT JOIN hits ON hits.id = event.id GROUP BY batch_no
"""


def work_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the workload of each 1,000-event batch needed to drain the queue."""
    return impact.compute_work_per_batch(*_read_chain_and_backlog(spark, data_dir))


STALENESS_BY_ROOT_SQL = f"""
WITH RECURSIVE {_LEAF_HITS_CTES}
SELECT root.id AS a_id, COUNT(DISTINCT joined.e_id) AS view_rows,
       COUNT(DISTINCT hits.e_id) AS stale_rows, MIN(hits.created_at) AS stale_since
FROM chain_a root
LEFT JOIN {build_view_sql("chain")} joined ON joined.a_id = root.id
LEFT JOIN hits ON hits.e_id = joined.e_id
GROUP BY root.id
"""


def staleness_by_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stale view rows per root and when the first became stale."""
    return impact.compute_staleness_by_root(*_read_chain_and_backlog(spark, data_dir))


REFRESH_SIZE_SQL = f"""
WITH RECURSIVE {_LEAF_HITS_CTES},
scopes(event_source, names) AS (VALUES ('a', ['a']), ('b', ['b']), ('c', ['c']), ('d', ['d']),
                                       ('e', ['e']), ('all', ['a', 'b', 'c', 'd', 'e']))
SELECT event_source,
       (SELECT COUNT(*) FROM {PENDING_EVENTS_SQL} WHERE list_contains(names, source_table)) AS pending_events,
       (SELECT COUNT(*) FROM chain_e) AS leaf_total,
       (SELECT COUNT(DISTINCT e_id) FROM hits JOIN {build_view_sql("chain")} USING (e_id)
        WHERE list_contains(names, source_table)) AS approx_view_rows
FROM scopes
"""


def refresh_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many view rows would be rewritten by processing the backlog."""
    return impact.estimate_refresh_size(*_read_chain_and_backlog(spark, data_dir))


SUBTREE_SIZES_SQL = f"""
WITH RECURSIVE {DESCENDANTS_CTE}, stored AS {build_chain_union_sql("chain")}
SELECT top.source_table, top.id,
       COUNT(*) FILTER (ascii(below.source_table) = ascii(top.source_table) + 1) AS child_count,
       COUNT(*) - 1 AS descendant_count, COUNT(*) FILTER (below.source_table = 'e') AS leaf_count,
       MAX(below.updated_at) AS newest_updated_at
FROM stored top
JOIN descent ON top_table = top.source_table AND top_id = top.id
JOIN stored below ON below.source_table = descent.source_table AND below.id = descent.id
WHERE top.source_table <> 'e' GROUP BY 1, 2
"""


def subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and latest update time of the subtree rooted at each non-leaf chain row."""
    return impact.compute_subtree_sizes(
        ParquetFolder(spark, data_dir).tables(CHAIN).read()
    )
