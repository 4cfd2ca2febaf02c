"""Test that pruning large tables to affected rows preserves results and greatly reduces shuffle."""

from types import SimpleNamespace

import pytest

from freshjoin.models import CHAIN
from freshjoin.operators.flatten import flatten
from freshjoin.operators.narrowing import prune_ancestors
from freshjoin.plans.joined import rebuild
from freshjoin.plans.order_sync import sync_orders
from freshjoin.queries import order_sync, sales, view
from freshjoin.runtime import ScratchSpace
from freshjoin.sizes import fits_broadcast, get_parallelism
from freshjoin.sources.tables import SeparateTables

INCREMENTAL_QUERIES = [
    order_sync.incremental_sync,
    order_sync.sync_write_stream,
    sales.updated_totals,
    view.view_after_event_stream,
    view.view_after_deletes,
    view.view_changes,
]
CHANGES_SCHEMA = "source_table string, pk_id long"
VALUE_SQL_BY_TYPE = {
    "bigint": "id",
    "int": "int(id)",
    "decimal(18,2)": "CAST(id AS decimal(18,2))",
    "string": "string(id)",
    "timestamp": "timestamp_seconds(id)",
    "timestamp_ntz": "CAST(timestamp_seconds(id) AS timestamp_ntz)",
}


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    return session


@pytest.fixture(scope="module")
def scratch(session):
    with ScratchSpace(session) as scratch:
        yield scratch


def create_large_tables(session, scratch, model):
    """Create tables too large to broadcast, where child row `i` references parent row `i`."""
    ids_df = session.range(8_000 * get_parallelism(session), numPartitions=1)
    table_dfs = {
        table.name: scratch.keep(
            ids_df.selectExpr(
                *(
                    f"{VALUE_SQL_BY_TYPE[f.dataType.simpleString()]} {f.name}"
                    for f in table.schema
                )
            )
        )
        for table in model.tables
    }
    assert not any(map(fits_broadcast, table_dfs.values()))
    return table_dfs


@pytest.fixture(scope="module")
def chain(session, scratch):
    return create_large_tables(session, scratch, CHAIN)


def as_source(model, table_dfs):
    tables = {
        name: SimpleNamespace(read=lambda df=df: df) for name, df in table_dfs.items()
    }
    return SeparateTables(table_dfs[model.leaf.name].sparkSession, model, tables)


def test_skips_ancestor_pruning_when_most_leaves_are_selected(scratch, chain):
    pruned_dfs = prune_ancestors(CHAIN, chain, scratch)
    assert all(pruned_dfs[name] is df for name, df in chain.items())
