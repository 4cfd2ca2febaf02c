"""Fixtures for measuring job costs on synthetic shop tables that are too large to broadcast."""

import duckdb
import pytest

from freshjoin.models import SHOP
from freshjoin.plans.joined import rebuild
from freshjoin.plans.order_sync import sync_orders
from freshjoin.sources.parquet import ParquetFolder
from freshjoin.warehouse import Warehouse
from tests.scaling.costs import ITEM_COUNT, LAST_DECILE_START, discard
from tests.small_tables import RUN_1, RUN_2

TIMESTAMP_SQL = (
    "TIMESTAMP '2025-01-01' + to_microseconds((hash(id, '{}') % 8640000000000)::BIGINT)"
)
TABLE_SPECS = {
    "customers": (
        ITEM_COUNT // 15,
        "md5(id::TEXT) AS name, 'city ' || id % 50 AS city",
    ),
    "products": (
        ITEM_COUNT // 30,
        "md5('p' || id) AS name, 'kind ' || id % 20 AS category",
    ),
    "orders": (
        ITEM_COUNT // 3,
        f"(hash(id) % {ITEM_COUNT // 15})::BIGINT AS customer_id, {TIMESTAMP_SQL.format('new')} AS created_at",
    ),
    "order_items": (
        ITEM_COUNT,
        f"""id // 3 AS order_id, (hash(id) % {ITEM_COUNT // 30})::BIGINT AS product_id,
        (id % 5)::INT AS quantity, (id % 97)::DECIMAL(18, 2) AS price""",
    ),
}


@pytest.fixture(scope="package")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    return session


@pytest.fixture(scope="package")
def shop(session, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("large_shop")
    for name, (num_rows, columns) in TABLE_SPECS.items():
        query = f"SELECT id, {columns}, {TIMESTAMP_SQL.format(name)} AS updated_at FROM range({num_rows}) t(id)"
        duckdb.sql(query).write_parquet(f"{data_dir}/shop_{name}.parquet")
    return ParquetFolder(session, str(data_dir)).tables(SHOP)


@pytest.fixture
def warehouse(session, tmp_path):
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture(scope="package")
def synced(session, shop, tmp_path_factory):
    """Return an analytics table after a full and an incremental load. Tests must not modify it."""
    warehouse = Warehouse(session, str(tmp_path_factory.mktemp("synced")))
    rebuild(shop, warehouse.analytics(), RUN_1)
    warehouse.sync_state().set_cursor(LAST_DECILE_START)
    sync_orders(shop, warehouse.analytics(), warehouse.sync_state(), RUN_2)
    return warehouse.analytics()


@pytest.fixture(scope="package")
def lines(synced):
    return synced.history().filter(f"synced_at = '{RUN_1}'")
