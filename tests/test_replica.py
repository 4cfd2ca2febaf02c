"""Test the contents of the stored source tables after edit and seed jobs."""

import pytest

from freshjoin.models import SHOP
from freshjoin.operators.writes import union_tables
from freshjoin.plans import seed
from freshjoin.plans.checked_load import validate_and_load
from freshjoin.plans.joined import rebuild
from freshjoin.plans.subtrees import insert_subtrees
from freshjoin.reports.checks import missing_parents
from tests.small_tables import RUN_1


def read_all_rows(replica):
    return union_tables(replica.model, replica.read())


def test_no_orders_are_seeded_without_products(warehouse):
    shop = warehouse.replica(SHOP)
    seed.seed_dimensions(shop, RUN_1, seed=5, customers=3, products=0)
    assert not any(seed.seed_orders(shop, RUN_1, seed=5).values())
