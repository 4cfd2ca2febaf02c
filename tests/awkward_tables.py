"""Small synthetic test tables covering the edge cases that their schemas allow.

The data includes key skew (a third of child rows share one parent), IDs that are negative or above
2^53, null and orphaned foreign keys, and timestamps on boundaries and in a DST gap. A small set of
IDs receives enough writes to cover every ordering of insert, update and delete.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from freshjoin.models import CHAIN, SHOP
from freshjoin.queries.timeline import LAST_SYNC_AT, SNAPSHOT_AT

EDGE_CASE_TEXTS = [
    "",
    " ",
    "tea",
    "Tea",
    "tea ",
    "café",
    "café",
    "茶",
    "a,'b'\t\"c\"\n",
    "x" * 40_000,
]
EDGE_CASE_IDS = [-3, 0, 2**31, 2**32, 2**53 + 1, 2**53 + 2]
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1970, 1, 1),
    datetime(2025, 3, 9, 2, 30, 1, 700_000),
    datetime(2025, 5, 31, 23, 59, 59, 999_999),
    datetime(2025, 6, 1),
    LAST_SYNC_AT,
    LAST_SYNC_AT + timedelta(microseconds=1),
]
ROW_COUNTS = {
    "customers": 12,
    "products": 25,
    "orders": 40,
    "order_items": 300,
    "a": 9,
    "b": 14,
    "c": 22,
    "d": 40,
    "e": 200,
}


class _TableBuilder:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.ids = {
            name: self.random.sample(range(1, 2 * size), size) + EDGE_CASE_IDS
            for name, size in ROW_COUNTS.items()
        }

    def sometimes(self, probability, edge_cases, default):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def id_of(self, table):
        """Return the hot key, a random existing ID, or one of a few nonexistent IDs."""
        existing_id = self.sometimes(
            1 / 3, self.ids[table][:1], self.random.choice(self.ids[table])
        )
        return self.sometimes(0.08, range(9_000, 9_004), existing_id)

    def time(self, start, days):
        timestamp = start + timedelta(
            microseconds=self.random.randrange(days * 86_400 * 10**6)
        )
        return self.sometimes(0.15, EDGE_CASE_TIMESTAMPS, timestamp)

    def row(self, table, updated_from, days, null_chance):
        """Generate values for every column except `id`."""
        parents = {key.column: key.parent for key in table.foreign_keys}
        return {
            name: self.sometimes(
                null_chance, [None], self.value(name, parents, updated_from, days)
            )
            for name in table.log_columns
        }

    def value(self, name, parents, updated_from, days):
        if name in parents:
            return self.id_of(parents[name])
        if name == "updated_at":
            return self.time(updated_from, days)
        if name == "created_at":
            boundaries = [
                datetime(2106, 2, 7, 6, 28, 15, 900_000),
                datetime(2106, 2, 7, 6, 28, 16),
            ]
            return self.sometimes(
                0.1, [SNAPSHOT_AT, *boundaries], self.time(datetime(2025, 5, 29), 6)
            )
        if name == "quantity":
            return self.sometimes(
                0.2, [0, -4, 2**31 - 1, -(2**31)], self.random.randint(1, 3)
            )
        if name == "price":
            return Decimal(
                self.sometimes(0.3, ["0.00", "-19.99", "92666284.10"], "10.05")
            )
        return self.sometimes(
            0.02, EDGE_CASE_TEXTS[-1:], self.random.choice(EDGE_CASE_TEXTS[:-1])
        )

    def tables(self, model, null_chance):
        start = SNAPSHOT_AT - timedelta(days=30)
        return {
            model.full_name(table.name): [
                {"id": row_id, **self.row(table, start, 30, null_chance)}
                for row_id in self.ids[table.name]
            ]
            for table in model.tables
        }

    def writes(self, model, count):
        writes = []
        for write_id in self.random.sample(range(2**40, 2**40 + 3 * count), count):
            (table,) = self.random.choices(
                model.tables, [ROW_COUNTS[name] for name in model.table_names]
            )
            (op,) = self.random.choices(["INSERT", "UPDATE", "DELETE"], [4, 5, 1])
            values = (
                {}
                if op == "DELETE"
                else self.row(table, SNAPSHOT_AT - timedelta(2), 5, 0.06)
            )
            write = {table.log_columns[name]: value for name, value in values.items()}
            if model is CHAIN and write.get("updated_at") is None:
                write["updated_at"] = SNAPSHOT_AT
            pk_id = self.sometimes(0.25, range(9_000, 9_008), self.id_of(table.name))
            writes.append(
                write
                | {
                    "write_id": write_id,
                    "source_table": self.sometimes(
                        0.04, ["f", table.name.upper(), " a"], table.name
                    ),
                    "op": self.sometimes(0.04, ["", op.lower(), op + " "], op),
                    "pk_id": self.sometimes(0.1, [None], pk_id),
                    "sent_at": SNAPSHOT_AT + timedelta(hours=self.random.randrange(72)),
                }
            )
        deliveries = (
            writes + self.random.sample(writes, count // 10) + writes[:1] * (count // 2)
        )
        self.random.shuffle(deliveries)
        return deliveries

    def events(self, count):
        events = []
        for event_id in self.random.sample(range(1, 2 * count), count) + EDGE_CASE_IDS:
            table = self.random.choice(CHAIN.table_names)
            created_at = self.time(SNAPSHOT_AT - timedelta(days=30), 30)
            delay = timedelta(
                seconds=self.random.choice([-1.5, 0, 0.25, 7, 4_000, 200_000])
            )
            events.append(
                {
                    "id": event_id,
                    "source_table": self.sometimes(0.02, ["x", "A"], table),
                    "pk_id": self.id_of(table),
                    "op": self.sometimes(
                        0.02, ["DELETE"], self.random.choice(["INSERT", "UPDATE"])
                    ),
                    "created_at": created_at,
                    "processed_at": created_at + delay,
                    "error": self.sometimes(0.05, ["", "stuck"], None),
                }
            )
        # Concentrate pending events on a few hot keys so that they span several batches while
        # leaving parts of the chain unaffected.
        hot_keys = [
            (name, row_id) for name in "abcde" for row_id in self.ids[name][1:3]
        ]
        for event in self.random.sample(events, 2_100):
            event["processed_at"] = None
            if self.random.random() < 0.99:
                event["source_table"], event["pk_id"] = self.random.choice(hot_keys)
        for event, key in zip(
            events, [("x", 1), ("a", 9_000), ("d", 9_001), ("e", 9_002)]
        ):
            event.update(source_table=key[0], pk_id=key[1], processed_at=None)
        return events


def build_tables(seed):
    """Generate the rows of every input table, keyed by table name."""
    builder = _TableBuilder(seed)
    return {
        **builder.tables(SHOP, null_chance=0.06),
        **builder.tables(CHAIN, null_chance=0),
        "shop_writes": builder.writes(SHOP, 250),
        "chain_writes": builder.writes(CHAIN, 200),
        "change_queue": builder.events(3_000),
    }
