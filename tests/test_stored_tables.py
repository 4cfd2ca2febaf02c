import pytest

from freshjoin.models.columns import LONG, TEXT, optional, required, make_schema
from freshjoin.sources.stored import KeyedTable, PartitionedTable

SCHEMA = make_schema(optional("id", LONG), optional("text", TEXT))
KEYED_SCHEMA = make_schema(required("id", LONG), optional("text", TEXT))
DELETE_FLAG_SCHEMA = "id long, text string, gone boolean"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint"), ("text", "string")]
    assert table.read().isEmpty()


class IdRangePartitioning(PartitionedTable):
    section = "concat('from', id - id % 10)"
