import pytest

from freshjoin.llm.byte_tokenizer import ByteTokenizer
from freshjoin.llm.piece_tokenizer import PieceTokenizer


@pytest.fixture(scope="session")
def session(spark):
    """A session with automatic broadcast joins disabled, to simulate production-size tables."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_session.conf.set("spark.sql.shuffle.partitions", "3")
    return isolated_session


@pytest.fixture(scope="session")
def pieces():
    return PieceTokenizer.load()


@pytest.fixture(scope="session")
def byte_pairs():
    return ByteTokenizer.load()
