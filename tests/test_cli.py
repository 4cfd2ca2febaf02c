from argparse import Namespace

import pytest

from freshjoin.cli import main
from freshjoin.cli.places import Places


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def test_target_supports_separate_credentials(spark, monkeypatch):
    # The JDBC URLs and usernames are dummy values.
    monkeypatch.setenv("FRESHJOIN_JDBC_USER", "reader")
    monkeypatch.setenv("FRESHJOIN_TARGET_USER", "writer")
    resolver = Places(spark, Namespace(target="jdbc:example:to", table_name=[]))
    assert resolver.database("jdbc:example:from").properties == {"user": "reader"}
    assert resolver.database("jdbc:example:to").properties == {"user": "writer"}
