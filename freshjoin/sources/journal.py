"""A job progress log, stored alongside the job's data."""

import json
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshjoin.sources.folder import Folder

RECORDS_PER_FOLDER = 1_000
"""Records are sharded so a job running twice a minute for years need not list them all each run."""


class Journal:
    """An append-only log of numbered, immutable JSON records, each written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def last(self) -> dict[str, Any] | None:
        """Return the latest record, or `None` if the journal is empty."""
        seq_num = self._last_number()
        return (
            json.loads(self._folder.read_text(_file_name(seq_num))) if seq_num else None
        )

    def add(self, record: Mapping[str, Any]) -> None:
        """Append a record. Timestamps are serialized as strings."""
        json_line = json.dumps(record, default=str) + "\n"
        self._folder.create_text(_file_name(self._last_number() + 1), json_line)

    def read(self, schema: StructType) -> DataFrame:
        """Read all records. Missing fields are null."""
        paths = [self._folder.path] if self._last_number() else []
        return self._spark.read.json(
            paths, schema, mode="FAILFAST", recursiveFileLookup=True
        )

    def _last_number(self) -> int:
        for subfolder in reversed(self._folder.names()):
            for name in reversed(self._folder.names(subfolder)):
                if match := re.fullmatch(r"(\d{10})\.json", name):
                    return int(match[1])
        return 0


def _file_name(seq_num: int) -> str:
    return f"{seq_num - seq_num % RECORDS_PER_FOLDER:010d}/{seq_num:010d}.json"
