"""Runtime utilities for jobs: shared storage, intermediate tables and concurrent actions."""

import atexit
import re
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from typing import Any, Self, TypeVar
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from freshjoin.sizes import BUCKET_BYTES, input_bytes
from freshjoin.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured in `spark.checkpoint.dir`.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="freshjoin-")
        sc.setCheckpointDir(folder)
    return folder


def make_unique_name(label: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"freshjoin_{label}_{uuid4().hex}"


def allocate_result_path(spark: SparkSession) -> str:
    """Allocate a unique path in the shared folder for the files backing a returned DataFrame.

    The files are deleted at process exit, since no DataFrame can outlive the process.
    """
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = make_unique_name("result")
    atexit.register(_discard_if_possible, shared_folder, name)
    return f"{shared_folder.uri()}/{name}"


def list_stale_artifacts(spark: SparkSession, min_age: timedelta) -> list[str]:
    """List artifacts at least `min_age` old in the shared folder, e.g. from killed runs."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    cutoff = datetime.now(UTC) - min_age
    is_artifact = re.compile(r"freshjoin_[a-z]+_[0-9a-f]{32}").match
    return sorted(
        map(
            shared_folder.child,
            filter(is_artifact, shared_folder.unchanged_since(cutoff)),
        )
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back, so it is computed only once.

    Unlike a `ScratchSpace` table, the result outlives the job; see `allocate_result_path`.
    """
    spark = df.sparkSession
    return _write_and_read(spark, df, allocate_result_path(spark))


def observe_row_count(df: DataFrame, *metrics: str) -> tuple[DataFrame, Observation]:
    """Return `df` and an observation that reports its row count as `rows` once it is written."""
    observation = Observation()
    return (
        df.observe(observation, *map(expr, ("count(*) AS rows", *metrics))),
        observation,
    )


def with_settings(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Bind `df` to a copy of its session that uses `defaults` for any unset config keys.

    Modifying the original session would affect jobs that other threads have planned in it.
    """
    spark = df.sparkSession
    name = make_unique_name("rows")
    session = spark.newSession()
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        # Application-wide configs cannot be set at runtime and already apply to the new session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    df.createGlobalTempView(name)
    try:
        return session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{name}")
    finally:
        spark.catalog.dropGlobalTempView(name)


def _discard_if_possible(folder: Folder, name: str) -> None:
    # If the JVM has already shut down, the folder remains and `list_stale_artifacts` reports it.
    with suppress(Py4JError, OSError):
        folder.discard(name)


def _write_and_read(
    spark: SparkSession, df: DataFrame, path: str, **options: str
) -> DataFrame:
    df.write.options(**NO_SUCCESS_FILE, **options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """Temporary folder for a job's intermediate tables, deleted when the job ends.

    A materialized table survives executor loss and has an exact size, so downstream joins can
    determine whether it is safe to broadcast.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._shared = Folder(spark, get_shared_folder(spark))
        self._name = make_unique_name("scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._shared.discard(self._name)

    def new_path(self) -> str:
        """Return a unique scratch path for a table that the caller writes directly."""
        return f"{self._shared.uri()}/{self._name}/{uuid4().hex}"

    def keep(self, df: DataFrame, **options: str) -> DataFrame:
        """Write `df` with the given Parquet writer `options` and read it back."""
        return _write_and_read(self._spark, df, self.new_path(), **options)

    def measure(self, df: DataFrame, *metrics: str) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `df`, collecting its row count (`rows`) and `metrics` in the same job."""
        observed, observation = observe_row_count(df, *metrics)
        return self.keep(observed), observation.get

    def gather(self, df: DataFrame) -> DataFrame:
        """Materialize a filtered `df`, rebalancing if its input is large to avoid small files."""
        has_large_input = input_bytes(df) > BUCKET_BYTES
        return self.keep(df.hint("rebalance") if has_large_input else df)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `action` on a small number of items, such as a model's tables, as concurrent Spark jobs.

    The jobs inherit the caller's job group. Errors are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
