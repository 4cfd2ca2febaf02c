"""Run vectorized Arrow and NumPy code inside Spark tasks, in bounded-size chunks of text."""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshjoin.llm.arrays import (
    iter_balanced_slices,
    unpack_list_array,
    unpack_string_array,
)
from freshjoin.runtime import get_shared_folder, make_unique_name
from freshjoin.sources.folder import Folder

CHUNK_BYTES = 8 << 20
"""Target bytes of text that a task processes at a time. A longer text is never split."""

SMALL_CHUNK_BYTES = 2 << 20
"""Chunk size for work that allocates many times its input and gains little from larger chunks."""

Columns = Mapping[str, pa.Array | np.ndarray | list]
"""A columnar batch of rows, mapping each column name to its values."""

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `chunk_bytes` over an array of strings or of 32-bit id lists."""
    if pa.types.is_list(values.type):
        return iter_balanced_slices(unpack_list_array(values)[1] * 4, chunk_bytes)
    return iter_balanced_slices(unpack_string_array(values)[1], chunk_bytes)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to `input_col`, which must be non-null.

    `func` receives about `chunk_bytes` at a time and returns one row per input row. Existing
    columns with the same names are replaced. Only `input_col` is sent to Python.
    """
    ship_package_to_executors(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch, chunk_bytes):
                yield _to_record_batch(
                    func(batch[chunk]), arrow_schema
                ).to_struct_array()
        _release_memory()

    computed = arrow_udf(process_batches, schema)(input_col)
    return df.withColumns({name: computed[name] for name in arrow_schema.names})


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to arrays."""
    ship_package_to_executors(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    """Apply `func` to chunks of documents that each hold about `chunk_bytes` of text."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
        )

    return map_partitions(docs, process_batches, schema)


def map_large_rows(
    df: DataFrame, func: Callable[[dict], Iterable[Columns]], schema: str
) -> DataFrame:
    """Flat-map `func` over rows, passing each as a dict with list columns as Arrow arrays."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from func(
                    {name: _unwrap_scalar(value) for name, value in row.items()}
                )

    return map_partitions(df, process_batches, schema)


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    shared_folder = Folder(spark, get_shared_folder(spark))
    archive_name = f"{make_unique_name('code')}.zip"
    shared_folder.create_file(archive_name, buffer.getvalue())
    sc.addPyFile(shared_folder.child(archive_name))
    _contexts_with_package.add(sc)


def _release_memory() -> None:
    """Release unused Arrow memory, which a reused Python worker would retain after its task."""
    pa.default_memory_pool().release_unused()


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in schema.names], schema=schema
    )


def _unwrap_scalar(value: pa.Scalar):
    return (
        value.values
        if isinstance(value, pa.ListScalar) and value.is_valid
        else value.as_py()
    )
