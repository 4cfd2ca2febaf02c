"""Write and read a tokenized corpus as length-delimited binary records.

A dataset is a directory with this layout:

    shard-00000.records ...   one record per document, sorted by `doc_id` across shards
    index/                    Parquet: the `shard`, `offset` and `size` of every record
    manifest.json             the shards and their sizes; written last as the commit marker

All integers are little-endian. The record format is:

    uint64   the length of the payload
    uint32   the masked CRC-32 of those 8 bytes
    payload  int64 doc_id, uint8 validity flag (0 if null, else 1), uint8 bytes per id, token ids
    uint32   the masked CRC-32 of the payload

A checksum is masked by rotating it right by 15 bits and adding 0xA282EAD8, because the plain CRC of
data that embeds its own CRC is degenerate. Executors access the files through `pyarrow.fs`.
"""

import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple, Protocol
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, make_valid_utf8, xxhash64

from freshjoin.llm.arrays import (
    sizes_to_offsets,
    iter_balanced_slices,
    build_list_array,
    unpack_list_array,
)
from freshjoin.llm.documents import text_or_empty
from freshjoin.llm.tasks import CHUNK_BYTES, Columns, iter_chunk_slices, map_partitions
from freshjoin.operators.ordered import RANGE_COLUMN, assign_ranges
from freshjoin.sizes import get_parallelism
from freshjoin.sources.folder import Folder

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD = struct.Struct("<q?B")
_CRC_MASK_DELTA = 0xA282EAD8
_MANIFEST = "manifest.json"
_INDEX_SCHEMA = "doc_id bigint, shard int, offset bigint, size bigint, n_tokens bigint, first_token bigint"


class CorruptRecordError(ValueError):
    """Raised when a shard is truncated or does not match its checksums or the manifest."""


class TextEncoder(Protocol):
    vocabulary_size: int

    def encode_texts(self, texts: pa.Array) -> pa.ListArray: ...


class Record(NamedTuple):
    doc_id: int | None
    ids: np.ndarray

    def framed(self) -> bytes:
        header = _HEAD.pack(
            self.doc_id or 0, self.doc_id is not None, self.ids.itemsize
        )
        payload = header + self.ids.tobytes()
        length = _LENGTH.pack(len(payload))
        return b"".join(
            (length, _masked_checksum(length), payload, _masked_checksum(payload))
        )

    @classmethod
    def read(cls, stream: pa.NativeFile) -> "Record":
        """Read the record at the stream's current position."""
        (length,) = _LENGTH.unpack(_read_and_verify(stream, _LENGTH.size))
        payload = _read_and_verify(stream, length)
        doc_id, has_id, bytes_per_id = _HEAD.unpack_from(payload)
        return cls(
            doc_id if has_id else None,
            np.frombuffer(payload, f"<u{bytes_per_id}", -1, _HEAD.size),
        )


class _Shard(NamedTuple):
    number: int
    records: int
    tokens: int
    start: int
    """Global token offset: the total number of tokens in all preceding shards."""


@dataclass(frozen=True)
class TokenRecords:
    """A dataset of token records stored in the directory `path`."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: TextEncoder,
        end_id: int,
        num_shards: int | None = None,
    ) -> None:
        """Tokenize each `text` in full, append `end_id`, and write the records in `doc_id` order.

        A null or empty text produces only `end_id`. Null `doc_id`s sort first, ties are broken by
        text, and duplicate rows each get a record. Other columns are ignored. Empty input produces
        a dataset with no shards. The write fails if the directory already contains an index.

        Args:
            num_shards: target number of files; defaults to the session's parallelism. A file is
                moved into place only once complete, and a retried task writes identical bytes.
        """
        folder = Folder(self.spark, self.path)
        if not 0 <= end_id < tokenizer.vocabulary_size:
            raise ValueError("end_id is outside the vocabulary")
        texts_df = docs.select(
            col("doc_id").cast("bigint"),
            make_valid_utf8(text_or_empty()).alias("text"),
            coalesce(col("doc_id").cast("double"), lit(-1e19)).alias("place"),
        )
        ranged_df, num_ranges = assign_ranges(
            texts_df, "place", num_shards or get_parallelism(self.spark)
        )
        sorted_df = ranged_df.repartitionById(
            num_ranges, RANGE_COLUMN
        ).sortWithinPartitions("doc_id", "text")

        broadcast_tokenizer = self.spark.sparkContext.broadcast(tokenizer)
        root = folder.uri()
        index_df = map_partitions(
            sorted_df,
            lambda batches: _write_shard(
                batches, root, broadcast_tokenizer.value, end_id
            ),
            _INDEX_SCHEMA,
        )
        index_df.write.parquet(folder.child("index"))

        manifest, token_offset = [], 0
        shard_sizes_df = (
            self.index().groupBy("shard").agg(count("*"), F.sum("n_tokens"))
        )
        for shard_id, num_records, num_tokens in sorted(shard_sizes_df.collect()):
            manifest.append(
                _Shard(shard_id, num_records, num_tokens, token_offset)._asdict()
            )
            token_offset += num_tokens
        folder.create_text(_MANIFEST, json.dumps({"shards": manifest}, indent=1))

    def index(self) -> DataFrame:
        """Return one row per record: `doc_id`, `shard`, `offset` and `size` in bytes, `n_tokens`,
        and `first_token`, the record's token offset within its shard."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def read(self, packed: bool = False) -> DataFrame:
        """Scan each shard sequentially and verify every record, without using the index.

        Returns:
            `doc_id`, `start` (the number of tokens in all preceding records), `n_tokens` and `ids`:
            an array or, if `packed`, a binary of little-endian unsigned 32-bit integers.
        """
        shards = self._shards()
        root = Folder(self.spark, self.path).uri()

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            shard_indices = chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            )
            records = chain.from_iterable(
                _scan_shard(root, shards[i]) for i in shard_indices
            )
            return _records_to_columns(records, packed)

        shard_indices_df = self.spark.range(0, len(shards), 1, max(len(shards), 1))
        return map_partitions(shard_indices_df, scan_shards, _row_schema(packed))

    def fetch(self, index_df: DataFrame, packed: bool = False) -> DataFrame:
        """Read only the records in `index_df`, in that order, with the same schema as `read`."""
        starts = {shard.number: shard.start for shard in self._shards()}
        seek = partial(
            _seek_records, root=Folder(self.spark, self.path).uri(), starts=starts
        )
        locations_df = index_df.select("shard", "offset", "size", "first_token")
        schema = _row_schema(packed)
        return map_partitions(
            locations_df,
            lambda batches: _records_to_columns(seek(batches), packed),
            schema,
        )

    def read_shuffled(self, seed: int, packed: bool = False) -> DataFrame:
        """Read all records in a pseudorandom order fixed by `seed`. Only the index is shuffled."""
        sort_key = xxhash64(lit(seed), "shard", "offset")
        return self.fetch(self.index().orderBy(sort_key, "shard", "offset"), packed)

    def _shards(self) -> list[_Shard]:
        manifest = json.loads(Folder(self.spark, self.path).read_text(_MANIFEST))
        return [_Shard(**shard) for shard in manifest["shards"]]


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _read_and_verify(stream: pa.NativeFile, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size or stream.read(_CHECKSUM.size) != _masked_checksum(data):
        raise CorruptRecordError("a record is cut short or does not fit its checksum")
    return data


def _resolve_shard_path(root: str, shard_id: int) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a: scheme for S3, while Arrow expects s3:.
    uri = f"s3:{root.removeprefix('s3a:')}" if root.startswith("s3a:") else root
    return FileSystem.from_uri(quote(f"{uri}/shard-{shard_id:05}.records", safe="/:@"))


def _write_shard(
    batches: Iterator[pa.RecordBatch], root: str, tokenizer: TextEncoder, end_id: int
) -> Iterator[Columns]:
    """Write one partition of documents to its shard file and yield their index entries."""
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = first_batch[RANGE_COLUMN][0].as_py()
    fs, path = _resolve_shard_path(root, shard_id)
    temp_path = f"{path}.{uuid4().hex}.draft"
    id_dtype = "<u2" if tokenizer.vocabulary_size <= 1 << 16 else "<u4"
    tokens_written = 0
    with fs.open_output_stream(temp_path, compression=None) as output:
        for docs in (
            b[chunk]
            for b in chain([first_batch], batches)
            for chunk in iter_chunk_slices(b["text"])
        ):
            ids, token_offsets = unpack_list_array(tokenizer.encode_texts(docs["text"]))
            terminated_ids = np.insert(
                ids.to_numpy().astype(id_dtype), token_offsets[1:], end_id
            )
            token_offsets += np.arange(len(token_offsets))
            records = map(
                Record,
                docs["doc_id"].to_pylist(),
                np.split(terminated_ids, token_offsets[1:-1]),
            )
            frames = [record.framed() for record in records]
            byte_offsets = output.tell() + sizes_to_offsets(list(map(len, frames)))
            output.write(b"".join(frames))
            yield {
                "doc_id": docs["doc_id"],
                "shard": docs[RANGE_COLUMN],
                "offset": byte_offsets[:-1],
                "size": np.diff(byte_offsets),
                "n_tokens": np.diff(token_offsets),
                "first_token": tokens_written + token_offsets[:-1],
            }
            tokens_written += len(terminated_ids)
    fs.move(temp_path, path)


def _scan_shard(root: str, shard: _Shard) -> Iterator[tuple[int, Record]]:
    fs, path = _resolve_shard_path(root, shard.number)
    token_offset = shard.start
    with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
        for _ in range(shard.records):
            record = Record.read(stream)
            yield token_offset, record
            token_offset += len(record.ids)
        if stream.read(1) or token_offset != shard.start + shard.tokens:
            raise CorruptRecordError(f"{path} does not fit the manifest")


def _seek_records(
    batches: Iterator[pa.RecordBatch], root: str, starts: dict[int, int]
) -> Iterator[tuple[int, Record]]:
    for batch in batches:
        shard_ids, offsets, sizes, first_tokens = (
            column.to_numpy() for column in batch.columns
        )
        for chunk in iter_balanced_slices(sizes_to_offsets(sizes), 4 * CHUNK_BYTES):
            # Open each shard once per chunk, then yield the records in the requested order.
            rows, records = range(chunk.start, chunk.stop), {}
            for shard_id, shard_rows in groupby(
                sorted(rows, key=shard_ids.item), key=shard_ids.item
            ):
                fs, path = _resolve_shard_path(root, shard_id)
                with fs.open_input_file(path) as file:
                    for row in shard_rows:
                        frame = file.read_at(sizes.item(row), offsets.item(row))
                        records[row] = Record.read(pa.BufferReader(frame))
            yield from (
                (starts[shard_ids[row]] + first_tokens[row], records[row])
                for row in rows
            )


def _row_schema(packed: bool) -> str:
    ids_type = "binary" if packed else "array<int>"
    return f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"


def _records_to_columns(
    records: Iterable[tuple[int, Record]], packed: bool
) -> Iterator[Columns]:
    for batch in _batch_records(records):
        sequences = [record.ids.astype("<i4") for _, record in batch]
        lengths = list(map(len, sequences))
        yield {
            "doc_id": [record.doc_id for _, record in batch],
            "start": [token_offset for token_offset, _ in batch],
            "n_tokens": lengths,
            "ids": (
                [ids.tobytes() for ids in sequences]
                if packed
                else build_list_array(
                    np.concatenate(sequences), sizes_to_offsets(lengths)
                )
            ),
        }


def _batch_records(
    records: Iterable[tuple[int, Record]],
) -> Iterator[list[tuple[int, Record]]]:
    batch, batch_bytes = [], 0
    for token_offset, record in records:
        batch.append((token_offset, record))
        batch_bytes += 4 * len(record.ids)
        if batch_bytes >= CHUNK_BYTES or len(batch) >= 10_000:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
