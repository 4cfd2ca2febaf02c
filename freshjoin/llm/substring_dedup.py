"""Exact substring deduplication: remove long repeated word sequences using per-shard FM-indexes.

Searching every shard for every document would be quadratic in the corpus size. Instead, shards are
partitioned by content so that all occurrences of a word window land in the same shard:

1. Split blocks of documents into anchored passages (`passages.py`). Passages are deduplicated
   within each block, so a text with millions of copies does not create a hot key.
2. Count anchors across the corpus. A passage with a unique anchor cannot match anything.
3. Shuffle the remaining passages by anchor. Each task builds an FM-index for one shard at a time
   and queries it with that shard's passages. Backward search gives their matching statistics
   against earlier text, and matches at least one window long are emitted as intervals.
4. Join the intervals back to their blocks and remove them from the text.

Hashes are used only for partitioning. Matching compares the words themselves and is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, collect_list, struct

from freshjoin.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    intervals_to_mask,
    iter_balanced_slices,
    build_list_array,
    pack,
    pack_sorted,
    concat_ranges,
    find_true_runs,
    unpack_string_array,
    unpack,
    unpack_sorted,
)
from freshjoin.llm.blocks import (
    LocalCounts,
    join_to_blocks,
    count_across_blocks,
    estimate_shard_count,
    store_blocks,
    totals_per_block,
    unpack_totals,
)
from freshjoin.llm.documents import DOC_KEY_TYPE, select_keyed_texts
from freshjoin.llm.fm_index import FMIndex
from freshjoin.llm.passages import PassageSplitter, Passages
from freshjoin.llm.tasks import (
    Columns,
    iter_chunk_slices,
    map_chunks,
    map_large_rows,
    map_partitions,
)
from freshjoin.llm.words import CASE_SENSITIVE, WordSpans, find_word_spans, split_words
from freshjoin.runtime import allocate_result_path

WINDOW_WORDS = 20
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 2 << 20
HOT_ANCHOR_THRESHOLD = 1_000
"""Anchors with more passages than this, such as boilerplate used in many contexts, are split to
avoid skew: each of their windows is partitioned by a hash of all its words."""

_BLOCK_SCHEMA = f"""doc_keys array<{DOC_KEY_TYPE}>, texts array<string>, n_passages bigint,
    anchors binary, starts binary, lengths binary, is_copied binary"""
_PASSAGE_SCHEMA = (
    f"anchor bigint, doc_key {DOC_KEY_TYPE}, block bigint, start bigint, text binary"
)
_RESULT_SCHEMA = f"""doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, stop: bigint>>, text string, doc_key {DOC_KEY_TYPE}"""


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    Words are split on ASCII whitespace and compared verbatim. "Earlier" means a smaller `doc_id` or
    an earlier start in the same document, evaluated on the original input. Null ids sort last, ties
    on id are broken by text hash, and one of each set of duplicate rows counts as the first.
    Texts shorter than a window are unchanged, and null text becomes empty. Other columns are
    ignored, and empty input gives empty output. The last three arguments only affect performance.

    Returns:
        One row per input row: `doc_id`, `n_words`, `n_removed`, the `removed` word ranges (`start`
        inclusive, `stop` exclusive), the `text` without those ranges and their trailing whitespace,
        and `doc_key`.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    split_blocks = map_chunks(
        select_keyed_texts(docs),
        partial(_split_block_into_passages, window=window),
        _BLOCK_SCHEMA,
        block_bytes,
    )
    stored_blocks = store_blocks(split_blocks, allocate_result_path(docs.sparkSession))

    n_shards = estimate_shard_count(stored_blocks, col("n_passages"))
    anchor_counts = count_across_blocks(
        stored_blocks.select("block", "anchors"), _count_anchors, n_shards
    )
    blocks = join_to_blocks(
        stored_blocks, totals_per_block(anchor_counts, "anchor_totals")
    )
    load_block = partial(_Block, window=window, crowded_anchor=crowded_anchor)

    corpus_order = (
        asc_nulls_last("doc_key.doc_id"),
        "doc_key.text_hash",
        "block",
        "start",
    )
    passages = map_large_rows(
        blocks, lambda row: load_block(row).candidates(), _PASSAGE_SCHEMA
    )
    matches = map_partitions(
        passages.repartition("anchor").sortWithinPartitions("anchor", *corpus_order),
        partial(_search_shards, window=window, shard_bytes=shard_bytes),
        "block bigint, start bigint, stop bigint",
    )
    block_matches = matches.groupBy("block").agg(
        collect_list(struct("start", "stop")).alias("matches")
    )
    return map_large_rows(
        join_to_blocks(blocks, block_matches),
        lambda row: [load_block(row).result()],
        _RESULT_SCHEMA,
    )


def _split_block_into_passages(docs: pa.RecordBatch, window: int) -> Columns:
    sort_keys = [("doc_id", "ascending"), ("text_hash", "ascending")]
    docs = docs.take(pc.sort_indices(docs["doc_key"], sort_keys))
    words = split_words(docs["text"], CASE_SENSITIVE)
    splitter = PassageSplitter(words, window)
    passages, duplicates = splitter.fold(splitter.passages())
    passages = passages.take(np.argsort(passages.anchors))
    return {
        "doc_keys": build_list_array(docs["doc_key"]),
        "texts": build_list_array(docs["text"]),
        "n_passages": [len(passages.anchors)],
        "anchors": [pack_sorted(passages.anchors)],
        "starts": [pack(passages.starts)],
        "lengths": [pack(passages.lengths)],
        "is_copied": [np.packbits(duplicates.cover(len(words.codes))).tobytes()],
    }


def _count_anchors(row: dict) -> LocalCounts:
    anchors, counts = np.unique(unpack_sorted(row["anchors"]), return_counts=True)
    return anchors, counts[None]


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[Columns]:
    """Yield duplicate intervals from passages sorted by anchor and then by corpus order.

    If an anchor spans a shard boundary, its passages that did not match in full are carried over.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], shard_bytes):
            shard = pa.concat_batches([*carryover, batch[chunk]])
            rows, starts, stops, is_full_match = _find_duplicate_intervals(
                shard["text"], window
            )
            anchors = shard["anchor"].to_numpy()
            offsets = shard["start"].to_numpy()[rows]
            yield {
                "block": shard["block"].take(rows),
                "start": offsets + starts,
                "stop": offsets + stops,
            }
            carryover = [shard.filter((anchors == anchors[-1]) & ~is_full_match)]


def _find_duplicate_intervals(
    passages: pa.Array, window: int
) -> tuple[np.ndarray, ...]:
    """Find intervals covering every window that also occurs in an earlier passage.

    Returns:
        The passage index, start and stop of each interval, and a mask of fully matched passages.
    """
    _, codes, offsets = split_words(passages, CASE_SENSITIVE)
    index = FMIndex(codes, offsets)
    rows = np.arange(len(passages))
    starts = offsets[:-1]
    stops = offsets[1:]
    lengths = index.matching_statistics(codes, starts, stops, rows, window)
    # One backward search resolves most passages. Search each unresolved window separately.
    n_unresolved = stops - starts - np.maximum(lengths, window)
    is_full_match = lengths == stops - starts
    window_rows = np.repeat(rows, n_unresolved)
    window_stops = concat_ranges(starts + window, n_unresolved)
    window_match_lengths = index.matching_statistics(
        codes, starts[window_rows], window_stops, window_rows, window
    )

    rows = np.append(rows, window_rows)
    lengths = np.append(lengths, window_match_lengths)
    stops = np.append(stops, window_stops) - starts[rows]
    has_match = lengths > 0
    return (
        rows[has_match],
        (stops - lengths)[has_match],
        stops[has_match],
        is_full_match,
    )


class _Block:
    """A stored block joined with the corpus-wide counts of its anchors."""

    def __init__(self, row: dict, window: int, crowded_anchor: int):
        self._row = row
        self._spans = find_word_spans(row["texts"], CASE_SENSITIVE)
        self._size = len(self._spans.starts)
        bits = np.unpackbits(
            np.frombuffer(row["is_copied"], np.uint8), count=self._size
        )
        self._is_copied = bits.view(bool)

        anchors = unpack_sorted(row["anchors"])
        passages = Passages(anchors, unpack(row["starts"]), unpack(row["lengths"]))
        anchor_counts = np.repeat(
            unpack_totals(row["anchor_totals"], 1)[0], _count_anchors(row)[1][0]
        )
        self._outgoing = [
            passages.take((anchor_counts > 1) & (anchor_counts <= crowded_anchor))
        ]
        if (is_hot := anchor_counts > crowded_anchor).any():
            splitter = PassageSplitter(self._spans.words(), window)
            windows, duplicates = splitter.fold(
                splitter.single_windows(passages.take(is_hot))
            )
            self._outgoing.append(windows)
            self._is_copied |= duplicates.cover(self._size)

    def candidates(self) -> Iterator[Columns]:
        """Yield batches of candidate passages to search for duplicates."""
        spans = self._spans
        for anchors, starts, lengths in self._outgoing:
            doc_indices = np.searchsorted(spans.bounds, starts, side="right") - 1
            byte_starts = spans.starts[starts]
            byte_lengths = spans.stops[starts + lengths - 1] - byte_starts
            for chunk in iter_balanced_slices(
                sizes_to_offsets(byte_lengths), SHARD_BYTES
            ):
                content = spans.content[
                    concat_ranges(byte_starts[chunk], byte_lengths[chunk])
                ]
                yield {
                    "anchor": anchors[chunk].view(np.int64),
                    "doc_key": self._row["doc_keys"].take(doc_indices[chunk]),
                    "block": np.full(len(doc_indices[chunk]), self._row["block"]),
                    "start": starts[chunk],
                    "text": build_binary_array(
                        content, sizes_to_offsets(byte_lengths[chunk])
                    ),
                }

    def result(self) -> Columns:
        is_removed = self._is_copied
        doc_offsets = self._spans.bounds
        if (matches := self._row["matches"]) is not None:
            is_removed |= intervals_to_mask(
                *(field.to_numpy() for field in matches.flatten()), self._size
            )
        starts, stops = find_true_runs(is_removed, doc_offsets)
        run_offsets = np.searchsorted(starts, doc_offsets)
        doc_starts = np.repeat(doc_offsets[:-1], np.diff(run_offsets))
        runs = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        return {
            "doc_id": self._row["doc_keys"].field("doc_id"),
            "n_words": np.diff(doc_offsets),
            "n_removed": np.diff(sizes_to_offsets(stops - starts)[run_offsets]),
            "removed": build_list_array(runs, run_offsets),
            "text": _remove_word_runs(
                self._row["texts"], self._spans, starts, stops, run_offsets
            ),
            "doc_key": self._row["doc_keys"],
        }


def _remove_word_runs(
    texts: pa.Array,
    spans: WordSpans,
    starts: np.ndarray,
    stops: np.ndarray,
    run_offsets: np.ndarray,
) -> pa.StringArray:
    """Remove the given word runs from each text, including their trailing whitespace."""
    content, text_offsets = unpack_string_array(texts)
    next_word_starts = np.append(spans.starts, len(content))[stops]
    byte_starts = spans.starts[starts]
    byte_stops = np.minimum(
        next_word_starts, np.repeat(text_offsets[1:], np.diff(run_offsets))
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_stops]).ravel(), [len(content)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    output_offsets = (
        text_offsets - sizes_to_offsets(byte_stops - byte_starts)[run_offsets]
    )
    return build_binary_array(content[keep_mask], output_offsets).view(pa.string())
