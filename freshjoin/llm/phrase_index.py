"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document and stored as a Parquet table with one row per segment. A
segment holds the terms of a few megabytes of text and a sorted posting list for each term. All
posting lists needed for a match are therefore local to one task. Neither indexing nor searching
requires a shuffle, and frequent terms cause no skew.

Phrase lookup begins with the rarest term. Its positions, minus its offset in the phrase, are the
candidate start positions. These are then intersected with the posting lists of the remaining
terms, in ascending order of frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    size,
    translate,
    xxhash64,
)

from freshjoin.llm.arrays import (
    sizes_to_offsets,
    iter_balanced_slices,
    build_list_array,
    unpack_list_array,
    pack,
    concat_ranges,
    unpack,
)
from freshjoin.llm.blocks import LARGE_ROW_OPTIONS
from freshjoin.llm.documents import DOC_KEY_TYPE, select_keyed_texts
from freshjoin.llm.tasks import CHUNK_BYTES, Columns, map_chunks, map_large_rows
from freshjoin.llm.words import ALPHANUMERIC, split_words
from freshjoin.operators.merge import union_all
from freshjoin.runtime import ScratchSpace

TERMS_PER_PASS = 2_000_000
"""Approximate number of phrase terms broadcast per pass."""

_CANDIDATES_PER_BATCH = 1_000_000
_SEGMENT_SCHEMA = f"""doc_keys array<{DOC_KEY_TYPE}>, doc_lengths array<bigint>, terms array<string>,
    term_counts binary, position_gaps binary"""
_MATCH_SCHEMA = f"doc_key {DOC_KEY_TYPE}, query_id string, start bigint, stop bigint, is_exact boolean"


def extract_terms(text: Column) -> Column:
    """Tokenize text the same way as the index: into runs of digits, letters and non-ASCII
    characters, with A to Z lower-cased."""
    lowered = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return regexp_extract_all(lowered, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """An index stored at `path`. Call `add` before searching, even if only with empty input."""

    spark: SparkSession
    path: str

    def add(self, docs: DataFrame, segment_bytes: int = CHUNK_BYTES) -> None:
        """Index every word of every row, appending new segments. Null text is treated as empty."""
        segments = map_chunks(
            select_keyed_texts(docs), _build_segment, _SEGMENT_SCHEMA, segment_bytes
        )
        segments.write.mode("append").options(**LARGE_ROW_OPTIONS).parquet(self.path)

    def documents(self) -> DataFrame:
        """Return `doc_key` and `n_words` for each indexed row."""
        zipped = inline(arrays_zip("doc_keys", "doc_lengths")).alias(
            "doc_key", "n_words"
        )
        return self._segments().select(zipped)

    def postings(self) -> DataFrame:
        """Return one row per posting: `term`, `doc_key` and the zero-based word `position`."""
        schema = f"term string, doc_key {DOC_KEY_TYPE}, position bigint"
        return map_large_rows(
            self._segments(), lambda row: [_Segment(row).postings()], schema
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, terms_per_pass: int = TERMS_PER_PASS
    ) -> DataFrame:
        """Find every occurrence of every phrase.

        Args:
            phrases: `query_id` and `terms`, as produced by `extract_terms`. A query can have
                multiple phrases. A phrase with no terms matches nothing.
            slop: maximum total number of other words between the terms, which must stay in order.
                Each occurrence of the first term is matched greedily with the nearest occurrences
                of the remaining terms.
            terms_per_pass: limits the broadcast size. Larger inputs take multiple index scans.

        Returns:
            `doc_key`, `query_id` as a string, the word range from `start` to `stop` (exclusive),
            and `is_exact`. Overlapping or adjacent matches with the same `query_id` and `is_exact`
            are merged, unless they were found in different passes.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        queries = phrases.select(col("query_id").cast("string"), "terms").filter(
            "size(terms) > 0"
        )
        with ScratchSpace(self.spark) as scratch:
            queries = scratch.keep(queries.distinct())
            n_terms = queries.agg(F.sum(size("terms"))).first()[0] or 1
            n_passes = -(-n_terms // terms_per_pass)
            pass_id = pmod(xxhash64("query_id", "terms"), lit(n_passes))
            batches = (queries.filter(pass_id == i).toArrow() for i in range(n_passes))
            return union_all(
                self._search_pass(_Phrases.of(batch), slop) for batch in batches
            )

    def _search_pass(self, phrases: "_Phrases", slop: int) -> DataFrame:
        phrases_bc = self.spark.sparkContext.broadcast(phrases)
        return map_large_rows(
            self._segments(),
            lambda row: [_Segment(row).search(phrases_bc.value, slop)],
            _MATCH_SCHEMA,
        )

    def _segments(self) -> DataFrame:
        return self.spark.read.schema(_SEGMENT_SCHEMA).parquet(self.path)


def _build_segment(docs: pa.RecordBatch) -> Columns:
    words = split_words(docs["text"], ALPHANUMERIC)
    entries = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
    positions = entries & 0xFFFFFFFF
    counts = np.bincount(words.codes, minlength=len(words.distinct))
    list_starts = sizes_to_offsets(counts)[:-1]
    gaps = np.diff(positions, prepend=0)
    gaps[list_starts] = positions[list_starts]
    return {
        "doc_keys": build_list_array(docs["doc_key"]),
        "doc_lengths": build_list_array(np.diff(words.bounds)),
        "terms": build_list_array(words.distinct.view(pa.string())),
        "term_counts": [pack(counts)],
        "position_gaps": [pack(gaps)],
    }


class _Phrases(NamedTuple):
    """Dictionary-encoded phrases, where phrase `i` is `terms[bounds[i]:bounds[i + 1]]`."""

    query_ids: pa.Array
    queries: np.ndarray
    vocabulary: pa.Array
    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, phrases: pa.Table) -> "_Phrases":
        queries = (
            phrases["query_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        words, bounds = unpack_list_array(phrases["terms"].combine_chunks())
        terms = words.dictionary_encode()
        query_codes = queries.indices.to_numpy().astype(np.int64)
        return cls(
            queries.dictionary,
            query_codes,
            terms.dictionary,
            terms.indices.to_numpy(),
            bounds,
        )


class _Segment:
    """A decoded index row. Positions are relative to the segment, not to each document."""

    def __init__(self, row: dict):
        self._doc_keys = row["doc_keys"]
        self._terms = row["terms"]
        self._doc_bounds = sizes_to_offsets(row["doc_lengths"].to_numpy())
        self._counts = unpack(row["term_counts"])
        self._list_bounds = sizes_to_offsets(self._counts)
        prefix_sums = sizes_to_offsets(unpack(row["position_gaps"]))
        bases = (np.arange(len(self._counts)) << 32) - prefix_sums[
            self._list_bounds[:-1]
        ]
        # Pack the term into the high 32 bits and the position into the low 32, so one binary search
        # covers all posting lists. A trailing sentinel keeps every search in bounds.
        entries = prefix_sums[1:] + np.repeat(bases, self._counts)
        self._entries = np.append(entries, (len(self._counts) + 1) << 32)

    def postings(self) -> Columns:
        terms, positions = np.divmod(self._entries[:-1], 1 << 32)
        docs = self._doc_at(positions)
        return {
            "term": self._terms.take(terms),
            "doc_key": self._doc_keys.take(docs),
            "position": positions - self._doc_bounds[docs],
        }

    def search(self, phrases: _Phrases, slop: int) -> Columns:
        matches = np.empty((3, 0), np.int64)
        for phrase_ids, starts, stops in self._occurrences(phrases, slop):
            is_exact = (
                stops - starts
                == phrases.bounds[phrase_ids + 1] - phrases.bounds[phrase_ids]
            )
            group_keys = 2 * phrases.queries[phrase_ids] + is_exact
            matches = self._merged(*np.hstack([matches, [group_keys, starts, stops]]))
        group_keys, starts, stops = matches
        docs = self._doc_at(starts)
        return {
            "doc_key": self._doc_keys.take(docs),
            "query_id": phrases.query_ids.take(group_keys // 2),
            "start": starts - self._doc_bounds[docs],
            "stop": stops - self._doc_bounds[docs],
            "is_exact": group_keys % 2 == 1,
        }

    def _occurrences(
        self, phrases: _Phrases, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as (phrase IDs, starts, stops)."""
        term_ids = pc.index_in(phrases.vocabulary, self._terms).fill_null(-1).to_numpy()
        all_terms = term_ids.astype(np.int64)[phrases.terms]
        lengths = np.diff(phrases.bounds)
        has_all_terms = np.diff(sizes_to_offsets(all_terms < 0)[phrases.bounds]) == 0
        for length in np.unique(lengths[has_all_terms]):
            phrase_ids = np.flatnonzero(has_all_terms & (lengths == length))
            terms = all_terms[phrases.bounds[phrase_ids, None] + np.arange(length)]
            n_candidates = self._counts[terms].min(axis=1) * (slop + 1)
            for batch in iter_balanced_slices(
                sizes_to_offsets(n_candidates), _CANDIDATES_PER_BATCH
            ):
                rows, starts = self._intersect(terms[batch], slop)
                stops = (
                    self._complete(terms[batch], rows, starts)
                    if slop
                    else starts + length
                )
                doc_ends = self._doc_bounds[self._doc_at(starts) + 1]
                is_valid = stops <= np.minimum(doc_ends, starts + length + slop)
                yield phrase_ids[batch][rows[is_valid]], starts[is_valid], stops[
                    is_valid
                ]

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Intersect posting lists, returning row indices of `terms` and candidate starts.

        Each term must occur at most `slop` words after its position in an exact match.
        """
        offsets = np.argsort(self._counts[terms], axis=1, kind="stable")
        sorted_terms = np.take_along_axis(terms, offsets, axis=1)
        sizes = self._counts[sorted_terms[:, 0]]
        rows = np.repeat(np.arange(len(terms)), sizes)
        positions = (
            self._entries[concat_ranges(self._list_bounds[sorted_terms[:, 0]], sizes)]
            & 0xFFFFFFFF
        )
        starts = ((positions - offsets[rows, 0])[:, None] - np.arange(slop + 1)).ravel()
        rows = np.repeat(rows, slop + 1)[starts >= 0]
        starts = starts[starts >= 0]
        for rank in range(0 if slop else 1, terms.shape[1]):
            offset = offsets[rows, rank]
            distances = (
                self._next(sorted_terms[rows, rank], starts + offset) - starts - offset
            )
            is_within_slop = distances <= np.where(offset > 0, slop, 0)
            rows = rows[is_within_slop]
            starts = starts[is_within_slop]
        return rows, starts

    def _complete(
        self, terms: np.ndarray, rows: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return each candidate's stop position by greedily matching its terms in order."""
        stops = starts
        for column in terms.T:
            stops = (
                np.minimum(self._next(column[rows], stops), self._doc_bounds[-1]) + 1
            )
        return stops

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `positions`, or a value far past the end
        of the segment if there is none."""
        term_keys = terms << 32
        return (
            self._entries[np.searchsorted(self._entries, term_keys | positions)]
            - term_keys
        )

    def _doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_bounds, positions, side="right") - 1

    def _merged(
        self, group_keys: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Merge overlapping or adjacent spans with the same group key within a document."""
        if not len(group_keys):
            return np.empty((3, 0), np.int64)
        order = np.argsort(group_keys << 32 | starts)
        group_keys = group_keys[order]
        starts = starts[order]
        stops = stops[order]
        group_offsets = (group_keys << 32) + self._doc_at(starts)
        max_stops = np.maximum.accumulate(group_offsets + stops)
        run_starts = np.flatnonzero(
            np.append(True, (group_offsets + starts)[1:] > max_stops[:-1])
        )
        return np.array(
            [
                group_keys[run_starts],
                starts[run_starts],
                np.maximum.reduceat(stops, run_starts),
            ]
        )
