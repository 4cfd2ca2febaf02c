"""Classify document quality from text statistics using an additive model with pairwise interactions."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from freshjoin.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from freshjoin.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    mix64,
    unpack_string_array,
)
from freshjoin.llm.documents import text_or_empty
from freshjoin.llm.tasks import SMALL_CHUNK_BYTES, Columns, with_computed_columns
from freshjoin.llm.training import sample_by_label
from freshjoin.llm.words import CASE_SENSITIVE, Words, count_words, split_words

ROWS_PER_LABEL = 10_000
THRESHOLD = 0.3

FEATURES = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "white_space",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "beyond_ascii",
    "short_words",
    "long_words",
    "capitalised_words",
    "words_without_letter",
    "distinct_words",
    "most_frequent_word",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
    "finished_lines",
)
"""Feature names. All but the first three are fractions of the text's bytes, words or lines."""

_PUNCTUATION = ".,;:?'\"()-"
_LINE_SPLIT_TABLE = bytes.maketrans(b" \r\n", b"_  ")
"""Translation table that makes `split_words` treat each non-empty line as a single word."""


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text using only surface features: lengths, character classes and repetition."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_label: int = ROWS_PER_LABEL,
        boosting_config: BoostingConfig = BoostingConfig(),
    ) -> Self:
        """Train on `labels`, with columns `doc_id` and `label` (1 for high quality, 0 for low).

        Only the `FEATURES` of at most `rows_per_label` documents per label are collected to the
        driver. See `sample_by_label` for label edge cases. With no labels, every score is 0.5.
        """
        sample = with_features(sample_by_label(docs, labels, rows_per_label))
        examples = sample.drop("text").toArrow().sort_by("doc_id")
        targets = examples["label"].to_numpy().astype(float)
        if not np.isin(targets, (0, 1)).all():
            raise ValueError("quality labels must be 0 or 1")
        weights = examples["weight"].to_numpy()
        return cls(
            fit_additive_model(
                _build_feature_matrix(examples), targets, weights, boosting_config
            )
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score`, the probability that the full `text` is high quality, and an `accepted` flag.

        Rows are scored independently without a shuffle, so duplicate rows get identical scores and
        empty input gives empty output. Null or empty text has all-zero features. The `threshold` is
        inclusive. Existing columns with the same names are overwritten; all others pass through.
        """
        scored = with_computed_columns(
            docs, text_or_empty(), self._scores, "score double", SMALL_CHUNK_BYTES
        )
        return scored.withColumn("accepted", col("score") >= threshold)

    def accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows scoring at least `threshold`, preserving the input schema."""
        wrapped = docs.select(struct("*").alias("row"), "text")
        return self.score(wrapped, threshold).filter("accepted").select("row.*")

    def tables(self) -> dict[tuple[str, ...], np.ndarray]:
        """Return the per-bin log-odds contributions of each feature or feature pair."""
        return {
            tuple(FEATURES[index] for index in term): table
            for term, table in self.model.tables.items()
        }

    def _scores(self, texts: pa.Array) -> Columns:
        return {
            "score": self.model.probabilities(
                _build_feature_matrix(text_features(texts))
            )
        }


def with_features(docs: DataFrame) -> DataFrame:
    """Add a column for each of the `FEATURES`."""
    schema = ", ".join(f"{name} double" for name in FEATURES)
    return with_computed_columns(
        docs, text_or_empty(), text_features, schema, SMALL_CHUNK_BYTES
    )


def text_features(texts: pa.Array) -> Columns:
    """Compute the `FEATURES` of each text."""
    words = split_words(texts, CASE_SENSITIVE)
    lines = split_words(texts, _LINE_SPLIT_TABLE)
    n_bytes = np.diff(unpack_string_array(texts)[1])
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    return {
        "words": n_words.astype(float),
        "words_per_line": _safe_ratio(n_words, n_lines),
        **_compute_word_features(words, n_bytes),
        **_compute_sequence_features(words),
        **_compute_line_features(lines),
    }


def _compute_word_features(words: Words, n_bytes: np.ndarray) -> Columns:
    """Compute bag-of-words features, which need only each text's distinct words and their counts."""
    bag, counts = count_words(words)
    content, word_offsets = unpack_string_array(words.distinct)
    lengths = np.diff(word_offsets)
    n_words = np.diff(words.bounds)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return _sums(word_values[bag.codes] * counts, bag.bounds)

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return _safe_ratio(sum_per_text(_sums(mask, word_offsets)), n_bytes)

    is_uppercase = _is_one_of(string.ascii_uppercase, content)
    is_punctuation = _is_one_of(_PUNCTUATION, content)
    is_letter = _is_one_of(string.ascii_letters, content) | (content > 127)
    word_bytes = sum_per_text(lengths)
    max_counts = np.zeros(len(n_bytes), np.int64)
    np.maximum.at(max_counts, offsets_to_segment_ids(bag.bounds), counts)
    return {
        "bytes_per_word": _safe_ratio(word_bytes, n_words),
        "white_space": _safe_ratio(n_bytes - word_bytes, n_bytes),
        "capitals": byte_fraction(is_uppercase),
        "digits": byte_fraction(_is_one_of(string.digits, content)),
        "punctuation": byte_fraction(is_punctuation),
        "symbols": byte_fraction(
            _is_one_of(string.punctuation, content) & ~is_punctuation
        ),
        "beyond_ascii": byte_fraction(content > 127),
        "short_words": _safe_ratio(sum_per_text(lengths <= 3), n_words),
        "long_words": _safe_ratio(sum_per_text(lengths > 20), n_words),
        "capitalised_words": _safe_ratio(
            sum_per_text(is_uppercase[word_offsets[:-1]]), n_words
        ),
        "words_without_letter": _safe_ratio(
            sum_per_text(_sums(is_letter, word_offsets) == 0), n_words
        ),
        "distinct_words": _safe_ratio(np.diff(bag.bounds), n_words),
        "most_frequent_word": _safe_ratio(max_counts, n_words),
    }


def _compute_sequence_features(words: Words) -> Columns:
    """Compute the repetition features that depend on word order."""
    text_ids = offsets_to_segment_ids(words.bounds)
    codes = words.codes
    n_words = np.diff(words.bounds)
    doubled_text_ids = text_ids[1:][
        (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]

    # Pack the text index into the high bits so that sorting groups the trigrams by text.
    hash_bits = 63 - len(n_words).bit_length()
    codes_u64 = codes.astype(np.uint64)
    trigrams = mix64(mix64(codes_u64[:-2] << 32 | codes_u64[1:-1]) + codes_u64[2:]) >> (
        64 - hash_bits
    )
    trigrams = np.sort(
        (text_ids[2:] << hash_bits | trigrams.view(np.int64))[
            text_ids[2:] == text_ids[:-2]
        ]
    )
    repeat_text_ids = trigrams[1:][trigrams[1:] == trigrams[:-1]] >> hash_bits
    return {
        "doubled_words": _safe_ratio(
            np.bincount(doubled_text_ids, minlength=len(n_words)), n_words
        ),
        "repeated_triples": _safe_ratio(
            np.bincount(repeat_text_ids, minlength=len(n_words)), n_words
        ),
    }


def _compute_line_features(lines: Words) -> Columns:
    content, line_offsets = unpack_string_array(lines.distinct)
    has_terminal_punct = _is_one_of('.?!"', content[line_offsets[1:] - 1])
    n_lines = np.diff(lines.bounds)
    return {
        "repeated_lines": _safe_ratio(
            n_lines - np.diff(count_words(lines)[0].bounds), n_lines
        ),
        "finished_lines": _safe_ratio(
            _sums(has_terminal_punct[lines.codes], lines.bounds), n_lines
        ),
    }


def _is_one_of(characters: str, content: np.ndarray) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))[content]


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _build_feature_matrix(columns: Columns | pa.Table) -> np.ndarray:
    return np.column_stack([np.asarray(columns[name]) for name in FEATURES])
