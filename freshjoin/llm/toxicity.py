"""Grade text toxicity with ordinal regression on hashed word and word-prefix features."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from freshjoin.llm.arrays import (
    sizes_to_offsets,
    build_list_array,
    offsets_to_segment_ids,
    mix64,
    unpack_string_array,
)
from freshjoin.llm.documents import text_or_empty
from freshjoin.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal_model
from freshjoin.llm.tasks import Columns, with_computed_columns
from freshjoin.llm.training import sample_by_label
from freshjoin.llm.words import ALPHANUMERIC, hash_words, split_words

ROWS_PER_GRADE = 4_000
PENALTY = 1.0
THRESHOLD = 0.5

FEATURE_BITS = 22
PREFIX_LENGTHS = (0, 4, 5, 6, 7, 8)
"""Byte lengths of the prefix features, which a word shares with its inflections and compounds. The
empty prefix matches every word, so it acts as a text length feature."""

_DISCRIMINATIVE_RATIO = 20
"""Minimum toxic-to-clean document frequency ratio for a feature to indicate toxicity."""


@dataclass(frozen=True)
class ToxicityGrader:
    """Ordinal toxicity classifier. Grade 0 is clean; higher grades are increasingly toxic."""

    features: np.ndarray
    """Hashed feature ids with a nonzero weight, in ascending order."""
    model: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        toxic_grades: int | None = None,
        rows_per_grade: int = ROWS_PER_GRADE,
        penalty: float = PENALTY,
    ) -> Self:
        """Fit a grader on `labels`, which has `doc_id` and an integer grade in `label`.

        Only the features of at most `rows_per_grade` documents per label are collected to the
        driver. See `sample_by_label` for how null, unmatched and conflicting labels are handled.
        With no toxic examples, the model grades every text as clean.

        Args:
            toxic_grades: number of severity grades to derive from binary labels. Toxic examples
                are ranked by the toxicity indicators they contain and binned into this many grades.
        """
        sample_df = sample_by_label(docs, labels, rows_per_grade)
        feature_ids, features, grades, sample_weights = _build_training_set(sample_df)
        if (grades < 0).any():
            raise ValueError("grades must not be negative")
        if toxic_grades and grades.any():
            grades = _assign_severity_grades(
                features, len(feature_ids), grades > 0, toxic_grades
            )
        model = fit_ordinal_model(
            features, len(feature_ids), grades, sample_weights, penalty
        )
        nonzero = np.flatnonzero(model.weights)
        return cls(
            feature_ids[nonzero], OrdinalModel(model.weights[nonzero], model.thresholds)
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Score the full `text` and add `expected_severity`, `toxic_probability` (the probability
        of a grade above 0) and `toxic` (whether that probability is at least `threshold`).

        Null texts and texts with no words get 0 for both scores. Rows are scored independently,
        without a shuffle, so duplicates score the same and empty input gives empty output.
        Existing columns with the same names are replaced.
        """
        broadcast_grader = docs.sparkSession.sparkContext.broadcast(self)
        scored_df = with_computed_columns(
            docs,
            make_valid_utf8(text_or_empty()),
            lambda texts: broadcast_grader.value._grade(texts),
            "expected_severity double, toxic_probability double",
        )
        return scored_df.withColumn("toxic", col("toxic_probability") >= threshold)

    def _grade(self, texts: pa.Array) -> Columns:
        feature_mask = np.zeros(1 << FEATURE_BITS, bool)
        feature_mask[self.features] = True
        features, has_words = _extract_sparse_features(texts, feature_mask)
        exceedance = (
            self.model.exceedance(features.only(self.features)) * has_words[:, None]
        )
        return {
            "expected_severity": exceedance.sum(axis=1),
            "toxic_probability": exceedance.max(axis=1, initial=0.0),
        }


def _extract_sparse_features(
    texts: pa.Array, wanted: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return each text's log(1 + count) per feature in the `wanted` mask, and a has-words flag."""
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    text_indices = offsets_to_segment_ids(words.bounds)
    entries, counts = [], []
    for feature_ids in _hash_word_features(words.distinct):
        selected = np.flatnonzero(
            ((feature_ids >= 0) & wanted[feature_ids])[words.codes]
        )
        pairs = (
            text_indices[selected] << FEATURE_BITS | feature_ids[words.codes[selected]]
        )
        unique_pairs, pair_counts = np.unique(pairs, return_counts=True)
        entries.append(unique_pairs)
        counts.append(pair_counts.astype(np.float32))
    rows, columns = np.divmod(np.concatenate(entries), 1 << FEATURE_BITS)
    matrix = SparseRows(rows, columns, np.log1p(np.concatenate(counts)), len(texts))
    return matrix, np.diff(words.bounds) > 0


def _hash_word_features(words: pa.BinaryArray) -> list[np.ndarray]:
    """Return feature ids for whole words, then per prefix length (-1 if a word is too short)."""
    data, offsets = unpack_string_array(words)
    feature_ids = [(hash_words(words) >> (64 - FEATURE_BITS)).view(np.int64)]
    hashes = np.ones(len(words), np.uint64)
    for length in range(max(PREFIX_LENGTHS) + 1):
        if length in PREFIX_LENGTHS:
            prefix_ids = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
            feature_ids.append(np.where(np.diff(offsets) >= length, prefix_ids, -1))
        hashes = mix64(
            hashes + data[np.minimum(offsets[:-1] + length, offsets[1:] - 1)]
        )
    return feature_ids


def _extract_feature_lists(texts: pa.Array) -> Columns:
    features, _ = _extract_sparse_features(
        texts, wanted=np.ones(1 << FEATURE_BITS, bool)
    )
    order = np.argsort(features.rows, kind="stable")
    offsets = sizes_to_offsets(np.bincount(features.rows, minlength=len(texts)))
    return {
        "features": build_list_array(features.columns[order].astype(np.int32), offsets),
        "values": build_list_array(features.values[order], offsets),
    }


def _build_training_set(
    sample_df: DataFrame,
) -> tuple[np.ndarray, SparseRows, np.ndarray, np.ndarray]:
    """Return the observed feature ids, the feature matrix, the labels and the sample weights. The
    matrix has one column per observed feature and one row per document, in `doc_id` order.
    """
    schema = "features array<int>, values array<float>"
    features_df = with_computed_columns(
        sample_df, make_valid_utf8("text"), _extract_feature_lists, schema
    )
    examples = features_df.drop("text").toArrow()
    order = np.argsort(examples["doc_id"].to_numpy())

    def flatten_column(name: str, dtype: type) -> np.ndarray:
        arrays = (examples[name][row].values.to_numpy() for row in order)
        return np.concatenate([np.empty(0, dtype), *arrays])

    sizes = pc.list_value_length(examples["features"]).to_numpy()[order]
    rows = np.repeat(np.arange(len(order), dtype=np.min_scalar_type(len(order))), sizes)
    entries = flatten_column("features", np.int32), flatten_column("values", np.float32)
    matrix = SparseRows(rows, *entries, len(order))
    is_seen = np.zeros(1 << FEATURE_BITS, bool)
    is_seen[matrix.columns] = True
    feature_ranks = np.cumsum(is_seen, dtype=np.int32)
    for _, columns, _ in matrix.parts():
        columns[:] = feature_ranks[columns] - 1
    labels, weights = (examples[name].to_numpy()[order] for name in ("label", "weight"))
    return np.flatnonzero(is_seen), matrix, labels.astype(np.int64), weights


def _assign_severity_grades(
    features: SparseRows, num_features: int, is_toxic: np.ndarray, num_grades: int
) -> np.ndarray:
    """Assign grade 0 to clean examples and bin toxic ones by quantile into 1 to `num_grades`."""
    toxic_counts, clean_counts = (
        features.transposed_times(class_mask.astype(float), num_features, power=0)
        for class_mask in (is_toxic, ~is_toxic)
    )
    expected_counts = (clean_counts + 1) * (is_toxic.sum() / ((~is_toxic).sum() + 1))
    scores = features.times(
        (toxic_counts >= _DISCRIMINATIVE_RATIO * expected_counts).astype(float)
    )
    bin_edges = np.unique(
        np.quantile(
            scores[is_toxic], np.arange(1, num_grades) / num_grades, method="lower"
        )
    )
    return is_toxic * (1 + np.searchsorted(bin_edges, scores))
