"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming distance search.

Two fingerprints are within a given distance if and only if their Hamming balls of half that radius
overlap. Each distinct fingerprint is exploded into the variants in its ball, and shuffling by
variant co-locates all near fingerprints. Fingerprints are deduplicated first, so the row count per
variant is bounded by the ball size (65 for distance 2) and the shuffle has no hot keys.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from freshjoin.llm.components import connected_components
from freshjoin.llm.documents import select_keyed_texts, text_or_empty
from freshjoin.llm.tasks import Columns, with_computed_columns
from freshjoin.operators.joins import join_parents
from freshjoin.runtime import ScratchSpace, materialize
from freshjoin.sizes import fits_broadcast

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_BITS = 64
_SHINGLES_PER_BATCH = 0xFFFF
"""Batch size limit that keeps the per-bit counts from overflowing uint16."""


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate documents by the connected components of their fingerprints.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null, empty and
    blank texts have fingerprint zero, which is treated like any other. Each cluster keeps its
    smallest id, with nulls last and ties broken by text hash. Duplicate rows count as one document.
    Other columns are ignored, and empty input gives empty output.

    Returns:
        One row per document: `doc_id`, `fingerprint`, `component_id` (its cluster's smallest id),
        `kept` and `doc_key`.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprinted = with_fingerprint(select_keyed_texts(docs), shingle_words)
        doc_fingerprints = scratch.keep(
            fingerprinted.select("doc_key", "fingerprint").distinct()
        )
        sort_key = struct(col("doc_key.doc_id").isNull().alias("lacks_id"), "doc_key")
        groups = scratch.keep(
            doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )

        components = connected_components(
            build_fingerprint_edges(groups, max_distance), scratch
        )
        components = components.withColumnRenamed("node", "fingerprint")
        canonical_docs = components.join(groups, "fingerprint").groupBy("component")
        canonical_docs = canonical_docs.agg(F.min("first").alias("first_linked"))
        if fits_broadcast(components):
            # Otherwise Spark broadcasts the members, and one task emits every row of a large cluster.
            canonical_docs = broadcast(canonical_docs)
        clustered = join_parents(
            components, {"component": canonical_docs}, row_id="fingerprint"
        )
        canonical_key = coalesce("first_linked", "first")["doc_key"].alias("keeper")
        groups = groups.join(clustered, "fingerprint", "left").select(
            "fingerprint", canonical_key
        )

        dedup_results = join_parents(
            doc_fingerprints, {"fingerprint": groups}, row_id="doc_key"
        ).select(
            "doc_key.doc_id",
            "fingerprint",
            col("keeper.doc_id").alias("component_id"),
            (col("doc_key") == col("keeper")).alias("kept"),
            "doc_key",
        )
        return materialize(dedup_results)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit SimHash `fingerprint` of `text` as a `bigint`.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_words` words
    (or all words, if there are fewer) is joined with spaces and hashed with XXH64. A fingerprint
    bit is set if it is set in more than half of the shingle hashes.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(
        docs, text_or_empty(), fingerprint_batch, "fingerprint bigint"
    )


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build distance-verified (`node`, `neighbour`) edges connecting all near `fingerprint` values.

    Fingerprints that collide on a variant are paired only with the one nearest to that variant. If
    the variant is the midpoint of two of them, both are also near that one, so connectivity is
    preserved with fewer edges than variants. `fingerprints` must be distinct.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6; balls grow steeply with it")
    flip_masks = explode(lit(_hamming_ball_masks(-(-max_distance // 2)))).alias("flips")
    variants = fingerprints.select("fingerprint", flip_masks).selectExpr(
        "fingerprint", "fingerprint ^ flips AS variant"
    )
    variant_window = Window.partitionBy("variant").orderBy(
        expr("bit_count(fingerprint ^ variant)"), "fingerprint"
    )
    nearest = first("fingerprint").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        variants.withColumn("nearest", nearest)
        .filter("fingerprint != nearest")
        .select(
            least("fingerprint", "nearest").alias("node"),
            greatest("fingerprint", "nearest").alias("neighbour"),
        )
        .distinct()
        .filter(expr("bit_count(node ^ neighbour)") <= max_distance)
    )


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most `radius` bits set."""
    bit_sets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_BITS), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    fingerprints = [
        _compute_fingerprint(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return {"fingerprint": np.frombuffer(b"".join(fingerprints), "<i8")}


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    # `bytes.lower` and `bytes.split` only handle ASCII letters and whitespace.
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
