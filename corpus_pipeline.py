"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage except the last returns a subset of `docs`
with all columns preserved, regardless of their names. All stages treat null text as empty, ignore
nulls in other columns, process text without truncation, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from freshjoin.llm import inputs, piece_tokenizer
from freshjoin.llm.decontamination import compute_contamination
from freshjoin.llm.documents import (
    text_or_empty,
    drop_documents,
    drop_duplicate_documents,
)
from freshjoin.llm.exact_dedup import DigestIndex
from freshjoin.llm.phrase_index import PhraseIndex
from freshjoin.llm.quality import QualityClassifier
from freshjoin.llm.simhash import find_near_duplicates
from freshjoin.runtime import ScratchSpace, allocate_result_path, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows accepted by the quality classifier, or all rows if none is labeled."""
    labels = inputs.load_quality_training_labels(spark, sf_dir)
    return QualityClassifier.fit(docs, labels).accepted(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id, even if that row repeats."""
    return drop_duplicate_documents(
        docs, DigestIndex(spark, allocate_result_path(spark)).add(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row with the smallest id per near-duplicate group, even if that row repeats."""
    return drop_duplicate_documents(docs, find_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows sharing an n-gram with a benchmark item. Duplicate rows are treated alike."""
    index = PhraseIndex(spark, allocate_result_path(spark))
    index.add(docs)
    contamination = compute_contamination(index, inputs.load_benchmark(spark, sf_dir))
    return drop_documents(
        docs, materialize(contamination.filter("contaminated").select("doc_key"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `ids` and whether decoding is lossless."""
    encoded = piece_tokenizer.encode(
        docs, piece_tokenizer.PieceTokenizer.load(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (col("decoded") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = inputs.documents(spark, sf_dir)
    *filters, (_, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filters:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
