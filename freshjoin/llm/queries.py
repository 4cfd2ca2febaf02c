"""Queries that run each operator with production settings, as functions of `(spark, data_dir)`.

Each query reads all `documents` in the directory and returns one row per document. Large outputs,
such as text and token ids, are reported as digests. `*_SQL` constants are the DuckDB equivalents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from freshjoin.llm import inputs, piece_tokenizer
from freshjoin.llm.byte_tokenizer import ByteTokenizer
from freshjoin.llm.cross_entropy import cross_entropy_difference
from freshjoin.llm.decontamination import compute_contamination
from freshjoin.llm.exact_dedup import DigestIndex
from freshjoin.llm.language_id import LanguageIdentifier
from freshjoin.llm.phrase_index import PhraseIndex
from freshjoin.llm.quality import QualityClassifier
from freshjoin.llm.simhash import find_near_duplicates
from freshjoin.llm.substring_dedup import remove_duplicate_substrings
from freshjoin.llm.token_records import TokenRecords
from freshjoin.llm.toxicity import ToxicityGrader
from freshjoin.runtime import allocate_result_path

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256 FROM documents)
WINDOW equal AS (PARTITION BY text_sha256)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the corpus to a new digest index and report which document is kept for each text."""
    dedup_results = DigestIndex(spark, allocate_result_path(spark)).add(
        inputs.documents(spark, data_dir)
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", digest)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    clusters = find_near_duplicates(inputs.documents(spark, data_dir))
    return clusters.select("doc_id", fingerprint, "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels of `held_out` documents are excluded from training."""
    docs = inputs.documents(spark, data_dir)
    classifier = QualityClassifier.fit(
        docs, inputs.load_quality_training_labels(spark, data_dir)
    )
    return classifier.score(docs).select(
        "doc_id",
        inputs.is_held_out_for_quality().alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


_TERMS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS terms FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS terms, least(len(terms), 10) AS size FROM benchmark),
wanted AS (
    SELECT item_id::VARCHAR AS item_id,
           unnest([terms[i + 1:i + size] FOR i IN range(len(terms) - size + 1)]) AS phrase
    FROM items WHERE size > 0),
present AS (
    SELECT doc_id, unnest(range(len(terms) - size + 1)) AS start,
           unnest([terms[i + 1:i + size] FOR i IN range(len(terms) - size + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM items WHERE size > 0)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(phrase))) AS place
    FROM present JOIN wanted USING (phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(terms) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and report the matched items."""
    index = PhraseIndex(spark, allocate_result_path(spark))
    index.add(inputs.documents(spark, data_dir))
    return compute_contamination(index, inputs.load_benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. `held_out` documents are excluded from training."""
    docs = inputs.documents(spark, data_dir)
    is_held_out = inputs.is_held_out_for_language()
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity on a scale of clean (0), mild (1) and severe (2)."""
    docs = inputs.documents(spark, data_dir)
    labels = inputs.load_labels(spark, data_dir).select(
        "doc_id", col("toxic").alias("label")
    )
    scored = ToxicityGrader.fit(docs, labels, toxic_grades=2).score(docs)
    return scored.select("doc_id", "expected_severity", "toxic_probability", "toxic")


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's cross-entropy difference, using documents labelled high quality and
    non-toxic as the target set. Lower values are closer to the target."""
    target = inputs.load_labels(spark, data_dir).filter("quality = 1 AND toxic = 0")
    return cross_entropy_difference(inputs.documents(spark, data_dir), target).drop(
        "doc_key"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = inputs.documents(spark, data_dir)
    tokenizer = piece_tokenizer.PieceTokenizer.load()
    return piece_tokenizer.encode(docs, tokenizer, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _list_digest("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids as binary records, then read back each document's position and checksum."""
    records = TokenRecords(spark, allocate_result_path(spark))
    records.write(inputs.documents(spark, data_dir), ByteTokenizer.load(), end_id=0)
    checksum = crc32("ids").alias("ids_crc32")
    return records.read(packed=True).select("doc_id", "start", "n_tokens", checksum)


REPEATED_PASSAGES_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 20 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT doc_id, place, word,
           is_whole AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS again
    FROM windows),
marked AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's word counts and remaining-text digest."""
    single_spaced = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_duplicate_substrings(inputs.documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def _list_digest(column: str) -> Column:
    return sha2(array_join(col(column).cast("array<string>"), ","), 256)
