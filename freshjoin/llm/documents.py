"""The document schema shared by all operators, and helpers to filter documents by their results.

A document is a row with an integer `doc_id` and a `text`; null text is treated as empty. Ids may be
null or duplicated, so results also include the join key `doc_key`: the id plus a hash of the text.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from freshjoin.operators import bloom
from freshjoin.runtime import materialize
from freshjoin.sizes import fits_broadcast

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def doc_key() -> Column:
    """Build the document key. Two keys with null ids are equal if their texts are equal."""
    return struct("doc_id", xxhash64(text_or_empty())).cast(DOC_KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_key` and a non-null `text`, avoiding collisions with internal columns."""
    return docs.select(doc_key().alias("doc_key"), text_or_empty().alias("text"))


def drop_documents(docs: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Remove the rows of `docs` whose `doc_key` is in `to_drop`, preserving all columns.

    Both inputs may be scanned twice, which limits the shuffle to roughly the rows being dropped.
    """
    key_col = _temp_column_name()
    keys = to_drop.select(col("doc_key").alias(key_col))
    join_condition = doc_key() == col(key_col)
    if fits_broadcast(keys):
        return docs.join(broadcast(keys), join_condition, "anti")
    unmatched, candidates = _split_by_bloom_filter(
        docs, to_drop.select("doc_key.doc_id")
    )
    return unmatched.union(candidates.join(keys, join_condition, "anti"))


def drop_duplicate_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one row of `docs` for each document marked as `kept` in `dedup_results`.

    Among rows with the same id and text, the one whose other columns sort first as JSON is kept.
    `docs` is scanned more than once, which limits the shuffle to roughly the duplicate rows.
    """
    dropped = dedup_results.filter(~col("kept"))
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    unmatched, candidates = _split_by_bloom_filter(
        docs, dropped.select("doc_key.doc_id").union(duplicate_ids)
    )

    key_col = _temp_column_name()
    rank_col = _temp_column_name()
    columns = [_quoted_column(name) for name in docs.columns]
    non_text_columns = [_quoted_column(name) for name in docs.columns if name != "text"]
    dedup_window = Window.partitionBy(key_col).orderBy(
        to_json(struct(*non_text_columns))
    )
    return unmatched.union(
        candidates.withColumn(key_col, doc_key())
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(dropped.select(col("doc_key").alias(key_col)), key_col, "anti")
        .select(*columns)
    )


def _split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `doc_id` is definitely not in `ids`, and candidate matches.

    `docs` is not shuffled. If `ids` exceeds the Bloom filter's capacity, every row is a candidate.
    """
    # Unlike the id, its hash is never null.
    id_hash = xxhash64(col("doc_id").cast("bigint")).alias("id_hash")
    hashes = materialize(ids.select(id_hash))
    if (count := hashes.count()) > bloom.MAX_KEYS:
        return docs.filter(lit(False)), docs
    df = docs.select(struct("*").alias("row"), id_hash)
    df = bloom.with_bloom_filter_flag(df, "id_hash", hashes, count, "may_match")
    is_candidate = col("may_match").eqNullSafe(True)
    return df.filter(~is_candidate).select("row.*"), df.filter(is_candidate).select(
        "row.*"
    )


def _temp_column_name() -> str:
    return f"_{uuid4().hex}"


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
