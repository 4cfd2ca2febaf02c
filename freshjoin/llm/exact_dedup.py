"""Exact deduplication against a persistent digest index, using only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lower,
    octet_length,
    sha2,
    translate,
    unhex,
    when,
)

from freshjoin.llm.documents import DOC_KEY_TYPE, select_keyed_texts
from freshjoin.operators.joins import join_parents
from freshjoin.runtime import ScratchSpace, materialize
from freshjoin.sizes import get_parallelism
from freshjoin.sources.bucketed import BucketedFolder

_INDEX_ENTRY_SCHEMA = f"digest binary, keeper {DOC_KEY_TYPE}"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 `text`, after lowercasing only ASCII letters."""
    # On ASCII text, `lower` is equivalent to `translate` and many times faster.
    is_ascii = octet_length(text) == length(text)
    ascii_lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return unhex(sha2(when(is_ascii, lower(text)).otherwise(ascii_lowered), 256))


class DigestIndex:
    """A persistent index that maps the digest of every text seen so far to its canonical document.

    The index is bucketed and sorted by digest. Each new batch is repartitioned to match the buckets
    and sort-merge joined with it, so neither the index nor the text is ever shuffled.

    Args:
        path: the index directory. Concurrent writers are not supported.
        num_buckets: the bucket count for a new index, defaulting to the session's parallelism.
            Ignored for an existing index. Aim for about ten million digests per bucket.
    """

    def __init__(self, spark: SparkSession, path: str, num_buckets: int | None = None):
        self._spark = spark
        self._table = BucketedFolder(spark, path, ["digest"])
        if self._table.buckets() is None:
            self._table.create(num_buckets or get_parallelism(spark))
        self.buckets = self._table.buckets()

    def entries(self) -> DataFrame:
        """Return one row per `digest`, with the key of its canonical document in `keeper`."""
        return self._table.read(_INDEX_ENTRY_SCHEMA)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return self._merged_with_index(df, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch within itself and against all earlier ones, and index its new texts.

        Previously indexed texts retain their canonical document. Among new duplicates, the largest
        `doc_id` is kept; null ids rank lowest, and the text hash breaks ties. Null text is treated
        as empty. Rows with the same id and text are one document, but each counts towards
        `group_size`. Other columns are ignored, and an empty batch produces no rows. The operation
        is idempotent: retrying a batch after a failure gives the same results and no extra entries.

        Returns:
            For each document: `doc_id`, `keep_id` (the canonical document's id), `group_size`
            (the number of rows in the batch with that text), `kept`, `digest` and `doc_key`.
        """
        with ScratchSpace(self._spark) as scratch:
            digests = select_keyed_texts(docs).withColumn(
                "digest", text_digest(col("text"))
            )
            doc_counts = scratch.keep(digests.groupBy("doc_key", "digest").count())
            digest_groups = scratch.keep(
                doc_counts.groupBy("digest").agg(
                    F.max("doc_key").alias("keeper"), F.sum("count").alias("group_size")
                )
            )
            self._append(self.unseen(digest_groups))
            canonical_docs = self._merged_with_index(
                digest_groups.drop("keeper"), "inner"
            )
            results = join_parents(
                doc_counts, {"digest": canonical_docs}, row_id="doc_key"
            ).select(
                "doc_key.doc_id",
                col("keeper.doc_id").alias("keep_id"),
                "group_size",
                (col("doc_key") == col("keeper")).alias("kept"),
                "digest",
                "doc_key",
            )
            return materialize(results)

    def copy_to(self, path: str, num_buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy with one file per bucket. Useful after adding many batches."""
        compacted = DigestIndex(self._spark, path, num_buckets or self.buckets)
        compacted._append(compacted.unseen(self.entries()))
        return compacted

    def _merged_with_index(self, df: DataFrame, how: str) -> DataFrame:
        repartitioned = df.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", how)

    def _append(self, entries: DataFrame) -> None:
        self._table.append(entries.select("digest", "keeper"))
