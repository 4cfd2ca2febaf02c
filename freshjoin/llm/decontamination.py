"""Detect benchmark contamination in training documents using a `PhraseIndex`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from freshjoin.llm.documents import text_or_empty
from freshjoin.llm.phrase_index import PhraseIndex, extract_terms

WINDOW_WORDS = 10


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Build a phrase query for each word n-gram in the `text` of each `item_id`.

    Items with fewer than `ngram_size` words produce one phrase; items with no words produce none.
    """
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", extract_terms(text_or_empty()).alias("terms"))
    last_start = greatest(size("terms") - ngram_size + 1, lit(1))
    ngrams = transform(
        sequence(lit(1), last_start), lambda start: F.slice("terms", start, ngram_size)
    )
    return items.filter(size("terms") > 0).select(
        col("item_id").alias("query_id"), explode(ngrams).alias("terms")
    )


def compute_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Compute the n-gram overlap between each indexed document and the benchmark.

    The index can be reused across benchmarks. Null and empty texts have no words, in both documents
    and benchmark items. Rows that share an `item_id` form one item; an item with a null id still
    matches but is omitted from `item_ids`. Duplicate documents each get the same result, and ids
    may be null. Other columns are ignored. An empty benchmark flags no documents, and an empty
    index produces no rows.

    Args:
        benchmark: benchmark items with `item_id` and `text` columns.
        slop: the maximum number of words inserted into an n-gram. Use 0 for exact matches.

    Returns:
        For each indexed row: `doc_id`, `n_words`, `n_hit` (the number of words covered by a match),
        `item_ids` (the matching items, as sorted strings), `spans` (the matched word ranges
        `[start, stop)`), `contaminated` and `doc_key`.
    """
    matches = index.search(build_benchmark_ngrams(benchmark, ngram_size), slop)
    empty_spans = array().cast("array<struct<start: bigint, stop: bigint>>")
    return (
        index.documents()
        .join(_aggregate_hits_per_document(matches), "doc_key", "left")
        .select(
            "doc_key.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
            coalesce("spans", empty_spans).alias("spans"),
            col("n_hit").isNotNull().alias("contaminated"),
            "doc_key",
        )
    )


def _aggregate_hits_per_document(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_key").orderBy("start", "stop", "query_id")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        matches.drop("is_exact")
        .distinct()
        .withColumn("opens_run", coalesce(col("start") > prev_max_stop, lit(True)))
        .withColumn("run", count_if("opens_run").over(doc_window))
        .groupBy("doc_key", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            collect_set("query_id").alias("item_ids"),
        )
    )
    return merged_spans.groupBy("doc_key").agg(
        F.sum(col("stop") - col("start")).alias("n_hit"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        sort_array(collect_list(struct("start", "stop"))).alias("spans"),
    )
