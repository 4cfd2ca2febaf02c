"""Bounded stratified sampling of labelled documents for classifier training."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, when, xxhash64

from freshjoin.llm.documents import text_or_empty
from freshjoin.runtime import ScratchSpace

MAX_LABELS = 1000
_SAMPLING_HASH_RANGE = 1 << 52


def sample_by_label(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Sample up to `rows_per_label` documents per label, selected by a hash of `doc_id`.

    Rare labels keep all their examples, and the sample does not depend on partitioning. Null labels
    and labels with no matching document are ignored. A `doc_id` with multiple labels takes the
    highest, and one with multiple texts takes the first in sort order.

    Args:
        labels: `doc_id` and `label`, with at most `MAX_LABELS` distinct labels.

    Returns:
        `doc_id`, `label`, `weight` (the number of labelled documents a row represents) and `text`.
    """
    labelled_ids = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    labelled_ids = labelled_ids.agg(F.max("label").alias("label")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sampled_ids = _select_sample_ids(scratch.keep(labelled_ids), rows_per_label)
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min("text").alias("text"))
    )


def _select_sample_ids(labelled_ids: DataFrame, rows_per_label: int) -> DataFrame:
    label_counts = dict(labelled_ids.groupBy("label").count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    # Oversample slightly with a hash filter, so that only a small candidate set has to be sorted.
    oversample_size = rows_per_label + 8 * math.sqrt(rows_per_label) + 32
    thresholds = [
        when(col("label") == label, _SAMPLING_HASH_RANGE * oversample_size / count)
        for label, count in label_counts.items()
    ]
    candidates = labelled_ids.withColumn(
        "draw", pmod(xxhash64("doc_id"), lit(_SAMPLING_HASH_RANGE))
    )
    candidates = candidates.where(
        col("draw") < coalesce(*thresholds, lit(0.0))
    ).toArrow()

    sample_pdf = (
        candidates.to_pandas()
        .sort_values(["draw", "doc_id"])
        .groupby("label")
        .head(rows_per_label)
    )
    weights = sample_pdf["label"].map(label_counts) / sample_pdf.groupby("label")[
        "label"
    ].transform("size")
    sampled_ids = candidates.select(["doc_id", "label"]).take(
        pa.array(sample_pdf.index, pa.int64())
    )
    return labelled_ids.sparkSession.createDataFrame(
        sampled_ids.append_column("weight", pa.array(weights.to_numpy(float)))
    )
