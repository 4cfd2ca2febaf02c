"""Readers for the input tables of a corpus directory, and holdout splits for the classifiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `quality` and `toxic` labels (0 or 1), which cover a subset of `doc_id`s."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def is_held_out_for_quality() -> Column:
    return is_in_fold(0, 5)


def is_held_out_for_language() -> Column:
    return is_in_fold(2, 4)


def load_quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels as `doc_id` and `label`, excluding the 20% holdout set."""
    train_labels = load_labels(spark, data_dir).filter(~is_held_out_for_quality())
    return train_labels.select("doc_id", col("quality").alias("label"))
