"""Spark session settings tuned for this project's jobs. Results do not depend on them."""

from pyspark.sql import SparkSession

SETTINGS = {
    # The jobs run many short queries repeatedly. Cache their generated code and avoid the overhead
    # of per-session class loaders, per-expression Python call site capture and verbose plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Allow even small tables to be read in parallel.
    "spark.sql.files.openCostInBytes": "1m",
    # Prefer shuffled hash join to sort-merge join when every partition on one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Disable the Spark UI by default.
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "freshjoin") -> SparkSession.Builder:
    """Return a builder with `SETTINGS`. The cluster sets master, resources and shared folder."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
