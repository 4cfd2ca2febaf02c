"""Find a column's frequent values (heavy hitters) without grouping by the column."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from freshjoin.sizes import get_merge_group_count, get_parallelism

# A frequent-items sketch tracking 12 / min_fraction values has an error below min_fraction / 4.
# A cutoff of 0.75 * min_fraction therefore separates values at min_fraction from those at half of it.
_SKETCH_SIZE_FACTOR = 12
_CUTOFF_RATIO = 0.75


def find_frequent_values(
    df: DataFrame, columns: Mapping[str, Column], min_fraction: float
) -> DataFrame:
    """Find frequent values in `bigint` columns in a single pass that shuffles only sketches.

    Every value in at least `min_fraction` of a column's non-null rows is returned, and none below
    half that frequency, so there are at most `2 / min_fraction` values per column.

    Returns:
        `column_name`, `value`, its estimated `approx_rows`, and the exact `total_rows`.
    """
    spark = df.sparkSession
    sketch_size = lit(math.ceil(_SKETCH_SIZE_FACTOR / min_fraction))
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(column).alias("total_rows"),
            call_function("approx_top_k", column, sketch_size, sketch_size).alias(
                "top"
            ),
        )
        for name, column in columns.items()
    ]
    # Each task emits a sketch, so cap the number of tasks. With many tasks, merge the sketches in
    # groups and then sum the counts across groups.
    num_groups = get_merge_group_count(spark)
    df = df.coalesce(get_parallelism(spark)).withColumn(
        "_group", spark_partition_id() % num_groups
    )
    merged_df = (
        df.groupBy("_group").agg(array(*summaries).alias("all")).select(inline("all"))
    )
    counts_df = merged_df.selectExpr(
        "column_name", "total_rows", "inline(top) AS (value, approx_rows)"
    )
    if num_groups > 1:
        totals_df = merged_df.groupBy("column_name").agg(
            F.sum("total_rows").alias("total_rows")
        )
        counts_df = counts_df.groupBy("column_name", "value").agg(
            F.sum("approx_rows").alias("approx_rows")
        )
        counts_df = counts_df.join(broadcast(totals_df), "column_name")
    return (
        counts_df.filter("value IS NOT NULL")
        .filter(
            col("approx_rows") >= col("total_rows") * (_CUTOFF_RATIO * min_fraction)
        )
        .select("column_name", "value", "approx_rows", "total_rows")
    )
