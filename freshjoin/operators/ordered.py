"""Row numbers and running aggregates over a whole table.

An unpartitioned window runs in a single task. To avoid this, rows are split into ranges of roughly
equal size at the quantiles of the sort column. Windows are partitioned by range, and one value per
range accounts for the rows outside it. The number of ranges depends only on the session.

Unless it is very small, the input is read three times, so it should be deterministic and cheap to
read. The first sort column must be numeric and non-null, with few duplicates.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from freshjoin.operators.merge import union_with_label
from freshjoin.sizes import (
    get_broadcast_threshold,
    get_merge_group_count,
    get_parallelism,
    estimate_size_in_bytes,
)

MAX_RANGES = 20_000
MAX_SINGLE_TASK_BYTES = 1 << 19
"""Up to this input size, a single task is faster than splitting into ranges."""

MAX_TOP_ROWS = 10_000
"""Maximum number of rows to select with a top-k, whose final stage runs in a single task."""

RANGE_COLUMN = "_range"


class TableStats(NamedTuple):
    rows: int
    highest_id: int
    """0 for an empty table. New ids continue from here."""


def add_running_totals(
    df: DataFrame, order_by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each of the integer `amounts`."""
    if estimate_size_in_bytes(df) <= min(
        MAX_SINGLE_TASK_BYTES, get_broadcast_threshold(df.sparkSession)
    ):
        ranged_df, sums = df.coalesce(1).withColumn(
            RANGE_COLUMN, spark_partition_id()
        ), defaultdict(list)
    else:
        ranged_df, num_ranges = assign_ranges(df, order_by[0])
        sums = _aggregate_by_range(
            ranged_df,
            num_ranges,
            {name: F.sum(amount) for name, amount in amounts.items()},
        )
    window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for name, amount in amounts.items():
        offsets = accumulate((total or 0 for total in sums[name][:-1]), initial=0)
        totals[name] = _lookup_by_range(list(offsets)) + coalesce(
            F.sum(amount).over(window), lit(0)
        )
    return ranged_df.withColumns(totals).drop(RANGE_COLUMN)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add the column `name` with consecutive row numbers from 1, ordered by `order_by`."""
    return add_running_totals(df, order_by, {name: lit(1)})


def zip_with_index(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Number rows in partition order from `start`, in two passes and without a shuffle or sort.

    Requires a deterministic row order within each partition, such as that of `spark.range`.
    """
    tagged_df = df.withColumn(RANGE_COLUMN, spark_partition_id())
    sizes = dict(tagged_df.groupBy(RANGE_COLUMN).count().collect())
    preceding_partitions = range(max(sizes, default=0))
    offsets = accumulate(
        (sizes.get(index, 0) for index in preceding_partitions), initial=start
    )
    return tagged_df.withColumn(
        name, _lookup_by_range(list(offsets)) + _row_index_in_partition()
    ).drop(RANGE_COLUMN)


def add_following_min(
    df: DataFrame, order_by: str, value: Column, name: str
) -> DataFrame:
    """Add the column `name` with the minimum integer `value` of all following rows, or null."""
    ranged_df, num_ranges = assign_ranges(df, order_by)
    range_mins = _aggregate_by_range(ranged_df, num_ranges, {name: F.min(value)})[name]
    suffix_mins = list(accumulate([None, *reversed(range_mins[1:])], _null_safe_min))[
        ::-1
    ]
    window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(desc(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_min = least(F.min(value).over(window), _lookup_by_range(suffix_mins))
    return ranged_df.withColumn(name, following_min).drop(RANGE_COLUMN)


def get_top_n(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows by `order_by`, or all if there are fewer. `n` can be any size."""
    if n > MAX_TOP_ROWS:
        numbered = add_row_numbers(df, order_by, "_position")
        return numbered.filter(col("_position") <= n).drop("_position")
    # Each task emits its own top rows, so cap the number of tasks.
    df = df.coalesce(get_parallelism(df.sparkSession))
    if (num_groups := get_merge_group_count(df.sparkSession)) > 1:
        df = df.sortWithinPartitions(*order_by).filter(_row_index_in_partition() < n)
        df = df.repartition(num_groups, *order_by)
    return df.orderBy(*order_by).limit(n)


def collect_table_stats(tables: Mapping[str, DataFrame]) -> dict[str, TableStats]:
    """Collect the row count and maximum `id` of each table in a single job."""
    ids = union_with_label(
        {name: df.selectExpr("id") for name, df in tables.items()}, "name"
    )
    stats_rows = ids.groupBy("name").agg(count("*"), F.max("id")).collect()
    stats = {
        name: TableStats(row_count, max_id or 0)
        for name, row_count, max_id in stats_rows
    }
    return {name: stats.get(name, TableStats(0, 0)) for name in tables}


def assign_ranges(
    df: DataFrame, column: str, num_ranges: int | None = None
) -> tuple[DataFrame, int]:
    """Return `df` with each row's range index in `RANGE_COLUMN`, and the actual range count."""
    num_ranges = num_ranges or min(4 * get_parallelism(df.sparkSession), MAX_RANGES)
    quantiles = df.approxQuantile(
        column, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    ranged_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=RANGE_COLUMN
    ).transform(df)
    return (
        ranged_df.withColumn(RANGE_COLUMN, col(RANGE_COLUMN).cast("int")),
        len(splits) - 1,
    )


def _aggregate_by_range(
    ranged_df: DataFrame, num_ranges: int, aggregates: Mapping[str, Column]
) -> dict[str, list[int | None]]:
    """Collect each aggregate's value per range, with `None` for empty ranges."""
    values: dict[str, list[int | None]] = {
        name: [None] * num_ranges for name in aggregates
    }
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    for row in ranged_df.groupBy(RANGE_COLUMN).agg(*agg_exprs).collect():
        for name in aggregates:
            values[name][row[RANGE_COLUMN]] = row[name]
    return values


def _lookup_by_range(values: Sequence[int | None]) -> Column:
    """Build an expression that selects the entry of `values` for the row's range."""
    literals = ", ".join(
        "bigint(NULL)" if value is None else f"{value:d}L" for value in values
    )
    return expr(f"array({literals})[{RANGE_COLUMN}]")


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id() % (1 << 33)


def _null_safe_min(left: int | None, right: int | None) -> int | None:
    return min((value for value in (left, right) if value is not None), default=None)
