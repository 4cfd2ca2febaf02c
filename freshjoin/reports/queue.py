"""Change queue reports. All hours and dates are in UTC."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)

from freshjoin.functions.time import (
    to_epoch_hour,
    seconds_between,
    from_epoch_hour,
    utc_date,
)
from freshjoin.models import Frames, Model
from freshjoin.models.changes import INSERT, ROW_KEY
from freshjoin.operators.ordered import add_following_min, add_running_totals
from freshjoin.operators.writes import union_tables
from freshjoin.runtime import materialize

DISTINCT_SKETCH_BITS = 13
"""2^13 HyperLogLog registers give a standard error of about 1.2%."""

QUANTILE_ACCURACY = 1_000
"""The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY."""

DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def backlog(events: DataFrame) -> DataFrame:
    """Return the total event count and the backlog size and age for each source table."""
    is_pending = col("processed_at").isNull()
    return events.groupBy("source_table").agg(
        count("*").alias("total_events"),
        count_if(is_pending).alias("pending_events"),
        count_distinct(when(is_pending, col("pk_id"))).alias("pending_rows"),
        count_if(is_pending & col("error").isNotNull()).alias("error_events"),
        F.min(when(is_pending, col("id"))).alias("next_event_id"),
        F.min(when(is_pending, col("created_at"))).alias("oldest_pending_at"),
    )


def compute_hourly_backlog(events: DataFrame) -> DataFrame:
    """Return created and processed event counts and the closing backlog for each active hour."""
    activity = events.unpivot(
        [], ["created_at", "processed_at"], "kind", "time"
    ).dropna(subset="time")
    hourly_counts = activity.groupBy(to_epoch_hour(col("time")).alias("hour")).agg(
        count_if(col("kind") == "created_at").alias("created_events"),
        count_if(col("kind") == "processed_at").alias("processed_events"),
    )
    net_change = col("created_events") - col("processed_events")
    return add_running_totals(
        materialize(hourly_counts), ["hour"], {"backlog": net_change}
    ).select(
        from_epoch_hour(col("hour")).alias("hour_start"),
        "created_events",
        "processed_events",
        "backlog",
    )


def find_out_of_order_events(events: DataFrame) -> DataFrame:
    """Return events that were still pending when a higher id was first processed (`overtaken_at`).

    A consumer that tracked only a high-water mark of processed ids would have missed them.
    """
    event_times = events.select("id", *ROW_KEY, "processed_at")
    annotated = add_following_min(
        event_times, "id", unix_micros("processed_at"), "overtaken_at"
    )
    overtaken_at = col("overtaken_at")
    processed_at = col("processed_at")
    return annotated.withColumn("overtaken_at", timestamp_micros(overtaken_at)).filter(
        overtaken_at.isNotNull()
        & (processed_at.isNull() | (processed_at > overtaken_at))
    )


def summarize_changed_rows(
    model: Model, frames: Frames, events: DataFrame
) -> DataFrame:
    """Aggregate `events` by source row key and left join each row's current values."""
    event_summary = events.groupBy(*ROW_KEY).agg(
        count("*").alias("event_count"),
        F.min("id").alias("first_event_id"),
        F.max("id").alias("last_event_id"),
        bool_or(col("op") == INSERT).alias("has_insert"),
    )
    source_rows = union_tables(model, frames).withColumnRenamed("id", "pk_id")
    existing_rows = source_rows.select(lit(True).alias("row_exists"), "*")
    return event_summary.join(existing_rows, list(ROW_KEY), "left").fillna(
        {"row_exists": False}
    )


def estimate_daily_distinct_rows(events: DataFrame) -> DataFrame:
    """Return the event count and approximate distinct row count per source table and date.

    Rows with a null date are subtotals across all dates. They are computed by merging the daily
    sketches, which avoids a second scan of the events.
    """
    daily = events.groupBy(
        "source_table", utc_date(col("created_at")).alias("event_date")
    ).agg(
        count("*").alias("events"),
        hll_sketch_agg("pk_id", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    grouping_sets = [["source_table", "event_date"], ["source_table"]]
    return daily.groupingSets(grouping_sets, "source_table", "event_date").agg(
        F.sum("events").alias("event_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_rows"),
    )


def estimate_daily_delay(events: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact maximum of the creation-to-processing delay, in
    seconds, per source table and date. Pending events are excluded."""
    delay = seconds_between(col("created_at"), col("processed_at"))
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(col("processed_at").isNotNull())
        .groupBy("source_table", utc_date(col("created_at")).alias("event_date"))
        .agg(
            count("*").alias("event_count"),
            quantiles.alias("quantiles"),
            F.max(delay).alias("max_seconds"),
        )
        .select(
            "source_table",
            "event_date",
            "event_count",
            *(
                col("quantiles")[i].alias(name)
                for i, name in enumerate(DELAY_QUANTILES)
            ),
            "max_seconds",
        )
    )
