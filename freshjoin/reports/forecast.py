"""Forecast the hourly load on the change queue.

The model is `level(hour) * factor(hour of the day) * factor(day of the week)`. It has few enough
parameters to fit a low-volume queue, and is trained on every hour since the first event.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    least,
    lit,
    percentile,
    regr_sxx,
    regr_sxy,
    when,
)

from freshjoin.functions.conditions import or_zero
from freshjoin.functions.time import (
    SECONDS_PER_HOUR,
    to_epoch_hour,
    from_epoch_hour,
    to_naive_utc,
)
from freshjoin.runtime import materialize

HOURS_PER_WEEK = 7 * 24

GROWTH_DAMPING = 0.5
"""Shrinks the trend towards zero: by half with two weeks of history, and by 3% with six."""

BURST_QUANTILE = 0.99
"""Hourly counts are capped at this quantile so that a bulk load is not mistaken for seasonality."""

_SEASONS = {"hour_of_day": "pmod(hour, 24)", "day_of_week": "pmod(floor(hour / 24), 7)"}


def forecast_hourly_events(
    events: DataFrame, start: datetime, horizon_hours: int
) -> DataFrame:
    """Forecast hourly event counts for `horizon_hours` from `start`, using only earlier events.

    Returns `actual_events` alongside `predicted_events`, so a past `start` backtests the model.
    """
    spark = events.sparkSession
    start_hour = int(
        to_naive_utc(start).replace(tzinfo=UTC).timestamp() // SECONDS_PER_HOUR
    )
    by_hour = events.groupBy(to_epoch_hour(col("created_at")).alias("hour"))
    hourly_counts = materialize(by_hour.agg(count("*").alias("events")))

    def build_hourly_series(from_hour: int, until_hour: int) -> DataFrame:
        hour_spine = spark.range(from_hour, until_hour, numPartitions=1).toDF("hour")
        seasons = [F.expr(expr).alias(name) for name, expr in _SEASONS.items()]
        return hour_spine.join(hourly_counts, "hour", "left").select(
            "hour", or_zero("events"), *seasons
        )

    earliest_hour, count_cap = (
        hourly_counts.filter(col("hour") < start_hour)
        .agg(
            coalesce(F.min("hour"), lit(start_hour)),
            percentile("events", BURST_QUANTILE),
        )
        .first()
    )
    history = build_hourly_series(earliest_hour, start_hour).withColumn(
        "events", least("events", lit(count_cap))
    )
    # Estimate the trend within each hour of the week. Otherwise a low-volume weekend at the end of
    # the history would look like a decline.
    hour_of_week_stats = history.groupBy(*_SEASONS).agg(
        avg("events").alias("events"),
        regr_sxy("events", "hour").alias("covariation"),
        regr_sxx("events", "hour").alias("variation"),
    )
    slope = F.sum("covariation") / (
        F.sum("variation") + GROWTH_DAMPING * HOURS_PER_WEEK**3
    )
    mean, growth = hour_of_week_stats.agg(avg("events"), slope).first()

    forecast = build_hourly_series(start_hour, start_hour + horizon_hours)
    predicted = lit(0.0)
    if mean:
        predicted = mean * _growth_factor(
            growth / mean * (col("hour") - (earliest_hour + start_hour - 1) / 2)
        )
        for season in _SEASONS:
            factor = (avg("events") / mean).alias(f"{season}_factor")
            forecast = forecast.join(
                hour_of_week_stats.groupBy(season).agg(factor), season, "left"
            )
            predicted *= coalesce(f"{season}_factor", lit(1.0))
    return forecast.select(
        from_epoch_hour(col("hour")).alias("hour_start"),
        # Round for deterministic output: floating-point sums depend on task completion order.
        F.round(predicted, 6).alias("predicted_events"),
        col("events").alias("actual_events"),
    )


def _growth_factor(relative_change: Column) -> Column:
    """Convert a relative change to a multiplier, using linear growth or exponential decay."""
    return when(relative_change > 0, 1 + relative_change).otherwise(
        exp(relative_change)
    )
