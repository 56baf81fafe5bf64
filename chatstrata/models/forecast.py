"""Forecast the daily message volume of each service."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatstrata.functions.basics import or_zero
from chatstrata.functions.content import service_name
from chatstrata.functions.dates import has_valid_date, utc_day
from chatstrata.sinks.scratch import materialize

BASELINE_WEEKS = 8
PATTERN_WEEKS = 52

# Pseudocount added to each weekday, which smooths weekly seasonality towards uniform when there are few messages.
_PRIOR_MESSAGES = 20


def daily_volume_forecast(
    messages_df: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date`` using only earlier messages, alongside ``actual`` counts.

    ``baseline`` is the mean for the same weekday over the last eight weeks. ``forecast`` distributes that period's
    mean weekly volume by each weekday's share of the last year, which is far less noisy.
    """
    daily_counts_df = materialize(
        messages_df.filter(has_valid_date())
        .groupBy(service_name().alias("service"), utc_day().alias("day"))
        .count()
    )
    age_days = F.date_diff(F.lit(start_date), "day")
    history_df = daily_counts_df.filter(age_days > 0)
    weekday_counts_df = history_df.groupBy(
        "service", F.weekday("day").alias("weekday")
    ).agg(
        F.sum(F.when(age_days <= 7 * BASELINE_WEEKS, F.col("count"))).alias("recent"),
        F.sum(F.when(age_days <= 7 * PATTERN_WEEKS, F.col("count"))).alias("yearly"),
    )
    weekday_spine_df = (
        history_df.select("service")
        .distinct()
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    )
    service_window = Window.partitionBy("service")
    smoothed_count = F.col("yearly") + _PRIOR_MESSAGES
    weekday_profile_df = (
        weekday_spine_df.join(weekday_counts_df, ["service", "weekday"], "left")
        .fillna(0, ["recent", "yearly"])
        .withColumn("baseline", F.col("recent") / BASELINE_WEEKS)
        .withColumn(
            "forecast",
            F.sum("baseline").over(service_window)
            * smoothed_count
            / F.sum(smoothed_count).over(service_window),
        )
    )
    forecast_dates = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(horizon_days - 1))
    )
    return (
        weekday_profile_df.withColumn(
            "day",
            F.explode(
                F.filter(forecast_dates, lambda day: F.weekday(day) == F.col("weekday"))
            ),
        )
        .join(
            daily_counts_df.withColumnRenamed("count", "actual"),
            ["service", "day"],
            "left",
        )
        .select(
            "service",
            F.col("day").cast("string").alias("forecast_day"),
            or_zero("actual"),
            "baseline",
            "forecast",
        )
    )
