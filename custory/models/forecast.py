"""Forecast hourly update volume per topic one week ahead from the recent level and daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custory.functions.instants import (
    MICROS_PER_HOUR,
    floor_div,
    period_index,
    to_micros,
)
from custory.plans.staging import stage
from custory.sources.tables import Table

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
# Use whole weeks so no weekday is over-represented: a short window for the level, a long one for seasonality.
LEVEL_WINDOW_HOURS = 2 * HOURS_PER_WEEK
SEASONALITY_WINDOW_HOURS = 8 * HOURS_PER_WEEK


def count_hourly_updates(updates: DataFrame) -> DataFrame:
    """Count distinct updates per topic and `hour` since the Unix epoch."""
    deduplicated_df = updates.select(
        "topic", "seq", period_index("record_ts", MICROS_PER_HOUR).alias("hour")
    ).distinct()
    return deduplicated_df.groupBy("topic", "hour").agg(F.count("*").alias("volume"))


def forecast_traffic(
    updates: DataFrame, start: datetime, end: datetime, report_path: str
) -> DataFrame:
    """Fit on hourly volumes from `start` up to `end` and forecast the week starting at `end`.

    Writes each topic's mean absolute error for that week to `report_path`, along with that of a historical-mean baseline.
    """
    start_hour = to_micros(start) // MICROS_PER_HOUR
    end_hour = to_micros(end) // MICROS_PER_HOUR
    hour = F.col("hour")
    if start_hour >= end_hour:
        raise ValueError(f"There is no whole hour from {start} to {end}")
    volumes_df = stage(count_hourly_updates(updates))
    topics_df = (
        volumes_df.where(hour.between(start_hour, end_hour - 1))
        .select("topic")
        .distinct()
    )
    calendar_df = topics_df.withColumn(
        "hour",
        F.explode(F.sequence(F.lit(start_hour), F.lit(end_hour + HOURS_PER_WEEK - 1))),
    )

    def trailing_mean(window_hours: int, *partition_cols: Column) -> Column:
        observed_volume = F.when(
            hour.between(end_hour - window_hours, end_hour - 1), F.col("volume")
        )
        return F.avg(observed_volume).over(Window.partitionBy("topic", *partition_cols))

    def seasonal_factor(season: Column) -> Column:
        return F.coalesce(
            F.try_divide(
                trailing_mean(SEASONALITY_WINDOW_HOURS, season),
                trailing_mean(SEASONALITY_WINDOW_HOURS),
            ),
            F.lit(1.0),
        )

    hour_of_day = F.pmod(hour, HOURS_PER_DAY)
    day_of_week = F.pmod(floor_div(hour, HOURS_PER_DAY), 7)
    forecast = (
        trailing_mean(LEVEL_WINDOW_HOURS)
        * seasonal_factor(hour_of_day)
        * seasonal_factor(day_of_week)
    )
    forecast_df = stage(
        calendar_df.join(volumes_df, ["topic", "hour"], "left")
        .fillna({"volume": 0})
        .withColumns(
            {"forecast": forecast, "average": trailing_mean(end_hour - start_hour)}
        )
        .where(hour >= end_hour)
    )
    mae_exprs = (
        F.avg(F.abs(F.col(prediction_col) - F.col("volume"))).alias(
            f"{prediction_col}_error"
        )
        for prediction_col in ("forecast", "average")
    )
    Table(updates.sparkSession, report_path).publish(
        forecast_df.groupBy("topic").agg(*mae_exprs)
    )
    return forecast_df.select(
        "topic",
        F.timestamp_micros(hour.cast("bigint") * MICROS_PER_HOUR).alias("hour_start"),
        "forecast",
    )
