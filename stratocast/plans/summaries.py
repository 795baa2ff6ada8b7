"""Summaries of the facts: daily temperatures, hourly means and rolling features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import composite_key, date_key, day_start, hour_start, round_money
from ..operators.joins import lookup_join

DAILY_TEMP_COLUMNS = ["location_id", "date_location_id", "date", "avg_temp", "min_temp", "max_temp"]
DAILY_FORECAST_COLUMNS = DAILY_TEMP_COLUMNS + ["avg_precipitation_probability"]
HOURLY_COLUMNS = ["location_id", "date_hour", "smooth_temp", "smooth_humidity", "smooth_pressure", "smooth_wind_speed"]
SMOOTHED = ["temp", "humidity", "pressure", "wind_speed"]
ROLLING_WINDOW_ROWS = 12


def daily_temperature(wide_fact: DataFrame, count_slots: bool = False) -> DataFrame:
    """Per location and UTC day: rounded mean temp, lowest temp_min, highest temp_max.

    Expects the wide fact (with ``slot``).  The mean ignores nulls and is
    rounded once, halves away from zero.  ``count_slots`` adds the number of
    fact rows behind each summary.
    """
    return (
        wide_fact.groupBy("location_id", day_start("slot").alias("date"))
        .agg(
            F.avg("temp").alias("_avg"),
            F.min("temp_min").alias("min_temp"),
            F.max("temp_max").alias("max_temp"),
            F.count("*").alias("slots"),
        )
        .select(
            "location_id",
            date_key("location_id", "date").alias("date_location_id"),
            "date",
            round_money("_avg").alias("avg_temp"),
            "min_temp",
            "max_temp",
            *(["slots"] if count_slots else []),
        )
    )


def daily_forecast(wide_fact: DataFrame, count_slots: bool = False) -> DataFrame:
    """The daily summary of forecasts, plus the rounded mean precipitation probability."""
    return (
        wide_fact.groupBy("location_id", day_start("slot").alias("date"))
        .agg(
            F.avg("temp").alias("_avg"),
            F.min("temp_min").alias("min_temp"),
            F.max("temp_max").alias("max_temp"),
            F.avg("precipitation_probability").alias("_pop"),
            F.count("*").alias("slots"),
        )
        .select(
            "location_id",
            date_key("location_id", "date").alias("date_location_id"),
            "date",
            round_money("_avg").alias("avg_temp"),
            "min_temp",
            "max_temp",
            round_money("_pop").alias("avg_precipitation_probability"),
            *(["slots"] if count_slots else []),
        )
    )


def hourly_means(wide_fact: DataFrame) -> DataFrame:
    """Per location and hour: rounded means of temp, humidity, pressure and wind speed."""
    aggs = [round_money(F.avg(c)).alias(f"smooth_{c}") for c in SMOOTHED]
    return wide_fact.groupBy("location_id", hour_start("slot").alias("date_hour")).agg(*aggs)


def rolling_means(hourly: DataFrame, rows: int = ROLLING_WINDOW_ROWS, mark: str | None = None) -> DataFrame:
    """Per location, the mean of each hour's and up to ``rows - 1`` earlier hourly means.

    Frames count rows, not clock hours: missing hours are not filled, so a
    frame may reach back across a gap.  The hourly table has at most one row
    per location and hour, so a location's window partition is bounded by
    its time span, whatever the number of raw readings.  A frame has the
    ``mark`` (a column, null where it is missing) if one of its hours has it.
    """
    window = Window.partitionBy("location_id").orderBy("date_hour").rowsBetween(-(rows - 1), 0)
    return hourly.select(
        "location_id",
        "date_hour",
        *[round_money(F.avg(f"smooth_{c}").over(window)).alias(f"rolling_12hr_avg_{c}") for c in SMOOTHED],
        *([F.max(mark).over(window).alias(mark)] if mark else []),
    )


def feature_rolling_avg(wide_fact: DataFrame, dim_datetime: DataFrame, datetime_bytes: int | None = None) -> DataFrame:
    """Rolling features keyed to each hour's :00 slot; hours without that slot are not output."""
    rolled = rolling_means(hourly_means(wide_fact))
    dt = dim_datetime.select(F.col("date").alias("date_hour"), "datetime_id")
    keyed = lookup_join(rolled, dt, "date_hour", "inner", datetime_bytes)
    return keyed.select(
        composite_key("location_id", "datetime_id").alias("rolling_id"),
        "location_id",
        "datetime_id",
        *[f"rolling_12hr_avg_{c}" for c in SMOOTHED],
    )


def rolling_means_by_clock_hours(hourly: DataFrame, hours: int = ROLLING_WINDOW_ROWS) -> DataFrame:
    """Per location, the mean of the hourly means of the last ``hours`` clock hours (this one included).

    Unlike ``rolling_means``, the frame is a range of time, not a count of
    rows: hours without readings count as hours, so after an outage the
    frame holds only the readings since.  Rounded like the row version.
    """
    seconds = F.unix_seconds(F.col("date_hour").cast("timestamp"))
    window = Window.partitionBy("location_id").orderBy(seconds).rangeBetween(-(hours - 1) * 3600, 0)
    return hourly.select(
        "location_id",
        "date_hour",
        *[round_money(F.avg(f"smooth_{c}").over(window)).alias(f"clock_12hr_avg_{c}") for c in SMOOTHED],
    )
