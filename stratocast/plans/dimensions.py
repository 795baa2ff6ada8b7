"""Dimension models: locations, half-hour time slots and weather conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import day_of_week, half_hour_slot, is_weekend
from ..operators.surrogate import extend_dimension

DATETIME_COLUMNS = [
    "datetime_id", "date", "year", "month", "day", "hour", "minute", "second", "day_of_week", "is_weekend",
]
CONDITION_COLUMNS = ["condition_id", "condition", "description"]


def build_dim_location(stg_location: DataFrame) -> DataFrame:
    """The published location dimension: the staged stations, no history."""
    return stg_location.select("location_id", "country_code", "city_name", "latitude", "longitude")


def slots_of(raw_actual: DataFrame | None, raw_forecast: DataFrame | None) -> DataFrame:
    """Half-hour slots of every observation and forecast time (null kept as a member)."""
    parts = []
    if raw_actual is not None:
        parts.append(raw_actual.select(half_hour_slot("observation_datetime").alias("date")))
    if raw_forecast is not None:
        parts.append(raw_forecast.select(half_hour_slot("forecast_datetime").alias("date")))
    slots = parts[0]
    for p in parts[1:]:
        slots = slots.unionByName(p)
    # Partial aggregation in each branch keeps the union small before its shuffle.
    return slots.distinct()


def calendar(members: DataFrame) -> DataFrame:
    """Add the calendar attributes of each slot; a null slot gets null parts."""
    d = F.col("date")
    return members.select(
        "datetime_id",
        "date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.hour(d).alias("hour"),
        F.minute(d).alias("minute"),
        F.lit(0).alias("second"),
        day_of_week(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def extend_dim_datetime(slots: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New time members, numbered in time order (null last) above the largest stored id."""
    members = extend_dimension(slots, existing, ["date"], "datetime_id", [F.col("date").asc_nulls_last()])
    return calendar(members)


def condition_pairs_of(raw_actual: DataFrame | None, raw_forecast: DataFrame | None) -> DataFrame:
    """Distinct (condition, description) pairs of the raw feeds, exact text, nulls kept."""
    parts = []
    for raw in (raw_actual, raw_forecast):
        if raw is not None:
            parts.append(raw.select(F.col("weather_type").alias("condition"),
                                    F.col("weather_description").alias("description")))
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    return pairs.distinct()


def extend_dim_condition(pairs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New condition pairs, numbered by (condition, description) code-point order, nulls last.

    Pairs are compared column by column with null-safe equality, so
    ('ab', 'c') and ('a', 'bc') stay distinct members.
    """
    members = extend_dimension(
        pairs, existing, ["condition", "description"], "condition_id",
        [F.col("condition").asc_nulls_last(), F.col("description").asc_nulls_last()],
    )
    return members.select(*CONDITION_COLUMNS)
