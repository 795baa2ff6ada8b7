"""Staging models: typed, renamed projections of the sources that drop no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import half_hour_slot
from ..schemas import ACTUAL_EXTRAS, FORECAST_EXTRAS, LOCATIONS_FIELDS, MEASURE_NAMES

LOCATION_COLUMNS = [name for name, _ in LOCATIONS_FIELDS]


def stage_location(locations: DataFrame) -> DataFrame:
    """The station list with its five columns unchanged."""
    return locations.select(*LOCATION_COLUMNS)


def stage_weather_actual(raw: DataFrame) -> DataFrame:
    """Raw observations with renamed condition columns and the time floored to its slot."""
    return raw.select(
        "weather_id",
        "location_id",
        F.col("weather_type").alias("weather_condition"),
        F.col("weather_description").alias("condition_description"),
        *MEASURE_NAMES,
        *[name for name, _ in ACTUAL_EXTRAS],
        half_hour_slot("observation_datetime").alias("observation_datetime"),
        "sunrise",
        "sunset",
        "ingestion_datetime",
    )


def stage_weather_forecast(raw: DataFrame) -> DataFrame:
    """Raw forecast steps with renamed condition columns; target times are kept as they are."""
    return raw.select(
        "forecast_id",
        "location_id",
        F.col("weather_type").alias("weather_condition"),
        F.col("weather_description").alias("condition_description"),
        *MEASURE_NAMES,
        *[name for name, _ in FORECAST_EXTRAS],
        "forecast_datetime",
        "ingestion_datetime",
    )
