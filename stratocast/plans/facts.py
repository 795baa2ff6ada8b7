"""Fact models: the latest observation and forecast per location and half-hour slot.

The wide internal form of a fact keeps its slot, exact condition pair and the
winning raw id next to the surrogate keys, so summaries and scores read the
slot without joining the time dimension back, and upserts can rank stored
rows against new ones.  ``publish_*`` projects the published columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import composite_key, half_hour_slot, on_half_hour
from ..operators.dedup import latest_per_key
from ..operators.joins import lookup_join
from ..schemas import ACTUAL_FACT_VALUES, FORECAST_FACT_VALUES

ACTUAL_FACT_COLUMNS = ["weather_id", "location_id", "datetime_id", "condition_id"] + ACTUAL_FACT_VALUES
FORECAST_FACT_COLUMNS = ["forecast_id", "location_id", "datetime_id", "condition_id"] + FORECAST_FACT_VALUES
KEY = ["location_id", "slot"]
EVENT_DATE = "event_date"
WIDE_KEYS = ["location_id", "slot", "condition", "description", "raw_id", "datetime_id", "condition_id"]
# Raw columns that become keys of the fact or stay in the raw log; all others are measures.
NOT_MEASURES = {
    "weather_id", "forecast_id", "location_id", "weather_type", "weather_description", "observation_datetime",
    "forecast_datetime", "sunrise", "sunset", "load_batch",
}


def measures(raw: DataFrame) -> list[str]:
    """The columns of a raw batch that its fact rows carry, whichever the feed delivers."""
    return [c for c in raw.columns if c not in NOT_MEASURES]


def newest_first():
    """Version order within a key: latest ingestion first, ties to the greater raw id."""
    return [F.col("ingestion_datetime").desc_nulls_last(), F.col("raw_id").desc_nulls_last()]


def actual_candidates(raw_actual: DataFrame) -> DataFrame:
    """Observations that can enter the fact: time and both condition texts present."""
    return raw_actual.where(
        F.col("observation_datetime").isNotNull()
        & F.col("weather_type").isNotNull()
        & F.col("weather_description").isNotNull()
    ).select(
        F.col("weather_id").alias("raw_id"),
        "location_id",
        half_hour_slot("observation_datetime").alias("slot"),
        F.col("weather_type").alias("condition"),
        F.col("weather_description").alias("description"),
        *measures(raw_actual),
    )


def forecast_candidates(raw_forecast: DataFrame) -> DataFrame:
    """Forecast steps that can enter the fact: condition present, target exactly on a half hour.

    Off-grid targets (for example 10:15) are dropped, not floored.
    """
    return raw_forecast.where(
        F.col("weather_type").isNotNull()
        & F.col("weather_description").isNotNull()
        & on_half_hour("forecast_datetime")
    ).select(
        F.col("forecast_id").alias("raw_id"),
        "location_id",
        F.col("forecast_datetime").alias("slot"),
        F.col("weather_type").alias("condition"),
        F.col("weather_description").alias("description"),
        *measures(raw_forecast),
    )


def latest(candidates: DataFrame) -> DataFrame:
    """Per (location_id, slot): greatest ingestion time, ties to the greater raw id."""
    return latest_per_key(candidates, KEY, newest_first())


def attach_keys(
    rows: DataFrame,
    dim_datetime: DataFrame,
    dim_condition: DataFrame,
    datetime_bytes: int | None = None,
    condition_bytes: int | None = None,
) -> DataFrame:
    """Look up datetime_id by slot and condition_id by the exact pair.

    Candidates never carry a null slot or condition, so plain equality is exact.
    """
    dt = dim_datetime.select(F.col("date").alias("slot"), "datetime_id")
    cond = dim_condition.select(
        F.col("condition").alias("_c"), F.col("description").alias("_d"), "condition_id"
    )
    keyed = lookup_join(rows, dt, "slot", "inner", datetime_bytes)
    on = (F.col("condition") == F.col("_c")) & (F.col("description") == F.col("_d"))
    return lookup_join(keyed, cond, on, "inner", condition_bytes).drop("_c", "_d")


def wide_fact(candidates: DataFrame, dim_datetime, dim_condition, datetime_bytes=None, condition_bytes=None):
    """Latest candidate per key, with surrogate keys attached (internal wide form)."""
    return attach_keys(latest(candidates), dim_datetime, dim_condition, datetime_bytes, condition_bytes)


def values(wide: DataFrame) -> list[str]:
    """The measures that a wide fact has."""
    return [c for c in wide.columns if c not in (*WIDE_KEYS, EVENT_DATE)]


def publish_actual(wide: DataFrame) -> DataFrame:
    return wide.select(
        composite_key("location_id", "datetime_id").alias("weather_id"),
        "location_id", "datetime_id", "condition_id", *values(wide),
    )


def publish_forecast(wide: DataFrame) -> DataFrame:
    return wide.select(
        composite_key("location_id", "datetime_id").alias("forecast_id"),
        "location_id", "datetime_id", "condition_id", *values(wide),
    )


def natural(wide: DataFrame) -> DataFrame:
    """A fact by natural keys: slot and condition pair in place of surrogate ids."""
    return wide.select("location_id", "slot", "condition", "description", *values(wide))
