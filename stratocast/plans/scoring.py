"""Forecast verification: pair observations with forecasts of the same slot and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import absolute_error, composite_key, relative_accuracy, round_money
from ..operators.joins import lookup_join

SCORE_COLUMNS = [
    "weather_id", "forecast_id", "location", "observation_date", "actual_condition", "forecast_condition",
    "condition_match", "actual_temp", "forecast_temp", "forecast_error", "forecast_accuracy_percentage",
]


def paired_slots(actual_wide: DataFrame, forecast_wide: DataFrame) -> DataFrame:
    """Observation and forecast of the same location and slot, 1:1 (both facts are unique per key).

    Both wide facts come out of their top-1 windows hash-partitioned on
    (location_id, slot), so this join can reuse that partitioning.
    """
    a = actual_wide.select(
        "location_id", "slot", "datetime_id",
        F.col("condition").alias("actual_condition"),
        F.col("temp").alias("actual_temp"),
    )
    f = forecast_wide.select(
        "location_id", "slot",
        F.col("condition").alias("forecast_condition"),
        F.col("temp").alias("forecast_temp"),
        F.col("ingestion_datetime").alias("forecast_ingestion_datetime"),
    )
    return a.join(f, ["location_id", "slot"], "inner")


def score_pairs(pairs: DataFrame, locations: DataFrame, location_bytes: int | None = None) -> DataFrame:
    """Condition match, error and accuracy per pair whose station is a known location.

    Keeps ``location_id`` for downstream grouping; ``publish_scores`` projects
    the published columns.
    """
    names = locations.select("location_id", F.col("city_name").alias("location"))
    known = lookup_join(pairs, names, "location_id", "inner", location_bytes)
    return known.select(
        composite_key("location_id", "datetime_id").alias("weather_id"),
        composite_key("location_id", "datetime_id").alias("forecast_id"),
        "location_id",
        "location",
        F.col("slot").alias("observation_date"),
        "actual_condition",
        "forecast_condition",
        F.when(F.col("actual_condition") == F.col("forecast_condition"), 1).otherwise(0).alias("condition_match"),
        "actual_temp",
        "forecast_temp",
        round_money(absolute_error("actual_temp", "forecast_temp")).alias("forecast_error"),
        round_money(relative_accuracy("actual_temp", "forecast_temp")).alias("forecast_accuracy_percentage"),
    )


def publish_scores(scores: DataFrame) -> DataFrame:
    return scores.select(*SCORE_COLUMNS)
