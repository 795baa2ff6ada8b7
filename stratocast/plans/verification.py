"""Forecasts against what came: how far rain probabilities can be trusted, and examples for learning corrections.

Both jobs keep every forecast revision, and one station may hold a large part
of them.  So all joins are on a station and a half hour, and forecasts that
share what they are compared with share the comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import half_hour_slot, on_half_hour
from . import facts
from .analytics import MICROS_PER_DAY
from .star import StarSchema

PRECIPITATION = ["rain_1h", "rain_3h", "snow_1h", "snow_3h"]


def _half_hours_before(end: Column, slots: int, first: int = 1) -> Column:
    """One row per half hour from ``first`` steps before ``end`` back, ``slots`` of them."""
    return F.explode(F.array(*[end - F.expr(f"INTERVAL '{30 * k}' MINUTE") for k in range(first, first + slots)]))


def rain_reliability(raw_forecast: DataFrame, observed: DataFrame) -> DataFrame:
    """Per day of lead and tenth of probability: the forecast's mean probability, and how often it rained or snowed.

    A forecast speaks of the three hours before its time, six slots of
    ``observed`` (the latest reading per station and slot).  Forecasts for
    which no reading is known are left out.  Each time that was forecast is
    looked up once, whatever the number of its revisions.
    """
    probability = F.col("precipitation_probability")
    lead = F.unix_micros(F.col("forecast_datetime").cast("timestamp")) - F.unix_micros(
        F.col("ingestion_datetime").cast("timestamp"))
    # Compared with each threshold, since ten times 0.7 or 0.3 may fall on either side of a whole number.
    tenths = sum((probability >= k / 10).cast("int") for k in range(1, 10))
    forecasts = (
        raw_forecast.where(on_half_hour("forecast_datetime") & probability.between(0, 1))
        .groupBy("location_id", "forecast_datetime", F.floor(lead / MICROS_PER_DAY).cast("int").alias("lead_days"),
                 (tenths * 10).alias("from_percent"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(probability).alias("total"))
    )
    fell = F.coalesce(F.greatest(*PRECIPITATION), F.lit(0.0)) > 0
    came = (
        forecasts.select("location_id", "forecast_datetime").distinct()
        .withColumn("slot", _half_hours_before(F.col("forecast_datetime"), 6))
        .join(observed.select("location_id", "slot", fell.alias("fell")), ["location_id", "slot"])
        .groupBy("location_id", "forecast_datetime")
        .agg(F.max("fell").alias("wet"))
    )
    return (
        forecasts.join(came, ["location_id", "forecast_datetime"])
        .groupBy("lead_days", "from_percent")
        .agg(
            F.sum("n").alias("forecasts"),
            (F.sum("total") / F.sum("n")).alias("mean_probability"),
            (F.sum(F.when(F.col("wet"), F.col("n")).otherwise(0)) / F.sum("n")).alias("wet_share"),
        )
    )


def examples_as_known(raw_actual: DataFrame, raw_forecast: DataFrame, observed: DataFrame) -> DataFrame:
    """Each forecast with the temperature that came, and with the day of readings that were known when it was issued.

    A later reading of a slot replaces an earlier one only for forecasts issued
    after it, so nothing in an example but ``observed_temp`` comes from after
    its forecast.  What a station knows changes only when a reading is ingested
    or a half hour begins.  The steps of one fetch therefore nearly always share
    their knowledge, which is put together once for each such moment.
    """
    targets = observed.where("temp IS NOT NULL").select(
        "location_id", F.col("slot").alias("forecast_datetime"), F.col("temp").alias("observed_temp"))
    examples = raw_forecast.where("temp IS NOT NULL AND ingestion_datetime < forecast_datetime").select(
        "forecast_id", "location_id", "forecast_datetime", F.col("temp").alias("forecast_temp"),
        F.col("ingestion_datetime").alias("at")
    ).join(targets, ["location_id", "forecast_datetime"])
    readings = facts.actual_candidates(raw_actual).where("ingestion_datetime IS NOT NULL")

    # The moment since which nothing new was known: the last ingestion within the half hour, else its beginning.
    arrivals = readings.select("location_id", F.col("ingestion_datetime").alias("at")).distinct()
    line = examples.unionByName(arrivals.withColumn("arrival", F.col("at")), allowMissingColumns=True)
    line = line.withColumn("half_hour", half_hour_slot("at"))
    so_far = Window.partitionBy("location_id", "half_hour").orderBy("at")  # equal times count as known
    line = line.withColumn("moment", F.coalesce(F.max("arrival").over(so_far), "half_hour"))
    examples = line.where("forecast_id IS NOT NULL")

    # A reading is the known one of its slot until the next one of that slot is ingested.
    versions = Window.partitionBy(*facts.KEY).orderBy("ingestion_datetime", "raw_id")
    known = readings.select(
        *facts.KEY, F.col("ingestion_datetime").alias("since"), "temp", "humidity", "pressure",
        F.lead("ingestion_datetime").over(versions).alias("until"))
    moments = examples.select("location_id", "half_hour", "moment").distinct()
    newest = F.max_by(F.struct("slot", "temp", "humidity", "pressure"), "slot")
    knowledge = (
        moments.withColumn("slot", _half_hours_before(F.col("half_hour"), 48, first=0))
        .join(known, facts.KEY)
        .where("since <= moment AND (until IS NULL OR until > moment)")
        .groupBy("location_id", "moment")
        .agg(F.count(F.lit(1)).alias("known_slots"), newest.alias("last"), F.avg("temp").alias("mean_temp"))
    )
    return examples.join(knowledge, ["location_id", "moment"], "left").select(
        "forecast_id", "location_id", "forecast_datetime", "forecast_temp", "observed_temp",
        F.coalesce("known_slots", F.lit(0)).alias("known_slots"),
        F.col("last.slot").alias("last_slot"), F.col("last.temp").alias("last_temp"),
        F.col("last.humidity").alias("last_humidity"), F.col("last.pressure").alias("last_pressure"), "mean_temp",
    )


def rain_forecast_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """When the forecast gives a 70% chance of rain or snow, does it come seven times in ten?"""
    star = StarSchema.from_folder(spark, folder)
    return rain_reliability(star.sources.raw_forecast, star.actual_latest)


def forecast_examples_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Examples for learning corrections of the forecast, free of hindsight."""
    star = StarSchema.from_folder(spark, folder)
    return examples_as_known(star.sources.raw_actual, star.sources.raw_forecast, star.actual_latest)
