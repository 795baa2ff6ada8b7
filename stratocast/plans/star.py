"""The star schema built from nothing over a set of source tables.

``StarSchema`` derives every model lazily.  The two growing dimensions and
the location table are materialised once (cached and measured), so every fact
join reuses them and broadcasts them only when their size allows; the facts
themselves stay lazy plans.  Summaries and reports read the latest readings by
natural key and don't build dimensions whose ids they never show.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import sized
from ..session import configure
from ..sources.tables import Sources
from . import dimensions, facts, scoring, staging, summaries


class StarSchema:
    """Every staged, dimension, fact, summary and scoring model of one build."""

    def __init__(self, sources: Sources):
        self.sources = sources
        self.spark = sources.spark

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> StarSchema:
        configure(spark)
        return cls(Sources(spark, folder))

    # staging
    @cached_property
    def stg_location(self) -> DataFrame:
        return staging.stage_location(self.sources.locations)

    @cached_property
    def stg_weather_actual(self) -> DataFrame:
        return staging.stage_weather_actual(self.sources.raw_actual)

    @cached_property
    def stg_weather_forecast(self) -> DataFrame:
        return staging.stage_weather_forecast(self.sources.raw_forecast)

    # dimensions
    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.build_dim_location(self.stg_location)

    @cached_property
    def locations_sized(self) -> tuple[DataFrame, int]:
        """Station ids and names, materialised once and counted, for size-checked joins."""
        return sized(self.dim_location.select("location_id", "city_name"))

    @cached_property
    def _dim_datetime_sized(self) -> tuple[DataFrame, int]:
        slots = dimensions.slots_of(self.sources.raw_actual, self.sources.raw_forecast)
        return sized(dimensions.extend_dim_datetime(slots, None))

    @cached_property
    def _dim_condition_sized(self) -> tuple[DataFrame, int]:
        pairs = dimensions.condition_pairs_of(self.sources.raw_actual, self.sources.raw_forecast)
        return sized(dimensions.extend_dim_condition(pairs, None))

    @property
    def dim_datetime(self) -> DataFrame:
        return self._dim_datetime_sized[0]

    @property
    def dim_weather_condition(self) -> DataFrame:
        return self._dim_condition_sized[0]

    # latest reading per station and slot, by natural keys: what summaries and reports read
    @cached_property
    def actual_latest(self) -> DataFrame:
        return facts.latest(facts.actual_candidates(self.sources.raw_actual))

    @cached_property
    def forecast_latest(self) -> DataFrame:
        return facts.latest(facts.forecast_candidates(self.sources.raw_forecast))

    # facts (wide internal form with surrogate ids, then published projections)
    @cached_property
    def actual_wide(self) -> DataFrame:
        dt, dt_bytes = self._dim_datetime_sized
        cond, cond_bytes = self._dim_condition_sized
        return facts.wide_fact(facts.actual_candidates(self.sources.raw_actual), dt, cond, dt_bytes, cond_bytes)

    @cached_property
    def forecast_wide(self) -> DataFrame:
        dt, dt_bytes = self._dim_datetime_sized
        cond, cond_bytes = self._dim_condition_sized
        return facts.wide_fact(facts.forecast_candidates(self.sources.raw_forecast), dt, cond, dt_bytes, cond_bytes)

    @property
    def fact_weather_actual(self) -> DataFrame:
        return facts.publish_actual(self.actual_wide)

    @property
    def fact_weather_forecast(self) -> DataFrame:
        return facts.publish_forecast(self.forecast_wide)

    # summaries
    @property
    def fact_daily_temp(self) -> DataFrame:
        return summaries.daily_temperature(self.actual_latest)

    @property
    def fact_daily_forecast(self) -> DataFrame:
        return summaries.daily_forecast(self.forecast_latest)

    @property
    def hourly_means(self) -> DataFrame:
        return summaries.hourly_means(self.actual_latest)

    @property
    def feature_rolling_avg(self) -> DataFrame:
        dt, dt_bytes = self._dim_datetime_sized
        return summaries.feature_rolling_avg(self.actual_wide, dt, dt_bytes)

    # scoring
    @cached_property
    def scores(self) -> DataFrame:
        """Scored pairs with ``location_id`` kept (internal form of the scoring view)."""
        locations, size = self.locations_sized
        return scoring.score_pairs(scoring.paired_slots(self.actual_wide, self.forecast_wide), locations, size)

    @cached_property
    def scored_pairs(self) -> DataFrame:
        """Scored pairs for reports that show no surrogate ids, which are null here."""
        locations, size = self.locations_sized
        observed = self.actual_latest.withColumn("datetime_id", F.lit(None).cast("long"))
        return scoring.score_pairs(scoring.paired_slots(observed, self.forecast_latest), locations, size)

    @property
    def vw_actual_vs_forecast(self) -> DataFrame:
        return scoring.publish_scores(self.scores)

    def models(self) -> dict[str, DataFrame]:
        """The twelve published models by name, dimensions before the facts that use them."""
        return {
            "stg_location": self.stg_location,
            "stg_weather_actual": self.stg_weather_actual,
            "stg_weather_forecast": self.stg_weather_forecast,
            "dim_location": self.dim_location,
            "dim_datetime": self.dim_datetime,
            "dim_weather_condition": self.dim_weather_condition,
            "fact_weather_actual": self.fact_weather_actual,
            "fact_weather_forecast": self.fact_weather_forecast,
            "fact_daily_temp": self.fact_daily_temp,
            "fact_daily_forecast": self.fact_daily_forecast,
            "feature_rolling_avg": self.feature_rolling_avg,
            "vw_actual_vs_forecast": self.vw_actual_vs_forecast,
        }


def _star(spark: SparkSession, folder: str) -> StarSchema:
    return StarSchema.from_folder(spark, folder)


def stg_location(spark: SparkSession, folder: str) -> DataFrame:
    """The station list staged as the typed location table."""
    return _star(spark, folder).stg_location


def stg_weather_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Raw observations renamed, with the time floored to its half-hour slot."""
    return _star(spark, folder).stg_weather_actual


def stg_weather_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Raw forecast steps renamed; target times unchanged."""
    return _star(spark, folder).stg_weather_forecast


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension."""
    return _star(spark, folder).dim_location


def dim_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """The half-hour time dimension of both feeds, built from nothing."""
    return _star(spark, folder).dim_datetime


def dim_weather_condition(spark: SparkSession, folder: str) -> DataFrame:
    """The (condition, description) dimension of both feeds, built from nothing."""
    return _star(spark, folder).dim_weather_condition


def fact_weather_actual(spark: SparkSession, folder: str) -> DataFrame:
    """The latest observation per location and slot."""
    return _star(spark, folder).fact_weather_actual


def fact_weather_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The latest forecast revision per location and target slot."""
    return _star(spark, folder).fact_weather_forecast


def fact_daily_temp(spark: SparkSession, folder: str) -> DataFrame:
    """Daily observed temperature per location."""
    return _star(spark, folder).fact_daily_temp


def fact_daily_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily forecast summary per location."""
    return _star(spark, folder).fact_daily_forecast


def hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded hourly means of the latest observations."""
    return _star(spark, folder).hourly_means


def feature_rolling_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-row rolling means of the hourly means per location."""
    return _star(spark, folder).feature_rolling_avg


def rolling_features_by_clock_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-clock-hour rolling means of the hourly means per location (gaps count as hours)."""
    return summaries.rolling_means_by_clock_hours(_star(spark, folder).hourly_means)


def vw_actual_vs_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast scores per paired location and slot."""
    return _star(spark, folder).vw_actual_vs_forecast
