"""Reports over the star schema and the raw logs: forecast skill, coverage and data health.

Each report is one declarative plan.  Grouped reports aggregate partially on
the map side before their shuffle, so a busy station (a tenth of all rows)
reaches the reducers as one partial row per map task, not as its readings.
Windows are only taken over already-deduplicated facts, whose size per
station is bounded by the number of half-hour slots it has, not by the
number of raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import fahrenheit_to_celsius, half_hour_slot, on_half_hour
from ..operators.joins import lookup_join
from .star import StarSchema

MICROS_PER_DAY = 86_400 * 1_000_000
MICROS_PER_SLOT = 30 * 60 * 1_000_000


def _star(spark: SparkSession, folder: str) -> StarSchema:
    return StarSchema.from_folder(spark, folder)


# ---------------------------------------------------------------- forecast skill


def error_by_location(scores: DataFrame) -> DataFrame:
    """Per station: scored pairs, mean absolute temperature error (unrounded) and match rate."""
    err = F.abs(F.col("actual_temp") - F.col("forecast_temp"))
    return scores.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(err).alias("mean_abs_error"),
        F.avg(F.col("condition_match").cast("double")).alias("match_rate"),
    )


def day_ahead_skill(raw_actual: DataFrame, raw_forecast: DataFrame, observed: DataFrame) -> DataFrame:
    """Per station: error of the forecast known a day before each slot, and of the last reading known then.

    Whether a forecast was known depends on its own two times only, so the
    forecasts shrink to one per slot before they meet the observations.  The
    last known reading is a running maximum along the time of ingestion.  It
    runs within each station and day, and the days' maxima are carried over in
    a second, small window, so no task sees the whole history of a station.
    """
    known = raw_forecast.where(
        F.col("temp").isNotNull() & (F.col("ingestion_datetime") <= F.expr("forecast_datetime - INTERVAL 24 HOURS"))
    )
    forecasts = known.groupBy("location_id", F.col("forecast_datetime").alias("slot")).agg(
        F.max_by("temp", F.struct("ingestion_datetime", "forecast_id")).alias("forecast_temp")
    )
    targets = observed.where("temp IS NOT NULL").select("location_id", "slot", F.col("temp").alias("actual_temp"))
    targets = targets.join(forecasts, ["location_id", "slot"]).select(
        "location_id", F.expr("slot - INTERVAL 24 HOURS").alias("at"), "actual_temp", "forecast_temp"
    )
    reading = F.struct("observation_datetime", "ingestion_datetime", "weather_id", "temp").alias("reading")
    readings = raw_actual.where("temp IS NOT NULL AND observation_datetime IS NOT NULL").select(
        "location_id", F.col("ingestion_datetime").alias("at"), reading
    )
    line = readings.unionByName(targets, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    # At equal times readings come first: what is ingested at the cutoff is known.
    within = Window.partitionBy("location_id", "day").orderBy("at", F.col("actual_temp").isNotNull())
    same_day = F.max("reading").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = line.groupBy("location_id", "day").agg(F.max("reading").alias("top"))
    before = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("location_id", "day", F.max("top").over(before).alias("earlier"))
    last = F.greatest("same_day", "earlier")
    found = line.withColumn("same_day", same_day).where("actual_temp IS NOT NULL").join(days, ["location_id", "day"])
    return (
        found.withColumn("last_temp", last["temp"])
        .where("last_temp IS NOT NULL")
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.avg(F.abs(F.col("actual_temp") - F.col("forecast_temp"))).alias("forecast_error"),
            F.avg(F.abs(F.col("actual_temp") - F.col("last_temp"))).alias("last_reading_error"),
        )
    )


def error_by_lead_time(raw_forecast: DataFrame, actual_wide: DataFrame) -> DataFrame:
    """Every on-grid forecast revision against the observed reading of its slot, per whole day of lead.

    The revisions are joined to the deduplicated observations on (location,
    slot); both sides shuffle on that key, so one busy station spreads over
    all of its slots.
    """
    revisions = raw_forecast.where(on_half_hour("forecast_datetime") & F.col("temp").isNotNull()).select(
        "location_id",
        F.col("forecast_datetime").alias("slot"),
        F.col("temp").alias("forecast_temp"),
        F.floor(
            (F.unix_micros(F.col("forecast_datetime").cast("timestamp"))
             - F.unix_micros(F.col("ingestion_datetime").cast("timestamp"))) / F.lit(MICROS_PER_DAY)
        ).cast("int").alias("lead_days"),
    )
    observed = actual_wide.where(F.col("temp").isNotNull()).select(
        "location_id", "slot", F.col("temp").alias("actual_temp")
    )
    diff = F.col("actual_temp") - F.col("forecast_temp")
    return (
        revisions.join(observed, ["location_id", "slot"], "inner")
        .groupBy("lead_days")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.avg(F.abs(diff)).alias("mean_abs_error"),
            F.sqrt(F.avg(diff * diff)).alias("rmse"),
        )
    )


def condition_match_matrix(scores: DataFrame) -> DataFrame:
    """Confusion counts of observed against forecast condition names (exact text)."""
    return scores.groupBy("actual_condition", "forecast_condition").agg(F.count(F.lit(1)).alias("pairs"))


def daily_forecast_vs_actual(daily_temp: DataFrame, daily_forecast: DataFrame) -> DataFrame:
    """Each (location, day) with both summaries, side by side, with the forecast-minus-actual mean."""
    a = daily_temp.select(
        "location_id", "date",
        F.col("avg_temp").alias("actual_avg_temp"),
        F.col("min_temp").alias("actual_min_temp"),
        F.col("max_temp").alias("actual_max_temp"),
    )
    f = daily_forecast.select(
        "location_id", "date",
        F.col("avg_temp").alias("forecast_avg_temp"),
        F.col("min_temp").alias("forecast_min_temp"),
        F.col("max_temp").alias("forecast_max_temp"),
    )
    return a.join(f, ["location_id", "date"], "inner").select(
        "location_id",
        "date",
        "actual_avg_temp",
        "forecast_avg_temp",
        (F.col("forecast_avg_temp") - F.col("actual_avg_temp")).cast("decimal(18,2)").alias("avg_temp_diff"),
        "actual_min_temp",
        "forecast_min_temp",
        "actual_max_temp",
        "forecast_max_temp",
    )


# ---------------------------------------------------------------- station profiles


def current_weather(actual_wide: DataFrame, locations: DataFrame, location_bytes: int | None = None) -> DataFrame:
    """The newest observed slot of every station, with its city (null for unknown stations).

    ``max_by`` is a partial aggregate: each map task sends one row per
    station, so the busy station does not end up whole in one task.
    """
    latest = actual_wide.groupBy("location_id").agg(
        F.max_by(
            F.struct("slot", "condition", "description", "temp", "humidity", "wind_speed", "ingestion_datetime"),
            "slot",
        ).alias("r")
    )
    names = locations.select("location_id", "city_name")
    return lookup_join(latest, names, "location_id", "left", location_bytes).select(
        "location_id",
        "city_name",
        "r.slot",
        "r.condition",
        "r.description",
        "r.temp",
        "r.humidity",
        "r.wind_speed",
        "r.ingestion_datetime",
    )


def observation_gaps(actual_wide: DataFrame, min_gap_hours: int = 3) -> DataFrame:
    """Consecutive observed slots of a station more than ``min_gap_hours`` apart.

    The window runs over the deduplicated fact, at most one row per station
    and half hour, so its partitions are bounded by the time span.
    """
    w = Window.partitionBy("location_id").orderBy("slot")
    nxt = actual_wide.select("location_id", "slot").withColumn("next_slot", F.lead("slot").over(w))
    gap_micros = F.unix_micros(F.col("next_slot").cast("timestamp")) - F.unix_micros(F.col("slot").cast("timestamp"))
    return nxt.where(gap_micros > F.lit(min_gap_hours * 3_600_000_000)).select(
        "location_id",
        F.col("slot").alias("gap_start"),
        F.col("next_slot").alias("gap_end"),
        (gap_micros / F.lit(MICROS_PER_SLOT) - 1).cast("bigint").alias("missing_slots"),
    )


def condition_frequency(actual_wide: DataFrame) -> DataFrame:
    """How often each exact condition name was observed at each station, with its share."""
    counts = actual_wide.groupBy("location_id", "condition").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("location_id").agg(F.sum("rows").alias("_total"))
    return counts.join(totals, "location_id").select(
        "location_id", "condition", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def forecast_revisions(raw_forecast: DataFrame) -> DataFrame:
    """Per place and target time: revision count, first and last issue, forecast temperature spread."""
    return (
        raw_forecast.where(F.col("forecast_datetime").isNotNull())
        .groupBy("location_id", "forecast_datetime")
        .agg(
            F.count(F.lit(1)).alias("revisions"),
            F.min("ingestion_datetime").alias("first_ingestion"),
            F.max("ingestion_datetime").alias("last_ingestion"),
            F.min("temp").alias("min_forecast_temp"),
            F.max("temp").alias("max_forecast_temp"),
        )
        .withColumn("temp_spread", F.col("max_forecast_temp") - F.col("min_forecast_temp"))
    )


# ---------------------------------------------------------------- approximate profiles


def error_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of absolute temperature error per station.

    ``percentile_approx`` keeps a mergeable sketch per group, so memory per
    station is bounded whatever its number of pairs; ``accuracy`` 10,000
    bounds the rank error at 0.01% of the group.
    """
    err = F.abs(F.col("actual_temp") - F.col("forecast_temp"))
    q = F.percentile_approx(err, [0.5, 0.9, 0.99], accuracy)
    return (
        scores.where(F.col("actual_temp").isNotNull() & F.col("forecast_temp").isNotNull())
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
        .select(
            "location_id",
            "pairs",
            F.col("_q")[0].alias("p50_error"),
            F.col("_q")[1].alias("p90_error"),
            F.col("_q")[2].alias("p99_error"),
        )
    )


def distinct_slots(raw_actual: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per station: exact row count and a HyperLogLog estimate of distinct half-hour slots."""
    return (
        raw_actual.where(F.col("observation_datetime").isNotNull())
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(half_hour_slot("observation_datetime"), relative_sd).alias("slots"),
        )
    )


def daily_median_temp(actual_wide: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median observed temperature per station and UTC day, with the reading count."""
    return (
        actual_wide.where(F.col("temp").isNotNull())
        .groupBy("location_id", F.to_date("slot").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.percentile_approx("temp", 0.5, accuracy).alias("median_temp"),
        )
    )


# ---------------------------------------------------------------- raw log health


def raw_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per column of each table, from one aggregate scan per table."""
    parts = []
    for table_name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
        )
        stacked = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        parts.append(
            counts.selectExpr(
                f"'{table_name}' AS table_name",
                "_rows AS rows",
                f"stack({len(df.columns)}, {stacked}) AS (column_name, nulls)",
            ).select("table_name", "column_name", "rows", F.col("nulls").cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def superseded_readings(candidates: DataFrame, wide: DataFrame) -> DataFrame:
    """Per station: fact candidates, kept rows and how many candidates a later reading replaced."""
    cand = candidates.groupBy("location_id").agg(F.count(F.lit(1)).alias("candidates"))
    kept = wide.groupBy("location_id").agg(F.count(F.lit(1)).alias("kept"))
    return cand.join(kept, "location_id", "left").select(
        "location_id",
        "candidates",
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
        (F.col("candidates") - F.coalesce("kept", F.lit(0))).cast("bigint").alias("superseded"),
    )


def unknown_locations(facts: dict[str, DataFrame], locations: DataFrame, location_bytes: int | None = None) -> DataFrame:
    """Fact rows per feed and station id that the location table does not know."""
    known = locations.select("location_id").where(F.col("location_id").isNotNull())
    parts = []
    for feed, fact in facts.items():
        counts = fact.groupBy("location_id").agg(F.count(F.lit(1)).alias("fact_rows"))
        orphans = lookup_join(counts, known, "location_id", "left_anti", location_bytes)
        parts.append(orphans.select(F.lit(feed).alias("feed"), "location_id", "fact_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def off_grid_forecasts(raw_forecast: DataFrame) -> DataFrame:
    """Per station: forecast steps whose target is off the half-hour grid, next to all its steps."""
    off = F.col("forecast_datetime").isNotNull() & ~on_half_hour("forecast_datetime")
    return (
        raw_forecast.groupBy("location_id")
        .agg(F.count_if(off).alias("off_grid_rows"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("off_grid_rows") > 0)
    )


def duplicate_rows(raw: DataFrame, id_col: str) -> DataFrame:
    """Groups of rows equal in every column but the row id (nulls equal), with their size."""
    others = [c for c in raw.columns if c != id_col]
    return (
        raw.groupBy(*others)
        .agg(F.min(id_col).alias("first_" + id_col), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_" + id_col, "copies")
    )


def late_arrivals(raw_actual: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per station and UTC day of measurement: rows, rows ingested late, and the largest delay."""
    delay_micros = F.unix_micros(F.col("ingestion_datetime").cast("timestamp")) - F.unix_micros(
        F.col("observation_datetime").cast("timestamp")
    )
    return (
        raw_actual.where(F.col("observation_datetime").isNotNull())
        .groupBy("location_id", F.to_date("observation_datetime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay_micros > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
            F.max(delay_micros).alias("_max_delay"),
        )
        .select(
            "location_id", "day", "rows", "late_rows",
            F.floor(F.col("_max_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def location_list(locations: DataFrame) -> DataFrame:
    """Id and coordinates of every station: the input of the weather fetch."""
    return locations.select("location_id", "latitude", "longitude")


def batch_preview(raw: DataFrame, id_col: str, rows: int = 5) -> DataFrame:
    """The first ``rows`` records of a raw log by row id (a top-k, not a full sort)."""
    return raw.orderBy(F.col(id_col).asc()).limit(rows)


def celsius_readings(raw_actual: DataFrame) -> DataFrame:
    """The four observed temperatures of every raw reading in degrees Celsius."""
    return raw_actual.select(
        "weather_id",
        *[fahrenheit_to_celsius(c).alias(f"{c}_c") for c in ("temp", "feels_like", "temp_min", "temp_max")],
    )


# ---------------------------------------------------------------- (spark, folder) entry points


def forecast_error_by_location_report(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast skill per station."""
    return error_by_location(_star(spark, folder).scored_pairs)


def forecast_error_by_lead_time_report(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast skill per whole day of lead time, over every stored revision."""
    star = _star(spark, folder)
    return error_by_lead_time(star.sources.raw_forecast, star.actual_latest)


def condition_match_matrix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Observed against forecast condition names over all scored slots."""
    return condition_match_matrix(_star(spark, folder).scored_pairs)


def daily_forecast_vs_actual_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily forecast summary next to the observed one."""
    star = _star(spark, folder)
    return daily_forecast_vs_actual(star.fact_daily_temp, star.fact_daily_forecast)


def current_weather_board(spark: SparkSession, folder: str) -> DataFrame:
    """Newest observed slot of every station."""
    star = _star(spark, folder)
    locations, size = star.locations_sized
    return current_weather(star.actual_latest, locations, size)


def observation_gaps_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outages of more than three hours per station."""
    return observation_gaps(_star(spark, folder).actual_latest)


def condition_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Observed condition names per station with their share."""
    return condition_frequency(_star(spark, folder).actual_latest)


def forecast_revisions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions of each forecast target."""
    return forecast_revisions(_star(spark, folder).sources.raw_forecast)


def error_quantiles_report(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate error percentiles per station."""
    return error_quantiles(_star(spark, folder).scored_pairs)


def distinct_slots_report(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct observed slots per station."""
    return distinct_slots(_star(spark, folder).sources.raw_actual)


def daily_median_temp_report(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily median temperature per station."""
    return daily_median_temp(_star(spark, folder).actual_latest)


def raw_null_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null profile of both raw logs."""
    star = _star(spark, folder)
    return raw_null_counts(
        {"raw_weather_actual": star.sources.raw_actual, "raw_weather_forecast": star.sources.raw_forecast}
    )


def superseded_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Observations replaced by a later-ingested reading of the same slot, per station."""
    from .facts import actual_candidates

    star = _star(spark, folder)
    return superseded_readings(actual_candidates(star.sources.raw_actual), star.actual_latest)


def unknown_location_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of stations missing from the location table."""
    star = _star(spark, folder)
    locations, size = star.locations_sized
    return unknown_locations({"actual": star.actual_latest, "forecast": star.forecast_latest}, locations, size)


def off_grid_forecasts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast steps lost to off-grid target times, per station."""
    return off_grid_forecasts(_star(spark, folder).sources.raw_forecast)


def duplicate_raw_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Observations inserted more than once."""
    return duplicate_rows(_star(spark, folder).sources.raw_actual, "weather_id")


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late observations per station and day."""
    return late_arrivals(_star(spark, folder).sources.raw_actual)


def location_list_report(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids and coordinates."""
    return location_list(_star(spark, folder).sources.locations)


def batch_preview_report(spark: SparkSession, folder: str) -> DataFrame:
    """First five records of the observation log."""
    return batch_preview(_star(spark, folder).sources.raw_actual, "weather_id")


def celsius_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Observed temperatures in Celsius."""
    return celsius_readings(_star(spark, folder).sources.raw_actual)


def day_ahead_forecast_skill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Is the day-ahead forecast better than carrying the last known reading forward?"""
    star = _star(spark, folder)
    return day_ahead_skill(star.sources.raw_actual, star.sources.raw_forecast, star.actual_latest)
