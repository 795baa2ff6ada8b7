"""Learned models: the bias fit against reference SQL, the nowcast against persistence, the
classifier against the majority class on held-out readings."""

import os

import pytest
from pyspark.sql import functions as F

from stratocast.functions import ntz_literal
from stratocast.plans import learned, learned_sql
from stratocast.plans.star import StarSchema
from stratocast.plans.summaries import hourly_means

from .oracle import assert_matches


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_bias_matches_least_squares(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert_matches(learned.forecast_bias_report(spark, folder), learned_sql.FORECAST_BIAS_MODEL_SQL, folder, places=5)


def test_forecast_bias_recovers_a_known_line(spark):
    rows = [(1, float(f), 2.0 + 0.5 * f) for f in range(20)] + [(2, 5.0, float(a)) for a in range(12)]
    scores = spark.createDataFrame(rows, "location_id bigint, forecast_temp double, actual_temp double")
    got = {r.location_id: r for r in learned.forecast_bias_model(scores).collect()}
    assert got[1].pairs == 20 and abs(got[1].slope - 0.5) < 1e-9 and abs(got[1].intercept - 2.0) < 1e-9
    assert got[1].rmse < 1e-6
    assert got[2].slope is None and got[2].intercept is None


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nowcast_is_no_worse_than_persistence(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    star = StarSchema.from_folder(spark, folder)
    hourly = hourly_means(star.actual_wide)
    predicted = learned.temperature_nowcast_report(spark, folder)
    now = hourly.select("location_id", "date_hour", F.col("smooth_temp").cast("double").alias("now"))
    label = hourly.select("location_id", (F.col("date_hour") - F.expr("INTERVAL 1 HOUR")).alias("date_hour"),
                          F.col("smooth_temp").cast("double").alias("label"))
    scored = predicted.join(now, ["location_id", "date_hour"]).join(label, ["location_id", "date_hour"])
    scored = scored.where(F.col("label").isNotNull())
    m = scored.agg(F.avg(F.abs(F.col("label") - F.col("predicted_temp"))).alias("model"),
                   F.avg(F.abs(F.col("label") - F.col("now"))).alias("persist")).first()
    assert predicted.where(F.col("date_hour") < ntz_literal(learned.NOWCAST_TRAIN_UNTIL)).count() == 0
    assert m.model <= m.persist + 1e-12


def test_condition_classifier_beats_majority_class(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = learned.condition_classifier_report(spark, folder).where(F.col("condition").isNotNull())
    n = got.count()
    accuracy = got.where(F.col("condition") == F.col("predicted_condition")).count() / n
    majority = got.groupBy("condition").count().agg(F.max("count")).first()[0] / n
    assert accuracy > majority


def test_condition_classifier_labels_readings_without_a_time(spark):
    at = F.when(F.col("id") != 3, F.timestamp_seconds(F.col("id") * 3600)).cast("timestamp_ntz")
    kind = F.when(F.col("id") % 2 == 0, "Rain").otherwise("Clear")
    features = [(F.col("id") % 2).cast("double").alias(c) for c in learned.CLASSIFIER_FEATURES]
    raw = spark.range(50).select(F.col("id").alias("weather_id"), at.alias("observation_datetime"), kind.alias("weather_type"), *features)
    got = {r.weather_id: r.predicted_condition for r in learned.condition_classifier(raw, trees=3, depth=2).collect()}
    assert got == {i: "Clear" if i % 2 else "Rain" for i in [3, *range(40, 50)]}


def test_condition_classifier_labels_later_readings_in_every_task(spark, monkeypatch):
    monkeypatch.setattr(learned, "READINGS_PER_TASK", 100)
    at = F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz")
    kind = F.when(F.col("id") % 2 == 0, "Rain").otherwise("Clear")
    features = [(F.col("id") % 2).cast("double").alias(c) for c in learned.CLASSIFIER_FEATURES]
    # In order of time, so all later readings lie in the last of five parts.
    log = spark.range(0, 1000, 1, 5).select(F.col("id").alias("weather_id"), at.alias("observation_datetime"), kind.alias("weather_type"), *features)
    got = learned.condition_classifier(log, trees=3, depth=2)
    tasks = min(spark.sparkContext.defaultParallelism, 10)
    shares = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 200 and len(shares) == tasks
    assert max(shares) <= 3 * 200 / tasks


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrected_forecast_error_matches_reference_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert_matches(learned.corrected_forecast_error_report(spark, folder),
                   learned_sql.CORRECTED_FORECAST_ERROR_SQL, folder, places=5)
