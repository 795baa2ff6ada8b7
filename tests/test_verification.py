"""Reliability of rain forecasts and examples without hindsight, against reference SQL and their laws."""

import os

import pytest
from pyspark.sql import functions as F

from stratocast.plans import facts, verification, verification_sql
from stratocast.sources.tables import Sources

from .oracle import assert_matches


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (verification.rain_forecast_reliability, verification_sql.RAIN_FORECAST_RELIABILITY_SQL),
    (verification.forecast_examples_as_known, verification_sql.FORECAST_EXAMPLES_AS_KNOWN_SQL),
], ids=["rain", "examples"])
def test_matches_reference_sql(spark, data_dir, scale, fn, sql):
    folder = os.path.join(data_dir, scale)
    assert_matches(fn(spark, folder), sql, folder)


def test_later_readings_change_only_what_came(spark, data_dir):
    """Without the readings of the second half, examples of the first half keep what they knew."""
    sources = Sources(spark, os.path.join(data_dir, "sf0.001"))
    raw, half = sources.raw_actual, "TIMESTAMP_NTZ '2025-04-01 00:00:00'"
    observed = facts.latest(facts.actual_candidates(raw))
    issued = sources.raw_forecast.where(f"ingestion_datetime < {half}")
    later_wrong = raw.withColumn("temp", F.when(F.expr(f"ingestion_datetime >= {half}"), 999.0).otherwise(F.col("temp")))
    full = verification.examples_as_known(raw, issued, observed).collect()
    assert full
    assert sorted(full) == sorted(verification.examples_as_known(later_wrong, issued, observed).collect())
    cut = verification.examples_as_known(raw.where(f"ingestion_datetime < {half}"), issued, observed).collect()
    assert sorted(full) == sorted(cut)
