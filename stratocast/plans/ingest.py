"""Ingest reports over landed documents: quarantine and flattened raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import configure
from ..sources import payloads
from ..sources.tables import read_table


def validate_actual_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed observation documents that fail validation, with the reason."""
    configure(spark)
    return payloads.validate_actual(read_table(spark, folder, "actual_payloads"))


def flatten_actual_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed observation documents as typed 24-field raw rows."""
    configure(spark)
    return payloads.flatten_actual(read_table(spark, folder, "actual_payloads"))


def validate_forecast_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed forecast documents that fail validation, with the reason."""
    configure(spark)
    return payloads.validate_forecast(read_table(spark, folder, "forecast_payloads"))


def flatten_forecast_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed forecast documents unnested into one typed raw row per step."""
    configure(spark)
    return payloads.flatten_forecast(read_table(spark, folder, "forecast_payloads"))
