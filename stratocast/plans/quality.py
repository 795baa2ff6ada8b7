"""The declared data-quality checks of the star schema (79 checks over eight models).

Checks whose failure means a broken load (key uniqueness, missing surrogate
keys, time and condition keys without a parent, values outside the time
grid) are blocking.  Checks that measure known gaps of the source data —
null measures from the feed, stations missing from the location table,
coordinates or country codes the station list lacks, forecast steps
without a precipitation probability, and per-step ingestion stamps — only
warn, so they are reported without stopping downstream loads.  Loads take
other severities as a setting (``with_severities``).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from ..operators.checks import Check, evaluate

FACT_MEASURES_REQUIRED = [
    "temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity", "wind_speed", "wind_degree",
]


def _not_null(model, columns, severity="error"):
    return [Check(model, "not_null", c, severity=severity) for c in columns]


def _fact_checks(model: str, id_col: str) -> list[Check]:
    checks = [Check(model, "unique", id_col)]
    checks += _not_null(model, ["location_id", "datetime_id", "condition_id"])
    checks += _not_null(model, FACT_MEASURES_REQUIRED, "warn")
    checks += [
        Check(model, "relationships", "location_id", parent="dim_location", parent_field="location_id",
              severity="warn"),
        Check(model, "relationships", "datetime_id", parent="dim_datetime", parent_field="datetime_id"),
        Check(model, "relationships", "condition_id", parent="dim_weather_condition",
              parent_field="condition_id"),
    ]
    return checks


def declared_checks() -> list[Check]:
    """Every declared check, model by model."""
    checks: list[Check] = []
    # dim_location
    checks.append(Check("dim_location", "unique", "location_id"))
    checks += _not_null("dim_location", ["country_code", "city_name", "latitude", "longitude"], "warn")
    # dim_weather_condition
    checks.append(Check("dim_weather_condition", "unique", "condition_id"))
    checks += _not_null("dim_weather_condition", ["condition", "description"], "warn")
    checks.append(
        Check("dim_weather_condition", "unique", "condition-description",
              expression="condition || '-' || description", severity="warn")
    )
    # dim_datetime
    checks.append(Check("dim_datetime", "unique", "datetime_id"))
    checks += _not_null("dim_datetime", ["date"], "warn")
    checks.append(Check("dim_datetime", "unique", "date"))
    checks += _not_null("dim_datetime", ["year", "month", "day", "hour", "minute"], "warn")
    checks.append(Check("dim_datetime", "accepted_values", "minute", values=(0, 30)))
    checks += _not_null("dim_datetime", ["second", "day_of_week", "is_weekend"], "warn")
    checks.append(Check("dim_datetime", "accepted_values", "is_weekend", values=(0, 1)))
    # fact_weather_actual
    checks += _fact_checks("fact_weather_actual", "weather_id")
    # fact_weather_forecast
    checks += _fact_checks("fact_weather_forecast", "forecast_id")
    checks += _not_null("fact_weather_forecast", ["precipitation_probability"], "warn")
    checks += _not_null("fact_weather_forecast", ["ingestion_datetime"])
    checks.append(Check("fact_weather_forecast", "unique", "ingestion_datetime", severity="warn"))
    # fact_daily_temp
    daily = ["location_id", "date", "avg_temp", "min_temp", "max_temp"]
    checks.append(Check("fact_daily_temp", "unique", "date_location_id"))
    checks += _not_null("fact_daily_temp", daily, "warn")
    checks.append(Check("fact_daily_temp", "relationships", "location_id", parent="dim_location",
                        parent_field="location_id", severity="warn"))
    # fact_daily_forecast
    checks.append(Check("fact_daily_forecast", "unique", "date_location_id"))
    checks += _not_null("fact_daily_forecast", daily + ["avg_precipitation_probability"], "warn")
    checks.append(Check("fact_daily_forecast", "relationships", "location_id", parent="dim_location",
                        parent_field="location_id", severity="warn"))
    # feature_rolling_avg
    checks.append(Check("feature_rolling_avg", "unique", "rolling_id"))
    checks += _not_null("feature_rolling_avg", ["location_id", "datetime_id"])
    checks += _not_null(
        "feature_rolling_avg",
        ["rolling_12hr_avg_temp", "rolling_12hr_avg_humidity", "rolling_12hr_avg_pressure",
         "rolling_12hr_avg_wind_speed"],
        "warn",
    )
    checks.append(Check("feature_rolling_avg", "relationships", "location_id", parent="dim_location",
                        parent_field="location_id", severity="warn"))
    checks.append(Check("feature_rolling_avg", "relationships", "datetime_id", parent="dim_datetime",
                        parent_field="datetime_id"))
    return checks


def with_severities(checks: list[Check], severities: Mapping[str, str] | None) -> list[Check]:
    """The checks with other severities, ``error`` (blocks) or ``warn``, by ``model.test.column_name``."""
    given = dict(severities or {})
    changed = [replace(c, severity=given.pop(f"{c.model}.{c.test}.{c.column_name}", c.severity)) for c in checks]
    if given:
        raise ValueError(f"no such checks: {sorted(given)}")
    return changed


def check_report(models: dict[str, DataFrame]) -> DataFrame:
    """Evaluate every declared check over the given models: one row per check."""
    return evaluate(declared_checks(), models)
