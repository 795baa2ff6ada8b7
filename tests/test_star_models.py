"""Every star-schema model against its reference SQL, on regular and on odd data."""

import os

import pytest

from stratocast.plans import star, star_sql

from .oracle import assert_matches

MODELS = [
    ("stg_location", star_sql.STG_LOCATION_SQL),
    ("stg_weather_actual", star_sql.STG_WEATHER_ACTUAL_SQL),
    ("stg_weather_forecast", star_sql.STG_WEATHER_FORECAST_SQL),
    ("dim_location", star_sql.DIM_LOCATION_SQL),
    ("dim_datetime", star_sql.DIM_DATETIME_SQL),
    ("dim_weather_condition", star_sql.DIM_WEATHER_CONDITION_SQL),
    ("fact_weather_actual", star_sql.FACT_WEATHER_ACTUAL_SQL),
    ("fact_weather_forecast", star_sql.FACT_WEATHER_FORECAST_SQL),
    ("fact_daily_temp", star_sql.FACT_DAILY_TEMP_SQL),
    ("fact_daily_forecast", star_sql.FACT_DAILY_FORECAST_SQL),
    ("hourly_means", star_sql.HOURLY_MEANS_SQL),
    ("feature_rolling_avg", star_sql.FEATURE_ROLLING_AVG_SQL),
    ("vw_actual_vs_forecast", star_sql.VW_ACTUAL_VS_FORECAST_SQL),
    ("rolling_features_by_clock_hours", star_sql.ROLLING_FEATURES_BY_CLOCK_HOURS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", MODELS, ids=[m[0] for m in MODELS])
def test_model_matches_reference_sql(spark, data_dir, scale, name, sql):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_matches(getattr(star, name)(spark, folder), sql, folder)
