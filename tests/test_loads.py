"""The build, the check suite, the document loads and the backfills against reference SQL."""

import os

import pytest

from stratocast.plans import loads, loads_sql

from .oracle import assert_matches

CASES = [
    ("build_star_schema", loads.build_star_schema, loads_sql.BUILD_STAR_SCHEMA_SQL),
    ("check_suite_report", loads.check_suite_report, loads_sql.CHECK_SUITE_REPORT_SQL),
    ("load_locations", loads.load_locations, loads_sql.LOAD_LOCATIONS_SQL),
    ("write_fact_by_day", loads.write_fact_by_day, loads_sql.WRITE_FACT_BY_DAY_SQL),
    ("dim_datetime_daily_loads", loads.dim_datetime_daily_loads, loads_sql.DIM_DATETIME_DAILY_LOADS_SQL),
    ("load_actuals", loads.load_actuals, loads_sql.LOAD_ACTUALS_SQL),
    ("load_forecasts", loads.load_forecasts, loads_sql.LOAD_FORECASTS_SQL),
    ("load_row_counts", loads.load_row_counts, loads_sql.LOAD_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", [
    ("replay_actual_batches", loads.replay_actual_batches, loads_sql.REPLAY_ACTUAL_BATCHES_SQL),
    ("nightly_summary_runs", loads.nightly_summary_runs, loads_sql.NIGHTLY_SUMMARY_RUNS_SQL),
    ("replay_forecast_batches", loads.replay_forecast_batches, loads_sql.REPLAY_FORECAST_BATCHES_SQL),
])
def test_replay_equals_single_load(spark, data_dir, name, fn, sql):
    folder = os.path.join(data_dir, "sf0.001")
    assert_matches(fn(spark, folder), sql, folder)
