"""Reports over the star schema against reference SQL, and approximate reports against their bounds."""

import math
import os
from collections import defaultdict

import pytest

from stratocast.plans import analytics, analytics_sql

from .oracle import assert_matches, duck

EXACT = [
    ("forecast_error_by_location", analytics.forecast_error_by_location_report,
     analytics_sql.FORECAST_ERROR_BY_LOCATION_SQL),
    ("forecast_error_by_lead_time", analytics.forecast_error_by_lead_time_report,
     analytics_sql.FORECAST_ERROR_BY_LEAD_TIME_SQL),
    ("condition_match_matrix", analytics.condition_match_matrix_report, analytics_sql.CONDITION_MATCH_MATRIX_SQL),
    ("daily_forecast_vs_actual", analytics.daily_forecast_vs_actual_report,
     analytics_sql.DAILY_FORECAST_VS_ACTUAL_SQL),
    ("current_weather", analytics.current_weather_board, analytics_sql.CURRENT_WEATHER_SQL),
    ("observation_gaps", analytics.observation_gaps_report, analytics_sql.OBSERVATION_GAPS_SQL),
    ("condition_frequency", analytics.condition_frequency_report, analytics_sql.CONDITION_FREQUENCY_SQL),
    ("forecast_revisions", analytics.forecast_revisions_report, analytics_sql.FORECAST_REVISIONS_SQL),
    ("superseded_readings", analytics.superseded_readings_report, analytics_sql.SUPERSEDED_READINGS_SQL),
    ("unknown_location_readings", analytics.unknown_location_report, analytics_sql.UNKNOWN_LOCATION_READINGS_SQL),
    ("dropped_off_grid_forecasts", analytics.off_grid_forecasts_report,
     analytics_sql.DROPPED_OFF_GRID_FORECASTS_SQL),
    ("duplicate_raw_rows", analytics.duplicate_raw_rows_report, analytics_sql.DUPLICATE_RAW_ROWS_SQL),
    ("late_arrivals", analytics.late_arrivals_report, analytics_sql.LATE_ARRIVALS_SQL),
    ("location_list", analytics.location_list_report, analytics_sql.LOCATION_LIST_SQL),
    ("batch_preview", analytics.batch_preview_report, analytics_sql.BATCH_PREVIEW_SQL),
    ("celsius_readings", analytics.celsius_readings_report, analytics_sql.CELSIUS_READINGS_SQL),
    ("day_ahead_forecast_skill", analytics.day_ahead_forecast_skill_report,
     analytics_sql.DAY_AHEAD_FORECAST_SKILL_SQL),
    ("raw_null_counts", analytics.raw_null_counts_report, analytics_sql.RAW_NULL_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", EXACT, ids=[e[0] for e in EXACT])
def test_report_matches_reference_sql(spark, data_dir, scale, name, fn, sql):
    folder = os.path.join(data_dir, scale)
    assert_matches(fn(spark, folder), sql, folder)


def _sorted_values(folder, sql, keys):
    groups = defaultdict(list)
    for row in duck(folder).execute(sql).fetchall():
        groups[tuple(row[:keys])].append(row[keys])
    return {k: sorted(v) for k, v in groups.items()}


def _within_rank(values, got, q_lo, q_hi):
    n = len(values)
    lo = values[max(1, math.floor(q_lo * n)) - 1]
    hi = values[min(n, math.ceil(q_hi * n)) - 1]
    return lo - 1e-9 <= got <= hi + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_error_quantiles_within_rank_bound(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    exact = _sorted_values(folder, analytics_sql.ERROR_VALUES_SQL, 1)
    got = analytics.error_quantiles_report(spark, folder).collect()
    assert {(r.location_id,) for r in got} == set(exact)
    for r in got:
        values = exact[(r.location_id,)]
        assert r.pairs == len(values)
        for q, v in ((0.5, r.p50_error), (0.9, r.p90_error), (0.99, r.p99_error)):
            assert _within_rank(values, v, q - 0.01, q + 0.01)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_median_within_rank_bound(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    exact = _sorted_values(folder, analytics_sql.DAILY_TEMP_VALUES_SQL, 2)
    got = analytics.daily_median_temp_report(spark, folder).collect()
    assert {(r.location_id, r.day) for r in got} == set(exact)
    for r in got:
        values = exact[(r.location_id, r.day)]
        assert r.readings == len(values)
        assert _within_rank(values, r.median_temp, 0.49, 0.51)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_slots_within_five_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    exact = {r[0]: (r[1], r[2]) for r in duck(folder).execute(analytics_sql.EXACT_DISTINCT_SLOTS_SQL).fetchall()}
    got = analytics.distinct_slots_report(spark, folder).collect()
    assert {r.location_id for r in got} == set(exact)
    for r in got:
        rows, slots = exact[r.location_id]
        assert r.rows == rows
        assert abs(r.slots - slots) <= 0.05 * slots
