"""Plan shape of the lazy queries: no Cartesian or nested-loop joins, no Python evaluation, no
unpartitioned window except the numbering of new dimension members, and filters reach the scan."""

import os

import pytest

from stratocast.plans import analytics, learned, star

FORBIDDEN = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow"}

QUERIES = {
    "fact_weather_actual": star.fact_weather_actual,
    "fact_weather_forecast": star.fact_weather_forecast,
    "fact_daily_temp": star.fact_daily_temp,
    "fact_daily_forecast": star.fact_daily_forecast,
    "hourly_means": star.hourly_means,
    "feature_rolling_avg": star.feature_rolling_avg,
    "rolling_features_by_clock_hours": star.rolling_features_by_clock_hours,
    "vw_actual_vs_forecast": star.vw_actual_vs_forecast,
    "forecast_error_by_location": analytics.forecast_error_by_location_report,
    "forecast_error_by_lead_time": analytics.forecast_error_by_lead_time_report,
    "current_weather": analytics.current_weather_board,
    "observation_gaps": analytics.observation_gaps_report,
    "condition_frequency": analytics.condition_frequency_report,
    "approx_error_quantiles": analytics.error_quantiles_report,
    "superseded_readings": analytics.superseded_readings_report,
    "duplicate_raw_rows": analytics.duplicate_raw_rows_report,
    "forecast_bias_model": learned.forecast_bias_report,
}


def _walk(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _walk(children.apply(i))
    if node.nodeName() == "InMemoryTableScan":
        yield from _walk(node.relation().cachedPlan())


def _dimension_numbering(window) -> bool:
    """A global window is allowed only where it numbers distinct time slots or condition pairs."""
    text = window.toString()
    return "row_number()" in text and ("windowspecdefinition(date#" in text or "windowspecdefinition(condition#" in text)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, data_dir, name):
    df = QUERIES[name](spark, os.path.join(data_dir, "sf0.001"))
    nodes = list(_walk(df._jdf.queryExecution().sparkPlan()))
    names = {n.nodeName() for n in nodes}
    assert not names & FORBIDDEN, names & FORBIDDEN
    for n in nodes:
        if n.nodeName() == "Window" and n.partitionSpec().isEmpty():
            assert _dimension_numbering(n), n.toString()


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = analytics.forecast_revisions_report(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(forecast_datetime)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "weather_description" not in scan and "precipitation_probability" not in scan
