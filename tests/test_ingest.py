"""Validation and flattening of landed documents against reference SQL and hand-written cases."""

import datetime as dt
import os

import pytest

from stratocast.plans import ingest, ingest_sql
from stratocast.sources import payloads

from .oracle import assert_matches

CASES = [
    ("validate_actual_payloads", ingest.validate_actual_payloads, ingest_sql.VALIDATE_ACTUAL_PAYLOADS_SQL),
    ("flatten_actual", ingest.flatten_actual_payloads, ingest_sql.FLATTEN_ACTUAL_SQL),
    ("validate_forecast_payloads", ingest.validate_forecast_payloads, ingest_sql.VALIDATE_FORECAST_PAYLOADS_SQL),
    ("flatten_forecast", ingest.flatten_forecast_payloads, ingest_sql.FLATTEN_FORECAST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_ingest_matches_reference_sql(spark, data_dir, scale, name, fn, sql):
    folder = os.path.join(data_dir, scale)
    assert_matches(fn(spark, folder), sql, folder)


# An observation document made up for these tests, in the service's shape.
GOLDEN = (
    '{"coord":{"lon":11.25,"lat":59.5},"weather":[{"id":601,"main":"Snow","description":"wet snow",'
    '"icon":"13d"},{"id":741,"main":"Fog","description":"fog","icon":"50d"}],"base":"stations",'
    '"main":{"temp":31.5,"feels_like":24.25,"temp_min":30.0,"temp_max":33.75,"pressure":988,'
    '"humidity":97},"visibility":1200,"wind":{"speed":11.5,"deg":45},"clouds":{"all":88},'
    '"dt":1735732800,"sys":{"type":1,"id":77,"country":"NO","sunrise":1735719000,'
    '"sunset":1735741800},"timezone":3600,"id":900001,"name":"Test Fjord","cod":200}'
)


def _landed(spark, docs):
    stamp = dt.datetime(2024, 5, 28, 2, 20)
    return spark.createDataFrame(
        [(1, d, stamp) for d in docs], "location_id bigint, payload string, ingestion_datetime timestamp_ntz"
    )


def test_golden_document_flattens_to_expected_row(spark):
    row = payloads.flatten_actual(_landed(spark, [GOLDEN])).collect()[0]
    assert (row.weather_type, row.weather_description) == ("Snow", "wet snow")
    assert (row.temp, row.feels_like, row.temp_min, row.temp_max) == (31.5, 24.25, 30.0, 33.75)
    assert (row.pressure, row.humidity, row.visibility, row.cloudiness) == (988, 97, 1200, 88)
    assert (row.wind_speed, row.wind_degree) == (11.5, 45)
    assert row.sea_level is None and row.ground_level is None and row.wind_gust is None
    assert row.rain_1h is None and row.rain_3h is None and row.snow_1h is None and row.snow_3h is None
    assert row.observation_datetime == dt.datetime(2025, 1, 1, 12, 0)
    assert row.sunrise == dt.datetime(2025, 1, 1, 8, 10)
    assert row.sunset == dt.datetime(2025, 1, 1, 14, 30)


def test_only_whole_documents_are_accepted_and_odd_epochs_are_null(spark):
    millis = GOLDEN.replace("1735732800", "1735732800000")
    twice = GOLDEN.replace('"cod":200', '"cod":200,"visibility":5')
    broken = [GOLDEN + " xyz", GOLDEN + GOLDEN, GOLDEN + "," + GOLDEN, GOLDEN + "} x", GOLDEN + "] x", "null", ""]
    landed = _landed(spark, [millis, twice, *broken])
    assert {r.visibility: r.observation_datetime for r in payloads.flatten_actual(landed).collect()} == {
        1200: None, 5: dt.datetime(2025, 1, 1, 12, 0)
    }
    assert [r.reason for r in payloads.validate_actual(landed).collect()] == ["invalid_json"] * len(broken)


def test_rejections_and_explicit_nulls(spark):
    missing_temp = GOLDEN.replace('"temp":31.5,', "")
    null_temp = GOLDEN.replace('"temp":31.5', '"temp":null')
    empty_weather = GOLDEN.replace(GOLDEN[GOLDEN.index('"weather"'):GOLDEN.index(',"base"')], '"weather":[]')
    cut_off = GOLDEN[:80]
    landed = _landed(spark, [missing_temp, null_temp, empty_weather, cut_off, "[1, 2]"])
    bad = sorted((r.reason, tuple(r.missing_paths)) for r in payloads.validate_actual(landed).collect())
    assert bad == [
        ("invalid_json", ()),
        ("invalid_json", ()),
        ("missing_field", ("main.temp",)),
        ("missing_field", ("weather[0].description", "weather[0].main")),
    ]
    good = payloads.flatten_actual(landed).collect()
    assert len(good) == 1 and good[0].temp is None and good[0].feels_like == 24.25


def test_forecast_steps_empty_list_and_partial_step(spark):
    step = '{"dt":1716868800,"main":{"temp":60.1,"feels_like":59,"temp_min":58,"temp_max":61,"pressure":1010,' \
           '"humidity":40},"weather":[{"main":"Rain","description":"light rain"}],"wind":{"speed":3,"deg":90},' \
           '"pop":0.4,"rain":{"3h":1.5}}'
    no_dt = step.replace('"dt":1716868800,', "")
    landed = _landed(spark, [
        '{"cnt":2,"list":[%s,%s]}' % (step, step),
        '{"cnt":0,"list":[]}',
        '{"cnt":2,"list":[%s,%s]}' % (step, no_dt),
        '{"cnt":0}',
    ])
    rows = payloads.flatten_forecast(landed).collect()
    assert len(rows) == 2
    assert rows[0].precipitation_probability == 0.4 and rows[0].rain_3h == 1.5
    assert rows[0].forecast_datetime == dt.datetime(2024, 5, 28, 4, 0)
    bad = sorted((r.reason, tuple(r.missing_paths)) for r in payloads.validate_forecast(landed).collect())
    assert bad == [("invalid_json", ()), ("missing_field", ("dt",))]
