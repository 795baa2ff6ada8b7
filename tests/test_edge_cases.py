"""Hand-written edge cases with small rows built here (values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratocast.functions import (
    absolute_error,
    day_of_week,
    fahrenheit_to_celsius,
    half_hour_slot,
    is_weekend,
    relative_accuracy,
    round_money,
)
from stratocast.operators.checks import Check, ChecksFailed, evaluate, gate
from stratocast.operators.incremental import after_mark
from stratocast.operators.upsert import sync_schema
from stratocast.plans import dimensions, facts, loads, quality, summaries
from stratocast.schemas import RAW_ACTUAL, RAW_ACTUAL_FIELDS, RAW_FORECAST, RAW_FORECAST_FIELDS
from stratocast.sources.warehouse import Warehouse

T = dt.datetime


def raw_actual(spark, rows):
    """Raw observation rows from dicts; unspecified columns are null."""
    names = [n for n, _ in RAW_ACTUAL_FIELDS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_ACTUAL)


def raw_forecast(spark, rows):
    names = [n for n, _ in RAW_FORECAST_FIELDS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_FORECAST)


def reading(wid, slot_time, ingest, temp=50.0, loc=1, kind="Rain", desc="light rain"):
    return {"weather_id": wid, "location_id": loc, "weather_type": kind, "weather_description": desc,
            "temp": temp, "temp_min": temp - 1, "temp_max": temp + 1, "humidity": 50, "pressure": 1000,
            "wind_speed": 3.0, "observation_datetime": slot_time, "ingestion_datetime": ingest}


def test_half_hour_slot_floors_and_keeps_null(spark):
    times = [T(2024, 5, 1, 10, 0, 0), T(2024, 5, 1, 10, 29, 59, 999999), T(2024, 5, 1, 10, 30),
             T(2024, 5, 1, 23, 59, 59), None]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    got = [r[0] for r in df.select(half_hour_slot("t")).collect()]
    assert got == [T(2024, 5, 1, 10), T(2024, 5, 1, 10), T(2024, 5, 1, 10, 30), T(2024, 5, 1, 23, 30), None]


def test_sunday_is_day_zero_and_weekend(spark):
    df = spark.createDataFrame([(T(2024, 1, 6),), (T(2024, 1, 7),), (T(2024, 1, 8),)], "t timestamp_ntz")
    got = [(r[0], r[1]) for r in df.select(day_of_week("t"), is_weekend("t")).collect()]
    assert got == [(6, 1), (0, 1), (1, 0)]


def test_rounding_uses_the_decimal_reading_of_the_mean(spark):
    df = spark.createDataFrame([(0.01,), (0.06,)], "x double")
    assert df.agg(round_money(F.avg("x"))).first()[0] == Decimal("0.04")


def test_error_and_accuracy_edge_cases(spark):
    df = spark.createDataFrame([(70.0, 63.0), (0.0, 5.0), (-10.0, -5.0), (2.0, 10.0)], "a double, f double")
    got = [(r[0], r[1]) for r in df.select(round_money(absolute_error("a", "f")),
                                           round_money(relative_accuracy("a", "f"))).collect()]
    assert got == [(Decimal("7.00"), Decimal("0.90")), (Decimal("5.00"), None),
                   (Decimal("5.00"), Decimal("1.50")), (Decimal("8.00"), Decimal("-3.00"))]


def test_fahrenheit_to_celsius(spark):
    df = spark.createDataFrame([(32.0,), (212.0,), (-40.0,), (None,)], "f double")
    assert [r[0] for r in df.select(fahrenheit_to_celsius("f")).collect()] == [0.0, 100.0, -40.0, None]


def test_latest_reading_wins_and_ties_go_to_the_greater_id(spark):
    rows = [
        reading(1, T(2025, 3, 1, 10, 5), T(2025, 3, 1, 10, 10), temp=1.0),
        reading(2, T(2025, 3, 1, 10, 20), T(2025, 3, 1, 12, 0), temp=2.0),
        reading(3, T(2025, 3, 1, 11, 5), T(2025, 3, 1, 11, 10), temp=3.0),
        reading(4, T(2025, 3, 1, 11, 6), T(2025, 3, 1, 11, 10), temp=4.0),
    ]
    latest = facts.latest(facts.actual_candidates(raw_actual(spark, rows)))
    got = {r.slot: r.temp for r in latest.collect()}
    assert got == {T(2025, 3, 1, 10): 2.0, T(2025, 3, 1, 11): 4.0}


def test_mark_is_strict_and_empty_target_loads_everything(spark):
    rows = raw_actual(spark, [reading(i, T(2025, 3, 1, i), T(2025, 3, 1, i)) for i in range(1, 5)])
    target = rows.where("weather_id <= 2")
    assert sorted(r.weather_id for r in after_mark(rows, target, "ingestion_datetime").collect()) == [3, 4]
    assert after_mark(rows, rows.where("false"), "ingestion_datetime").count() == 4
    assert after_mark(rows, None, "ingestion_datetime").count() == 4


def test_time_ids_continue_above_stored_and_earlier_slot_gets_higher_id(spark):
    first = spark.createDataFrame([(T(2025, 3, 2, 10),), (T(2025, 3, 2, 9, 30),)], "date timestamp_ntz")
    stored = dimensions.extend_dim_datetime(first, None)
    assert sorted((r.date, r.datetime_id) for r in stored.collect()) == [(T(2025, 3, 2, 9, 30), 1),
                                                                        (T(2025, 3, 2, 10), 2)]
    later = spark.createDataFrame([(T(2025, 3, 1, 8),), (T(2025, 3, 2, 10),), (None,)], "date timestamp_ntz")
    new = {r.date: r.datetime_id for r in dimensions.extend_dim_datetime(later, stored).collect()}
    assert new == {T(2025, 3, 1, 8): 3, None: 4}


def test_condition_pairs_are_compared_by_column(spark):
    stored = dimensions.extend_dim_condition(
        spark.createDataFrame([("ab", "c")], "condition string, description string"), None)
    arriving = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, None)], "condition string, description string")
    new = {(r.condition, r.description): r.condition_id
           for r in dimensions.extend_dim_condition(arriving, stored).collect()}
    assert stored.first().condition_id == 1
    assert new == {("a", "bc"): 2, (None, None): 3}


def test_off_grid_forecast_is_dropped_not_floored(spark):
    rows = raw_forecast(spark, [
        {"forecast_id": 1, "location_id": 1, "weather_type": "Rain", "weather_description": "rain",
         "temp": 50.0, "forecast_datetime": T(2025, 3, 1, 10, 15), "ingestion_datetime": T(2025, 2, 28)},
        {"forecast_id": 2, "location_id": 1, "weather_type": "Rain", "weather_description": "rain",
         "temp": 51.0, "forecast_datetime": T(2025, 3, 1, 10, 0), "ingestion_datetime": T(2025, 2, 28)},
    ])
    slots = [r.slot for r in facts.forecast_candidates(rows).collect()]
    assert slots == [T(2025, 3, 1, 10, 0)]


def test_rolling_frames_count_rows_across_gaps(spark):
    hours = [T(2025, 3, 1, h) for h in range(6)] + [T(2025, 3, 2, h) for h in range(7)]
    hourly = spark.createDataFrame(
        [(1, h, Decimal(i + 1), Decimal(0), Decimal(0), Decimal(0)) for i, h in enumerate(hours)],
        "location_id bigint, date_hour timestamp_ntz, smooth_temp decimal(18,2), smooth_humidity decimal(18,2), "
        "smooth_pressure decimal(18,2), smooth_wind_speed decimal(18,2)",
    )
    got = [r.rolling_12hr_avg_temp for r in summaries.rolling_means(hourly).orderBy("date_hour").collect()]
    assert got[0] == Decimal("1.00") and got[11] == Decimal("6.50") and got[12] == Decimal("7.50")


def test_condition_match_compares_names_only(spark, tmp_path):
    from stratocast.plans import scoring

    a = spark.createDataFrame([(1, T(2025, 3, 1, 10), 1, "Rain", 50.0)],
                              "location_id bigint, slot timestamp_ntz, datetime_id bigint, condition string, temp double")
    f = spark.createDataFrame([(1, T(2025, 3, 1, 10), "Rain", 49.0, T(2025, 2, 28))],
                              "location_id bigint, slot timestamp_ntz, condition string, temp double, "
                              "ingestion_datetime timestamp_ntz")
    locations = spark.createDataFrame([(1, "Town")], "location_id bigint, city_name string")
    scored = scoring.score_pairs(scoring.paired_slots(a, f), locations).first()
    assert scored.condition_match == 1 and scored.forecast_error == Decimal("1.00")


def test_each_injected_violation_is_found_once(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    child = spark.createDataFrame(
        [(1, 1, 0, "a"), (2, 2, 30, None), (2, 3, 15, "c"), (4, 9, 0, "d")],
        "k bigint, fk bigint, minute int, v string",
    )
    checks = [
        Check("child", "not_null", "v"),
        Check("child", "unique", "k"),
        Check("child", "accepted_values", "minute", values=(0, 30)),
        Check("child", "relationships", "fk", parent="parent", parent_field="id"),
    ]
    report = {(r.test, r.column_name): r.failures
              for r in evaluate(checks, {"child": child, "parent": parent}).collect()}
    assert report == {("not_null", "v"): 1, ("unique", "k"): 1, ("accepted_values", "minute"): 1,
                      ("relationships", "fk"): 2}
    with pytest.raises(ChecksFailed):
        gate([{"model": "child", "test": t, "column_name": c, "failures": n} for (t, c), n in report.items()],
             checks)


def test_schema_sync_adds_null_column_and_drops_removed(spark):
    stored = spark.createDataFrame([(1, 2.0, 3)], "k bigint, keep double, gone int")
    batch_schema = spark.createDataFrame([], "k bigint, keep double, added string").schema
    row = sync_schema(stored, batch_schema).first()
    assert row.asDict() == {"k": 1, "keep": 2.0, "added": None}


def test_replaying_a_batch_leaves_the_fact_unchanged(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    batch = raw_actual(spark, [
        reading(1, T(2025, 3, 1, 10, 5), T(2025, 3, 1, 10, 10), temp=1.0),
        reading(2, T(2025, 3, 2, 10, 5), T(2025, 3, 2, 10, 10), temp=2.0),
    ])
    late_older = raw_actual(spark, [reading(3, T(2025, 3, 1, 10, 7), T(2025, 3, 1, 10, 9), temp=9.0)])
    loads.load_raw_batch(wh, loads.ACTUAL, batch)
    first = sorted(tuple(r) for r in loads.natural_fact(wh, loads.ACTUAL).collect())
    loads.load_raw_batch(wh, loads.ACTUAL, batch)
    loads.load_raw_batch(wh, loads.ACTUAL, late_older)
    again = sorted(tuple(r) for r in loads.natural_fact(wh, loads.ACTUAL).collect())
    assert first == again and len(first) == 2
    daily = {r.date: r.avg_temp for r in wh.read("fact_daily_temp").collect()}
    assert daily == {T(2025, 3, 1): Decimal("1.00"), T(2025, 3, 2): Decimal("2.00")}


def test_station_seed_csv_with_byte_order_mark(spark, tmp_path):
    from stratocast.sources.tables import read_location_seed

    path = tmp_path / "locations.csv"
    # Made-up stations for the test; the file starts with a UTF-8 byte-order mark.
    path.write_bytes(
        "\ufefflocation_id,country_code,city_name,latitude,longitude\n"
        "1,NO,Test Fjord,59.5,11.25\n2,FR,Créteil,48.79,2.46\n3,,Nowhere,,\n".encode("utf-8")
    )
    rows = [tuple(r) for r in read_location_seed(spark, str(path)).orderBy("location_id").collect()]
    assert rows == [(1, "NO", "Test Fjord", 59.5, 11.25), (2, "FR", "Créteil", 48.79, 2.46),
                    (3, None, "Nowhere", None, None)]


def test_celsius_function_callable_from_sql(spark):
    from stratocast.functions.numeric import register_sql_functions

    register_sql_functions(spark)
    got = [r[0] for r in spark.sql("SELECT fahrenheit_to_celsius(t) FROM VALUES (32.0), (212.0), (-40.0) AS v(t)")
           .collect()]
    assert got == [0.0, 100.0, -40.0]


def test_blocking_check_failure_stops_the_daily_summary(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = raw_actual(spark, [reading(1, T(2025, 3, 1, 10, 5), T(2025, 3, 1, 10, 10), temp=1.0)])
    loads.load_raw_batch(wh, loads.ACTUAL, first)
    loads.store_raw_log(wh, loads.ACTUAL, first)
    # Break the time dimension on purpose: a second member for a stored slot violates its unique date check.
    broken = wh.read("dim_datetime").withColumn("datetime_id", F.col("datetime_id") + 100)
    wh.append("dim_datetime", broken)
    landed = spark.createDataFrame(
        [(1, '{"weather":[{"main":"Rain","description":"light rain"}],"main":{"temp":9.0,"feels_like":9,'
             '"temp_min":8,"temp_max":10,"pressure":1000,"humidity":50},"wind":{"speed":3,"deg":90},'
             '"dt":1740823800,"sys":{"sunrise":1740800000,"sunset":1740840000}}', T(2025, 3, 1, 11))],
        "location_id bigint, payload string, ingestion_datetime timestamp_ntz",
    )
    with pytest.raises(ChecksFailed):
        loads.load_documents(wh, loads.ACTUAL, landed)
    report = {(r.model, r.test, r.column_name): r.failures for r in wh.read("check_report").collect()}
    assert report[("dim_datetime", "unique", "date")] == 1
    assert [r.temp for r in wh.read("fact_weather_actual").collect()] == [1.0]
    daily = {r.date: r.avg_temp for r in wh.read("fact_daily_temp").collect()}
    assert daily == {T(2025, 3, 1): Decimal("1.00")}


def test_callers_choose_which_checks_block():
    checks = {f"{c.model}.{c.test}.{c.column_name}": c.severity
              for c in quality.with_severities(quality.declared_checks(), {"fact_weather_actual.not_null.temp": "error"})}
    assert checks["fact_weather_actual.not_null.temp"] == "error"
    assert checks["fact_weather_forecast.not_null.temp"] == "warn"
    with pytest.raises(ValueError):
        quality.with_severities(quality.declared_checks(), {"fact_weather_actual.not_null.tmp": "error"})
