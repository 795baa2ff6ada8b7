"""The raw logs and daily summaries under mixed kinds of loads.

The documents are made up for the tests.
"""

import datetime as dt

import pytest

from stratocast.operators.checks import ChecksFailed
from stratocast.plans import loads
from stratocast.streaming import jobs

from .test_ingest import GOLDEN

DAY = 86_400


def landed(spark, *days, temp="31.5"):
    """One document per day after 2025-01-01."""
    docs = [GOLDEN.replace("1735732800", str(1735732800 + d * DAY)).replace('"temp":31.5', f'"temp":{temp}') for d in days]
    stamp = dt.datetime(2025, 2, 1)
    rows = [(1, doc, stamp) for doc in docs]
    return spark.createDataFrame(rows, "location_id bigint, payload string, ingestion_datetime timestamp_ntz")


def state(wh):
    counts = {t: wh.read(t).count() for t in ("raw_weather_actual", "fact_weather_actual", "fact_daily_temp")}
    ids = [r[0] for r in wh.read("raw_weather_actual").select("weather_id").collect()]
    assert len(ids) == len(set(ids))
    return tuple(counts.values())


@pytest.mark.parametrize("stream_first", [True, False])
def test_batch_loads_and_streams_share_a_raw_log(spark, stream_first):
    wh = loads.new_warehouse(spark, "test-mixed")
    if stream_first:
        jobs.ingest_documents(wh, loads.ACTUAL, landed(spark, 5), "stream-a-0")
    loads.load_documents(wh, loads.ACTUAL, landed(spark, 0, 1), raise_on_block=False)
    if not stream_first:
        jobs.ingest_documents(wh, loads.ACTUAL, landed(spark, 5), "stream-a-0")
    assert wh.read("raw_weather_actual").count() == 3
    loads.load_documents(wh, loads.ACTUAL, landed(spark, 0, 1), raise_on_block=False)
    jobs.ingest_documents(wh, loads.ACTUAL, landed(spark, 5), "stream-a-0")
    assert wh.read("raw_weather_actual").count() == 3


def test_first_load_without_an_accepted_document(spark):
    wh = loads.new_warehouse(spark, "test-rejected")
    bad = landed(spark, 0).withColumn("payload", loads.F.lit("{"))
    counts = loads.load_documents(wh, loads.ACTUAL, bad)
    assert counts == {"payloads": 1, "rejected": 1, "accepted": 0, "raw": 0, "fact": 0}


def test_strict_and_normal_daily_loads_keep_each_others_days(spark):
    wh = loads.new_warehouse(spark, "test-strict")
    for day, mode in enumerate(["touched", "strict", "touched", "strict", "strict"]):
        loads.append_documents(wh, loads.ACTUAL, landed(spark, day), f"day-{day}")
        raw = wh.read_partitions("raw_weather_actual", loads.LOAD_BATCH, [f"day-{day}"])
        loads.load_raw_batch(wh, loads.ACTUAL, raw, daily=mode)
        assert state(wh) == (day + 1,) * 3


def test_days_of_a_blocked_load_are_summarised_by_the_next(spark, monkeypatch):
    wh = loads.new_warehouse(spark, "test-blocked")
    loads.load_documents(wh, loads.ACTUAL, landed(spark, 0), raise_on_block=False)
    before = wh.read("fact_daily_temp")
    before = before.count() if before is not None else 0

    run_checks = loads.run_checks

    def blocked(wh, only, **kwargs):
        if loads.ACTUAL.name in only:
            raise ChecksFailed([])
        return run_checks(wh, only, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(loads, "run_checks", blocked)
        with pytest.raises(ChecksFailed):
            loads.load_documents(wh, loads.ACTUAL, landed(spark, 1))
    after = wh.read("fact_daily_temp")
    assert (after.count() if after is not None else 0) == before
    loads.refresh_pending(wh, loads.ACTUAL)
    assert state(wh) == (2, 2, 2)


def test_a_full_write_without_ranges_computes_its_rows_once(spark):
    wh = loads.new_warehouse(spark, "test-full-write")
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).selectExpr("id AS location_id", "id % 5 AS day").mapInArrow(count, "location_id long, day long")
    wh.overwrite("counted", rows, partition_by="day", sort_by=["location_id"], ranged=False)
    assert computed.value == 1000
    assert wh.read("counted").where("location_id % 5 = day").count() == 1000
