"""Jobs that share a warehouse at the same time.  The documents and readings are made up for the tests."""

import datetime as dt
import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from stratocast.plans import loads
from stratocast.sources.turns import TurnLost, Turns

from .test_ingest import GOLDEN
from .test_raw_log import landed


def test_turns_never_overlap_and_a_thread_keeps_its_own(spark):
    turns = Turns(loads.new_warehouse(spark, "test-turns").files)
    inside, most = [], []

    def job(i):
        with turns.at("table"), turns.at("table"):
            inside.append(i)
            most.append(len(inside))
            time.sleep(0.01)
            inside.remove(i)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(job, range(12)))
    assert most == [1] * 12
    with pytest.raises(ZeroDivisionError), turns.at("table"):
        1 / 0
    with turns.at("table"):  # a failed job gives its turn back
        pass


def test_a_dead_job_blocks_others_only_for_a_while(spark, monkeypatch):
    files = loads.new_warehouse(spark, "test-dead").files
    with monkeypatch.context() as patch:
        patch.setattr(Turns, "_show_life", lambda *_: None)
        with pytest.raises(TurnLost), Turns(files).at("table"):
            other = threading.Thread(target=lambda: Turns(files, patience=0.5).at("table").__enter__())
            other.start()
            other.join(30)
            assert not other.is_alive()


def test_a_slow_job_keeps_its_turn(spark):
    files = loads.new_warehouse(spark, "test-slow").files
    order = []

    def next_job():
        with Turns(files, patience=1.0).at("table"):
            order.append("next")

    with Turns(files, patience=1.0).at("table"):
        other = threading.Thread(target=next_job)
        other.start()
        time.sleep(2.5)
        order.append("slow")
    other.join(30)
    assert order == ["slow", "next"]


def test_loads_at_the_same_time_lose_nothing(spark):
    wh = loads.new_warehouse(spark, "test-together")
    # Every load brings one slot of its own and one that all share, at another station.
    batches = [landed(spark, 0, i + 1).withColumn("location_id", loads.F.lit(i).cast("bigint")) for i in range(4)]
    with ThreadPoolExecutor(5) as pool:
        jobs = [pool.submit(loads.load_documents, wh, loads.ACTUAL, b, False) for b in batches]
        jobs.append(pool.submit(loads.refresh_pending, wh, loads.ACTUAL))
        for job in jobs:
            job.result()
    loads.refresh_pending(wh, loads.ACTUAL)
    for table, key, rows in (("raw_weather_actual", "weather_id", 8), ("dim_datetime", "datetime_id", 5),
                             ("dim_datetime", "date", 5), ("dim_weather_condition", "condition_id", 1)):
        stored = wh.read(table)
        assert (stored.count(), stored.select(key).distinct().count()) == (rows, rows), table
    assert loads.facts_by_meaning(wh).where("slot IS NOT NULL AND condition IS NOT NULL").count() == 8
    assert wh.read("fact_daily_temp").count() == 8


def test_of_documents_with_one_ingestion_time_the_greater_text_wins(spark):
    at = dt.datetime(2025, 3, 2)
    texts = [GOLDEN.replace('"temp":31.5', f'"temp":{t}') for t in (12, 3, 25)]
    rows = spark.createDataFrame([(1, t, at) for t in texts], "location_id long, payload string, ingestion_datetime timestamp_ntz")
    for spread in (1, 3):
        wh = loads.new_warehouse(spark, "test-ties")
        loads.load_documents(wh, loads.ACTUAL, rows.repartition(spread), raise_on_block=False)
        assert [r.temp for r in loads.natural_fact(wh, loads.ACTUAL).collect()] == [3.0]
