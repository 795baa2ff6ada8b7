"""Streaming upserts over landed files equal the batch model, across micro-batches and a restart.

The readings are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from stratocast.plans import loads
from stratocast.schemas import RAW_ACTUAL, RAW_ACTUAL_FIELDS
from stratocast.sources.warehouse import Warehouse
from stratocast.streaming import jobs

T = dt.datetime


def _rows(spark, rows):
    names = [n for n, _ in RAW_ACTUAL_FIELDS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_ACTUAL)


def _reading(wid, obs, ingest, temp, loc=1):
    return {"weather_id": wid, "location_id": loc, "weather_type": "Clouds", "weather_description": "overcast",
            "temp": temp, "temp_min": temp - 1, "temp_max": temp + 1, "humidity": 60, "pressure": 1010,
            "wind_speed": 2.0, "observation_datetime": obs, "ingestion_datetime": ingest}


def test_stream_upsert_survives_restart_and_late_readings(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first_round = [
        _reading(1, T(2025, 3, 1, 10, 5), T(2025, 3, 1, 10, 6), 50.0),
        _reading(2, T(2025, 3, 1, 10, 35), T(2025, 3, 1, 10, 36), 52.0),
        _reading(3, T(2025, 3, 2, 8, 0), T(2025, 3, 2, 8, 1), 40.0, loc=2),
    ]
    second_round = [
        # A late re-fetch of an old slot, ingested later: it wins.
        _reading(4, T(2025, 3, 1, 10, 10), T(2025, 3, 4, 9, 0), 60.0),
        # An older re-fetch arriving after a newer one was stored: it must not win.
        _reading(5, T(2025, 3, 1, 10, 40), T(2025, 3, 1, 10, 30), 99.0),
        _reading(6, T(2025, 3, 3, 12, 0), T(2025, 3, 3, 12, 1), 45.0, loc=2),
    ]
    for rows in (first_round, second_round):
        _rows(spark, rows).repartition(2).write.mode("append").parquet(landing)
        query = jobs.start_fact_upsert(spark, landing, wh, loads.ACTUAL, checkpoint, files_per_batch=1,
                                       daily="touched")
        query.awaitTermination()
    fact = {(r.location_id, r.slot): r.temp for r in loads.natural_fact(wh, loads.ACTUAL).collect()}
    assert fact == {
        (1, T(2025, 3, 1, 10, 0)): 60.0,
        (1, T(2025, 3, 1, 10, 30)): 52.0,
        (2, T(2025, 3, 2, 8, 0)): 40.0,
        (2, T(2025, 3, 3, 12, 0)): 45.0,
    }
    daily = {(r.location_id, r.date): r.avg_temp for r in wh.read("fact_daily_temp").collect()}
    assert daily[(1, T(2025, 3, 1))] == Decimal("56.00")
    # Nothing new has landed: a third run processes no input and changes nothing.
    jobs.start_fact_upsert(spark, landing, wh, loads.ACTUAL, checkpoint, files_per_batch=1).awaitTermination()
    assert loads.natural_fact(wh, loads.ACTUAL).count() == 4


def test_stream_reads_a_micro_batch_again_instead_of_caching_it(spark, tmp_path, monkeypatch):
    cached, load = [], loads.load_raw_batch
    monkeypatch.setattr(loads, "load_raw_batch",
                        lambda wh, spec, batch, **how: cached.append(batch.is_cached) or load(wh, spec, batch, **how))
    _rows(spark, [_reading(1, T(2025, 3, 1, 10, 5), T(2025, 3, 1, 10, 6), 50.0)]).write.parquet(str(tmp_path / "landing"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.start_fact_upsert(spark, str(tmp_path / "landing"), wh, loads.ACTUAL, str(tmp_path / "cp")).awaitTermination()
    assert cached == [False]
    assert loads.natural_fact(wh, loads.ACTUAL).count() == 1
