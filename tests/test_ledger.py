"""The load ledger, the journal of changes and tables whose columns change.

The documents and readings are made up for the tests.
"""

import datetime as dt
import threading

import pytest

from stratocast.plans import loads, repair
from stratocast.plans.ledger import LoadLedger
from stratocast.sources.journal import Journal
from stratocast.sources.tables import read_location_seed
from stratocast.streaming import jobs

from .test_ingest import GOLDEN
from .test_raw_log import landed
from .test_streaming import _reading, _rows

T = dt.datetime


def temps(wh):
    return [r.temp for r in loads.natural_fact(wh, loads.ACTUAL).orderBy("slot").collect()]


def test_two_streams_share_a_raw_log(spark, tmp_path):
    wh = loads.new_warehouse(spark, "test-streams")
    for name, day in (("one", 0), ("two", 1)):
        landed(spark, day).write.parquet(f"{tmp_path}/{name}")
        for _ in range(2):  # the second start finds nothing new
            jobs.start_document_ingest(spark, f"{tmp_path}/{name}", wh, loads.ACTUAL, f"{tmp_path}/cp-{name}").awaitTermination()
    # A stream that begins again with a new checkpoint is another load of the same documents.
    jobs.start_document_ingest(spark, f"{tmp_path}/one", wh, loads.ACTUAL, f"{tmp_path}/cp-new").awaitTermination()
    ids = [r[0] for r in wh.read("raw_weather_actual").select("weather_id").collect()]
    assert sorted(ids) == [1, 2, 3]


def test_a_replayed_load_does_not_win_a_tie_that_it_lost(spark):
    wh = loads.new_warehouse(spark, "test-replay")
    for temp, expected in (("31.5", 31.5), ("99", 99.0), ("31.5", 99.0)):
        loads.load_documents(wh, loads.ACTUAL, landed(spark, 0, temp=temp), raise_on_block=False)
        assert temps(wh) == [expected]
    assert LoadLedger(wh, "raw_weather_actual", "weather_id").rows() == wh.read("raw_weather_actual").count() == 2


def test_a_load_replaced_by_better_documents_leaves_no_rejects(spark):
    wh = loads.new_warehouse(spark, "test-replaced")
    broken = landed(spark, 0).withColumn("payload", loads.F.lit("{"))
    assert loads.load_documents(wh, loads.ACTUAL, broken, load="hour-1")["rejected"] == 1
    counts = loads.load_documents(wh, loads.ACTUAL, landed(spark, 0), raise_on_block=False, load="hour-1")
    assert counts == {"payloads": 1, "rejected": 0, "accepted": 1, "raw": 1, "fact": 1}
    assert wh.read("quarantine_actual").count() == 0
    with pytest.raises(ValueError):
        loads.load_documents(wh, loads.ACTUAL, landed(spark, 0), load="a/b")


def test_an_interrupted_load_gets_its_ids_again(spark, monkeypatch):
    wh = loads.new_warehouse(spark, "test-interrupted")
    with monkeypatch.context() as patch:
        patch.setattr(LoadLedger, "close", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.append_documents(wh, loads.ACTUAL, landed(spark, 0, 1), "a")
    loads.append_documents(wh, loads.ACTUAL, landed(spark, 2), "b")
    loads.append_documents(wh, loads.ACTUAL, landed(spark, 0, 1), "a")
    ids = {r.load_batch: r.ids for r in wh.read("raw_weather_actual").groupBy("load_batch").agg(
        loads.F.sort_array(loads.F.collect_list("weather_id")).alias("ids")).collect()}
    assert ids == {"a": [1, 2], "b": [3]}


def test_a_log_older_than_its_ledger_is_continued(spark):
    wh = loads.new_warehouse(spark, "test-old-log")
    old = _rows(spark, [_reading(41, T(2025, 3, 1), T(2025, 3, 1), 50.0)])
    wh.overwrite("raw_weather_actual", old.withColumn("load_batch", loads.F.lit("old")), "load_batch")
    loads.append_documents(wh, loads.ACTUAL, landed(spark, 0), "new")
    assert {r[0] for r in wh.read("raw_weather_actual").select("weather_id").collect()} == {41, 42}


def test_journal_numbers_are_taken_once(spark):
    journal = Journal(loads.new_warehouse(spark, "test-journal").files, "entries")
    add = lambda: [journal.add(lambda before: {"after": before["number"] if before else 0}) for _ in range(5)]
    writers = [threading.Thread(target=add) for _ in range(4)]
    for w in writers:
        w.start()
    for w in writers:
        w.join()
    assert journal.last() == 20
    assert [journal.entry(n)["after"] for n in range(1, 21)] == list(range(20))


def test_changes_during_a_midnight_run_wait_for_the_next(spark, monkeypatch):
    wh = loads.new_warehouse(spark, "test-midnight")
    load = lambda i, day, temp: loads.load_raw_batch(
        wh, loads.ACTUAL, _rows(spark, [_reading(i, T(2025, 3, day, 8), T(2025, 3, 9, i), temp)]), daily=None)
    load(1, 1, 50.0)
    write = wh.overwrite_partitions

    def meanwhile(name, *args, **kwargs):
        write(name, *args, **kwargs)
        if name == "fact_daily_temp":
            monkeypatch.undo()
            load(2, 1, 60.0)
            load(3, 2, 70.0)

    monkeypatch.setattr(wh, "overwrite_partitions", meanwhile)
    assert loads.refresh_pending(wh, loads.ACTUAL) == [dt.date(2025, 3, 1)]
    assert loads.refresh_pending(wh, loads.ACTUAL) == [dt.date(2025, 3, 1), dt.date(2025, 3, 2)]
    assert loads.refresh_pending(wh, loads.ACTUAL) == []
    assert {r.date.day: float(r.avg_temp) for r in wh.read("fact_daily_temp").collect()} == {1: 60.0, 2: 70.0}


def test_repair_drops_summaries_of_stations_that_leave_a_day(spark):
    wh = loads.new_warehouse(spark, "test-repair")
    rows = [_reading(1, T(2025, 3, 1, 8), T(2025, 3, 2), 50.0), _reading(2, T(2025, 3, 1, 8), T(2025, 3, 2), 70.0, loc=2)]
    loads.load_raw_batch(wh, loads.ACTUAL, _rows(spark, rows))
    repair.repair_fact(wh, loads.ACTUAL, _rows(spark, rows[:1]))
    loads.refresh_pending(wh, loads.ACTUAL)
    assert [r.location_id for r in wh.read("fact_daily_temp").collect()] == [1]


def test_columns_come_go_and_change_their_type(spark):
    wh = loads.new_warehouse(spark, "test-columns")
    raw = lambda day, temp: _rows(spark, [_reading(day, T(2025, 3, day, 8), T(2025, 3, day, 9), temp)])
    facts = lambda *columns: [tuple(r) for r in loads.natural_fact(wh, loads.ACTUAL).orderBy("slot").select(*columns).collect()]
    loads.load_raw_batch(wh, loads.ACTUAL, raw(1, 50.0))
    loads.load_raw_batch(wh, loads.ACTUAL, raw(2, 51.0).drop("wind_speed").withColumn("dew_point", loads.F.lit(4)))
    assert "wind_speed" not in loads.natural_fact(wh, loads.ACTUAL).columns
    assert facts("temp", "dew_point") == [(50.0, None), (51.0, 4)]
    # A column that returns doesn't bring its old values back; a retyped one keeps them.
    loads.load_raw_batch(wh, loads.ACTUAL, raw(3, 52.0).withColumn("humidity", loads.F.lit(0.5)))
    assert facts("wind_speed", "humidity") == [(None, 60.0), (None, 60.0), (2.0, 0.5)]
    loads.load_raw_batch(wh, loads.ACTUAL, raw(4, 53.0).withColumn("humidity", loads.F.lit("dry")).limit(0))
    assert facts("humidity") == [("60",), ("60",), ("0.5",)]
    # Documents always bring the full set of columns.
    loads.load_documents(wh, loads.ACTUAL, landed(spark, 0), raise_on_block=False)
    assert loads.natural_fact(wh, loads.ACTUAL).count() == 4


def test_a_late_reading_rewrites_only_the_frames_it_is_in(spark, tmp_path):
    wh = loads.new_warehouse(spark, "test-rolling")
    hours = [T(2025, 3, 1) + dt.timedelta(hours=h) for h in range(0, 96)]
    raw = _rows(spark, [_reading(i + 1, h, h, 50.0) for i, h in enumerate(hours)])
    days = loads.load_raw_batch(wh, loads.ACTUAL, raw, daily=None)
    jobs.refresh_rolling(wh, loads.keyed_candidates(wh, loads.ACTUAL, raw), days)
    late = _rows(spark, [_reading(500, T(2025, 3, 2, 20, 30), T(2025, 3, 9), 74.0)])
    days = loads.load_raw_batch(wh, loads.ACTUAL, late, daily=None)
    written = []
    write = wh.overwrite_partitions
    wh.overwrite_partitions = lambda name, df, *a, **k: (written.append((name, df.select("event_date").distinct().collect())), write(name, df, *a, **k))
    jobs.refresh_rolling(wh, loads.keyed_candidates(wh, loads.ACTUAL, late), days)
    assert sorted(r[0].day for r in dict(written)[jobs.ROLLING_TABLE]) == [2, 3]
    changed = [r.date_hour for r in wh.read(jobs.ROLLING_TABLE).where("rolling_12hr_avg_temp <> 50").collect()]
    assert sorted(changed) == [T(2025, 3, 2, 20) + dt.timedelta(hours=h) for h in range(12)]


def test_files_count_once_by_their_first_delivery(spark):
    wh = loads.new_warehouse(spark, "test-files")
    doc = lambda temp: GOLDEN.replace('"temp":31.5', f'"temp":{temp}')
    day = T(2025, 3, 1)
    files = lambda *rows: spark.createDataFrame(rows, jobs.LANDED_FILES)
    first = files((1, "a", day, [(1, doc(1)), (1, doc(2)), (None, doc(3)), (1, None), None]), (2, "a", day, [(1, doc(4))]),
                  (3, "empty", day, []), (4, "none", day, None))
    for _ in range(2):  # a micro-batch that runs again changes nothing
        jobs.load_files(wh, first, "stream-x-0")
        assert temps(wh) == [2.0]
    assert wh.read("quarantine_actual").count() == 3
    jobs.load_files(wh, files((5, "a", T(2025, 3, 2), [(1, doc(5))]), (6, "b", day, [(1, doc(6))])), "stream-x-1")
    row = loads.natural_fact(wh, loads.ACTUAL).first()
    assert (row.temp, row.file_name) == (6.0, "b")


def test_file_names_are_recorded_once_their_documents_are_stored(spark):
    wh = loads.new_warehouse(spark, "test-file-names")
    files = spark.createDataFrame([(1, "a", T(2025, 3, 1), [(1, GOLDEN)])], jobs.LANDED_FILES)
    written, append, replace = [], wh.append, wh.replace_partition
    wh.append = lambda name, *rest: (written.append(name), append(name, *rest))
    wh.replace_partition = lambda name, *rest: (written.append(name), replace(name, *rest))
    jobs.load_files(wh, files, "stream-x-0")
    assert loads.ACTUAL.raw_table in written and written[-1] == jobs.FILE_NAMES
    assert [r.file_name for r in wh.read(jobs.FILE_NAMES).collect()] == ["a"]


def test_station_names_with_line_breaks_and_empty_names(spark, tmp_path):
    path = tmp_path / "stations.csv"
    path.write_text('location_id,country_code,city_name,latitude,longitude\n1,NO,"Vik\nØvre ",1.5,2\n2,,"",,\n', encoding="utf-8")
    rows = [tuple(r) for r in read_location_seed(spark, str(path)).orderBy("location_id").collect()]
    assert rows == [(1, "NO", "Vik\nØvre ", 1.5, 2.0), (2, None, "", None, None)]
