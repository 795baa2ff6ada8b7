"""Withdrawal of faulty loads.  The readings are made up for the tests."""

import datetime as dt

import pytest

from stratocast.plans import loads, repair, withdrawal

from .test_streaming import _reading, _rows

T = dt.datetime
GOOD = [
    _reading(1, T(2025, 3, 1, 8), T(2025, 3, 1, 9), 50.0),
    _reading(2, T(2025, 3, 1, 12), T(2025, 3, 1, 13), 52.0),
    _reading(3, T(2025, 3, 1, 8), T(2025, 3, 1, 9), 40.0, loc=2),
]
FAULTY = [
    _reading(4, T(2025, 3, 1, 8, 10), T(2025, 3, 2), 999.0),  # replaces a good reading
    _reading(5, T(2025, 3, 1, 18), T(2025, 3, 2, 1), 999.0),  # the only one of its slot
    _reading(6, T(2025, 3, 2, 0), T(2025, 3, 2, 1), 999.0, loc=2),  # the only one of its day
]
WEEK = T(2025, 3, 2), T(2025, 3, 3)


def _state(wh):
    fact = loads.natural_fact(wh, loads.ACTUAL).select("location_id", "slot", "temp").collect()
    daily = wh.read("fact_daily_temp").select("location_id", "date", "avg_temp", "min_temp", "max_temp").collect()
    return sorted(map(tuple, fact)), sorted(map(tuple, daily))


def _loaded(spark, rows):
    wh = loads.new_warehouse(spark, "test-withdrawal")
    loads.store_raw_log(wh, loads.ACTUAL, _rows(spark, rows))
    loads.load_raw_batch(wh, loads.ACTUAL, _rows(spark, rows))
    return wh


def test_withdrawn_loads_leave_no_trace_and_do_not_return(spark):
    clean, wh = _state(_loaded(spark, GOOD)), _loaded(spark, GOOD + FAULTY)
    ids = sorted(map(tuple, wh.read("dim_datetime").select("date", "datetime_id").collect()))

    report = withdrawal.withdraw_loads(wh, loads.ACTUAL, *WEEK).orderBy("location_id").collect()
    assert [(r.location_id, r.date.day, r.replaced_slots, r.removed_slots) for r in report] == [(1, 1, 1, 1), (2, 2, 0, 1)]
    assert [r.max_temp for r in report] == [53.0, None]
    assert _state(wh) == clean
    assert sorted(map(tuple, wh.read("dim_datetime").select("date", "datetime_id").collect())) == ids
    assert loads.fact_rows(wh, loads.ACTUAL) == len(GOOD)

    assert withdrawal.withdraw_loads(wh, loads.ACTUAL, *WEEK).count() == 0
    loads.load_raw_batch(wh, loads.ACTUAL, _rows(spark, FAULTY))  # a replay
    assert repair.repair_fact(wh, loads.ACTUAL, _rows(spark, GOOD + FAULTY)).count() == 0
    assert _state(wh) == clean

    # Days and slots that were emptied take new readings.
    loads.load_raw_batch(wh, loads.ACTUAL, _rows(spark, [_reading(7, T(2025, 3, 2, 0), T(2025, 3, 4), 41.0, loc=2)]))
    assert (2, T(2025, 3, 2), 41.0) in _state(wh)[0] and len(_state(wh)[1]) == len(clean[1]) + 1


def test_an_interrupted_withdrawal_is_finished_by_the_next(spark, monkeypatch):
    wh = _loaded(spark, GOOD + FAULTY)
    for step in ("store_fact_days", "refresh_pending"):
        with monkeypatch.context() as patch:
            patch.setattr(loads, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                withdrawal.withdraw_loads(wh, loads.ACTUAL, *WEEK)
    withdrawal.withdraw_loads(wh, loads.ACTUAL, *WEEK)
    assert _state(wh) == _state(_loaded(spark, GOOD))


def test_everything_can_be_withdrawn(spark):
    wh = _loaded(spark, FAULTY)
    report = withdrawal.withdraw_loads(wh, loads.ACTUAL, *WEEK).collect()
    assert sum(r.removed_slots for r in report) == len(FAULTY)
    assert _state(wh) == ([], [])


def test_a_rebuild_passes_over_withdrawn_loads(spark, data_dir):
    wh, week = loads.new_warehouse(spark, "test-rebuild"), (T(2025, 4, 7), T(2025, 4, 14))
    loads.withdraw_times(wh, loads.ACTUAL, *week)
    loads.build_star(spark, f"{data_dir}/sf0.001", wh, count_views=False)
    assert loads.natural_fact(wh, loads.ACTUAL).where(loads.ingested_between(*week)).count() == 0
    assert loads.natural_fact(wh, loads.FORECAST).where(loads.ingested_between(*week)).count() > 0
