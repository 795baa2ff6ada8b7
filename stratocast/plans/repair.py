"""Repair of a stored fact that departs from its raw log.

A crash between the day partitions of a load, or a load that never ran,
leaves days of the fact without rows or with superseded ones.  The raw log is
append-only and complete, so it says what the fact should hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from . import facts, loads

REPAIRED_SCHEMA = "date timestamp_ntz, missing_rows bigint, stale_rows bigint, rows_after bigint"


def differing_days(stored: DataFrame, expected: DataFrame, values: list[str]) -> DataFrame:
    """``day``, ``missing_rows``, ``stale_rows`` for the days on which two natural facts differ.

    A stored row is stale if its condition pair or a value differs from the
    expected row of its key (null equals null), or if there is none.  Both
    sides shuffle on (station, slot), so a busy station spreads over its slots.
    """
    compared = F.struct("condition", "description", *values)
    held = stored.select(*facts.KEY, compared.alias("held"))
    due = expected.select(*facts.KEY, compared.alias("due"))
    return (
        held.join(due, facts.KEY, "full")
        .groupBy(F.to_date("slot").alias("day"))
        .agg(
            F.count_if(F.col("held").isNull()).alias("missing_rows"),
            F.count_if(F.col("held").isNotNull() & ~F.col("held").eqNullSafe(F.col("due"))).alias("stale_rows"),
        )
        .where("missing_rows + stale_rows > 0")
    )


@loads.in_turn
def repair_fact(wh: loads.Warehouse, spec: loads.FactSpec, raw: DataFrame) -> DataFrame:
    """Find the days on which the stored fact departs from the raw log, and rebuild only those.

    Returns one row per rebuilt day (at most one per day of the log).  Stored
    dimension ids stay; slots and conditions that are missing get new ones.
    The summaries of the rebuilt days are recorded as due.  A day that the log
    knows nothing about is reported but keeps its rows.
    """
    raw = loads.standing_rows(wh, spec, raw)
    expected = facts.latest(spec.candidates(raw))
    stored = wh.read(spec.name)
    stored = expected.limit(0) if stored is None else stored
    found = {r["day"]: r for r in differing_days(stored, expected, facts.measures(raw)).collect()}
    days = sorted(found)
    if days:
        batch = raw.where(F.to_date(loads.RAW_TIME[spec.name]).isin(days))
        dims = loads.extend_dimensions(wh, *((batch, None) if spec is loads.ACTUAL else (None, batch)))
        rebuilt = facts.latest(loads.keyed_candidates(wh, spec, batch, dims))
        held = wh.read_partitions(spec.name, loads.EVENT_DATE, days)
        changed = ["location_id", loads.EVENT_DATE]
        keys = rebuilt.select(changed) if held is None else rebuilt.select(changed).union(held.select(changed))
        checkpoint_root(wh.spark)
        keys = keys.distinct().checkpoint()  # the stations as they are before the days are replaced
        wh.follow_columns(spec.name, rebuilt.schema)
        loads.store_fact_days(wh, spec, rebuilt, days)
        loads.record_changes(wh, spec, keys, days)
    now = wh.read_partitions(spec.name, loads.EVENT_DATE, days)
    rows = dict(now.groupBy(loads.EVENT_DATE).count().collect()) if now is not None else {}
    report = [
        (dt.datetime.combine(day, dt.time()), found[day]["missing_rows"], found[day]["stale_rows"], rows.get(day, 0))
        for day in days
    ]
    return wh.spark.createDataFrame(report, REPAIRED_SCHEMA)
