"""Withdrawal of loads that proved faulty.

The raw log keeps their rows, as it keeps everything.  The warehouse remembers
which ingestion times are withdrawn, and whatever builds fact rows passes over
them (``loads.standing_rows``): later loads, replays, repairs and rebuilds.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import day_start
from ..operators.upsert import sync_schema, touched_days
from ..session import checkpoint_root
from . import facts, loads

EVENT_DATE = loads.EVENT_DATE


@loads.in_turn
def withdraw_loads(wh: loads.Warehouse, spec: loads.FactSpec, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Take back all rows ingested from ``start`` to before ``end``, as if they had never come.

    A fact row that was one of them gives way to the best remaining reading of
    its slot in the raw log, or leaves the fact if there is none.  The daily
    summary follows, and days without a row left leave it.  Only the days that
    held such rows are rewritten; stored dimension ids stay.  The changes are
    recorded before the fact is written, so a withdrawal that was interrupted
    is finished by calling it again.  Once finished, a repetition finds no rows
    and changes nothing.

    Returns one row per station and day that had such a fact row:
    ``replaced_slots``, ``removed_slots``, and the new summary (null if the day
    has no row left).
    """
    stored, log = wh.read(spec.name), wh.read(spec.raw_table)
    if stored is None or log is None:
        raise ValueError(f"a withdrawal needs both {spec.name} and its raw log {spec.raw_table}")
    loads.withdraw_times(wh, spec, start, end)
    checkpoint_root(wh.spark)
    # The keys as they are before their days are replaced.
    taken = stored.where(loads.ingested_between(start, end)).select(*facts.KEY, EVENT_DATE).checkpoint()
    days = touched_days(taken, EVENT_DATE)
    if days:
        log = loads.standing_rows(wh, spec, log.where(F.to_date(loads.RAW_TIME[spec.name]).isin(days)))
        dims = loads.extend_dimensions(wh, *((log, None) if spec is loads.ACTUAL else (None, log)))
        heirs = loads.keyed_candidates(wh, spec, log, dims).join(taken, [*facts.KEY, EVENT_DATE], "left_semi")
        held = wh.read_partitions(spec.name, EVENT_DATE, days)
        kept = held.join(taken, [*facts.KEY, EVENT_DATE], "left_anti").select(held.columns)
        rows = kept.unionByName(sync_schema(facts.latest(heirs), held.schema)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            emptied = sorted(set(days) - set(touched_days(rows, EVENT_DATE)))
            loads.record_changes(wh, spec, taken, days, emptied)
            loads.store_fact_days(wh, spec, rows, days)
            for day in emptied:
                wh.clear_partition(spec.name, EVENT_DATE, day)
        finally:
            rows.unpersist()
    loads.refresh_pending(wh, spec)
    return _report(wh, spec, taken, days)


def _report(wh: loads.Warehouse, spec: loads.FactSpec, taken: DataFrame, days: list) -> DataFrame:
    fact = wh.read_partitions(spec.name, EVENT_DATE, days)
    fact = wh.read(spec.name).limit(0) if fact is None else fact
    summary = wh.read_partitions(spec.daily_table, EVENT_DATE, days)
    summary = spec.daily(fact).limit(0) if summary is None else summary.drop(EVENT_DATE)
    left = fact.select(*facts.KEY, F.lit(True).alias("left"))
    return (
        taken.join(left, facts.KEY, "left")
        .groupBy("location_id", day_start("slot").alias("date"))
        .agg(F.count("left").alias("replaced_slots"), F.count_if(F.col("left").isNull()).alias("removed_slots"))
        .join(summary.drop("date_location_id"), ["location_id", "date"], "left")
    )
