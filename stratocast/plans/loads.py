"""Writing and maintaining the star schema in a warehouse folder.

Layout (all Parquet, under one root on shared storage):

- ``raw_weather_actual``, ``raw_weather_forecast``: raw logs, partitioned by
  the load that wrote a row, so a repeated load replaces its own rows.
- ``quarantine_actual``, ``quarantine_forecast``: rejected documents with
  reasons, partitioned likewise.
- ``load_ledger``: per raw log, what each load delivered and which ids it got.
- ``dim_location``: replaced in full; ``dim_datetime``, ``dim_weather_condition``:
  appended, so stored ids never change.
- ``fact_weather_actual``, ``fact_weather_forecast``: partitioned by
  ``event_date`` (UTC day of the slot), sorted by location and slot.  They
  keep their natural key (slot, condition pair) and the winning raw id next
  to the published columns, so later batches can be ranked against them.
- ``fact_daily_temp``, ``fact_daily_forecast``: partitioned by ``event_date``.
- ``fact_weather_actual_changes``, ``fact_weather_forecast_changes``: the
  stations and days that each upsert touched, with a journal of the upserts
  that says how far the daily summary has followed.
- ``withdrawn``: per raw log, the ingestion times whose rows no longer count.
- ``check_report``: the latest evaluation of the declared checks.

A batch load extends the dimensions first, then merges the batch into the
touched day partitions of the fact (newest ingestion wins, ties to the
greater raw id, stored and new rows ranked together), then recomputes the
daily summaries of those days.  Every step is idempotent, so replaying a
batch, or re-running one that failed half way, leaves the same tables.

Loads and midnight jobs can share a warehouse at the same time.  Documents are
parsed and raw rows written side by side; the jobs take turns at each
dimension, and at each fact together with its summary and its checks.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import ntz_literal
from ..operators.checks import Check, ChecksFailed, evaluate, gate
from ..operators.upsert import merge_latest, replace_keys, sync_schema, touched_days
from ..schemas import ACTUAL_FACT_VALUES, RAW_ACTUAL_FIELDS, RAW_FORECAST_FIELDS
from ..session import activate, configure, run_folder
from ..sources import payloads
from ..sources.journal import Journal
from ..sources.tables import Sources, read_table
from ..sources.warehouse import Warehouse
from . import dimensions, facts, quality, summaries
from .ledger import LoadLedger
from .scoring import paired_slots, publish_scores, score_pairs
from .star import StarSchema

EVENT_DATE, WIDE_KEYS = facts.EVENT_DATE, facts.WIDE_KEYS
# Partition column of the raw logs and quarantines: the load that wrote a row.
LOAD_BATCH = "load_batch"
# Partition column of a raw log that is laid out for loading it day by day.
INGESTED_ON = "ingested_on"


@dataclass(frozen=True)
class FactSpec:
    """How one feed becomes its fact table."""

    name: str
    raw_table: str
    raw_id: str
    id_col: str
    candidates: Callable[[DataFrame], DataFrame]
    publish: Callable[[DataFrame], DataFrame]
    daily_table: str
    daily: Callable[..., DataFrame]


ACTUAL = FactSpec(
    name="fact_weather_actual",
    raw_table="raw_weather_actual",
    raw_id="weather_id",
    id_col="weather_id",
    candidates=facts.actual_candidates,
    publish=facts.publish_actual,
    daily_table="fact_daily_temp",
    daily=summaries.daily_temperature,
)
FORECAST = FactSpec(
    name="fact_weather_forecast",
    raw_table="raw_weather_forecast",
    raw_id="forecast_id",
    id_col="forecast_id",
    candidates=facts.forecast_candidates,
    publish=facts.publish_forecast,
    daily_table="fact_daily_forecast",
    daily=summaries.daily_forecast,
)
SPECS = {"actual": ACTUAL, "forecast": FORECAST}
# The raw column whose day is the day of the fact row.
RAW_TIME = {ACTUAL.name: "observation_datetime", FORECAST.name: "forecast_datetime"}


def in_turn(job: Callable) -> Callable:
    """Run a job ``(wh, spec, ...)`` while no other one changes that fact or its daily summary."""

    @functools.wraps(job)
    def run(wh: Warehouse, spec: FactSpec, *args, **kwargs):
        with wh.turn(spec.name):
            return job(wh, spec, *args, **kwargs)

    return run


def new_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A fresh warehouse folder for one run, under the shared checkpoint folder."""
    configure(spark)
    return Warehouse(spark, run_folder(spark, job))


# ---------------------------------------------------------------- dimensions


def extend_dimensions(
    wh: Warehouse, raw_actual: DataFrame | None, raw_forecast: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Append the time slots and condition pairs of a batch that are not yet members.

    New members are numbered above the largest stored id, in time order
    (slots) or code-point order (pairs), nulls last; stored ids never change.
    Re-running with the same batch appends nothing.  The two dimensions are
    extended concurrently (independent Spark jobs).  Returns both full
    dimensions (stored plus new members), ready for key lookups without
    listing the tables again.
    """
    from concurrent.futures import ThreadPoolExecutor

    def time_dimension() -> DataFrame:
        slots = dimensions.slots_of(raw_actual, raw_forecast)
        with wh.turn("dim_datetime"):
            stored = wh.read("dim_datetime")
            return _append_members(wh, "dim_datetime", stored, dimensions.extend_dim_datetime(slots, stored))

    def condition_dimension() -> DataFrame:
        pairs = dimensions.condition_pairs_of(raw_actual, raw_forecast)
        with wh.turn("dim_weather_condition"):
            stored = wh.read("dim_weather_condition")
            return _append_members(wh, "dim_weather_condition", stored, dimensions.extend_dim_condition(pairs, stored))

    with ThreadPoolExecutor(max_workers=2) as pool:
        dt_future = pool.submit(time_dimension)
        cond_future = pool.submit(condition_dimension)
        return dt_future.result(), cond_future.result()


def extend_dimensions_by(wh: Warehouse, spec: FactSpec, raw_batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``extend_dimensions`` for a batch of one feed."""
    return extend_dimensions(wh, *((raw_batch, None) if spec is ACTUAL else (None, raw_batch)))


def _append_members(wh: Warehouse, name: str, stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Append new dimension members (if any) and return the whole stored dimension.

    The new members are computed once (cached and counted in one job) and
    written only when there are some, so batches without new members add
    no files and go on with the ``stored`` ones.  Otherwise the result is read
    back from storage: a recomputation of the new members after the append
    would find none.
    """
    from pyspark import StorageLevel

    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if new.count() == 0:
            return stored if stored is not None else wh.read(name)
        wh.append(name, new.coalesce(1))
    finally:
        new.unpersist()
    return wh.read(name, new.schema if stored is None else stored.schema)


# ---------------------------------------------------------------- facts


def ingested_between(start: dt.datetime, end: dt.datetime) -> Column:
    """True for rows ingested from ``start`` to before ``end``."""
    return (F.col("ingestion_datetime") >= ntz_literal(start)) & (F.col("ingestion_datetime") < ntz_literal(end))


def _withdrawn(spec: FactSpec) -> str:
    return f"withdrawn/{spec.raw_table}"


def withdraw_times(wh: Warehouse, spec: FactSpec, start: dt.datetime, end: dt.datetime) -> None:
    """Remember that a feed's rows ingested from ``start`` to before ``end`` no longer count."""
    times = withdrawn_times(wh, spec)
    new = [start.isoformat(), end.isoformat()]
    if new not in times:
        wh.files.replace(_withdrawn(spec), {"times": [*times, new]})


def withdrawn_times(wh: Warehouse, spec: FactSpec) -> list:
    """The ingestion times (from, before) whose rows no longer count."""
    return (wh.files.read(_withdrawn(spec)) or {"times": []})["times"]


def standing_rows(wh: Warehouse, spec: FactSpec, raw: DataFrame) -> DataFrame:
    """Raw rows without those of withdrawn loads."""
    for times in withdrawn_times(wh, spec):
        withdrawn = ingested_between(*map(dt.datetime.fromisoformat, times))
        raw = raw.where(~F.coalesce(withdrawn, F.lit(False)))
    return raw


def keyed_candidates(wh: Warehouse, spec: FactSpec, raw_batch: DataFrame, dims=None) -> DataFrame:
    """Fact candidates of a batch in the stored wide form, with surrogate keys and event date.

    ``dims`` are the time and condition dimensions when the caller already
    holds them (as returned by ``extend_dimensions``); otherwise they are read.
    """
    return with_keys(wh, spec.candidates(standing_rows(wh, spec, raw_batch)), dims)


def with_keys(wh: Warehouse, candidates: DataFrame, dims=None) -> DataFrame:
    """Candidates in the stored wide form, as ``keyed_candidates`` gives them."""
    dim_datetime, dim_condition = dims or (wh.read("dim_datetime"), wh.read("dim_weather_condition"))
    keyed = facts.attach_keys(candidates, dim_datetime, dim_condition)
    return keyed.select(*WIDE_KEYS, *facts.values(candidates)).withColumn(EVENT_DATE, F.to_date("slot"))


@dataclass(frozen=True)
class ReducedBatch:
    """A batch's own latest row per station and slot, cached, ready to be merged into the fact."""

    rows: DataFrame
    # How many rows each touched day has.
    days: dict[dt.date, int]
    # What had been withdrawn by then.
    withdrawn: list


def reduce_batch(wh: Warehouse, spec: FactSpec, raw_batch: DataFrame) -> ReducedBatch:
    """Reduce a batch to its latest row per (station, slot); this needs neither a turn at the fact nor the dimensions.

    The shuffle hashes on the full key and keeps one row per key on the map
    side, so a busy station's re-fetches never gather in one task.  The rows are
    cached for their uses (the touched days, the merge, the record of changes).
    They get their surrogate keys in the merge: Spark drops cached rows that come
    from a table as soon as that table is written, and other loads go on
    extending the dimensions.
    """
    from pyspark import StorageLevel

    withdrawn = withdrawn_times(wh, spec)
    rows = facts.latest(spec.candidates(standing_rows(wh, spec, raw_batch)))
    rows = rows.withColumn(EVENT_DATE, F.to_date("slot")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = {r[0]: r[1] for r in rows.groupBy(EVENT_DATE).count().collect()}
    except BaseException:
        rows.unpersist()
        raise
    return ReducedBatch(rows, dict(sorted(days.items())), withdrawn)


# A day is merged in slices of about this many bytes, as they are stored.
SLICE_BYTES = 16 * 1024 * 1024
# Roughly what a fact row takes in a file.
ROW_BYTES = 64


@in_turn
def upsert_fact(
    wh: Warehouse, spec: FactSpec, raw_batch: DataFrame, dims=None, record: bool = True,
    reduced: ReducedBatch | None = None,
) -> list:
    """Merge a batch of raw rows into the fact; returns the batch's touched days.

    The stored fact follows the batch's measures and their types, even if the
    batch has no rows (``Warehouse.follow_columns``).  With ``record``, the
    touched stations and days are recorded for the daily summary.

    ``reduced`` is the batch as ``reduce_batch`` gives it, if the caller has it
    already; it is made again if loads were withdrawn since.  Of the stored fact
    only the touched days are listed and read.  Stored and new rows meet in one
    shuffle by day and slice of a day, which also serves the write.
    """
    from concurrent.futures import ThreadPoolExecutor

    if reduced is not None and reduced.withdrawn != withdrawn_times(wh, spec):
        reduced.rows.unpersist()
        reduced = None
    reduced = reduced or reduce_batch(wh, spec, raw_batch)
    days = list(reduced.days)
    try:
        keyed = with_keys(wh, reduced.rows, dims)
        wh.follow_columns(spec.name, keyed.schema)
        if not days:
            return days
        stored = wh.read_partitions(spec.name, EVENT_DATE, days)
        largest = max(reduced.days.values()) * ROW_BYTES + max(wh.partition_bytes(spec.name, EVENT_DATE, days))
        merged = merge_latest(stored, keyed, facts.KEY, facts.newest_first(), EVENT_DATE, 1 + largest // SLICE_BYTES, days)
        with ThreadPoolExecutor(max_workers=1) as beside:
            change = beside.submit(write_change, wh, spec, reduced.rows) if record else None
            store_fact_days(wh, spec, merged.select(*keyed.columns), days, clustered=True)
        if change is not None:
            enter_change(wh, spec, change.result(), days)
    finally:
        reduced.rows.unpersist()
    return days


@in_turn
def upsert_fact_replacing(wh: Warehouse, spec: FactSpec, raw_batch: DataFrame) -> DataFrame:
    """Plain upsert of a batch built on its own: stored rows whose key is in the batch are replaced.

    The batch is first reduced to its own latest row per key; only the day
    partitions it touches are rewritten.  Replaying the batch gives the
    same partitions again.
    """
    from ..operators.dedup import latest_per_key

    keyed = latest_per_key(keyed_candidates(wh, spec, raw_batch), facts.KEY, facts.newest_first())
    wh.follow_columns(spec.name, keyed.schema)
    days = touched_days(keyed, EVENT_DATE)
    merged = replace_keys(wh.read_partitions(spec.name, EVENT_DATE, days), keyed, facts.KEY, EVENT_DATE, days=days)
    store_fact_days(wh, spec, merged.select(*keyed.columns), days)
    return days


def store_fact_days(wh: Warehouse, spec: FactSpec, rows: DataFrame, days: list, clustered: bool = False) -> None:
    """Replace the day partitions that ``rows`` holds, and note that these days have to be counted again."""
    wh.overwrite_partitions(spec.name, rows, EVENT_DATE, sort_by=["location_id", "slot"], clustered=clustered)
    known = wh.files.read(f"row_counts/{spec.name}")
    if known is not None:
        due = sorted({*known["due"], *map(str, days)})
        wh.files.replace(f"row_counts/{spec.name}", known | {"due": due})


@in_turn
def fact_rows(wh: Warehouse, spec: FactSpec) -> int:
    """The number of rows in a stored fact, counting only the days that were written since the last count."""
    name = f"row_counts/{spec.name}"
    known = wh.files.read(name)
    table = wh.read(spec.name) if known is None else wh.read_partitions(spec.name, EVENT_DATE, known["due"])
    rows = {} if known is None else {day: n for day, n in known["rows"].items() if day not in known["due"]}
    if table is not None:
        rows |= {str(r[0]): r[1] for r in table.groupBy(EVENT_DATE).count().collect()}
        wh.files.replace(name, {"rows": rows, "due": []})
    return sum(rows.values())


@in_turn
def sync_fact_schema(wh: Warehouse, spec: FactSpec, batch_wide: DataFrame) -> None:
    """Incremental load of a fact batch whose columns differ from the stored fact.

    The stored fact follows the batch: new columns hold NULL in stored rows
    (no backfill), dropped columns disappear, kept columns take the batch's
    type.  Stored and new rows are then merged (newest wins) and the whole
    table is rewritten, since every partition's schema changes.  The merged
    rows are staged under a new name first, so the table is never read and
    replaced by the same job.
    """
    stored = wh.read(spec.name)
    batch = batch_wide.withColumn(EVENT_DATE, F.to_date("slot"))
    from ..operators.dedup import latest_per_key

    merged = batch if stored is None else sync_schema(stored, batch.schema).unionByName(batch)
    merged = latest_per_key(merged, facts.KEY, facts.newest_first())
    staged = f"{spec.name}_staged"
    wh.overwrite(staged, merged, partition_by=EVENT_DATE, sort_by=["location_id", "slot"])
    wh.overwrite(spec.name, wh.read(staged), partition_by=EVENT_DATE, sort_by=["location_id", "slot"])


@in_turn
def refresh_daily_strict(wh: Warehouse, spec: FactSpec) -> None:
    """Strict mode: add only days later than the newest stored day; stored days stay frozen."""
    fact = wh.read(spec.name)
    stored = wh.read(spec.daily_table)
    daily = spec.daily(fact)
    if stored is not None:
        mark = stored.agg(F.max("date")).first()[0]
        if mark is not None:
            daily = daily.where(F.col("date") > ntz_literal(mark))
    # The new days have no partition yet, so writing theirs leaves all stored days alone.
    wh.overwrite_partitions(spec.daily_table, daily.withColumn(EVENT_DATE, F.to_date("date")), EVENT_DATE,
                            sort_by=["location_id"])


def record_changes(wh: Warehouse, spec: FactSpec, rows: DataFrame, days: list, emptied: Sequence = ()) -> None:
    """Record the stations and days of changed fact rows, as one entry of the fact's journal of changes.

    ``emptied`` are those of the days that have no fact row left.

    The entry appears once its rows are written, so a reader finds it whole or
    not at all.
    """
    enter_change(wh, spec, write_change(wh, spec, rows), days, emptied)


def write_change(wh: Warehouse, spec: FactSpec, rows: DataFrame) -> str:
    """Write the stations and days of changed fact rows; no reader minds them before ``enter_change``."""
    change = f"c{uuid.uuid4().hex}"
    wh.replace_partition(f"{spec.name}_changes", rows.select("location_id", EVENT_DATE).distinct(), "change", change)
    return change


def enter_change(wh: Warehouse, spec: FactSpec, change: str, days: list, emptied: Sequence = ()) -> None:
    """Add written changes to the fact's journal."""
    entry = {"change": change, "days": [str(d) for d in days], "emptied": [str(d) for d in emptied]}
    _changes(wh, spec).add(lambda _: entry)


def _changes(wh: Warehouse, spec: FactSpec) -> Journal:
    return Journal(wh.files, f"changes/{spec.name}")


@in_turn
def refresh_pending(wh: Warehouse, spec: FactSpec, run: dt.datetime | None = None) -> list:
    """Midnight job: rewrite the daily summary of every station and day that changed since the last run.

    The run finds its own work: it reads the entries of the journal that no run
    has followed yet, and records afterwards how far it came.  A run that fails
    leaves its entries to the next one, and what a load adds meanwhile has a
    higher number and waits as well.  Summaries of other stations stay as they
    are.  With ``run``, the written rows are also kept in ``<summary>_runs``
    under that time, with the number of slots behind each.  Returns the days.
    """
    from concurrent.futures import ThreadPoolExecutor

    journal, progress = _changes(wh, spec), f"changes/{spec.name}_summarised"
    done, last = (wh.files.read(progress) or {"upto": 0})["upto"], journal.last()
    entries = [journal.entry(n) for n in range(done + 1, last + 1)]
    days = sorted({dt.date.fromisoformat(d) for e in entries for d in e["days"]})
    # Writing partitions only replaces those that have rows, so emptied days are cleared first.
    for day in sorted({d for e in entries for d in e.get("emptied", ())}):
        wh.clear_partition(spec.daily_table, EVENT_DATE, day)
    if days:
        fact = wh.read_partitions(spec.name, EVENT_DATE, days)
        keys = wh.read_partitions(f"{spec.name}_changes", "change", [e["change"] for e in entries],
                                  fact.select("location_id", EVENT_DATE).schema if fact is not None else None)
        keys = keys.select("location_id", EVENT_DATE).distinct()
        new = spec.daily(fact.join(keys, ["location_id", EVENT_DATE], "left_semi"), run is not None)
        new = new.withColumn(EVENT_DATE, F.to_date("date"))
        stored = wh.read_partitions(spec.daily_table, EVENT_DATE, days)
        kept = stored.join(keys, ["location_id", EVENT_DATE], "left_anti") if stored is not None else None
        new = new.persist()
        try:
            with ThreadPoolExecutor(max_workers=1) as beside:
                written = None
                if run is not None:
                    rows, name = new.withColumn("run_date", ntz_literal(run)), f"at-{run:%Y-%m-%dT%H.%M.%S}"
                    written = beside.submit(wh.replace_partition, f"{spec.daily_table}_runs", rows, "run", name)
                summaries_now = new.drop("slots")
                if kept is not None:
                    summaries_now = kept.unionByName(summaries_now)
                # A day has one row for each station, so each day is a task and a file of its own.
                wh.overwrite_partitions(spec.daily_table, summaries_now.repartition(len(days), EVENT_DATE), EVENT_DATE,
                                        sort_by=["location_id"], clustered=True)
            if written is not None:
                written.result()
        finally:
            new.unpersist()
    if last > done:
        wh.files.replace(progress, {"upto": last})
    return days


def load_raw_batch(
    wh: Warehouse, spec: FactSpec, raw_batch: DataFrame, daily: str | None = "touched", dims=None,
    reduced: ReducedBatch | None = None,
) -> list:
    """One incremental load of raw rows: dimensions, then the fact, then the daily summary.

    ``daily`` is ``"touched"`` (recompute every day the batch touched),
    ``"strict"`` (only add days after the newest stored one) or None (leave
    the summary to its own job, ``refresh_pending``).  ``dims`` are the
    dimensions if they have been extended by the batch already, and ``reduced``
    is the batch if it has been reduced.
    """
    dims = dims or extend_dimensions_by(wh, spec, raw_batch)
    days = upsert_fact(wh, spec, raw_batch, dims, record=daily != "strict", reduced=reduced)
    if daily == "strict":
        refresh_daily_strict(wh, spec)
    elif daily == "touched":
        refresh_pending(wh, spec)
    return days


@in_turn
def load_gated(wh: Warehouse, spec: FactSpec, raw_batch: DataFrame | None, checks: list[Check]) -> list[dict]:
    """Load raw rows into the fact, and bring the daily summary up to date only if the checks pass.

    The checks see the whole stored models.  After a failure the summary stays
    as it is and its days stay recorded, so the next run that passes fills
    them in, even without new rows (``raw_batch`` None).  Returns the report:
    one row per check with its number of failures.
    """
    if raw_batch is not None:
        load_raw_batch(wh, spec, raw_batch, daily=None)
    models = published(wh, names={c.model for c in checks})
    rows = store_report(wh, evaluate(applicable(checks, models), models))
    try:
        gate(rows, checks)
    except ChecksFailed:
        return rows
    refresh_pending(wh, spec)
    return rows


# ---------------------------------------------------------------- published views of a warehouse


def published(wh: Warehouse, days: list | None = None, names: set[str] | None = None) -> dict[str, DataFrame]:
    """Stored models in their published columns (views are derived on read).

    With ``days`` (a list of ``event_date`` values), the facts and daily
    tables hold only those day partitions.  ``names`` limits which models
    are read (dimensions are always included); tables not needed are not
    even listed.
    """
    def wanted(name: str) -> bool:
        return names is None or name in names or name.startswith("dim_")

    def read(name: str) -> DataFrame | None:
        if days is not None and name in (ACTUAL.name, FORECAST.name, *DAILY_TABLES):
            return wh.read_partitions(name, EVENT_DATE, days)
        return wh.read(name)

    out: dict[str, DataFrame] = {}
    dim_location = read("dim_location")
    dim_datetime = read("dim_datetime")
    dim_condition = read("dim_weather_condition")
    needs_actual = any(wanted(n) for n in (ACTUAL.name, "feature_rolling_avg", "vw_actual_vs_forecast"))
    needs_forecast = any(wanted(n) for n in (FORECAST.name, "vw_actual_vs_forecast"))
    actual = read(ACTUAL.name) if needs_actual else None
    forecast = read(FORECAST.name) if needs_forecast else None
    if dim_location is not None:
        out["dim_location"] = dim_location
    if dim_datetime is not None:
        out["dim_datetime"] = dim_datetime.select(*dimensions.DATETIME_COLUMNS)
    if dim_condition is not None:
        out["dim_weather_condition"] = dim_condition.select(*dimensions.CONDITION_COLUMNS)
    if actual is not None:
        if wanted(ACTUAL.name):
            out[ACTUAL.name] = ACTUAL.publish(actual)
        if wanted("feature_rolling_avg"):
            out["feature_rolling_avg"] = summaries.feature_rolling_avg(actual, dim_datetime)
    if forecast is not None and wanted(FORECAST.name):
        out[FORECAST.name] = FORECAST.publish(forecast)
    for spec in (ACTUAL, FORECAST):
        if wanted(spec.daily_table):
            daily = read(spec.daily_table)
            if daily is not None:
                out[spec.daily_table] = daily.drop(EVENT_DATE)
    if (actual is not None and forecast is not None and dim_location is not None
            and wanted("vw_actual_vs_forecast")):
        out["vw_actual_vs_forecast"] = publish_scores(score_pairs(paired_slots(actual, forecast), dim_location))
    return out


DAILY_TABLES = ("fact_daily_temp", "fact_daily_forecast")


def natural_fact(wh: Warehouse, spec: FactSpec) -> DataFrame:
    """The stored fact by natural key: slot and condition pair in place of surrogate ids."""
    return facts.natural(wh.read(spec.name))


def facts_by_meaning(wh: Warehouse) -> DataFrame:
    """The stored facts as (feed, station, slot, condition pair, temperature, ingestion time).

    Slot and condition pair are looked up in the dimensions by the rows'
    surrogate ids, so they show what a reader of the star schema sees.
    """
    slots = wh.read("dim_datetime").select("datetime_id", F.col("date").alias("slot"))
    conditions = wh.read("dim_weather_condition").select("condition_id", "condition", "description")
    columns = ["location_id", "slot", "condition", "description", "temp", "ingestion_datetime"]
    feeds = [
        wh.read(spec.name).drop("slot", "condition", "description").join(slots, "datetime_id", "left")
        .join(conditions, "condition_id", "left").select(F.lit(feed).alias("feed"), *columns)
        for feed, spec in SPECS.items() if wh.exists(spec.name)
    ]
    return functools.reduce(DataFrame.unionByName, feeds)


def run_checks(
    wh: Warehouse, only: set[str] | None = None, days: list | None = None, severities: Mapping[str, str] | None = None
) -> list:
    """Evaluate the declared checks on the stored models, store the report, and gate on it.

    ``only`` limits the checks to the named models.  ``days`` further limits
    a fact to the day partitions a load touched: a fact key determines its
    day, so uniqueness and every other fact check can only have changed
    there, and the checks read the batch's days rather than the history.
    ``severities`` says which checks block, where that differs from what is
    declared (``quality.with_severities``).
    Returns the failing non-blocking rows; raises ``ChecksFailed`` when a
    blocking check fails, so the caller's downstream steps do not run.
    """
    models = published(wh, days, only)
    declared = quality.with_severities(quality.declared_checks(), severities)
    checks = applicable([c for c in declared if only is None or c.model in only], models)
    with derived_views_cached(models):
        rows = store_report(wh, evaluate(checks, models))
    return gate(rows, checks)


def applicable(checks: list[Check], models: Mapping[str, DataFrame]) -> list[Check]:
    """The checks whose tables are there, and whose column a feed hasn't dropped."""
    return [
        c
        for c in checks
        if c.model in models and (c.parent is None or c.parent in models)
        and (c.expression or c.column_name in models[c.model].columns)
    ]


def check_grown_dimensions(wh: Warehouse, severities: Mapping[str, str] | None = None) -> list:
    """``run_checks`` on the dimensions that a load extends, before its fact rows refer to them."""
    return run_checks(wh, {"dim_datetime", "dim_weather_condition"}, severities=severities)


def store_report(wh: Warehouse, report: DataFrame) -> list[dict]:
    """Evaluate a check report (one row per check, a bounded list) and store it in ``check_report``.

    The table keeps the latest result of every check, so a run of some
    checks leaves the results of the others.  The report is collected rather
    than coalesced into one partition, so the checks' final aggregates keep
    running in parallel.
    """
    rows = [r.asDict() for r in report.collect()]
    name = lambda r: (r["model"], r["test"], r["column_name"])
    with wh.turn("check_report"):
        stored, new = wh.read("check_report"), {name(r) for r in rows}
        others = [r.asDict() for r in stored.collect()] if stored is not None else []
        latest = [r for r in others if name(r) not in new] + rows
        wh.overwrite("check_report", wh.spark.createDataFrame(latest, report.schema).coalesce(1))
    return rows


# The view that has declared checks.
VIEW_MODELS = ("feature_rolling_avg",)


class derived_views_cached:
    """Keep the view models (derived on read) cached while several checks read them."""

    def __init__(self, models: dict[str, DataFrame]):
        self.models = models

    def __enter__(self):
        from concurrent.futures import ThreadPoolExecutor

        names = [name for name in VIEW_MODELS if name in self.models]
        for name in names:
            self.models[name] = self.models[name].persist()
        # Materialise the caches before the checks run, so their concurrent branches share them.
        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            list(pool.map(lambda name: self.models[name].count(), names))
        return self.models

    def __exit__(self, *exc):
        for name in VIEW_MODELS:
            if name in self.models:
                self.models[name].unpersist()
        return False


# ---------------------------------------------------------------- full build


def write_star(wh: Warehouse, star: StarSchema, count_views: bool = True) -> dict[str, int]:
    """Write every model of a build from nothing; dimensions before the facts that use them.

    Staging models and the two views are registered as temporary views
    over their inputs; dimensions, facts and daily summaries are written as
    tables.  Returns the row count of every model: written tables are
    counted from their Parquet footers, views by running them.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write_fact(spec: FactSpec, wide: DataFrame) -> None:
        fact = wide.select(*WIDE_KEYS, *facts.values(wide)).withColumn(EVENT_DATE, F.to_date("slot"))
        wh.overwrite(spec.name, fact, partition_by=EVENT_DATE, sort_by=["location_id", "slot"], ranged=False)

    def write_daily(spec: FactSpec) -> None:
        daily = spec.daily(wh.read(spec.name)).withColumn(EVENT_DATE, F.to_date("date"))
        wh.overwrite(spec.daily_table, daily, partition_by=EVENT_DATE, sort_by=["location_id"], ranged=False)

    tables = ["dim_location", "dim_datetime", "dim_weather_condition", ACTUAL.name, FORECAST.name,
              ACTUAL.daily_table, FORECAST.daily_table]
    # Independent writes run as concurrent Spark jobs; each group waits for the one it reads from.
    with ThreadPoolExecutor(max_workers=4) as pool:
        dims = [("dim_location", star.dim_location), ("dim_datetime", star.dim_datetime),
                ("dim_weather_condition", star.dim_weather_condition)]
        list(pool.map(lambda item: wh.overwrite(*item), dims))
        list(pool.map(lambda item: write_fact(*item), ((ACTUAL, star.actual_wide), (FORECAST, star.forecast_wide))))
        list(pool.map(write_daily, (ACTUAL, FORECAST)))
        counts: dict[str, int] = dict(zip(tables, pool.map(lambda name: wh.read(name).count(), tables)))
    if not count_views:
        return counts
    views = {
        "stg_location": star.stg_location,
        "stg_weather_actual": star.stg_weather_actual,
        "stg_weather_forecast": star.stg_weather_forecast,
    }
    stored = published(wh)
    views["feature_rolling_avg"] = stored["feature_rolling_avg"]
    views["vw_actual_vs_forecast"] = stored["vw_actual_vs_forecast"]
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts.update(zip(views, pool.map(lambda view: view.count(), views.values())))
    return counts


MODEL_ORDER = [
    "stg_location", "stg_weather_actual", "stg_weather_forecast", "dim_location", "dim_datetime",
    "dim_weather_condition", "fact_weather_actual", "fact_weather_forecast", "fact_daily_temp",
    "fact_daily_forecast", "feature_rolling_avg", "vw_actual_vs_forecast",
]


def build_star(
    spark: SparkSession, folder: str, wh: Warehouse | None = None, count_views: bool = True
) -> tuple[Warehouse, dict[str, int]]:
    """Build every model from the source tables of ``folder`` into a (new) warehouse."""
    wh = wh or new_warehouse(spark, "star")
    star = StarSchema.from_folder(spark, folder)
    for spec in (ACTUAL, FORECAST):
        star.sources.replace(spec.raw_table, standing_rows(wh, spec, star.sources.table(spec.raw_table)))
    counts = write_star(wh, star, count_views)
    return wh, counts


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Full build from nothing, then every declared check; one row per model with its row count.

    Check failures are stored in the warehouse's ``check_report`` and do
    not stop the build's own result.
    """
    wh, counts = build_star(spark, folder)
    try:
        run_checks(wh)
    except ChecksFailed:
        pass
    return spark.createDataFrame([(m, counts[m]) for m in MODEL_ORDER], "model string, rows bigint")


def check_suite_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check on the built star schema, failures per check (passing checks included)."""
    wh, _ = build_star(spark, folder, count_views=False)
    models = published(wh)
    with derived_views_cached(models):
        store_report(wh, quality.check_report(models))
    return wh.read("check_report")


# ---------------------------------------------------------------- station list


def load_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the station list with its declared schema, write the staged and published tables, check them."""
    wh = new_warehouse(spark, "locations")
    locations = read_table(spark, folder, "locations")
    wh.overwrite("stg_location", locations)
    wh.overwrite("dim_location", wh.read("stg_location"))
    dim = wh.read("dim_location")
    checks = [Check("dim_location", "unique", "location_id")] + [
        Check("dim_location", "not_null", c, severity="warn")
        for c in ("country_code", "city_name", "latitude", "longitude")
    ]
    rows = store_report(wh, evaluate(checks, {"dim_location": dim}))
    try:
        gate(rows, checks)
    except ChecksFailed:
        # Reported in the warehouse's check report; the tables stay as written.
        pass
    return dim


# ---------------------------------------------------------------- day-partitioned fact


def write_fact_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write the observation fact partitioned by event date, sorted by location and slot; read it back."""
    wh = new_warehouse(spark, "fact-by-day")
    fact = StarSchema.from_folder(spark, folder).actual_latest
    columns = ["location_id", "slot", "condition", "description", *ACTUAL_FACT_VALUES]
    wh.overwrite(ACTUAL.name, fact.select(*columns).withColumn(EVENT_DATE, F.to_date("slot")),
                 partition_by=EVENT_DATE, sort_by=["location_id", "slot"])
    return wh.read(ACTUAL.name).select(*columns, EVENT_DATE)


# ---------------------------------------------------------------- hourly and daily document loads


def store_raw_log(wh: Warehouse, spec: FactSpec, raw: DataFrame, load: str = "initial") -> None:
    """Take over rows that already have their raw ids as one load of the raw log."""
    seen = Observation("taken over")
    largest, rows = F.max(spec.raw_id).alias("last_id"), F.count(F.lit(1)).alias("rows")
    wh.replace_partition(spec.raw_table, raw.observe(seen, largest, rows), LOAD_BATCH, load)
    ledger, found = LoadLedger(wh, spec.raw_table, spec.raw_id), seen.get
    counts = {"payloads": 0, "rejected": 0, "accepted": found["rows"]}
    ledger.close(ledger.open(load, f"{found['rows']}-{found['last_id']}", counts, found["last_id"] or 0))


def bootstrap(spark: SparkSession, folder: str, wh: Warehouse) -> Warehouse:
    """Stored state: the raw logs of ``folder`` and the star schema built from them."""
    sources = Sources(spark, folder)
    for spec in (ACTUAL, FORECAST):
        store_raw_log(wh, spec, sources.table(spec.raw_table))
    build_star(spark, folder, wh, count_views=False)
    return wh


def with_raw_ids(raw_id: str, flat: DataFrame, first: int, rows_by_task: dict[int, int]) -> DataFrame:
    """Number rows from ``first`` on, in the order of their partitions and within them.

    ``rows_by_task`` has the number of rows in each partition, so each knows
    where its ids start, and no sort or single task is needed.
    """
    starts, at = [], first
    for task in sorted(rows_by_task):
        starts.append((task, at))
        at += rows_by_task[task]
    # One row per task of the load.
    table = F.broadcast(flat.sparkSession.createDataFrame(starts, "_task int, _start long"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = flat.withColumns({"_task": F.spark_partition_id(), "_place": place}).join(table, "_task")
    return placed.select((F.col("_start") + F.col("_place")).alias(raw_id), *flat.columns)


def append_documents(
    wh: Warehouse, spec: FactSpec, landed: DataFrame, load: str | None = None, keep: Sequence[str] = (),
    ordered: bool = False,
) -> tuple[str, dict[str, int]]:
    """Validate and flatten landed documents into the raw log and the quarantine of their feed.

    Batch loads and streams write both tables the same way: each load has a
    partition of its own, which a repeated load replaces, so no row is
    written twice.  Without a name for the load, one is made from its
    documents.  The load ledger gives the raw ids: above those of all other
    loads for new documents, and the same as before for a load that delivers
    the same documents again, whose stored rows are then left alone.  ``keep``
    names further columns of the landed rows that both tables carry along.

    Of one station's documents with the same ingestion time, the greater text
    gets the greater id, however the rows were dealt; ``ordered`` documents
    keep the order in which they come.  Returns the load's name and the numbers of landed, rejected and accepted rows.
    """
    feed = "actual" if spec is ACTUAL else "forecast"
    parse = payloads.parse_actual if spec is ACTUAL else payloads.parse_forecast
    flatten = payloads.flatten_parsed_actual if spec is ACTUAL else payloads.flatten_parsed_forecast
    each = F.lit(1) if spec is ACTUAL else F.size("_steps")
    activate(landed.sparkSession)
    if not ordered:
        landed = landed.repartition("location_id", "ingestion_datetime").sortWithinPartitions("payload")
    parsed = parse(landed).persist()
    try:
        digest = F.sum(F.xxhash64("location_id", "payload", "ingestion_datetime", *keep).cast("decimal(38,0)"))
        by_task = (
            parsed.withColumn("_task", F.spark_partition_id())
            .groupBy("_task")
            .agg(F.count("*").alias("rows"), F.count("reason").alias("rejected"), digest.alias("content"),
                 F.coalesce(F.sum(F.when(F.col("reason").isNull(), each)), F.lit(0)).alias("accepted"))
            .collect()
        )
        counts = {"payloads": sum(r.rows for r in by_task), "rejected": sum(r.rejected for r in by_task),
                  "accepted": sum(r.accepted for r in by_task)}
        content = f"{counts['payloads']}-{sum(int(r.content) for r in by_task)}"
        load = load or f"documents-{content}"
        ledger = LoadLedger(wh, spec.raw_table, spec.raw_id)
        entry = ledger.open(load, content, counts)
        if not entry["stored"]:
            wh.replace_partition(f"quarantine_{feed}", payloads.quarantine(parsed, keep), LOAD_BATCH, load)
            raw = with_raw_ids(spec.raw_id, flatten(parsed, keep), entry["first_id"], {r["_task"]: r.accepted for r in by_task})
            wh.replace_partition(spec.raw_table, raw, LOAD_BATCH, load)
            ledger.close(entry)
        return load, counts
    finally:
        parsed.unpersist()


def load_documents(
    wh: Warehouse,
    spec: FactSpec,
    landed: DataFrame,
    raise_on_block: bool = True,
    load: str | None = None,
    severities: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
    ordered: bool = False,
) -> dict[str, int]:
    """Load landed documents: quarantine, raw log, dimensions and their checks, fact upsert and its checks, summary.

    Returns the row count of each step.  When a blocking check fails, the
    steps after it don't run and ``ChecksFailed`` is raised (after the
    counts are taken) unless ``raise_on_block`` is false; ``severities``
    says which checks block, as in ``run_checks``.  After a failure in a
    dimension the fact is as it was: mend the dimension and run the load
    again, which replaces its own raw rows.  After a failure in the fact the
    load's days stay recorded, and the next load that passes, or
    ``refresh_pending``, brings their summary up to date.
    """
    load, counts = append_documents(wh, spec, landed, load, keep, ordered)
    blocked = None
    if counts["accepted"]:
        batch = wh.read_partitions(spec.raw_table, LOAD_BATCH, [load])
        dims = extend_dimensions(wh, batch if spec is ACTUAL else None, batch if spec is FORECAST else None)
        try:
            check_grown_dimensions(wh, severities)
            with wh.turn(spec.name):
                days = upsert_fact(wh, spec, batch, dims)
                run_checks(wh, only={spec.name}, days=days, severities=severities)
                refresh_pending(wh, spec)
        except ChecksFailed as failure:
            blocked = failure
    counts |= {"raw": LoadLedger(wh, spec.raw_table, spec.raw_id).rows(), "fact": fact_rows(wh, spec)}
    if blocked is not None and raise_on_block:
        raise blocked
    return counts


def load_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly observation load of the landed documents of ``folder`` onto the star built from its raw logs."""
    wh = bootstrap(spark, folder, new_warehouse(spark, "load-actuals"))
    load_documents_ungated(wh, ACTUAL, read_table(spark, folder, "actual_payloads"))
    return natural_fact(wh, ACTUAL)


def load_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily forecast load of the landed forecast documents onto the star built from the raw logs."""
    wh = bootstrap(spark, folder, new_warehouse(spark, "load-forecasts"))
    load_documents_ungated(wh, FORECAST, read_table(spark, folder, "forecast_payloads"))
    return natural_fact(wh, FORECAST)


def load_documents_ungated(wh: Warehouse, spec: FactSpec, landed: DataFrame) -> dict[str, int]:
    """``load_documents``, reporting a blocking check failure instead of raising it.

    The failing checks stay in the warehouse's ``check_report``; the
    downstream daily summary is then left as it was.
    """
    return load_documents(wh, spec, landed, raise_on_block=False)


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records passing each step of one observation load, as (step, rows)."""
    wh = bootstrap(spark, folder, new_warehouse(spark, "load-counts"))
    counts = load_documents(wh, ACTUAL, read_table(spark, folder, "actual_payloads"), raise_on_block=False)
    steps = ["payloads", "rejected", "accepted", "raw", "fact"]
    return spark.createDataFrame([(s, int(counts[s])) for s in steps], "step string, rows bigint")


# ---------------------------------------------------------------- backfills in daily batches


def replay_batches(wh: Warehouse, spec: FactSpec, raw: DataFrame, midnight: bool = False) -> Warehouse:
    """Load a raw log in batches of one UTC ingestion day each, in day order.

    With ``midnight``, the midnight job runs after each day and brings the daily
    summary up to date (``refresh_pending``).

    The log is first laid out by day, so that it is read once and not once a
    batch.  While a day's rows enter the fact, the dimensions are extended by
    the next day, and its rows are reduced to the latest of each slot.

    Each finished day is recorded in ``<fact>_batches``; a restarted backfill
    skips recorded days and re-runs an unfinished one, which is safe since
    every step of a batch load is idempotent.  The list of days is bounded
    by the time span of the log.
    """
    from concurrent.futures import ThreadPoolExecutor

    log_name, by_day = f"{spec.name}_batches", f"{spec.raw_table}_by_day"
    done_log = wh.read(log_name)
    done = sorted(r[0] for r in done_log.collect()) if done_log is not None else []
    raw = raw.withColumn(INGESTED_ON, F.to_date("ingestion_datetime")).where(~F.col(INGESTED_ON).isin(done))
    wh.overwrite(by_day, raw, partition_by=INGESTED_ON, sort_by=["location_id"])
    stored = wh.read(by_day)
    days = touched_days(stored, INGESTED_ON) if stored is not None else []

    def prepare(day: dt.date) -> tuple:
        batch = wh.read_partitions(by_day, INGESTED_ON, [day], stored.drop(INGESTED_ON).schema).drop(INGESTED_ON)
        with ThreadPoolExecutor(max_workers=1) as beside:
            reduced = beside.submit(reduce_batch, wh, spec, batch)
            dims = extend_dimensions_by(wh, spec, batch)
            return batch, dims, reduced.result()

    with ThreadPoolExecutor(max_workers=1) as ahead, ThreadPoolExecutor(max_workers=1) as log:
        following, recorded = ahead.submit(prepare, days[0]) if days else None, []
        try:
            for day, next_day in zip(days, [*days[1:], None]):
                batch, dims, reduced = following.result()
                following = ahead.submit(prepare, next_day) if next_day is not None else None
                # Observation loads leave the daily summary to its midnight job; forecast loads refresh it.
                daily = "touched" if spec is FORECAST and not midnight else None
                load_raw_batch(wh, spec, batch, daily, dims, reduced)
                if midnight:
                    refresh_pending(wh, spec, run=dt.datetime.combine(day, dt.time()))
                recorded.append(log.submit(wh.append, log_name, wh.spark.createDataFrame([(day,)], "day date")))
        finally:
            if following is not None and following.exception() is None:
                following.result()[2].rows.unpersist()
        for record in recorded:
            record.result()
    return wh


def replay_actual_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the observation fact from its raw log, one ingestion day per batch."""
    wh = new_warehouse(spark, "replay-actual")
    replay_batches(wh, ACTUAL, read_table(spark, folder, "raw_weather_actual"))
    return natural_fact(wh, ACTUAL)


def nightly_summary_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What the midnight job writes in each night of a backfill: the summaries that the day's load touched."""
    wh = new_warehouse(spark, "nightly-summaries")
    replay_batches(wh, ACTUAL, read_table(spark, folder, "raw_weather_actual"), midnight=True)
    columns = ["run_date", "location_id", "date", "slots", "avg_temp", "min_temp", "max_temp"]
    return wh.read(f"{ACTUAL.daily_table}_runs").select(columns)


def replay_forecast_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the forecast fact from its raw log, one ingestion day per batch."""
    wh = new_warehouse(spark, "replay-forecast")
    replay_batches(wh, FORECAST, read_table(spark, folder, "raw_weather_forecast"))
    return natural_fact(wh, FORECAST)


def datetime_ids_by_load_order(raw_actual: DataFrame, raw_forecast: DataFrame) -> DataFrame:
    """Time-dimension ids as daily loads of both logs would issue them, computed in one pass.

    Loading batch by batch numbers each batch's new slots in time order
    above the largest stored id, so a slot's id is its rank by (first batch
    that holds it, time, nulls last).  The window runs over distinct slots
    only, a set bounded by the time span (48 a day).
    """
    from ..functions import half_hour_slot

    first = (
        raw_actual.select(half_hour_slot("observation_datetime").alias("date"), "ingestion_datetime")
        .unionByName(raw_forecast.select(half_hour_slot("forecast_datetime").alias("date"), "ingestion_datetime"))
        .groupBy("date")
        .agg(F.min(F.to_date("ingestion_datetime")).alias("_batch"))
    )
    order = Window.orderBy(F.col("_batch").asc(), F.col("date").asc_nulls_last())
    return first.select("date", F.row_number().over(order).cast("bigint").alias("datetime_id"))


def dim_datetime_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension as grown by daily loads of both raw logs, in ingestion-day order."""
    configure(spark)
    sources = Sources(spark, folder)
    return datetime_ids_by_load_order(sources.raw_actual, sources.raw_forecast)
