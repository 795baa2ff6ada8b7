"""Backfills read their log once, and small batches take few tasks and files.

The readings are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from stratocast.operators.upsert import merge_latest
from stratocast.plans import facts, loads
from stratocast.schemas import RAW_ACTUAL, RAW_ACTUAL_FIELDS
from stratocast.session import configure
from stratocast.sources.warehouse import Warehouse


def _log(spark, days):
    names = [n for n, _ in RAW_ACTUAL_FIELDS]
    rows = []
    for i in range(days):
        at = dt.datetime(2025, 3, 1 + i, 10)
        # Each day also fetches the slot of the day before once more.
        for observed, temp in ((at, 10.0 + i), (at - dt.timedelta(days=1), 50.0 + i)):
            row = {"weather_id": len(rows) + 1, "location_id": 1, "weather_type": "Clear", "weather_description": "sky",
                   "temp": temp, "temp_min": temp, "temp_max": temp, "observation_datetime": observed,
                   "ingestion_datetime": at + dt.timedelta(minutes=1)}
            rows.append(tuple(row.get(n) for n in names))
    return spark.createDataFrame(rows, RAW_ACTUAL)


def test_backfill_reads_the_log_a_fixed_number_of_times(spark, tmp_path):
    log, seen = _log(spark, 3), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    wh = loads.replay_batches(Warehouse(spark, str(tmp_path)), loads.ACTUAL, log.mapInArrow(counted, log.schema), midnight=True)
    # Once to find even ranges and once to lay the rows out, however many days there are.
    assert seen.value <= 2 * 6
    fact = {r.slot.day: r.temp for r in loads.natural_fact(wh, loads.ACTUAL).collect()}
    assert fact == {28: 50.0, 1: 51.0, 2: 52.0, 3: 12.0}
    runs = {(r.run_date.day, r.date.day): r.avg_temp for r in wh.read("fact_daily_temp_runs").collect()}
    assert runs == {(1, 28): 50, (1, 1): 10, (2, 1): 51, (2, 2): 11, (3, 2): 52, (3, 3): 12}


def test_small_cached_tables_take_few_partitions(spark):
    configure(spark)
    cached = spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count().persist()
    try:
        assert cached.count() == 100
        assert cached.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        cached.unpersist()


def test_merge_in_slices_takes_one_shuffle_and_one_sort(spark):
    stored = spark.range(100).select((F.col("id") % 10).alias("day"), F.col("id").alias("key"), F.lit(1).alias("version"))
    batch = stored.where("key % 2 = 0").withColumn("version", F.lit(2))
    merged = merge_latest(stored, batch, ["key"], [F.col("version").desc()], "day", slices=3, days=list(range(10)))
    laid_out = merged.sortWithinPartitions("day", "key")
    plan = laid_out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
    assert {r.key: r.version for r in laid_out.collect()} == {k: 1 + (k + 1) % 2 for k in range(100)}


def test_batch_reduced_before_a_withdrawal_enters_without_withdrawn_rows(spark, tmp_path):
    wh, log = Warehouse(spark, str(tmp_path)), _log(spark, 2)
    dims = loads.extend_dimensions(wh, log, None)
    reduced = loads.reduce_batch(wh, loads.ACTUAL, log)
    loads.withdraw_times(wh, loads.ACTUAL, dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 3))
    loads.upsert_fact(wh, loads.ACTUAL, log, dims, reduced=reduced)
    assert {r.slot.day: r.temp for r in facts.natural(wh.read(loads.ACTUAL.name)).collect()} == {28: 50.0, 1: 10.0}
