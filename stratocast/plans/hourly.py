"""The hourly observation job, from the station list to the fact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.fetch import landed
from ..sources.tables import read_location_seed
from . import loads

LANDED_TABLE = "landed_actual"
REPORTED = ["slot", "condition", "description", "temp", "humidity", "wind_speed"]


def run_hourly(
    wh: loads.Warehouse, station_csv: str, fetch: Callable[[DataFrame], DataFrame], load: str | None = None
) -> DataFrame:
    """Load the station list, fetch a document per station, land the documents and load them.

    ``fetch`` turns a station list into fetched documents, for example
    ``lambda stations: fetch_documents(stations, transport, "current")``.  It
    runs once: what it returns is stored before anything is parsed, and a
    repeated ``load`` of the same name replaces what it stored before.
    Stations without coordinates are not asked for.

    Returns one row per station: ``status`` is ``skipped`` (no document),
    ``rejected`` (in the quarantine) or ``accepted``, and the other columns
    are those of the fact row that the document became, if it won its slot.
    """
    load = load or f"hour-{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H}"
    wh.overwrite("dim_location", read_location_seed(wh.spark, station_csv))
    stations = wh.read("dim_location")
    asked = stations.where("latitude IS NOT NULL AND longitude IS NOT NULL").dropDuplicates(["location_id"])
    fetched = fetch(asked).withColumn(loads.LOAD_BATCH, F.lit(load))
    wh.overwrite_partitions(LANDED_TABLE, fetched, loads.LOAD_BATCH, clustered=True)
    answers = wh.read_partitions(LANDED_TABLE, loads.LOAD_BATCH, [load])
    out = stations.select("location_id", "country_code", "city_name")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in zip(REPORTED, ["timestamp_ntz", "string", "string", "double", "int", "double"])]
    if answers is None:
        return out.select("*", F.lit("skipped").alias("status"), *nothing)
    documents = landed(answers)
    loads.load_documents(wh, loads.ACTUAL, documents, raise_on_block=False, load=load)

    rejected = wh.read_partitions("quarantine_actual", loads.LOAD_BATCH, [load])
    judged = documents.select("location_id", "ingestion_datetime", F.lit("accepted").alias("judged"))
    if rejected is not None:
        faulty = rejected.select("location_id", F.lit("rejected").alias("faulty"))
        judged = judged.join(faulty, "location_id", "left").withColumn("judged", F.coalesce("faulty", "judged")).drop("faulty")
    if wh.exists(loads.ACTUAL.name):
        fact = loads.natural_fact(wh, loads.ACTUAL).select("location_id", "ingestion_datetime", *REPORTED)
        judged = judged.join(fact, ["location_id", "ingestion_datetime"], "left")
    else:
        judged = judged.select("*", *nothing)
    status = F.coalesce("judged", F.lit("skipped")).alias("status")
    return out.join(judged, "location_id", "left").select(*out.columns, status, *REPORTED)
