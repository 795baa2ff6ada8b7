"""Streaming jobs over landed files, with their state kept in warehouse tables.

Every job reads a landing folder with the file source (new files only,
progress kept in a checkpoint on shared storage) and hands each
micro-batch to ``foreachBatch``.  The per-batch work is the same
idempotent batch load the scheduled jobs use, so a micro-batch that is run
again after a failure, or a restart from the checkpoint, leaves the same
tables.

Why ``foreachBatch`` and not a stateful operator: the latest reading of a
slot must win over stored rows of any age (ingestion can lag by days, with
no bound), so a watermark would either drop late readings or keep state
forever.  Ranking each micro-batch against the stored fact partitions it
touches needs no streaming state at all, and the state store never grows
with the history.

Several streams, and scheduled loads beside them, can load one warehouse at the
same time: they take turns at the dimensions and at each fact.  Streams that
also keep rolling features or forecast scores hold the facts that they read
until these are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import hour_start
from ..operators.dedup import latest_per_key
from ..operators.upsert import replace_keys, touched_days
from ..plans import loads, scoring, summaries
from ..schemas import LANDED_FILES, PAYLOADS, RAW_ACTUAL, RAW_FORECAST
from ..session import configure
from ..sources import payloads
from ..sources.warehouse import Warehouse

LOAD_BATCH = loads.LOAD_BATCH


def _stream(spark: SparkSession, landing: str, schema, files_per_batch: int | None) -> DataFrame:
    configure(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(df: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- landed documents -> raw log


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """The name of a micro-batch as a load: the stream's id, which its checkpoint keeps, and its number in the stream."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{stream}-{batch_id}"


def ingest_documents(wh: Warehouse, spec: loads.FactSpec, batch: DataFrame, load: str) -> None:
    """Validate and flatten one micro-batch of landed documents into the raw log and quarantine.

    The micro-batch is a load of its own, so re-running it writes it once.
    """
    loads.append_documents(wh, spec, batch, load)


def start_document_ingest(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    spec: loads.FactSpec,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed documents of one feed into its raw log (and rejects into its quarantine)."""
    stream = _stream(spark, landing, PAYLOADS, files_per_batch)
    return _run(stream, lambda df, bid: ingest_documents(wh, spec, df, batch_name(df, bid)), checkpoint, available_now)


# ---------------------------------------------------------------- landed files -> star schema


FILE_NAMES = "landed_file_names"
# The record of names is cut by a hash, so a micro-batch reads only the parts that its own names fall in.
NAME_PARTS = 256
NAME_TASKS = 32
FILE_NAMES_SCHEMA = f"file_name string, file_id bigint, arrival_datetime timestamp_ntz, {loads.LOAD_BATCH} string, part int"


def _name_part():
    return F.pmod(F.xxhash64("file_name"), F.lit(NAME_PARTS)).cast("int").alias("part")


def first_deliveries(wh: Warehouse, files: DataFrame, load: str) -> DataFrame:
    """The files whose name hasn't been delivered before.

    Of several deliveries in one micro-batch the earliest counts.  Names that
    this very load recorded before it was interrupted don't count as known.
    """
    first = latest_per_key(files, ["file_name"], [F.col("arrival_datetime").asc(), F.col("file_id").asc()])
    parts = [r[0] for r in files.select(_name_part()).distinct().collect()]
    known = wh.read_partitions(FILE_NAMES, "part", parts, FILE_NAMES_SCHEMA)
    if known is None:
        return first
    return first.join(known.where(F.col(loads.LOAD_BATCH) != load), "file_name", "left_anti")


def record_deliveries(wh: Warehouse, first: DataFrame, load: str) -> None:
    """Record the names of delivered files, so that later deliveries under them are ignored."""
    names = first.select("file_name", "file_id", "arrival_datetime", F.lit(load).alias(loads.LOAD_BATCH), _name_part())
    # Each part is a file of its own; with a fixed number of tasks these are written side by side, however small.
    wh.append(FILE_NAMES, names.repartition(NAME_TASKS, "part"), ["part"])


def load_files(wh: Warehouse, files: DataFrame, load: str) -> None:
    """Load one micro-batch of landed files up to the observation fact.

    Every entry of a file's list is a document that was ingested when its file
    arrived.  Raw ids follow the order of files and of their lists, so of
    readings with one ingestion time the later entry wins.

    The names are recorded last: Spark drops cached rows that were compared with
    a table as soon as that table is written, and the files would be read and the
    documents parsed again.  Until then other streams of files wait for their turn.
    """
    with wh.turn(FILE_NAMES):
        first = first_deliveries(wh, files, load).persist()
        try:
            entries = first.select(
                "file_id", "file_name", F.col("arrival_datetime").alias("ingestion_datetime"), F.posexplode("documents")
            )
            documents = (
                entries.select("file_id", "file_name", "ingestion_datetime", "pos", "col.location_id", "col.payload")
                .repartitionByRange("file_id")
                .sortWithinPartitions("file_id", "pos")
            )
            loads.load_documents(wh, loads.ACTUAL, documents, raise_on_block=False, load=load, keep=["file_name"],
                                 ordered=True)
            record_deliveries(wh, first, load)
        finally:
            first.unpersist()


def start_file_loads(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed files, in order of arrival, into the raw log and the observation fact.

    A file may come late, together with others, or again under its old name; a
    name counts once, by its first delivery.  The fact also has the name of the
    file that each row came from.
    """
    stream = _stream(spark, landing, LANDED_FILES, files_per_batch)
    return _run(stream, lambda df, bid: load_files(wh, df, batch_name(df, bid)), checkpoint, available_now)


# ---------------------------------------------------------------- raw log -> star schema


def start_fact_upsert(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    spec: loads.FactSpec,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    daily: str | None = None,
    rolling: bool = False,
    scores: bool = False,
) -> StreamingQuery:
    """Stream raw rows of one feed into the star: dimensions first, then the fact upsert.

    Optionally, in the same micro-batch, recompute the touched days of the
    daily summary, the rolling features a late reading touches, or the
    forecast scores of the touched days.

    A micro-batch isn't cached: its few uses read the landed files again, which
    takes a fraction of the time that caching all of its columns does.
    """
    schema = RAW_ACTUAL if spec is loads.ACTUAL else RAW_FORECAST

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = loads.load_raw_batch(wh, spec, batch, daily=daily)
        if rolling:
            with wh.turn(loads.ACTUAL.name):
                refresh_rolling(wh, spec.candidates(loads.standing_rows(wh, spec, batch)), days)
        if scores:
            # Always in this order, so that two streams never wait for each other.
            with wh.turn(loads.ACTUAL.name), wh.turn(loads.FORECAST.name):
                refresh_scores(wh, days)

    return _run(_stream(spark, landing, schema, files_per_batch), handle, checkpoint, available_now)


# ---------------------------------------------------------------- derived tables kept current


ROLLING_TABLE = "rolling_features"
HOURLY_TABLE = "hourly_means"
SCORES_TABLE = "forecast_scores"


def refresh_rolling(
    wh: Warehouse, readings: DataFrame, days: list, rows: int = summaries.ROLLING_WINDOW_ROWS
) -> None:
    """Recompute every rolling frame that the batch's readings (``location_id`` and ``slot``) can change.

    First the hourly means of the touched days are recomputed from the
    stored fact's touched partitions and upserted into the stored
    ``hourly_means`` table (partitioned by day).  A reading changes its
    hour's mean and the frames of the following ``rows - 1`` hours of its
    station that have data.  Only those frames are written, into the day
    partitions they fall in; the touched stations' hourly means are their
    context (never the raw readings).
    """
    if not days:
        return
    fact_days = wh.read_partitions(loads.ACTUAL.name, loads.EVENT_DATE, days)
    hourly_days = summaries.hourly_means(fact_days).withColumn(loads.EVENT_DATE, F.to_date("date_hour"))
    wh.overwrite_partitions(HOURLY_TABLE, hourly_days, loads.EVENT_DATE, sort_by=["location_id", "date_hour"])

    hourly = wh.read(HOURLY_TABLE).drop(loads.EVENT_DATE)
    key = ["location_id", "date_hour"]
    changed = readings.select("location_id", hour_start("slot").alias("date_hour")).distinct()
    stations = hourly.join(changed.select("location_id").distinct(), "location_id", "left_semi")
    marked = stations.join(changed.withColumn("_changed", F.lit(True)), key, "left")
    rolled = summaries.rolling_means(marked, rows, "_changed").where("_changed").drop("_changed")
    rolled = rolled.withColumn(loads.EVENT_DATE, F.to_date("date_hour")).persist()
    try:
        days = touched_days(rolled, loads.EVENT_DATE)
        # Other frames in the same day partitions are carried over unchanged.
        merged = replace_keys(wh.read_partitions(ROLLING_TABLE, loads.EVENT_DATE, days), rolled, key, loads.EVENT_DATE, days)
        wh.overwrite_partitions(ROLLING_TABLE, merged, loads.EVENT_DATE, sort_by=key)
    finally:
        rolled.unpersist()


def rolling_features(wh: Warehouse) -> DataFrame:
    """Stored rolling features, one row per (station, hour) whose :00 slot is a time-dimension member."""
    rolled = wh.read(ROLLING_TABLE).drop(loads.EVENT_DATE)
    members = wh.read("dim_datetime").select(F.col("date").alias("date_hour"))
    return rolled.join(members, "date_hour", "left_semi").select(
        "location_id", "date_hour", *[c for c in rolled.columns if c.startswith("rolling_")]
    )


def refresh_scores(wh: Warehouse, days: list) -> None:
    """Recompute the forecast scores of the touched days from both stored facts."""
    if not days:
        return
    actual = wh.read_partitions(loads.ACTUAL.name, loads.EVENT_DATE, days)
    forecast = wh.read_partitions(loads.FORECAST.name, loads.EVENT_DATE, days)
    locations = wh.read("dim_location")
    if actual is None or forecast is None or locations is None:
        return
    pairs = scoring.paired_slots(actual, forecast)
    scored = scoring.score_pairs(pairs, locations).select(
        "location_id", "observation_date", "location", "actual_condition", "forecast_condition", "condition_match",
        "actual_temp", "forecast_temp", "forecast_error", "forecast_accuracy_percentage",
    )
    wh.overwrite_partitions(
        SCORES_TABLE, scored.withColumn(loads.EVENT_DATE, F.to_date("observation_date")), loads.EVENT_DATE,
        sort_by=["location_id", "observation_date"],
    )
