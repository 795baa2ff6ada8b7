"""Landed weather documents: validation, quarantine and flattening into raw rows.

A landed row is ``(location_id, payload, ingestion_datetime)``; the payload
is one JSON document as the weather service returned it.  Each document is
parsed once into a ``VARIANT`` (``try_parse_json``), which keeps the
difference between an absent key and an explicit JSON ``null``: a required
key that is absent rejects the document, while an explicit ``null`` loads
as NULL.  Everything runs as built-in expressions inside the JVM, row by
row within each partition, so validation scales with the number of
partitions and never gathers documents.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import epoch_to_timestamp
from ..schemas import FLAT_ACTUAL_FIELDS, FLAT_FORECAST_FIELDS

# Paths every observation document must hold (presence, not value, is checked).
ACTUAL_REQUIRED = [
    "weather[0].main", "weather[0].description", "main.temp", "main.feels_like", "main.temp_min",
    "main.temp_max", "main.pressure", "main.humidity", "wind.speed", "wind.deg", "dt", "sys.sunrise",
    "sys.sunset",
]
# Paths every step of a forecast document must hold.
FORECAST_STEP_REQUIRED = [
    "weather[0].main", "weather[0].description", "main.temp", "main.feels_like", "main.temp_min",
    "main.temp_max", "main.pressure", "main.humidity", "wind.speed", "wind.deg", "dt",
]

# Output column -> (JSON path, kind) for observation documents.
ACTUAL_PATHS = {
    "weather_type": ("weather[0].main", "string"),
    "weather_description": ("weather[0].description", "string"),
    "temp": ("main.temp", "double"),
    "feels_like": ("main.feels_like", "double"),
    "temp_min": ("main.temp_min", "double"),
    "temp_max": ("main.temp_max", "double"),
    "pressure": ("main.pressure", "int"),
    "humidity": ("main.humidity", "int"),
    "sea_level": ("main.sea_level", "int"),
    "ground_level": ("main.grnd_level", "int"),
    "visibility": ("visibility", "int"),
    "wind_speed": ("wind.speed", "double"),
    "wind_degree": ("wind.deg", "int"),
    "wind_gust": ("wind.gust", "double"),
    "cloudiness": ("clouds.all", "int"),
    "rain_1h": ("rain.1h", "double"),
    "rain_3h": ("rain.3h", "double"),
    "snow_1h": ("snow.1h", "double"),
    "snow_3h": ("snow.3h", "double"),
    "observation_datetime": ("dt", "epoch"),
    "sunrise": ("sys.sunrise", "epoch"),
    "sunset": ("sys.sunset", "epoch"),
}

# Output column -> (JSON path within a step, kind) for forecast steps.
FORECAST_PATHS = {
    "weather_type": ("weather[0].main", "string"),
    "weather_description": ("weather[0].description", "string"),
    "temp": ("main.temp", "double"),
    "feels_like": ("main.feels_like", "double"),
    "temp_min": ("main.temp_min", "double"),
    "temp_max": ("main.temp_max", "double"),
    "pressure": ("main.pressure", "int"),
    "humidity": ("main.humidity", "int"),
    "sea_level": ("main.sea_level", "int"),
    "ground_level": ("main.grnd_level", "int"),
    "visibility": ("visibility", "int"),
    "wind_speed": ("wind.speed", "double"),
    "wind_degree": ("wind.deg", "int"),
    "wind_gust": ("wind.gust", "double"),
    "cloudiness": ("clouds.all", "int"),
    "rain_3h": ("rain.3h", "double"),
    "snow_3h": ("snow.3h", "double"),
    "precipitation_probability": ("pop", "double"),
    "forecast_datetime": ("dt", "epoch"),
}

QUARANTINE_COLUMNS = ["location_id", "ingestion_datetime", "payload", "reason", "missing_paths"]


def _json_path(path: str) -> str:
    return "$." + path


def _get(doc: Column, path: str, kind: str) -> Column:
    """Typed value at ``path``; NULL when absent, explicitly null or of another type.

    Integers are read as numbers and rounded half away from zero, the way a
    numeric value is stored into an integer column; epochs are whole or
    fractional seconds read as UTC.
    """
    p = _json_path(path)
    if kind == "string":
        return F.try_variant_get(doc, p, "string")
    if kind == "double":
        return F.try_variant_get(doc, p, "double")
    if kind == "int":
        return F.round(F.try_variant_get(doc, p, "double")).try_cast("int")
    if kind == "epoch":
        return epoch_to_timestamp(F.try_variant_get(doc, p, "decimal(20,6)"))
    raise ValueError(kind)


def _missing(doc: Column, paths: Sequence[str]) -> Column:
    """Array of the ``paths`` absent from ``doc``, in ascending order (explicit nulls count as present)."""
    flags = [
        F.when(F.try_variant_get(doc, _json_path(p), "variant").isNull(), F.lit(p)) for p in paths
    ]
    return F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))


# Keys that no document has, put before and after a payload.
_BEFORE, _AFTER = "\u0001document", "\u0001end"


def _with_parsed(landed: DataFrame) -> DataFrame:
    """Landed rows with their payload parsed into ``_doc`` (NULL when it is not one JSON object).

    The parser stops at the end of the first value, so text after it would
    pass unseen.  The payload is therefore parsed as the first of two members of
    an object: text that ends the object early loses the second member, and any
    further member shows as a key.  One parse thus tells whole documents from
    broken ones.

    The document comes out of a one-element ``explode``: filters on columns
    derived from it cannot be pushed below that generator, so the optimizer
    never substitutes the parse into each of the many checks and field
    reads that follow (which would parse every payload dozens of times).
    """
    text = F.concat(F.lit(json.dumps({_BEFORE: 0})[:-2]), "payload", F.lit("," + json.dumps({_AFTER: 0})[1:]))
    members = F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")
    parsed = landed.select("*", F.explode(F.array(members)).alias("_members"))
    whole = (F.size("_members") == 2) & F.map_contains_key("_members", _AFTER)
    doc = F.when(whole, F.try_variant_get(F.try_element_at("_members", F.lit(_BEFORE)), "$", "map<string,variant>"))
    return parsed.withColumn("_object", F.coalesce(doc.isNotNull(), F.lit(False))).withColumn(
        "_doc", F.when(F.col("_object"), F.try_element_at("_members", F.lit(_BEFORE)))
    ).drop("_members")


def parse_actual(landed: DataFrame) -> DataFrame:
    """Landed observation rows with the parsed document, its rejection reason and missing paths.

    ``reason`` is NULL for an accepted document, ``invalid_json`` when the
    payload is not a JSON object, ``missing_field`` when it lacks a path, and
    ``missing_station`` when the row doesn't say which station it is from.
    """
    missing = _missing(F.col("_doc"), ACTUAL_REQUIRED)
    return _with_parsed(landed).withColumn(
        "missing_paths", F.when(F.col("_object"), missing).otherwise(F.array().cast("array<string>"))
    ).withColumn(
        "reason",
        F.when(~F.col("_object"), F.lit("invalid_json"))
        .when(F.size("missing_paths") > 0, F.lit("missing_field"))
        .when(F.col("location_id").isNull(), F.lit("missing_station")),
    )


def flatten_parsed_actual(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted observation documents as 24-field raw rows (no row id yet), with the columns of ``keep``."""
    doc = F.col("_doc")
    values = {name: _get(doc, path, kind).alias(name) for name, (path, kind) in ACTUAL_PATHS.items()}
    values["location_id"] = F.col("location_id").cast("bigint").alias("location_id")
    values["ingestion_datetime"] = F.col("ingestion_datetime").alias("ingestion_datetime")
    return parsed.where(F.col("reason").isNull()).select(*[values[name] for name, _ in FLAT_ACTUAL_FIELDS], *keep)


def quarantine(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rejected documents, unchanged, with the reason and the missing paths, and the columns of ``keep``."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.col("location_id").cast("bigint").alias("location_id"), "ingestion_datetime", "payload", "reason",
        "missing_paths", *keep,
    )


def validate_actual(landed: DataFrame) -> DataFrame:
    """Quarantine of landed observation documents: not a JSON object, or missing a required path."""
    return quarantine(parse_actual(landed))


def flatten_actual(landed: DataFrame) -> DataFrame:
    """Landed observation documents flattened into typed raw rows; rejected ones are left out."""
    return flatten_parsed_actual(parse_actual(landed))


def parse_forecast(landed: DataFrame) -> DataFrame:
    """Landed forecast rows with the parsed document, its steps, rejection reason and missing paths.

    A document without a ``list`` array is ``invalid_json``; one whose steps
    miss required paths is rejected whole as ``missing_field``, listing the
    distinct missing step paths.  An empty list is accepted.
    """
    parsed = _with_parsed(landed).withColumn(
        "_steps", F.try_variant_get(F.col("_doc"), "$.list", "array<variant>")
    )
    step_missing = F.array_sort(
        F.array_distinct(F.flatten(F.transform("_steps", lambda s: _missing(s, FORECAST_STEP_REQUIRED))))
    )
    usable = F.col("_object") & F.col("_steps").isNotNull()
    return parsed.withColumn("_usable", usable).withColumn(
        "missing_paths", F.when(F.col("_usable"), step_missing).otherwise(F.array().cast("array<string>"))
    ).withColumn(
        "reason",
        F.when(~F.col("_usable"), F.lit("invalid_json"))
        .when(F.size("missing_paths") > 0, F.lit("missing_field")),
    )


def flatten_parsed_forecast(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed raw row per step of each accepted forecast document (no row id yet), with the columns of ``keep``."""
    steps = parsed.where(F.col("reason").isNull()).select(
        "location_id", "ingestion_datetime", F.explode("_steps").alias("_step"), *keep
    )
    step = F.col("_step")
    values = {name: _get(step, path, kind).alias(name) for name, (path, kind) in FORECAST_PATHS.items()}
    values["location_id"] = F.col("location_id").cast("bigint").alias("location_id")
    values["ingestion_datetime"] = F.col("ingestion_datetime").alias("ingestion_datetime")
    return steps.select(*[values[name] for name, _ in FLAT_FORECAST_FIELDS], *keep)


def validate_forecast(landed: DataFrame) -> DataFrame:
    """Quarantine of landed forecast documents: not JSON, no step list, or a step missing a path."""
    return quarantine(parse_forecast(landed))


def flatten_forecast(landed: DataFrame) -> DataFrame:
    """Landed forecast documents unnested into one typed raw row per step."""
    return flatten_parsed_forecast(parse_forecast(landed))
