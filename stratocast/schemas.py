"""Declared schemas of every source, raw log and published model.

Times are ``timestamp_ntz`` holding UTC wall-clock values.  Temperatures are
degrees Fahrenheit, wind mph, pressure hPa, visibility metres, rain and snow
millimetres.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 measures shared by observations and forecasts, in stored order.
MEASURES = [
    ("temp", T.DoubleType()),
    ("feels_like", T.DoubleType()),
    ("temp_min", T.DoubleType()),
    ("temp_max", T.DoubleType()),
    ("pressure", T.IntegerType()),
    ("humidity", T.IntegerType()),
    ("sea_level", T.IntegerType()),
    ("ground_level", T.IntegerType()),
    ("visibility", T.IntegerType()),
    ("wind_speed", T.DoubleType()),
    ("wind_degree", T.IntegerType()),
    ("wind_gust", T.DoubleType()),
    ("cloudiness", T.IntegerType()),
]
MEASURE_NAMES = [name for name, _ in MEASURES]

ACTUAL_EXTRAS = [
    ("rain_1h", T.DoubleType()),
    ("rain_3h", T.DoubleType()),
    ("snow_1h", T.DoubleType()),
    ("snow_3h", T.DoubleType()),
]
FORECAST_EXTRAS = [
    ("rain_3h", T.DoubleType()),
    ("snow_3h", T.DoubleType()),
    ("precipitation_probability", T.DoubleType()),
]

TS = T.TimestampNTZType()


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS_FIELDS = [
    ("location_id", T.LongType()),
    ("country_code", T.StringType()),
    ("city_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
]
LOCATIONS = struct(LOCATIONS_FIELDS)

# Flattened observation: the 24 fields taken from one current-weather document.
FLAT_ACTUAL_FIELDS = (
    [("location_id", T.LongType()), ("weather_type", T.StringType()), ("weather_description", T.StringType())]
    + MEASURES
    + ACTUAL_EXTRAS
    + [("observation_datetime", TS), ("sunrise", TS), ("sunset", TS), ("ingestion_datetime", TS)]
)
FLAT_ACTUAL = struct(FLAT_ACTUAL_FIELDS)
RAW_ACTUAL_FIELDS = [("weather_id", T.LongType())] + FLAT_ACTUAL_FIELDS
RAW_ACTUAL = struct(RAW_ACTUAL_FIELDS)

# Flattened forecast step: the 21 fields taken from one step of a forecast document.
FLAT_FORECAST_FIELDS = (
    [("location_id", T.LongType()), ("weather_type", T.StringType()), ("weather_description", T.StringType())]
    + MEASURES
    + FORECAST_EXTRAS
    + [("forecast_datetime", TS), ("ingestion_datetime", TS)]
)
FLAT_FORECAST = struct(FLAT_FORECAST_FIELDS)
RAW_FORECAST_FIELDS = [("forecast_id", T.LongType())] + FLAT_FORECAST_FIELDS
RAW_FORECAST = struct(RAW_FORECAST_FIELDS)

PAYLOADS = struct([("location_id", T.LongType()), ("payload", T.StringType()), ("ingestion_datetime", TS)])

LANDED_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("arrival_datetime", TS, True),
        T.StructField(
            "documents",
            T.ArrayType(struct([("location_id", T.LongType()), ("payload", T.StringType())]), True),
            True,
        ),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("location_id", T.LongType(), True),
        T.StructField("ingestion_datetime", TS, True),
        T.StructField("payload", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("missing_paths", T.ArrayType(T.StringType(), True), True),
    ]
)

TABLE_SCHEMAS = {
    "locations": LOCATIONS,
    "raw_weather_actual": RAW_ACTUAL,
    "raw_weather_forecast": RAW_FORECAST,
    "actual_payloads": PAYLOADS,
    "forecast_payloads": PAYLOADS,
    "landed_files": LANDED_FILES,
}

# Columns of the two facts after the keys, in published order.
ACTUAL_FACT_VALUES = MEASURE_NAMES + [n for n, _ in ACTUAL_EXTRAS] + ["ingestion_datetime"]
FORECAST_FACT_VALUES = MEASURE_NAMES + [n for n, _ in FORECAST_EXTRAS] + ["ingestion_datetime"]
