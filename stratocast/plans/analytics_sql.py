"""Reference SQL (DuckDB dialect) for the exact reports, used to test them.

Each constant is one statement over the source tables registered as views
under their own names.  The approximate reports have no entry here; their
tests check the documented error bounds instead.
"""

from __future__ import annotations

from .star_sql import FACT_CTES, _round2, _slot

ON_HALF_HOUR = "(minute({c}) IN (0, 30) AND date_trunc('minute', {c}) = {c})"

FORECAST_ERROR_BY_LOCATION_SQL = f"""WITH {FACT_CTES}
SELECT location_id, CAST(count(*) AS BIGINT) AS pairs,
       avg(abs(actual_temp - forecast_temp)) AS mean_abs_error,
       avg(CAST(condition_match AS DOUBLE)) AS match_rate
FROM scores GROUP BY location_id"""

FORECAST_ERROR_BY_LEAD_TIME_SQL = f"""WITH {FACT_CTES},
rev AS (
  SELECT location_id, forecast_datetime AS slot, temp AS forecast_temp,
         CAST(floor((epoch_us(forecast_datetime) - epoch_us(ingestion_datetime)) / 86400000000.0) AS INTEGER)
           AS lead_days
  FROM raw_weather_forecast
  WHERE {ON_HALF_HOUR.format(c='forecast_datetime')} AND temp IS NOT NULL
)
SELECT r.lead_days, CAST(count(*) AS BIGINT) AS pairs,
       avg(abs(a.temp - r.forecast_temp)) AS mean_abs_error,
       sqrt(avg((a.temp - r.forecast_temp) * (a.temp - r.forecast_temp))) AS rmse
FROM rev r JOIN actual_wide a ON a.location_id = r.location_id AND a.slot = r.slot
WHERE a.temp IS NOT NULL
GROUP BY r.lead_days"""

CONDITION_MATCH_MATRIX_SQL = f"""WITH {FACT_CTES}
SELECT actual_condition, forecast_condition, CAST(count(*) AS BIGINT) AS pairs
FROM scores GROUP BY actual_condition, forecast_condition"""

_DAILY = """
dt AS (
  SELECT location_id, date_trunc('day', slot) AS date,
         {avg_temp} AS avg_temp, min(temp_min) AS min_temp, max(temp_max) AS max_temp
  FROM actual_wide GROUP BY location_id, date_trunc('day', slot)
),
df AS (
  SELECT location_id, date_trunc('day', slot) AS date,
         {avg_temp} AS avg_temp, min(temp_min) AS min_temp, max(temp_max) AS max_temp
  FROM forecast_wide GROUP BY location_id, date_trunc('day', slot)
)""".format(avg_temp=_round2("avg(temp)"))

DAILY_FORECAST_VS_ACTUAL_SQL = f"""WITH {FACT_CTES}, {_DAILY}
SELECT a.location_id, a.date,
       a.avg_temp AS actual_avg_temp, f.avg_temp AS forecast_avg_temp,
       CAST(f.avg_temp - a.avg_temp AS DECIMAL(18,2)) AS avg_temp_diff,
       a.min_temp AS actual_min_temp, f.min_temp AS forecast_min_temp,
       a.max_temp AS actual_max_temp, f.max_temp AS forecast_max_temp
FROM dt a JOIN df f ON a.location_id = f.location_id AND a.date = f.date"""

CURRENT_WEATHER_SQL = f"""WITH {FACT_CTES},
latest AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY slot DESC) AS rn FROM actual_wide
)
SELECT l.location_id, loc.city_name, l.slot, l.condition, l.description, l.temp, l.humidity, l.wind_speed,
       l.ingestion_datetime
FROM latest l LEFT JOIN locations loc ON loc.location_id = l.location_id
WHERE l.rn = 1"""

OBSERVATION_GAPS_SQL = f"""WITH {FACT_CTES},
seq AS (
  SELECT location_id, slot, lead(slot) OVER (PARTITION BY location_id ORDER BY slot) AS next_slot
  FROM actual_wide
)
SELECT location_id, slot AS gap_start, next_slot AS gap_end,
       CAST((epoch_us(next_slot) - epoch_us(slot)) / 1800000000 - 1 AS BIGINT) AS missing_slots
FROM seq
WHERE next_slot IS NOT NULL AND next_slot - slot > INTERVAL 3 HOUR"""

CONDITION_FREQUENCY_SQL = f"""WITH {FACT_CTES},
c AS (SELECT location_id, condition, count(*) AS n FROM actual_wide GROUP BY location_id, condition)
SELECT location_id, condition, CAST(n AS BIGINT) AS rows,
       n / sum(n) OVER (PARTITION BY location_id) AS share
FROM c"""

FORECAST_REVISIONS_SQL = """
SELECT location_id, forecast_datetime, CAST(count(*) AS BIGINT) AS revisions,
       min(ingestion_datetime) AS first_ingestion, max(ingestion_datetime) AS last_ingestion,
       min(temp) AS min_forecast_temp, max(temp) AS max_forecast_temp,
       max(temp) - min(temp) AS temp_spread
FROM raw_weather_forecast
WHERE forecast_datetime IS NOT NULL
GROUP BY location_id, forecast_datetime"""

SUPERSEDED_READINGS_SQL = f"""WITH {FACT_CTES},
c AS (
  SELECT location_id, count(*) AS candidates FROM raw_weather_actual
  WHERE observation_datetime IS NOT NULL AND weather_type IS NOT NULL AND weather_description IS NOT NULL
  GROUP BY location_id
),
k AS (SELECT location_id, count(*) AS kept FROM actual_wide GROUP BY location_id)
SELECT c.location_id, CAST(c.candidates AS BIGINT) AS candidates, CAST(coalesce(k.kept, 0) AS BIGINT) AS kept,
       CAST(c.candidates - coalesce(k.kept, 0) AS BIGINT) AS superseded
FROM c LEFT JOIN k ON k.location_id = c.location_id"""

UNKNOWN_LOCATION_READINGS_SQL = f"""WITH {FACT_CTES}
SELECT 'actual' AS feed, location_id, CAST(count(*) AS BIGINT) AS fact_rows FROM actual_wide
WHERE location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
GROUP BY location_id
UNION ALL
SELECT 'forecast' AS feed, location_id, CAST(count(*) AS BIGINT) AS fact_rows FROM forecast_wide
WHERE location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
GROUP BY location_id"""

DROPPED_OFF_GRID_FORECASTS_SQL = f"""
SELECT location_id,
       CAST(count(*) FILTER (WHERE forecast_datetime IS NOT NULL
                             AND NOT {ON_HALF_HOUR.format(c='forecast_datetime')}) AS BIGINT) AS off_grid_rows,
       CAST(count(*) AS BIGINT) AS rows
FROM raw_weather_forecast
GROUP BY location_id
HAVING off_grid_rows > 0"""

_ACTUAL_NON_ID = (
    "location_id, weather_type, weather_description, temp, feels_like, temp_min, temp_max, pressure, "
    "humidity, sea_level, ground_level, visibility, wind_speed, wind_degree, wind_gust, cloudiness, "
    "rain_1h, rain_3h, snow_1h, snow_3h, observation_datetime, sunrise, sunset, ingestion_datetime"
)

DUPLICATE_RAW_ROWS_SQL = f"""
SELECT min(weather_id) AS first_weather_id, CAST(count(*) AS BIGINT) AS copies
FROM raw_weather_actual
GROUP BY {_ACTUAL_NON_ID}
HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = """
SELECT location_id, CAST(observation_datetime AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ingestion_datetime > observation_datetime + INTERVAL 1 HOUR) AS BIGINT)
         AS late_rows,
       CAST(floor(max(epoch_us(ingestion_datetime) - epoch_us(observation_datetime)) / 1000000.0) AS BIGINT)
         AS max_delay_seconds
FROM raw_weather_actual
WHERE observation_datetime IS NOT NULL
GROUP BY location_id, CAST(observation_datetime AS DATE)"""

LOCATION_LIST_SQL = "SELECT location_id, latitude, longitude FROM locations"

BATCH_PREVIEW_SQL = "SELECT * FROM raw_weather_actual ORDER BY weather_id LIMIT 5"

CELSIUS_READINGS_SQL = """
SELECT weather_id,
       (temp - 32) * 5 / 9 AS temp_c, (feels_like - 32) * 5 / 9 AS feels_like_c,
       (temp_min - 32) * 5 / 9 AS temp_min_c, (temp_max - 32) * 5 / 9 AS temp_max_c
FROM raw_weather_actual"""


def _null_counts(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


_RAW_ACTUAL_COLUMNS = ["weather_id"] + [c.strip() for c in _ACTUAL_NON_ID.split(",")]
_RAW_FORECAST_COLUMNS = [
    "forecast_id", "location_id", "weather_type", "weather_description", "temp", "feels_like", "temp_min",
    "temp_max", "pressure", "humidity", "sea_level", "ground_level", "visibility", "wind_speed", "wind_degree",
    "wind_gust", "cloudiness", "rain_3h", "snow_3h", "precipitation_probability", "forecast_datetime",
    "ingestion_datetime",
]

RAW_NULL_COUNTS_SQL = (
    _null_counts("raw_weather_actual", _RAW_ACTUAL_COLUMNS)
    + "\nUNION ALL\n"
    + _null_counts("raw_weather_forecast", _RAW_FORECAST_COLUMNS)
)

# Exact counterparts of the approximate reports, used as the ground truth of their bound checks.
EXACT_DISTINCT_SLOTS_SQL = f"""
SELECT location_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT {_slot('observation_datetime')}) AS BIGINT) AS slots
FROM raw_weather_actual WHERE observation_datetime IS NOT NULL GROUP BY location_id"""

ERROR_VALUES_SQL = f"""WITH {FACT_CTES}
SELECT location_id, abs(actual_temp - forecast_temp) AS v FROM scores
WHERE actual_temp IS NOT NULL AND forecast_temp IS NOT NULL"""

DAILY_TEMP_VALUES_SQL = f"""WITH {FACT_CTES}
SELECT location_id, CAST(slot AS DATE) AS day, temp AS v FROM actual_wide WHERE temp IS NOT NULL"""

DAY_AHEAD_FORECAST_SKILL_SQL = f"""WITH {FACT_CTES},
target AS (
  SELECT location_id, slot, slot - INTERVAL 24 HOURS AS cutoff, temp FROM actual_wide WHERE temp IS NOT NULL
),
forecast AS (
  SELECT t.location_id, t.slot, f.temp,
         row_number() OVER (PARTITION BY t.location_id, t.slot
                            ORDER BY f.ingestion_datetime DESC, f.forecast_id DESC) AS rn
  FROM target t JOIN raw_weather_forecast f
    ON f.location_id = t.location_id AND f.forecast_datetime = t.slot AND f.ingestion_datetime <= t.cutoff
  WHERE f.temp IS NOT NULL
),
reading AS (
  SELECT t.location_id, t.slot,
         arg_max(r.temp, (r.observation_datetime, r.ingestion_datetime, r.weather_id)) AS temp
  FROM target t JOIN raw_weather_actual r
    ON r.location_id = t.location_id AND r.ingestion_datetime <= t.cutoff
  WHERE r.temp IS NOT NULL AND r.observation_datetime IS NOT NULL
  GROUP BY t.location_id, t.slot
)
SELECT t.location_id, CAST(count(*) AS BIGINT) AS pairs, avg(abs(t.temp - f.temp)) AS forecast_error,
       avg(abs(t.temp - r.temp)) AS last_reading_error
FROM target t
JOIN forecast f ON f.location_id = t.location_id AND f.slot = t.slot AND f.rn = 1
JOIN reading r ON r.location_id = t.location_id AND r.slot = t.slot
GROUP BY t.location_id"""
