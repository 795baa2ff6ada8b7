"""Reference SQL (DuckDB dialect) for the build, the check suite, the loads and the backfills.

The loads are checked by their laws: after any sequence of batches the
fact equals the latest row per (location, slot) over every raw row loaded
so far.  Outputs are compared by natural key, since surrogate ids depend on
load order.
"""

from __future__ import annotations

from ..operators.checks import Check
from . import star_sql
from .ingest_sql import FLATTEN_ACTUAL_SQL, FLATTEN_FORECAST_SQL, VALIDATE_ACTUAL_PAYLOADS_SQL
from .quality import declared_checks
from .star_sql import ACTUAL_VALUES, FORECAST_VALUES, _slot

ON_HALF_HOUR = "(minute({c}) IN (0, 30) AND date_trunc('minute', {c}) = {c})"


def natural_actual_sql(source: str) -> str:
    """Latest observation per (location, slot) of ``source``, by natural key."""
    return f"""
SELECT location_id, slot, weather_type AS condition, weather_description AS description, {ACTUAL_VALUES}
FROM (
  SELECT *, {_slot('observation_datetime')} AS slot,
         row_number() OVER (PARTITION BY location_id, {_slot('observation_datetime')}
                            ORDER BY ingestion_datetime DESC, weather_id DESC) AS rn
  FROM {source}
  WHERE observation_datetime IS NOT NULL AND weather_type IS NOT NULL AND weather_description IS NOT NULL
) r WHERE rn = 1"""


def natural_forecast_sql(source: str) -> str:
    """Latest forecast revision per (location, on-grid target slot) of ``source``, by natural key."""
    return f"""
SELECT location_id, forecast_datetime AS slot, weather_type AS condition, weather_description AS description,
       {FORECAST_VALUES}
FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id, forecast_datetime
                               ORDER BY ingestion_datetime DESC, forecast_id DESC) AS rn
  FROM {source}
  WHERE weather_type IS NOT NULL AND weather_description IS NOT NULL
    AND {ON_HALF_HOUR.format(c='forecast_datetime')}
) r WHERE rn = 1"""


NIGHTLY_SUMMARY_RUNS_SQL = f"""
WITH c AS (
  SELECT *, {_slot('observation_datetime')} AS slot, CAST(ingestion_datetime AS DATE) AS loaded FROM raw_weather_actual
  WHERE observation_datetime IS NOT NULL AND weather_type IS NOT NULL AND weather_description IS NOT NULL
),
touched AS (SELECT DISTINCT loaded AS run, location_id, CAST(slot AS DATE) AS day FROM c),
known AS (
  SELECT t.run, t.day, c.* FROM touched t
  JOIN c ON c.location_id = t.location_id AND CAST(c.slot AS DATE) = t.day AND c.loaded <= t.run
  QUALIFY row_number() OVER (PARTITION BY t.run, c.location_id, c.slot
                             ORDER BY c.ingestion_datetime DESC, c.weather_id DESC) = 1
)
SELECT CAST(run AS TIMESTAMP) AS run_date, location_id, CAST(day AS TIMESTAMP) AS date, count(*) AS slots,
       {star_sql._round2('avg(temp)')} AS avg_temp, min(temp_min) AS min_temp, max(temp_max) AS max_temp
FROM known GROUP BY run, location_id, day"""

REPLAY_ACTUAL_BATCHES_SQL = natural_actual_sql("raw_weather_actual")
REPLAY_FORECAST_BATCHES_SQL = natural_forecast_sql("raw_weather_forecast")

WRITE_FACT_BY_DAY_SQL = f"""
SELECT *, CAST(slot AS DATE) AS event_date FROM ({natural_actual_sql('raw_weather_actual')}) f"""

LOAD_LOCATIONS_SQL = star_sql.STG_LOCATION_SQL

DIM_DATETIME_DAILY_LOADS_SQL = f"""
WITH s AS (
  SELECT {_slot('observation_datetime')} AS date, CAST(ingestion_datetime AS DATE) AS d FROM raw_weather_actual
  UNION ALL
  SELECT {_slot('forecast_datetime')} AS date, CAST(ingestion_datetime AS DATE) AS d FROM raw_weather_forecast
),
f AS (SELECT date, min(d) AS first_batch FROM s GROUP BY date)
SELECT date, CAST(row_number() OVER (ORDER BY first_batch, date ASC NULLS LAST) AS BIGINT) AS datetime_id FROM f"""


def _with_loaded(raw: str, raw_id: str, flatten_sql: str, columns: str) -> str:
    """The raw log plus the accepted rows of the landed documents, given ids above the stored ones."""
    return f"""
flat AS ({flatten_sql}),
loaded AS (
  SELECT {raw_id}, {columns} FROM {raw}
  UNION ALL
  SELECT (SELECT max({raw_id}) FROM {raw}) + row_number() OVER () AS {raw_id}, {columns} FROM flat
)"""


_ACTUAL_COLUMNS = (
    "location_id, weather_type, weather_description, " + ACTUAL_VALUES.replace(", ingestion_datetime", "")
    + ", observation_datetime, sunrise, sunset, ingestion_datetime"
)
_FORECAST_COLUMNS = (
    "location_id, weather_type, weather_description, " + FORECAST_VALUES.replace(", ingestion_datetime", "")
    + ", forecast_datetime, ingestion_datetime"
)

LOAD_ACTUALS_SQL = (
    f"WITH {_with_loaded('raw_weather_actual', 'weather_id', FLATTEN_ACTUAL_SQL, _ACTUAL_COLUMNS)}\n"
    + natural_actual_sql("loaded")
)

LOAD_FORECASTS_SQL = (
    f"WITH {_with_loaded('raw_weather_forecast', 'forecast_id', FLATTEN_FORECAST_SQL, _FORECAST_COLUMNS)}\n"
    + natural_forecast_sql("loaded")
)

LOAD_ROW_COUNTS_SQL = f"""
WITH {_with_loaded('raw_weather_actual', 'weather_id', FLATTEN_ACTUAL_SQL, _ACTUAL_COLUMNS)}
SELECT 'payloads' AS step, CAST(count(*) AS BIGINT) AS rows FROM actual_payloads
UNION ALL SELECT 'rejected', CAST(count(*) AS BIGINT) FROM ({VALIDATE_ACTUAL_PAYLOADS_SQL}) q
UNION ALL SELECT 'accepted', CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'raw', CAST(count(*) AS BIGINT) FROM loaded
UNION ALL SELECT 'fact', CAST(count(*) AS BIGINT) FROM ({natural_actual_sql('loaded')}) f"""


# ---------------------------------------------------------------- the full build and its checks

_MODEL_SQL = {
    "stg_location": star_sql.STG_LOCATION_SQL,
    "stg_weather_actual": star_sql.STG_WEATHER_ACTUAL_SQL,
    "stg_weather_forecast": star_sql.STG_WEATHER_FORECAST_SQL,
    "dim_location": star_sql.DIM_LOCATION_SQL,
    "dim_datetime": star_sql.DIM_DATETIME_SQL,
    "dim_weather_condition": star_sql.DIM_WEATHER_CONDITION_SQL,
    "fact_weather_actual": star_sql.FACT_WEATHER_ACTUAL_SQL,
    "fact_weather_forecast": star_sql.FACT_WEATHER_FORECAST_SQL,
    "fact_daily_temp": star_sql.FACT_DAILY_TEMP_SQL,
    "fact_daily_forecast": star_sql.FACT_DAILY_FORECAST_SQL,
    "feature_rolling_avg": star_sql.FEATURE_ROLLING_AVG_SQL,
    "vw_actual_vs_forecast": star_sql.VW_ACTUAL_VS_FORECAST_SQL,
}

BUILD_STAR_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS model, CAST(count(*) AS BIGINT) AS rows FROM ({sql}) m" for name, sql in _MODEL_SQL.items()
)


def _check_sql(c: Check) -> str:
    table = f"m_{c.model}"
    head = f"SELECT '{c.model}' AS model, '{c.test}' AS test, '{c.column_name}' AS column_name, "
    if c.test == "not_null":
        return head + f"CAST(count(*) FILTER (WHERE {c.column_name} IS NULL) AS BIGINT) AS failures FROM {table}"
    value = c.column_name if c.expression is None else c.expression
    if c.test == "unique":
        return head + (
            f"CAST(count(*) AS BIGINT) AS failures FROM (SELECT {value} AS v FROM {table} "
            f"WHERE {value} IS NOT NULL GROUP BY {value} HAVING count(*) > 1) d"
        )
    if c.test == "accepted_values":
        values = ", ".join(str(v) for v in c.values)
        return head + (
            f"CAST(count(DISTINCT {value}) AS BIGINT) AS failures FROM {table} "
            f"WHERE {value} IS NOT NULL AND {value} NOT IN ({values})"
        )
    if c.test == "relationships":
        return head + (
            f"CAST(count(*) AS BIGINT) AS failures FROM {table} x WHERE x.{value} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM m_{c.parent} p WHERE p.{c.parent_field} = x.{value})"
        )
    raise ValueError(c.test)


_CHECKED = sorted({c.model for c in declared_checks()} | {c.parent for c in declared_checks() if c.parent})

CHECK_SUITE_REPORT_SQL = (
    "WITH "
    + ",\n".join(f"m_{name} AS MATERIALIZED ({_MODEL_SQL[name]})" for name in _CHECKED)
    + "\n"
    + "\nUNION ALL\n".join(_check_sql(c) for c in declared_checks())
)
