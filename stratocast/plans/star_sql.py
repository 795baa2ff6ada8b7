"""Reference SQL (DuckDB dialect) for the star-schema models, used to test them.

Each constant is one self-contained statement over the source tables
registered as views under their own names.  The queries are written
independently of the Spark plans, straight from the model definitions.
"""

from __future__ import annotations


def _slot(col: str) -> str:
    """Half-hour floor of a timestamp column in DuckDB."""
    return (
        f"(date_trunc('hour', {col}) + CASE WHEN minute({col}) >= 30 "
        f"THEN INTERVAL 30 MINUTE ELSE INTERVAL 0 MINUTE END)"
    )


def _round2(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"


MEASURES = (
    "temp, feels_like, temp_min, temp_max, pressure, humidity, sea_level, ground_level, "
    "visibility, wind_speed, wind_degree, wind_gust, cloudiness"
)
ACTUAL_VALUES = MEASURES + ", rain_1h, rain_3h, snow_1h, snow_3h, ingestion_datetime"
FORECAST_VALUES = MEASURES + ", rain_3h, snow_3h, precipitation_probability, ingestion_datetime"

DIMENSION_CTES = f"""
slots AS (
  SELECT DISTINCT date FROM (
    SELECT {_slot('observation_datetime')} AS date FROM raw_weather_actual
    UNION ALL
    SELECT {_slot('forecast_datetime')} AS date FROM raw_weather_forecast
  ) s
),
dim_datetime AS (
  SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS LAST) AS BIGINT) AS datetime_id,
         date,
         CAST(year(date) AS INTEGER) AS year,
         CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day,
         CAST(hour(date) AS INTEGER) AS hour,
         CAST(minute(date) AS INTEGER) AS minute,
         CAST(0 AS INTEGER) AS second,
         CAST(dayofweek(date) AS INTEGER) AS day_of_week,
         CAST(CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
  FROM slots
),
pairs AS (
  SELECT DISTINCT condition, description FROM (
    SELECT weather_type AS condition, weather_description AS description FROM raw_weather_actual
    UNION ALL
    SELECT weather_type AS condition, weather_description AS description FROM raw_weather_forecast
  ) p
),
dim_weather_condition AS (
  SELECT CAST(row_number() OVER (ORDER BY condition ASC NULLS LAST, description ASC NULLS LAST) AS BIGINT)
           AS condition_id,
         condition, description
  FROM pairs
)"""

FACT_CTES = DIMENSION_CTES + f""",
actual_ranked AS (
  SELECT *, {_slot('observation_datetime')} AS slot,
         row_number() OVER (PARTITION BY location_id, {_slot('observation_datetime')}
                            ORDER BY ingestion_datetime DESC NULLS LAST, weather_id DESC) AS rn
  FROM raw_weather_actual
  WHERE observation_datetime IS NOT NULL AND weather_type IS NOT NULL AND weather_description IS NOT NULL
),
actual_wide AS (
  SELECT r.location_id, r.slot, r.weather_type AS condition, r.weather_description AS description,
         d.datetime_id, c.condition_id, {', '.join('r.' + c.strip() for c in ACTUAL_VALUES.split(','))}
  FROM actual_ranked r
  JOIN dim_datetime d ON d.date = r.slot
  JOIN dim_weather_condition c ON c.condition = r.weather_type AND c.description = r.weather_description
  WHERE r.rn = 1
),
forecast_ranked AS (
  SELECT *, forecast_datetime AS slot,
         row_number() OVER (PARTITION BY location_id, forecast_datetime
                            ORDER BY ingestion_datetime DESC NULLS LAST, forecast_id DESC) AS rn
  FROM raw_weather_forecast
  WHERE weather_type IS NOT NULL AND weather_description IS NOT NULL
    AND minute(forecast_datetime) IN (0, 30)
    AND date_trunc('minute', forecast_datetime) = forecast_datetime
),
forecast_wide AS (
  SELECT r.location_id, r.slot, r.weather_type AS condition, r.weather_description AS description,
         d.datetime_id, c.condition_id, {', '.join('r.' + c.strip() for c in FORECAST_VALUES.split(','))}
  FROM forecast_ranked r
  JOIN dim_datetime d ON d.date = r.slot
  JOIN dim_weather_condition c ON c.condition = r.weather_type AND c.description = r.weather_description
  WHERE r.rn = 1
),
hourly AS (
  SELECT location_id, date_trunc('hour', slot) AS date_hour,
         {_round2('avg(temp)')} AS smooth_temp,
         {_round2('avg(humidity)')} AS smooth_humidity,
         {_round2('avg(pressure)')} AS smooth_pressure,
         {_round2('avg(wind_speed)')} AS smooth_wind_speed
  FROM actual_wide
  GROUP BY location_id, date_trunc('hour', slot)
),
scores AS (
  SELECT CAST(a.location_id AS VARCHAR) || '_' || CAST(a.datetime_id AS VARCHAR) AS weather_id,
         CAST(f.location_id AS VARCHAR) || '_' || CAST(f.datetime_id AS VARCHAR) AS forecast_id,
         a.location_id,
         l.city_name AS location,
         a.slot AS observation_date,
         a.condition AS actual_condition,
         f.condition AS forecast_condition,
         CAST(CASE WHEN a.condition = f.condition THEN 1 ELSE 0 END AS INTEGER) AS condition_match,
         a.temp AS actual_temp,
         f.temp AS forecast_temp,
         {_round2('abs(a.temp - f.temp)')} AS forecast_error,
         {_round2('1 - abs(a.temp - f.temp) / NULLIF(a.temp, 0)')} AS forecast_accuracy_percentage
  FROM actual_wide a
  JOIN forecast_wide f ON a.location_id = f.location_id AND a.datetime_id = f.datetime_id
  JOIN locations l ON l.location_id = a.location_id
)"""

STG_LOCATION_SQL = "SELECT location_id, country_code, city_name, latitude, longitude FROM locations"

DIM_LOCATION_SQL = STG_LOCATION_SQL

STG_WEATHER_ACTUAL_SQL = f"""
SELECT weather_id, location_id, weather_type AS weather_condition, weather_description AS condition_description,
       {MEASURES}, rain_1h, rain_3h, snow_1h, snow_3h,
       {_slot('observation_datetime')} AS observation_datetime, sunrise, sunset, ingestion_datetime
FROM raw_weather_actual"""

STG_WEATHER_FORECAST_SQL = f"""
SELECT forecast_id, location_id, weather_type AS weather_condition, weather_description AS condition_description,
       {MEASURES}, rain_3h, snow_3h, precipitation_probability, forecast_datetime, ingestion_datetime
FROM raw_weather_forecast"""

DIM_DATETIME_SQL = f"WITH {DIMENSION_CTES}\nSELECT * FROM dim_datetime"

DIM_WEATHER_CONDITION_SQL = f"WITH {DIMENSION_CTES}\nSELECT * FROM dim_weather_condition"

FACT_WEATHER_ACTUAL_SQL = f"""WITH {FACT_CTES}
SELECT CAST(location_id AS VARCHAR) || '_' || CAST(datetime_id AS VARCHAR) AS weather_id,
       location_id, datetime_id, condition_id, {ACTUAL_VALUES}
FROM actual_wide"""

FACT_WEATHER_FORECAST_SQL = f"""WITH {FACT_CTES}
SELECT CAST(location_id AS VARCHAR) || '_' || CAST(datetime_id AS VARCHAR) AS forecast_id,
       location_id, datetime_id, condition_id, {FORECAST_VALUES}
FROM forecast_wide"""

FACT_DAILY_TEMP_SQL = f"""WITH {FACT_CTES}
SELECT location_id,
       CAST(location_id AS VARCHAR) || '_' || strftime(date_trunc('day', slot), '%Y-%m-%d %H:%M:%S') AS date_location_id,
       date_trunc('day', slot) AS date,
       {_round2('avg(temp)')} AS avg_temp,
       min(temp_min) AS min_temp,
       max(temp_max) AS max_temp
FROM actual_wide
GROUP BY location_id, date_trunc('day', slot)"""

FACT_DAILY_FORECAST_SQL = f"""WITH {FACT_CTES}
SELECT location_id,
       CAST(location_id AS VARCHAR) || '_' || strftime(date_trunc('day', slot), '%Y-%m-%d %H:%M:%S') AS date_location_id,
       date_trunc('day', slot) AS date,
       {_round2('avg(temp)')} AS avg_temp,
       min(temp_min) AS min_temp,
       max(temp_max) AS max_temp,
       {_round2('avg(precipitation_probability)')} AS avg_precipitation_probability
FROM forecast_wide
GROUP BY location_id, date_trunc('day', slot)"""

HOURLY_MEANS_SQL = f"WITH {FACT_CTES}\nSELECT * FROM hourly"

FEATURE_ROLLING_AVG_SQL = f"""WITH {FACT_CTES},
rolled AS (
  SELECT location_id, date_hour,
         avg(smooth_temp) OVER w AS t, avg(smooth_humidity) OVER w AS h,
         avg(smooth_pressure) OVER w AS p, avg(smooth_wind_speed) OVER w AS s
  FROM hourly
  WINDOW w AS (PARTITION BY location_id ORDER BY date_hour ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT CAST(r.location_id AS VARCHAR) || '_' || CAST(d.datetime_id AS VARCHAR) AS rolling_id,
       r.location_id, d.datetime_id,
       {_round2('r.t')} AS rolling_12hr_avg_temp,
       {_round2('r.h')} AS rolling_12hr_avg_humidity,
       {_round2('r.p')} AS rolling_12hr_avg_pressure,
       {_round2('r.s')} AS rolling_12hr_avg_wind_speed
FROM rolled r JOIN dim_datetime d ON d.date = r.date_hour"""

VW_ACTUAL_VS_FORECAST_SQL = f"""WITH {FACT_CTES}
SELECT weather_id, forecast_id, location, observation_date, actual_condition, forecast_condition,
       condition_match, actual_temp, forecast_temp, forecast_error, forecast_accuracy_percentage
FROM scores"""

ROLLING_FEATURES_BY_CLOCK_HOURS_SQL = f"""WITH {FACT_CTES},
rolled AS (
  SELECT location_id, date_hour,
         avg(smooth_temp) OVER w AS t, avg(smooth_humidity) OVER w AS h,
         avg(smooth_pressure) OVER w AS p, avg(smooth_wind_speed) OVER w AS s
  FROM hourly
  WINDOW w AS (PARTITION BY location_id ORDER BY date_hour RANGE BETWEEN INTERVAL 11 HOUR PRECEDING AND CURRENT ROW)
)
SELECT location_id, date_hour,
       {_round2('t')} AS clock_12hr_avg_temp, {_round2('h')} AS clock_12hr_avg_humidity,
       {_round2('p')} AS clock_12hr_avg_pressure, {_round2('s')} AS clock_12hr_avg_wind_speed
FROM rolled"""
