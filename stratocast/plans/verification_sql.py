"""Reference SQL (DuckDB dialect) for the verification of forecasts, used to test it."""

from __future__ import annotations

from .analytics_sql import ON_HALF_HOUR
from .star_sql import FACT_CTES, _slot

RAIN_FORECAST_RELIABILITY_SQL = f"""WITH {FACT_CTES},
judged AS (
  SELECT f.forecast_id, any_value(f.precipitation_probability) AS p,
         any_value(floor((epoch_us(f.forecast_datetime) - epoch_us(f.ingestion_datetime)) / 86400000000.0)) AS lead,
         max(CASE WHEN a.rain_1h > 0 OR a.rain_3h > 0 OR a.snow_1h > 0 OR a.snow_3h > 0 THEN 1 ELSE 0 END) AS wet
  FROM raw_weather_forecast f JOIN actual_wide a ON a.location_id = f.location_id
   AND a.slot >= f.forecast_datetime - INTERVAL 3 HOURS AND a.slot < f.forecast_datetime
  WHERE {ON_HALF_HOUR.format(c='f.forecast_datetime')} AND f.precipitation_probability BETWEEN 0 AND 1
  GROUP BY f.forecast_id
)
SELECT CAST(lead AS INTEGER) AS lead_days,
       CAST((SELECT max(k) FROM range(0, 100, 10) t(k) WHERE CAST(k AS DOUBLE) / 100 <= p) AS INTEGER) AS from_percent,
       count(*) AS forecasts, avg(p) AS mean_probability, avg(wet) AS wet_share
FROM judged GROUP BY 1, 2"""

FORECAST_EXAMPLES_AS_KNOWN_SQL = f"""WITH {FACT_CTES},
example AS (
  SELECT f.forecast_id, f.location_id, f.forecast_datetime, f.temp AS forecast_temp, a.temp AS observed_temp,
         f.ingestion_datetime AS issued
  FROM raw_weather_forecast f
  JOIN actual_wide a ON a.location_id = f.location_id AND a.slot = f.forecast_datetime
  WHERE f.temp IS NOT NULL AND a.temp IS NOT NULL AND f.ingestion_datetime < f.forecast_datetime
),
reading AS (
  SELECT *, {_slot('observation_datetime')} AS slot FROM raw_weather_actual
  WHERE observation_datetime IS NOT NULL AND weather_type IS NOT NULL AND weather_description IS NOT NULL
),
known AS (
  SELECT e.forecast_id, r.slot, r.temp, r.humidity, r.pressure
  FROM example e JOIN reading r ON r.location_id = e.location_id AND r.ingestion_datetime <= e.issued
   AND r.slot > e.issued - INTERVAL 24 HOURS AND r.slot <= e.issued
  QUALIFY row_number() OVER (PARTITION BY e.forecast_id, r.slot ORDER BY r.ingestion_datetime DESC, r.weather_id DESC) = 1
),
summed AS (
  SELECT forecast_id, count(*) AS known_slots, max(slot) AS last_slot, avg(temp) AS mean_temp
  FROM known GROUP BY forecast_id
)
SELECT e.forecast_id, e.location_id, e.forecast_datetime, e.forecast_temp, e.observed_temp,
       coalesce(s.known_slots, 0) AS known_slots, s.last_slot, k.temp AS last_temp, k.humidity AS last_humidity,
       k.pressure AS last_pressure, s.mean_temp
FROM example e LEFT JOIN summed s ON s.forecast_id = e.forecast_id
LEFT JOIN known k ON k.forecast_id = e.forecast_id AND k.slot = s.last_slot"""
