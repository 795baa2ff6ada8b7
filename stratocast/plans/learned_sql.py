"""Reference SQL (DuckDB dialect) for the forecast bias model, an ordinary least-squares fit per station."""

from __future__ import annotations

from .star_sql import FACT_CTES

FORECAST_BIAS_MODEL_SQL = f"""WITH {FACT_CTES},
p AS (SELECT location_id, forecast_temp AS x, actual_temp AS y FROM scores
      WHERE actual_temp IS NOT NULL AND forecast_temp IS NOT NULL),
fit AS (
  SELECT location_id, count(*) AS n,
         CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
         CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
  FROM p GROUP BY location_id HAVING count(*) >= 10
)
SELECT f.location_id, CAST(f.n AS BIGINT) AS pairs, f.slope, f.intercept,
       CASE WHEN f.slope IS NOT NULL
            THEN sqrt(avg((p.y - f.intercept - f.slope * p.x) * (p.y - f.intercept - f.slope * p.x))) END AS rmse
FROM fit f JOIN p ON p.location_id = f.location_id
GROUP BY f.location_id, f.n, f.slope, f.intercept"""

CORRECTED_FORECAST_ERROR_SQL = f"""WITH {FACT_CTES},
p AS (SELECT location_id, observation_date AS t, forecast_temp AS x, actual_temp AS y FROM scores
      WHERE actual_temp IS NOT NULL AND forecast_temp IS NOT NULL),
s AS (SELECT date_trunc('day', make_timestamp(CAST(min(epoch_us(t)) + (max(epoch_us(t)) - min(epoch_us(t))) * 0.8
                                                   AS BIGINT))) AS split FROM p),
fit AS (
  SELECT location_id, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
  FROM p WHERE t < (SELECT split FROM s)
  GROUP BY location_id HAVING count(*) >= 10 AND var_pop(x) > 0
)
SELECT f.location_id, CAST(f.n AS BIGINT) AS train_pairs, CAST(count(*) AS BIGINT) AS test_pairs,
       f.slope, f.intercept, avg(abs(p.y - p.x)) AS raw_mae, avg(abs(p.y - (f.intercept + f.slope * p.x))) AS corrected_mae
FROM fit f JOIN p ON p.location_id = f.location_id AND p.t >= (SELECT split FROM s)
GROUP BY f.location_id, f.n, f.slope, f.intercept"""
