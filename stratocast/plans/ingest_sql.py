"""Reference SQL (DuckDB dialect) for validating and flattening landed documents."""

from __future__ import annotations

from ..sources.payloads import ACTUAL_PATHS, ACTUAL_REQUIRED, FORECAST_PATHS, FORECAST_STEP_REQUIRED


def _missing(doc: str, paths: list[str]) -> str:
    flags = ", ".join(f"CASE WHEN json_extract({doc}, '$.{p}') IS NULL THEN '{p}' END" for p in paths)
    return f"list_filter([{flags}], lambda x: x IS NOT NULL)"


def _value(doc: str, path: str, kind: str) -> str:
    p = f"'$.{path}'"
    if kind == "string":
        return f"json_extract_string({doc}, {p})"
    if kind == "double":
        return f"TRY_CAST(json_extract({doc}, {p}) AS DOUBLE)"
    if kind == "int":
        return f"TRY_CAST(round(TRY_CAST(json_extract({doc}, {p}) AS DOUBLE)) AS INTEGER)"
    if kind == "epoch":
        return f"make_timestamp(CAST(TRY_CAST(json_extract({doc}, {p}) AS DOUBLE) * 1000000 AS BIGINT))"
    raise ValueError(kind)


_PARSED_ACTUAL = f"""
p AS (
  SELECT location_id, payload, ingestion_datetime,
         CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
  FROM actual_payloads
),
o AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj FROM p),
m AS (
  SELECT *, CASE WHEN obj THEN list_sort({_missing('j', ACTUAL_REQUIRED)}) ELSE CAST([] AS VARCHAR[]) END
              AS missing_paths
  FROM o
)"""

VALIDATE_ACTUAL_PAYLOADS_SQL = f"""WITH {_PARSED_ACTUAL}
SELECT location_id, ingestion_datetime, payload,
       CASE WHEN NOT obj THEN 'invalid_json' ELSE 'missing_field' END AS reason, missing_paths
FROM m WHERE NOT obj OR len(missing_paths) > 0"""

_ACTUAL_VALUES = ",\n       ".join(f"{_value('j', path, kind)} AS {name}" for name, (path, kind) in ACTUAL_PATHS.items())

FLATTEN_ACTUAL_SQL = f"""WITH {_PARSED_ACTUAL}
SELECT location_id, {_ACTUAL_VALUES}, ingestion_datetime
FROM m WHERE obj AND len(missing_paths) = 0"""

_PARSED_FORECAST = f"""
p AS (
  SELECT location_id, payload, ingestion_datetime,
         CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
  FROM forecast_payloads
),
o AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.list')) = 'ARRAY', false) AS usable
  FROM p
),
s AS (SELECT *, CASE WHEN usable THEN CAST(json_extract(j, '$.list') AS JSON[]) END AS steps FROM o),
m AS (
  SELECT *, CASE WHEN usable
                 THEN list_sort(list_distinct(flatten(list_transform(steps,
                        lambda st: {_missing('st', FORECAST_STEP_REQUIRED)}))))
                 ELSE CAST([] AS VARCHAR[]) END AS missing_paths
  FROM s
)"""

VALIDATE_FORECAST_PAYLOADS_SQL = f"""WITH {_PARSED_FORECAST}
SELECT location_id, ingestion_datetime, payload,
       CASE WHEN NOT usable THEN 'invalid_json' ELSE 'missing_field' END AS reason,
       coalesce(missing_paths, CAST([] AS VARCHAR[])) AS missing_paths
FROM m WHERE NOT usable OR len(missing_paths) > 0"""

_FORECAST_VALUES = ",\n       ".join(
    f"{_value('st', path, kind)} AS {name}" for name, (path, kind) in FORECAST_PATHS.items()
)

FLATTEN_FORECAST_SQL = f"""WITH {_PARSED_FORECAST},
steps AS (SELECT location_id, ingestion_datetime, unnest(steps) AS st FROM m
          WHERE usable AND len(missing_paths) = 0)
SELECT location_id, {_FORECAST_VALUES}, ingestion_datetime
FROM steps"""
