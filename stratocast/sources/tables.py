"""Typed scans of stored tables.

A source folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Every scan projects the declared schema, so later plans see fixed types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import LOCATIONS, TABLE_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with the table's declared schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_location_seed(spark: SparkSession, path: str) -> DataFrame:
    """Load a headed CSV station list with its declared schema (a BOM is tolerated).

    Quotes inside a field are doubled, and a quoted field may hold line breaks;
    spaces are kept.  An empty field is null, and ``""`` is an empty text.
    """
    df = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\x00")  # no field holds it: unquoted empty fields get it, quoted ones stay empty
        .schema(LOCATIONS)
        .csv(path)
    )
    return conform(df, LOCATIONS)


@dataclass
class Sources:
    """Lazily scanned source tables of one folder."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def replace(self, name: str, table: DataFrame) -> None:
        """Let other rows stand for a table."""
        self._cache[name] = table

    @property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @property
    def raw_actual(self) -> DataFrame:
        return self.table("raw_weather_actual")

    @property
    def raw_forecast(self) -> DataFrame:
        return self.table("raw_weather_forecast")

    @property
    def actual_payloads(self) -> DataFrame:
        return self.table("actual_payloads")

    @property
    def forecast_payloads(self) -> DataFrame:
        return self.table("forecast_payloads")
