"""Keep the newest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``newest_first`` order.

    Planned as a ``row_number`` window limited to rank 1, which Spark runs as
    a ``WindowGroupLimit`` on both sides of the shuffle, so only one row per
    key and map task crosses the network.  The shuffle is hash-partitioned
    on the whole key, so a busy location spreads over all its time slots.
    """
    window = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")
