"""Merging a batch into stored rows, one touched partition at a time.

Stored tables are partitioned by a column that a row's key determines (the
event date of its slot), so a key never moves between partitions.  A merge
therefore only reads the stored partitions the batch touches: the batch's
distinct partition values are collected and only their folders are read.  The
list of touched partition values is bounded by the days a batch spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .dedup import latest_per_key


def touched_days(batch: DataFrame, partition_col: str) -> list:
    """The distinct partition values of a batch, collected (a batch spans a bounded number of days)."""
    return sorted(r[0] for r in batch.select(partition_col).distinct().collect())


def touched_rows(stored: DataFrame, days, partition_col: str) -> DataFrame:
    """Stored rows in the touched partitions.

    ``days`` is a list of partition values (a static filter, pruned at
    planning time) or a DataFrame holding them (a broadcast semi join,
    pruned at run time).
    """
    if isinstance(days, DataFrame):
        # A batch spans a bounded number of days, so its partition list is small enough to broadcast.
        return stored.join(F.broadcast(days.select(partition_col).distinct()), partition_col, "left_semi")
    return stored.where(F.col(partition_col).isin(list(days)))


def merge_latest(
    stored: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[Column],
    partition_col: str,
    slices: int | None = None,
    days=None,
) -> DataFrame:
    """Rows of the touched partitions after the merge: per key, the newest version wins.

    Stored and incoming rows are ranked together, so an older batch can never
    overwrite a newer stored row, and replaying a batch changes nothing.

    With ``slices``, the rows meet in one shuffle by partition value and slice
    (a hash of the key, so that a large partition spreads over that many
    tasks).  It also serves the partitioned write that follows: the result is
    clustered by ``partition_col``, and sorted by it and the keys.  Callers pass
    a batch already reduced to one row per key, so no key gathers many rows.
    ``days`` are the batch's partition values when the caller has them.
    """
    days = batch if days is None else days
    merged = batch if stored is None else touched_rows(stored, days, partition_col).unionByName(batch)
    if slices is None:
        return latest_per_key(merged, keys, newest_first)
    sliced = merged.withColumn("_slice", F.pmod(F.xxhash64(*keys), F.lit(slices)))
    clustered = sliced.repartition(partition_col, "_slice")
    return latest_per_key(clustered, [partition_col, *keys, "_slice"], newest_first).drop("_slice")


def replace_keys(
    stored: DataFrame | None, batch: DataFrame, keys: Sequence[str], partition_col: str, days=None
) -> DataFrame:
    """Rows of the touched partitions after a plain upsert.

    Stored rows whose key is in the batch are replaced by the batch row;
    other stored rows stay; batch rows with new keys are inserted.
    """
    if stored is None:
        return batch
    days = batch if days is None else days
    kept = touched_rows(stored, days, partition_col).join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch)


def sync_schema(stored: DataFrame, batch_schema: T.StructType) -> DataFrame:
    """Project stored rows onto a batch's schema, without backfill.

    Columns the batch adds hold NULL in stored rows, columns it drops are
    removed, and columns it keeps follow its type.
    """
    present = set(stored.columns)
    return stored.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in batch_schema.fields
        ]
    )
