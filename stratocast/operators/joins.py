"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many bytes (as materialised in memory) are broadcast; larger ones are shuffled.
BROADCAST_BYTES_LIMIT = 64 * 1024 * 1024


def sized(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a small derived table once and return it with its measured size in bytes.

    The table is persisted (memory, spilling to disk) and counted in one
    job, so every join that uses it reads the cached rows instead of
    recomputing them; a lost executor's blocks are recomputed from lineage.
    The size is the cached relation's actual statistics, so long text
    columns count for what they weigh; it decides whether joins may
    broadcast the table.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return df, int(str(stats.sizeInBytes()))


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str = "inner", size_bytes: int | None = None) -> DataFrame:
    """Join ``df`` to a lookup table, broadcasting it only when known to be small.

    ``size_bytes`` is the lookup's measured size (see ``sized``).  Without a
    measurement, or above ``BROADCAST_BYTES_LIMIT``, Spark plans the join
    itself (AQE may still turn it into a broadcast at run time from the
    sizes it observes).
    """
    if size_bytes is not None and size_bytes <= BROADCAST_BYTES_LIMIT:
        lookup = F.broadcast(lookup)
    return df.join(lookup, on, how)
