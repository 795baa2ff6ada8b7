"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import utf8

# Texts above this many bytes are scored but not learnt from, so a sample has a bounded size.
LONGEST = 50_000


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("long").cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, most: int, longest: int = LONGEST
) -> pd.DataFrame:
    """``text`` (bytes) and ``label`` of at most ``most`` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the id and so is the same in each run.
    Documents with contradicting labels are left out, and so are texts of more
    than ``longest`` bytes: the sample has at most ``most * longest`` bytes.
    """
    own = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"), folds, fold))
    own = own.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.min(label).alias("label"), F.max(label).alias("top"))
    chosen = own.where("label = top").orderBy(F.xxhash64("id"), "id").limit(most).select("id", "label")
    text = utf8(F.col("text"))
    texts = docs.where(F.octet_length("text") <= longest).select(F.col("doc_id").cast("long").alias("id"), text.alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id", "text")).limit(most).toPandas()
    return rows[["text", "label"]]
