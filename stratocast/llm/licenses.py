"""Licence detection by digests of normalised texts.

A text is normalised - lower case, no punctuation, no copyright lines, one
spelling for equivalent ones - and its SHA-256 digest is looked up among those
of known licence texts and notices, normalised the same way.  Both the whole
text and each of its lines are looked up, since documents usually carry a
licence as a line of its own.

Nulls and empty texts have no licence.  Rows that repeat a ``doc_id`` share
what is found in any of them.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .license_texts import NAMES, NOT_ALONE, NOTICES, SPELLINGS, TEXTS, copies

COPYRIGHT_LINE = r"^\W*(copyright|©|\(c\)|all rights reserved)(?!\s+(notice|holder|law|owner))"


def normalised_lines(text: Column) -> Column:
    """The text's lines in normal form, without copyright lines and empty ones."""

    def normal(line: Column) -> Column:
        line = F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))
        for spelling, usual in SPELLINGS.items():
            line = F.replace(line, F.lit(spelling), F.lit(usual))
        return line

    lines = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "\n"), lambda x: ~x.rlike(COPYRIGHT_LINE))
    return F.filter(F.transform(lines, normal), lambda x: x != "")


def known_licenses(spark: SparkSession) -> DataFrame:
    """``digest`` and ``license`` of every known text and notice."""
    texts = [(license, text) for license in TEXTS for text in copies(license)]
    for license, names in NAMES.items():
        for notice in NOTICES:
            own = [n for n in [license, *names] if notice != "{}" or n not in NOT_ALONE]
            texts += [(license, notice.format(a + n)) for n in own for a in ("", "the ")]
    table = spark.createDataFrame(texts, "license string, text string")
    # Wrapped lines of a licence text count as one.
    whole = F.array_join(normalised_lines(F.col("text")), " ")
    return table.groupBy(F.sha2(whole, 256).alias("digest")).agg(F.min("license").alias("license"))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_license`` and ``notices``.

    ``text_license`` is the licence that the whole text is, else null;
    ``notices`` lists the licences named by single lines, in alphabetical order.
    """
    lines = docs.select(F.col("doc_id").cast("long"), normalised_lines(F.col("text")).alias("lines"))
    whole = F.struct(F.array_join("lines", " ").alias("unit"), F.lit(True).alias("whole"))
    each = F.transform("lines", lambda x: F.struct(x.alias("unit"), F.lit(False).alias("whole")))
    units = lines.select("doc_id", F.inline(F.concat(F.array(whole), each)))
    found = (
        units.select("doc_id", "whole", F.sha2("unit", 256).alias("digest"))
        .join(F.broadcast(known), "digest")  # as many as the package knows
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
        )
        .withColumnRenamed("doc_id", "found_id")
    )
    joined = docs.select(F.col("doc_id").cast("long")).join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    none = F.array().cast("array<string>")
    return joined.select("doc_id", "text_license", F.coalesce("notices", none).alias("notices"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan documents for the licences in ``license_texts``."""
    return scan(docs, known_licenses(docs.sparkSession))
