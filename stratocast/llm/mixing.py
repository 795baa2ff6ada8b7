"""Mixing sources to target weights by pivotal rounding.

Every document of a source is due the same, usually fractional, number of
copies: the source's target over its size.  The whole part is certain; the
fraction is rounded at random so that the words taken stay at the target.
Fractions are settled in pairs: one document's fraction grows and the other's
shrinks by the same number of words until either is 0 or 1, with odds that
leave both expectations as they were.  A block of documents leaves at most one
open fraction; those are paired again, level by level, until each source has
one, which a last draw settles.  So a source misses its target by less than
one document.

The order of documents and the draws depend on the data alone, so reruns
agree.  Nulls: a null text has no words; a null source is a source of its own,
the last.  Rows that repeat a ``doc_id`` within a source, with the same size,
get the same number of copies.  Empty documents get the certain copies only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import free_name, once, word_array

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Documents settled by one task, and open fractions settled by one task of the next level.
BLOCK = 2_000
FAN_IN = 1_000
# Up to so many sources their table is sent to every task, so that a busy source needs no task of its own.
BROADCAST_SOURCES = 100_000


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``source``, ``source_size``: the shares by weight, none above ``most`` times its size.

    Weights repeat along the sources in code point order.  What a source at
    its limit can't take is shared out again by weight.  Each round is one
    aggregation to two sums; a round that finds no new source at its limit is
    the last.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = totals.withColumn("weight", weight).checkpoint()
    level, full = 0.0, -1
    while True:
        at_limit = F.col("source_size") * most <= F.lit(level) * F.col("weight")
        total, taken, free, count = ranked.agg(
            F.sum("source_size"),
            F.coalesce(F.sum(F.when(at_limit, F.col("source_size") * most)), F.lit(0)),
            F.sum(F.when(~at_limit, F.col("weight"))),
            F.count(F.when(at_limit, 1)),
        ).first()
        if count == full or not free:
            break
        full, level = count, (total - taken) / free
    return ranked.select(
        "source", "source_size", F.least(F.lit(level) * F.col("weight"), F.col("source_size") * float(most)).alias("target")
    )


def _settle(seed: int):
    """The function that pairs fractions within each (source, block); rows come sorted by them."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, draws = None, None, None
        for frame in frames:
            keys = list(zip(frame["rank"].tolist(), frame["block"].tolist()))
            sizes, chances = frame["words"].tolist(), frame["chance"].tolist()
            rows = frame.to_dict("list")
            done = {c: [] for c in rows}

            def put(row, chance):
                for column, value in row.items():
                    done[column].append(value)
                done["chance"][-1] = chance

            for i, key in enumerate(keys):
                if key != block:
                    if held:
                        put(held[0], held[2])
                    block, held, draws = key, None, np.random.default_rng([seed, *key])
                row, size, chance = {c: v[i] for c, v in rows.items()}, sizes[i], chances[i]
                if chance <= 0 or chance >= 1 or size == 0:
                    put(row, chance if size else 0.0)
                    continue
                if held is None:
                    held = (row, size, chance)
                    continue
                other, other_size, other_chance = held
                # Words that can move to the new row from the held one, and back, before either is settled.
                gain = min((1 - chance) * size, other_chance * other_size)
                loss = min(chance * size, (1 - other_chance) * other_size)
                moved = gain if draws.random() * (gain + loss) < loss else -loss
                chance, other_chance = _snap(chance + moved / size), _snap(other_chance - moved / other_size)
                held = None
                for r, s, c in ((row, size, chance), (other, other_size, other_chance)):
                    if 0 < c < 1:
                        held = (r, s, c)
                    else:
                        put(r, c)
            if done["chance"]:
                yield pd.DataFrame(done)
        if held:
            yield pd.DataFrame([{**held[0], "chance": held[2]}])

    return run


def _snap(chance: float) -> float:
    return 0.0 if chance < 1e-9 else 1.0 if chance > 1 - 1e-9 else chance


def _level(rows: DataFrame, seed: int) -> DataFrame:
    ordered = rows.repartition("rank", "block").sortWithinPartitions("rank", "block", "doc_id", "words")
    return ordered.mapInPandas(_settle(seed), rows.schema)


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``."""
    checkpoint_root(docs.sparkSession)
    size = F.size(word_array(F.col("text"))).cast("long")
    sizes = docs.select(F.col("doc_id").cast("long"), "source", size.alias("size"))
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).checkpoint()
    totals = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units"))
    totals = totals.checkpoint()
    targets = source_targets(totals.drop("units"), weights, most)
    rank = F.xxhash64(F.coalesce("source", F.lit("\0"))).bitwiseAND(F.lit((1 << 62) - 1))
    sources = (
        targets.withColumnRenamed("source", "name")
        .join(totals.select(F.col("source").alias("name2"), "units"), F.col("name").eqNullSafe(F.col("name2")))
        .drop("name2")
        .withColumn("due", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    )
    if totals.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    placed = units.join(sources, units["source"].eqNullSafe(F.col("name"))).drop("name")
    blocks = F.ceil(F.col("units") / BLOCK)
    due = F.floor(F.col("due") + 1e-9)
    open_ = placed.select(
        "doc_id",
        "source",
        "size",
        "rows",
        "source_size",
        "target",
        due.cast("long").alias("certain"),
        (F.col("size") * F.col("rows")).alias("words"),
        F.greatest(F.col("due") - due, F.lit(0.0)).alias("chance"),
        rank.alias("rank"),
        F.pmod(F.xxhash64("doc_id", "size"), blocks).alias("block"),
    )
    left = totals.agg(F.max(F.ceil(F.col("units") / BLOCK))).first()[0] or 1
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    settled = _level(open_, seed).checkpoint()
    parts = [settled.where(~undecided)]
    while left > 1:
        left = -(-left // FAN_IN)
        seed += 1
        settled = _level(settled.where(undecided).withColumn("block", F.floor(F.col("block") / FAN_IN)), seed).checkpoint()
        parts.append(settled.where(~undecided))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "words"), F.lit(1 << 30)) / float(1 << 30)
    parts.append(settled.where(undecided).withColumn("chance", F.when(draw < F.col("chance"), 1.0).otherwise(0.0)))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionAll(part)
    return whole.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("certain") + F.col("chance").cast("long")).alias("copies"),
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row"),
    ).drop("row")


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """One row per document: its words, its source's words and target, and the words the mix takes."""
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The documents, each repeated as often as the mix takes it."""
    due = mix(docs, weights, most).select("doc_id", "source", "size", "copies").distinct().where("copies > 0")
    names = {c: free_name(docs, f"mix_{c}") for c in due.columns}
    due = due.withColumnsRenamed(names)
    size = free_name(docs, "mix_words")
    sized = once(docs, **{size: F.size(word_array(F.col("text"))).cast("long")})
    same = (
        F.col("doc_id").cast("long").eqNullSafe(F.col(names["doc_id"]))
        & F.col("source").eqNullSafe(F.col(names["source"]))
        & F.col(size).eqNullSafe(F.col(names["size"]))
    )
    taken = sized.join(due, same).withColumn(size, F.explode(F.sequence(F.lit(1), F.col(names["copies"]))))
    return taken.select(*docs.columns)
