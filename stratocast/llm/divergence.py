"""How the sources of a language differ in their words.

For every language, the terms in at least ``MIN_DOCUMENTS`` of its documents
are kept.  A group (language and source) gives each kept term a smoothed
share ``p`` in billionths, and two groups are held against each other by
``(p - q)^2 / q``, in whole numbers throughout.

The kept terms are dealt into segments by a hash.  In one segment, each
group's counts form a binary tree over the term ids.  Trees are hash-consed:
equal subtrees of counts are one node, whichever group and place they belong
to, so the long stretches of rare terms share nearly everything.  Two trees
are then walked at the same time from their roots, and each pair of nodes is
followed once with the number of places at which it occurs; a pair of leaves
is priced once.  Spark adds up the segments.

Null ``text``, ``lang`` and ``source`` count as empty.  Repeated rows are
documents of their own.  Groups without terms take part with a count of zero;
without kept terms all values are zero.  Texts of any length are cut into
pieces between terms.  An empty table gives an empty result, and other columns
are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .text import utf8

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SHARES = 1_000_000_000
# Terms in a segment, on average, and leaves of the trees over them.
SEGMENT = 1 << 10
# Bytes of a text that are cut into terms at a time; counted terms that a task holds.
PIECE = 1 << 20
HELD = 1 << 19

# Letters, lower-cased, and everything beyond ASCII belong to terms; other bytes become spaces.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
COUNTS = "lang string, source string, term string, n long, documents long"


def term_counts(text: bytes) -> Counter:
    """How often a text has each term."""
    found: Counter = Counter()
    at = 0
    while at < len(text):
        piece = text[at : at + PIECE].translate(_FOLD)
        if at + PIECE < len(text):
            cut = piece.rfind(b" ") + 1
            if not cut:  # a single term longer than a piece
                rest = text[at:].translate(_FOLD)
                cut = rest.find(b" ") + 1 or len(rest)
                piece = rest
            piece = piece[:cut]
        found.update(piece.split())
        at += len(piece)
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per group and term of a task's documents, and a row without a term for every group."""
    counts: dict[tuple, list[Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in counts.items():
            terms = list(n)
            size = len(terms) + 1
            yield pa.record_batch(
                [
                    pa.array([lang] * size),
                    pa.array([source] * size),
                    pa.array([*terms, None], pa.binary()).cast(pa.string()),
                    pa.array([*n.values(), 0], pa.int64()),
                    pa.array([*(documents[t] for t in terms), 0], pa.int64()),
                ],
                ["lang", "source", "term", "n", "documents"],
            )

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            n, documents = counts.setdefault((lang, source), [Counter(), Counter()])
            own = term_counts(text)
            n.update(own)
            documents.update(own.keys())
        if sum(len(n) for n, _ in counts.values()) > HELD:
            yield from rows()
            counts.clear()
    yield from rows()


def shares(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``1 + floor(SHARES * (count + 1) / size)``, by long division so that nothing overflows."""
    whole, rest = np.divmod(count + 1, size)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digit
    return whole + 1


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)^2 / q)``."""
    return (p - q) ** 2 // q


class SharedTrees:
    """Segment trees over the columns of a matrix of counts, one tree per row.

    ``leaves`` are the distinct counts; ``levels`` has, from the leaves up,
    the left and right child of every distinct node; ``roots`` one node per
    row.  Places beyond the last column have a leaf of their own, -1.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, int(counts.shape[1] - 1).bit_length())
        padded = np.full((len(counts), width), -1, np.int64)
        padded[:, : counts.shape[1]] = counts
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            many = int(nodes.max()) + 1
            pairs, joined = np.unique(nodes[:, ::2] * many + nodes[:, 1::2], return_inverse=True)
            self.levels.append((pairs // many, pairs % many))
            nodes = joined.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def leaf_pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """Walk the trees of rows ``a[i]`` and ``b[i]`` together.

        Returns the distinct pairs of leaves as (i, count in a, count in b,
        number of places).  Node pairs met again are followed once.
        """
        which, left, right = np.arange(len(a)), self.roots[a], self.roots[b]
        times = np.ones(len(a), np.int64)
        for lower, upper in reversed(self.levels):
            which = np.concatenate([which, which])
            left = np.concatenate([lower[left], upper[left]])
            right = np.concatenate([lower[right], upper[right]])
            times = np.concatenate([times, times])
            many = int(max(left.max(), right.max())) + 1
            met, first, again = np.unique((which * many + left) * many + right, return_index=True, return_inverse=True)
            total = np.zeros(len(met), np.int64)
            np.add.at(total, again, times)
            which, left, right, times = which[first], left[first], right[first], total
        keep = self.leaves[left] >= 0
        return which[keep], self.leaves[left[keep]], self.leaves[right[keep]], times[keep]

    def present(self, rows: np.ndarray, other: int) -> tuple[np.ndarray, ...]:
        """Places where a row has a count, as (row, column, its count, the count of row ``other``).

        Subtrees in which a row has nothing are left at their root.
        """
        row, place = rows, np.zeros(len(rows), np.int64)
        node, beside = self.roots[rows], np.full(len(rows), self.roots[other])
        filled = [self.leaves > 0]
        for lower, upper in self.levels:
            filled.append(filled[-1][lower] | filled[-1][upper])
        for (lower, upper), some in zip(reversed(self.levels), reversed(filled[:-1])):
            row = np.concatenate([row, row])
            place = np.concatenate([place * 2, place * 2 + 1])
            node = np.concatenate([lower[node], upper[node]])
            beside = np.concatenate([lower[beside], upper[beside]])
            keep = some[node]
            row, place, node, beside = row[keep], place[keep], node[keep], beside[keep]
        keep = self.leaves[node] > 0
        return row[keep], place[keep], self.leaves[node[keep]], self.leaves[beside[keep]]


VALUES = "lang string, source string, part string, item string, value long"


def compare_segment(lang: str, groups: list[tuple[str, int]], terms: list[tuple[str, dict]], kept: int, top: int) -> list[tuple]:
    """What the terms of one segment add to the values of all groups of a language.

    ``groups`` are sources with their number of kept words, ``terms`` have
    their counts by source, and ``kept`` is the language's number of terms.
    """
    sources = [s for s, _ in groups]
    a, b = np.triu_indices(len(groups), 1)
    if not terms:
        return [(lang, sources[i], "pair", sources[j], 0) for x, y in zip(a, b) for i, j in ((x, y), (y, x))]
    terms = sorted(terms, key=lambda t: t[0].encode())
    counts = np.zeros((len(groups) + 1, len(terms)), np.int64)
    at = {s: i for i, s in enumerate(sources)}
    for column, (_, by_source) in enumerate(terms):
        for source, n in by_source.items():
            counts[at[source], column] = n
    counts[-1] = counts.sum(axis=0)
    size = np.array([n for _, n in groups] + [sum(n for _, n in groups)], np.int64) + kept
    trees = SharedTrees(counts)

    out = []
    if len(a):
        which, left, right, times = trees.leaf_pairs(a, b)
        p, q = shares(left, size[a[which]]), shares(right, size[b[which]])
        for one, other, value in ((a, b, price(p, q)), (b, a, price(q, p))):
            total = np.zeros(len(a), np.int64)
            np.add.at(total, which, value * times)
            out += [(lang, sources[i], "pair", sources[j], v) for i, j, v in zip(one, other, total.tolist())]

    row, place, own, whole = trees.present(np.arange(len(groups)), len(groups))
    p, q = shares(own, size[row]), shares(whole, size[-1])
    more = p > q
    row, place, value = row[more], place[more], price(p[more], q[more])
    order = np.lexsort((place, -value, row))
    row, place, value = row[order], place[order], value[order]
    # No term beyond a segment's first ``top`` can be among the first ``top`` of all segments.
    best = np.arange(len(row)) - np.searchsorted(row, row) < top
    out += [(lang, sources[i], "term", terms[k][0], v) for i, k, v in zip(row[best], place[best], value[best].tolist())]
    return out


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, for every group of language and source.

    Part ``pair`` holds the group against each other source of its language,
    summed over the kept terms.  Part ``term`` has the terms it uses more than
    its language does, at most ``top``.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "divergence")
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    counted = docs.select(name("lang"), name("source"), utf8(F.col("text")).alias("text")).mapInArrow(_count, COUNTS)
    # Counts are complete per source before a term's sources come together, one entry each.
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    by_term = counted.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts")
    )
    by_term.where(F.col("term").isNull() | (F.col("documents") >= min_documents)).write.parquet(folder)
    stored = spark.read.parquet(folder)
    kept = stored.where("term IS NOT NULL").select("lang", "term", "counts")

    groups = stored.where("term IS NULL").select("lang", F.explode(F.map_keys("counts")).alias("source"))
    sizes = kept.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    langs = (
        groups.join(sizes, ["lang", "source"], "left")
        .groupBy("lang")
        .agg(F.map_from_entries(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("counts"))
        .join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left")
        .select("lang", "counts", F.coalesce("kept", F.lit(0)).alias("kept"))
        .withColumn("segments", F.ceil(F.greatest("kept", F.lit(1)) / SEGMENT))
    )
    dealt = kept.join(langs.select("lang", "segments"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "segments").alias("segment"), "term", "counts", F.lit(0).cast("long").alias("kept")
    )
    # Every segment also gets the list of its language's groups.
    heads = langs.select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("segments") - 1)).alias("segment"),
        F.lit(None).cast("string").alias("term"), "counts", "kept",
    )

    def compared(table: pa.Table) -> pa.Table:
        terms, groups, kept, lang = [], [], 0, ""
        for r in table.to_pylist():
            if r["term"] is None:
                groups, kept, lang = sorted(r["counts"]), r["kept"], r["lang"]
            else:
                terms.append((r["term"], dict(r["counts"])))
        rows = compare_segment(lang, groups, terms, kept, top)
        names = ["lang", "source", "part", "item", "value"]
        kinds = [pa.string()] * 4 + [pa.int64()]
        return pa.table([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)], names)

    # Dealt by both columns, or a language's segments would stay together where the join above left them.
    segments = dealt.unionByName(heads).repartition("lang", "segment")
    values = segments.groupBy("lang", "segment").applyInArrow(compared, VALUES)
    values = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return values.withColumn("rank", F.row_number().over(ranked)).where((F.col("part") == "pair") | (F.col("rank") <= top))
