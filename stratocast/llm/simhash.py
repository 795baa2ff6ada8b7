"""Near-duplicate detection by SimHash fingerprints.

A fingerprint has a bit set where more than half of the hashes of the text's
word shingles have it set, so texts that share most shingles differ in few
bits.  Fingerprints that differ in at most ``distance`` bits are linked, and
documents connected by links form a component.

The links are found without comparing all pairs.  Each fingerprint is cut
into segments of two bits, and the vector of the segments' bit counts is the
point at which it lies in a grid.  The Manhattan distance of two points never
exceeds the bit distance of the fingerprints.  So when the segments are dealt
into ``distance + k`` bands, linked fingerprints agree on all counts of at
least k bands: they meet in the grid cell of those bands.  Within a cell,
pairs are held against the Manhattan bound and then against the exact
distance.

Written in unary, a count of 0, 1 or 2 is 00, 01 or 11, and the Manhattan
distance of two points is the number of bits in which their codes differ.

Nulls: a null or wordless text has fingerprint zero and is linked like any
other.  Rows without a ``doc_id`` get a fingerprint and the component of the
documents that share it, but never connect others.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import checkpoint_root
from .components import connected_components
from .text import free_name, utf8

SEED = 42
SHINGLE = 4
DISTANCE = 4
PAIRS = 0x5555555555555555
# A cell with more fingerprints than this is compared in blocks by several tasks.
BLOCK = 4096
# Hashes whose bits are counted at a time.
CHUNK = 1 << 16


def shingle_hashes(text: bytes, shingle: int) -> list[int]:
    """XXH64 of every run of ``shingle`` words joined by one space; of the whole text if it has fewer."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= shingle:
        return [xxh64_intdigest(joined, SEED)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: len(words) - shingle].tolist()]
    return [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())]


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The text's fingerprint as an unsigned number; zero without words."""
    hashes = np.array(shingle_hashes(text, shingle), np.uint64)
    if not len(hashes):
        return 0
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i : i + CHUNK].astype("<u8").view(np.uint8)
        bits = np.unpackbits(part, bitorder="little").reshape(-1, 64)
        counts += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, text: str = "text") -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), utf8(F.col(text)).alias("text")).mapInArrow(
        hashed, "doc_id long, fp long"
    )


def unary_counts(fp: Column) -> Column:
    """The bit counts of the two-bit segments, in unary."""
    mask = F.lit(PAIRS).cast("long")
    high = F.shiftrightunsigned(fp, 1)
    return fp.bitwiseOR(high).bitwiseAND(mask).bitwiseOR(F.shiftleft(fp.bitwiseAND(high).bitwiseAND(mask), 1))


def agreeing_bands(count: int) -> int:
    """How many bands a cell fixes: more for more fingerprints, so that cells of unrelated ones stay small."""
    return 2 if count < 1 << 25 else 3 if count < 1 << 30 else 4


def grid_cells(distance: int, agree: int) -> list[int]:
    """The bit masks of the cells: every choice of ``agree`` bands out of ``distance + agree``."""
    bands = distance + agree
    cuts = [round(32 * i / bands) for i in range(bands + 1)]
    masks = [((1 << 2 * b) - 1) ^ ((1 << 2 * a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(masks, agree)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _unary(fp: np.ndarray) -> np.ndarray:
    mask, one = np.uint64(PAIRS), np.uint64(1)
    return ((fp | fp >> one) & mask) | ((fp & fp >> one) & mask) << one


def _near(fp: np.ndarray, code: np.ndarray, one: int, others: np.ndarray, distance: int) -> np.ndarray:
    """Which of ``others`` lie within ``distance`` of ``one``: by the lower bound first, then exactly."""
    close = np.bitwise_count(code[others] ^ code[one]) <= distance
    close[close] = np.bitwise_count(fp[others[close]] ^ fp[one]) <= distance
    return close


def cell_links(fp: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Links that connect what the cell's fingerprints connect: one for each that isn't the first of its group.

    Each search drops what it has reached, so a large group of near copies
    costs little more than one look at each of its members.
    """
    code = _unary(fp)
    rest = np.arange(len(fp))
    left, right = [], []
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            close = _near(fp, code, queue.pop(), rest, distance)
            if close.any():
                reached = rest[close]
                rest = rest[~close]
                queue.extend(reached)
                left += [first] * len(reached)
                right += reached.tolist()
    return left, right


def _small_cell_links(key: np.ndarray, fp: np.ndarray, size: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs in many small cells at once: each row against the one 1, 2, ... places further."""
    code = _unary(fp)
    left, right = [], []
    for step in range(1, size):
        at = np.flatnonzero(key[step:] == key[:-step])
        if not len(at):
            break
        at = at[np.bitwise_count(code[at] ^ code[at + step]) <= distance]
        at = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= distance]
        left.append(at)
        right.append(at + step)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links(distance: int):
    """The function that finds links in rows sorted by cell."""
    small = 64

    def found(key: np.ndarray, fp: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(starts, len(key)))
        few = np.repeat(sizes <= small, sizes) & np.repeat(sizes > 1, sizes)
        at = np.flatnonzero(few)
        a, b = _small_cell_links(key[at], fp[at], small, distance)
        left, right = [node[at[a]]], [node[at[b]]]
        for start, size in zip(starts[sizes > small], sizes[sizes > small]):
            a, b = cell_links(fp[start : start + size], distance)
            left.append(node[start : start + size][a])
            right.append(node[start : start + size][b])
        return pa.record_batch([pa.array(np.concatenate(x).astype(np.int64)) for x in (left, right)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(i).to_numpy() for i in range(3)]
            last = columns[0][-1]
            if columns[0][0] == last:  # the cell may go on
                held.append(columns)
                continue
            cut = np.searchsorted(columns[0], last)
            whole = [np.concatenate(x) for x in zip(*held, [c[:cut] for c in columns])]
            held = [[c[cut:] for c in columns]]
            yield found(whole[0], whole[1].view(np.uint64), whole[2])
        if held:
            whole = [np.concatenate(x) for x in zip(*held)]
            yield found(whole[0], whole[1].view(np.uint64), whole[2])

    return run


def near_links(points: DataFrame, distance: int, agree: int) -> DataFrame:
    """``a``, ``b``: links that connect all nodes whose fingerprints differ in at most ``distance`` bits.

    ``points`` has one row per fingerprint: ``fp`` and its ``node``.  Cells
    with more than ``BLOCK`` points are split: each pair of blocks meets in a
    task of its own.
    """
    masks = [_signed(m) for m in grid_cells(distance, agree)]
    code = unary_counts(F.col("fp"))
    cells = F.array(*[F.xxhash64(F.lit(i), code.bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(masks)])
    placed = points.select("fp", "node", F.explode(cells).alias("cell"))
    large = placed.groupBy("cell").count().where(F.col("count") > BLOCK)
    blocks = large.select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = placed.join(blocks, "cell", "left").select("fp", "node", "cell", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
    key = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return (
        spread.select(key.alias("key"), "fp", "node")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_links(distance), "a long, b long")
        .distinct()
    )


def hexadecimal(fp: Column) -> Column:
    """A fingerprint as 16 lower-case digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` in hexadecimal and ``component_id``.

    The component's id is the smallest ``doc_id`` that links lead to.  Exact
    copies share a fingerprint and count as one point in the search.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    points = prints.groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    known = points.where("node IS NOT NULL")
    links = near_links(known, distance, agreeing_bands(points.count()))
    roots = connected_components(links)
    named = points.join(roots, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select(
        "doc_id", hexadecimal(F.col("fp")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each component, the one with the smallest ``doc_id``, with its own columns.

    Of rows that repeat that ``doc_id`` one stays.  Rows without a ``doc_id``
    stay unless a document with one has the same fingerprint.
    """
    found = near_duplicates(docs, shingle, distance)
    firsts = found.where("doc_id = component_id").select(F.col("doc_id").alias("first")).distinct()
    own = free_name(docs, "first")
    kept = docs.join(firsts.withColumnRenamed("first", own), F.col("doc_id").cast("long") == F.col(own), "left_semi")
    kept = kept.dropDuplicates(["doc_id"])
    nameless = found.where("component_id IS NULL").select(F.col("fingerprint").alias("print")).distinct()
    if nameless.isEmpty():
        return kept
    # Rows without an id are found again by their text.
    rows, key = docs.where("doc_id IS NULL").dropDuplicates(["text"]), F.xxhash64("text")
    prints = fingerprints(rows.select(key.alias("doc_id"), "text"), shingle)
    alone = prints.join(nameless, hexadecimal(F.col("fp")) == F.col("print")).select(F.col("doc_id").alias(own))
    return kept.unionByName(rows.join(alone, key == F.col(own), "left_semi"))
