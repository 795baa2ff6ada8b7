"""Removal of long passages that occur more than once, to the byte.

Every byte covered by a string of ``LENGTH`` bytes that also starts somewhere
else, in the same text or another, is removed.  Whether a string is repeated
is read off a suffix array, in which equal beginnings are neighbours.

Sorting every suffix of a corpus would move each byte many times, so the
suffixes are dealt out first.  Of the grams in a window of ``LENGTH`` bytes,
the one with the smallest hash is the window's anchor.  Equal windows have
equal anchors at the same place, so only suffixes with the same anchor need to
be compared.  Consecutive starts with one anchor form a *span*:

1. spans whose gram occurs once are done: nothing in them is repeated;
2. spans that are equal as a whole are repeated at every start, and one of them
   stands for all from here on;
3. the spans that are left meet by gram, and each task sorts the suffixes of
   its spans with the difference-cover algorithm (``suffix_order``): it sorts
   the triples at two of three places, recurses on their names, merges the
   remaining suffixes, and then compares neighbours.

A gram with more than ``CROWD`` spans would gather in one task.  Its windows
are dealt out by their own hashes instead.

Texts are known by a digest of 128 bits, and windows are compared by 64-bit
hashes.  Null texts count as empty; texts shorter than ``LENGTH`` stay whole.
Repeated rows are texts of their own, so a long text that occurs twice is
removed from both.  Long texts are hashed in pieces that overlap.  Other
columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from .text import utf8

LENGTH = 400
# Bytes in a gram; a longer one gives more spans, of which fewer have to be sorted.
GRAM = 128
CROWD = 1024
# Bytes of crowded spans for each lot of their windows.
LOT = 1 << 22
# Bytes that are hashed at a time, and about as many that are sorted at a time.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.uint64((1 << 21) - 1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64, kept for later calls."""
    if base not in _powers or len(_powers[base]) < count:
        powers = np.full(max(count, PIECE + 2 * LENGTH), base, np.uint64)
        powers[0] = 1
        _powers[base] = np.multiply.accumulate(powers)
    return _powers[base][:count]


class Hashed:
    """Hashes of any range of some bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _power(pow(_BASE, -1, 2**64), len(data) + 1)

    def between(self, start, end) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverse[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def windows(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` bytes."""
        return self.between(slice(0, len(self.sums) - length), slice(length, len(self.sums)))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchored_spans(texts: list[bytes], length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Spans as (index of the text, first start, number of starts, gram hash, hash of the whole span).

    The texts must have ``PIECE`` bytes together at most, apart from an overlap.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, k) for k in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashed = Hashed(data)
    grams = hashed.windows(gram)
    # The place in the low bits finds the anchor again, and prefers the first of equal grams.
    least = _least((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
    anchor = (least & _PLACE).astype(np.int64)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(anchor)]
    whole = np.arange(len(anchor)) + length <= ends[text]
    change = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    edges = np.concatenate(([0], np.flatnonzero(change) + 1, [len(anchor)]))
    keep = whole[edges[:-1]]
    first, after = edges[:-1][keep], edges[1:][keep]
    at = anchor[first]
    digest = hashed.between(first, after - 1 + length) ^ ((at - first).astype(np.uint64) * np.uint64(_BASE))
    return text[first], first - (ends - sizes)[text[first]], after - first, grams[at], digest


def pieces(texts: list[bytes], length: int = LENGTH) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """The texts in lots of about ``PIECE`` bytes, as (indexes, offsets, bytes); every window is whole in one piece."""
    lot: tuple[list, list, list] = ([], [], [])
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), PIECE):
            part = text[at : at + PIECE + length - 1]
            if size + len(part) > PIECE and lot[0]:
                yield lot
                lot, size = ([], [], []), 0
            for values, value in zip(lot, (i, at, part)):
                values.append(value)
            size += len(part)
    if lot[0]:
        yield lot


SPANS = "key binary, start long, starts long, gram long, span long"


def _find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0)
        for index, offset, parts in pieces([t.as_py() for t in batch.column(1)]):
            text, start, starts, gram, span = anchored_spans(parts)
            rows = [
                keys.take(pa.array(np.array(index)[text])),
                pa.array(start + np.array(offset)[text]),
                pa.array(starts),
                pa.array(gram.view(np.int64)),
                pa.array(span.view(np.int64)),
            ]
            yield pa.record_batch(rows, ["key", "start", "starts", "gram", "span"])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in their order, for non-negative numbers, by the difference cover {1, 2} modulo 3."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(4, np.int64)])
    many = int(s.max()) + 1
    # Place n joins in where needed, so that the first half of the names ends with one of its own.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = (s[sample] * many + s[sample + 1]) * many + s[sample + 2]
    distinct, names = np.unique(triples, return_inverse=True)
    if len(distinct) == len(sample):
        order = np.empty(len(sample), np.int64)
        order[names] = np.arange(len(sample))
    else:
        order = suffix_order(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]

    ranks = len(sample) + 1
    by_one = lambda i: s[i] * ranks + rank[i + 1]
    by_two = lambda i: (s[i] * many + s[i + 1]) * ranks + rank[i + 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_one(rest))]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(by_one(first), by_one(rest)) + np.searchsorted(by_two(second), by_two(rest))
    out = np.empty(n, np.int64)
    place = before + np.arange(len(rest))
    out[place] = rest
    others = np.ones(n, bool)
    others[place] = False
    out[others] = sampled
    return out


def repeated_starts(spans: list[bytes], length: int = LENGTH) -> np.ndarray:
    """For every byte of the joined spans, whether a window that starts there (and ends in its span) has an equal."""
    data = np.frombuffer(b"".join(spans), np.uint8)
    sizes = np.array([len(x) for x in spans])
    ends = np.repeat(np.cumsum(sizes), sizes)
    order = suffix_order(data)
    order = order[order + length <= ends[order]]
    window = Hashed(data).between(order, order + length)
    same = window[1:] == window[:-1]
    out = np.zeros(len(data), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


MARKS = "key binary, marks array<struct<start: bigint, starts: bigint>>"


def _marks(keys: list[bytes], text: np.ndarray, start: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Ranges of repeated starts, one row for each text; ``text`` has their places in ``keys`` in ascending order."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    ranges = pa.StructArray.from_arrays([pa.array(start), pa.array(starts)], ["start", "starts"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(text)).astype(np.int32)), ranges)
    return pa.record_batch([pa.array([keys[i] for i in text[first]], pa.binary()), lists], ["key", "marks"])


def _sort_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts of spans that come sorted by gram."""
    held: list[dict] = []

    def marks(rows: list[dict]) -> pa.RecordBatch:
        texts = [r["bytes"] for r in rows]
        hit = repeated_starts(texts)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
        first, after = edges[::2], edges[1::2]
        firsts = np.cumsum([0] + [len(t) for t in texts])
        row = np.searchsorted(firsts, first, side="right") - 1
        start = first - firsts[row] + np.array([r["start"] for r in rows])[row]
        return _marks([r["key"] for r in rows], row, start, after - first)

    size = 0
    for batch in batches:
        for r in batch.to_pylist():
            if size > PIECE and r["gram"] != held[-1]["gram"]:
                yield marks(held)
                held, size = [], 0
            held.append(r)
            size += len(r["bytes"])
    if held:
        yield marks(held)


LOTS = "lot int, keys array<binary>, text binary, start binary, window binary, again binary"


def _deal_windows(lots: int):
    """The function that hashes every window of spans and deals them to lots, packed into one row for each lot.

    Equal windows meet in the lot of their hash.  Of those that are equal within
    a batch only one has to; the others are marked as repeated and go anywhere,
    so a window that very many texts have doesn't fill its lot.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("lot", pa.int32()), ("keys", pa.list_(pa.binary()))] + [(c, pa.binary()) for c in ("text", "start", "window", "again")])
        for batch in batches:
            keys, starts, spans = (batch.column(c).to_pylist() for c in ("key", "start", "bytes"))
            found = [Hashed(np.frombuffer(x, np.uint8)).windows(LENGTH) for x in spans]
            sizes = np.array([len(x) for x in found])
            window = np.concatenate(found)
            text = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)
            start = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(np.array(starts), sizes)
            _, first, same, count = np.unique(window, return_index=True, return_inverse=True, return_counts=True)
            again = count[same] > 1
            lot = (window % np.uint64(lots)).astype(np.int32)
            spare = again.copy()
            spare[first] = False
            lot[spare] = np.flatnonzero(spare) % lots
            order = np.argsort(lot, kind="stable")
            edges = np.searchsorted(lot[order], np.arange(lots + 1))
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                if a < b:
                    own, at = np.unique(text[order[a:b]], return_inverse=True)
                    row = {"lot": i, "keys": [keys[k] for k in own], "text": at.astype(np.int32).tobytes()}
                    row |= {c: v[order[a:b]].tobytes() for c, v in (("start", start), ("window", window), ("again", again))}
                    yield pa.RecordBatch.from_pylist([row], schema)

    return run


def _match_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts of the windows that have an equal in their lot; rows come sorted by lot."""
    held: list[dict] = []

    def marks() -> pa.RecordBatch:
        column = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in held])
        before = np.cumsum([0] + [len(r["keys"]) for r in held])
        text = np.concatenate([np.frombuffer(r["text"], np.int32) + n for r, n in zip(held, before)])
        _, same, count = np.unique(column("window", np.uint64), return_inverse=True, return_counts=True)
        hit = np.flatnonzero((count[same] > 1) | column("again", np.bool_))
        text, start = text[hit], column("start", np.int64)[hit]
        order = np.lexsort((start, text))
        text, start = text[order], start[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        keys = [k for r in held for k in r["keys"]]
        return _marks(keys, text[first], start[first], np.diff(np.append(first, len(text))))

    for batch in batches:
        for r in batch.to_pylist():
            if held and r["lot"] != held[0]["lot"]:
                yield marks()
                held.clear()
            held.append(r)
    if held:
        yield marks()


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted spans; of copies of a text that a task meets, the first gives them."""
    done = set()
    schema = pa.schema([("gram", pa.int64()), ("crowded", pa.bool_()), ("key", pa.binary()), ("start", pa.int64()), ("bytes", pa.binary())])
    for batch in batches:
        for key, text, wanted in zip(*(batch.column(i) for i in range(3))):
            if key.as_py() in done:
                continue
            done.add(key.as_py())
            data = text.as_py()
            rows = [
                {"gram": w["gram"], "crowded": w["crowded"], "key": key.as_py(), "start": w["start"],
                 "bytes": data[w["start"] : w["start"] + w["starts"] + LENGTH - 1]}
                for w in wanted.as_py()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def without(text: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple[int, int, str]:
    """Removed bytes, removed runs and the SHA-256 of what stays, for ranges of repeated starts."""
    order = np.argsort(starts)
    first, last = starts[order], (starts + counts)[order] - 1 + LENGTH
    reach = np.maximum.accumulate(last) if len(last) else last
    new = np.concatenate(([True], first[1:] > reach[:-1])) if len(first) else np.zeros(0, bool)
    begin = first[new]
    end = reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)] if len(first) else reach
    digest, at = hashlib.sha256(), 0
    view = memoryview(text)
    for a, b in zip(begin.tolist(), end.tolist()):
        digest.update(view[at:a])
        at = b
    digest.update(view[at:])
    return int((end - begin).sum()), len(begin), digest.hexdigest()


CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, marks in zip(*(batch.column(i) for i in range(3))):
            own = marks.values
            pair = [own.field(i).to_numpy() if own is not None else np.zeros(0, np.int64) for i in range(2)]
            data = text.as_py()
            rows.append((doc.as_py(), len(data), *without(data, *pair)))
        kinds = [pa.int64()] * 4 + [pa.string()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in CLEANED.split(", ")])


def repeated_marks(texts: DataFrame) -> DataFrame:
    """``key``, ``marks``: for every text (``key``, ``text``) the ranges of starts at which it has a repeated window."""
    spark = texts.sparkSession
    folder = run_folder(spark, "repeats")
    texts.mapInArrow(_find_spans, SPANS).write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")

    grams = spans.groupBy("gram").agg(F.count("*").alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
    shared = spans.join(grams.where("n > 1"), "gram").select(
        "key", "start", "starts", "gram", "span", F.col("n").alias("crowd"), (F.col("low") != F.col("high")).alias("mixed"),
        F.xxhash64("key", "start").alias("own"),
    )
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    equal = shared.groupBy("gram", "span").agg(F.count("*").alias("copies"), F.min("own").alias("chosen"))
    judged = shared.join(equal, ["gram", "span"])
    # Copies of a text have the same spans, so they come down to one list.
    whole = judged.where("copies > 1").groupBy("key").agg(F.collect_set(F.struct("start", "starts")).alias("marks"))

    wanted = (
        judged.where("mixed AND own = chosen")
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "starts", "gram", (F.col("crowd") > CROWD).alias("crowded"))).alias("wanted"))
    )
    cut = texts.join(wanted, "key").select("key", "text", "wanted")
    cut.mapInArrow(_cut_spans, "gram long, crowded boolean, key binary, start long, bytes binary").write.parquet(f"{folder}/cut")
    cut = spark.read.parquet(f"{folder}/cut")
    calm = cut.where("NOT crowded").repartition("gram").sortWithinPartitions("gram")
    crowded = cut.where("crowded")
    size = crowded.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    dealt = crowded.mapInArrow(_deal_windows(1 + size // LOT), LOTS).repartition("lot").sortWithinPartitions("lot")
    marks = whole.unionByName(calm.mapInArrow(_sort_spans, MARKS)).unionByName(dealt.mapInArrow(_match_windows, MARKS))
    return marks.groupBy("key").agg(F.flatten(F.collect_list("marks")).alias("marks"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document.

    ``n_spans`` counts the removed runs; the checksum is that of the remaining
    bytes joined together.
    """
    text = utf8(F.col("text"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    marks = repeated_marks(texts.select("key", "text"))
    return texts.join(marks, "key", "left").select("doc_id", "text", "marks").mapInArrow(_clean, CLEANED)
