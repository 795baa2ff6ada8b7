"""Finding benchmark passages in documents, also with changed numbers and names.

Texts are reduced to templates: words in lower case, with numbers, units after
numbers, and names (capitalised words inside a sentence) replaced by a
placeholder of their type.  The templates' windows are joined by hash, and so
are windows with names or all words left as they are, since a copy in other
letter case has no capitals to tell names by.

A document holds a benchmark item if it has enough of the item's windows word
for word, or enough of them with consistent slots: around one place of the
document, one value of the item always corresponds to one value of the
document.  So a question whose "3 km" became "5 km" throughout is found, while
a text that only has the same sentence pattern with unrelated values is not.

Most documents share no window with any benchmark.  A filter of fixed size,
made from the benchmark's hashes, drops windows early; the join decides.

A common phrase would bring together all items and documents that have it.
But a document with enough of an item's windows has at least one of the item's
rarest, so only those lead to candidates, and the other windows are then
fetched for the candidates alone.

Texts and items with fewer words than a window match if all their words are
equal.  Very long texts are read whole, in pieces, so memory doesn't grow with
them by more than their own size.  Nulls: null texts and texts without words have no windows.  Rows without an id are ignored.  Repeated rows and equal items count
once: an item is reported under the smallest id with its text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import PIECE, Tokens, free_name, is_long, pieces, slices, utf8

WINDOW = 5
SHARE = 0.8
FILTER_BITS = 1 << 26

UNITS = """
mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
kilometre kilometres g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons
ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks
month months year years c f celsius fahrenheit degree degrees percent dollar dollars euro euros cent cents
w kw v volt volts watt watts j joule joules n newton newtons mph kmh
""".split()
NUMBER, UNIT, NAME = (np.uint64(x) for x in (0x1F3D5B79, 0x2F3D5B79, 0x3F3D5B79))
SHORT = np.uint64(0x4F3D5B79)
_UNIT_HASHES = np.sort(Tokens([" ".join(UNITS).encode()]).hashes)


def _passes(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which hashes have their bit in a packed filter."""
    bit = hashes % np.uint64(FILTER_BITS)
    return (wanted[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _templates(
    texts: list[bytes], window: int, wanted: np.ndarray | None, tokens: Tokens | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """For the wanted windows: text index, place, hash, hash of the plain words, slots, and slots behind placeholders.

    Comes once with all placeholders, then without those for names, then
    without any, each time for the windows that this changes.  Slots are zero
    for plain words.
    """
    t = tokens or Tokens(texts)
    words = np.flatnonzero(~t.symbol)
    start, end, doc, own = t.start[words], t.end[words], t.doc[words], t.hashes[words]
    first = t.data[start]
    number = (first >= 48) & (first <= 57)
    unit = np.isin(own, _UNIT_HASHES)
    unit[1:] &= number[:-1] & (doc[1:] == doc[:-1])
    unit[:1] = False
    # A name is a capital followed by a small letter, after a word of the same sentence.
    capital = (t.folded[start] != t.data[start]) & (end - start > 1)
    capital &= t.folded[np.minimum(start + 1, len(t.data) - 1)] == t.data[np.minimum(start + 1, len(t.data) - 1)]
    inside = np.zeros(len(words), bool)
    inside[1:] = (t.data[end[:-1]] == 32) & (start[1:] == end[:-1] + 1)
    name = capital & inside & ~number
    count = max(len(words) - window + 1, 0)
    whole = np.flatnonzero(doc[:count] == doc[window - 1 : window - 1 + count]) if count else np.zeros(0, np.int64)

    def rolled(template: np.ndarray) -> np.ndarray:
        out = np.zeros(count, np.uint64)
        for i in range(window):
            out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + template[i : i + count]
        return out[whole]

    # Places in different texts are far apart, also if the texts share an id.
    text = np.array([zlib.crc32(x) << 30 for x in texts], np.int64) - np.searchsorted(doc, np.arange(len(texts)))
    place, plain, before = whole + text[doc[whole]], rolled(own), None
    slots = np.where(number | unit | name, own, np.uint64(0))
    for template, values in (
        (np.select([number, unit, name], [NUMBER, UNIT, NAME], own), slots),
        (np.select([number, unit], [NUMBER, UNIT], own), np.where(name, np.uint64(0), slots)),
        (own, np.zeros_like(slots)),
    ):
        hashes = rolled(template)
        new = np.flatnonzero(hashes != before) if before is not None else np.arange(len(whole))
        if wanted is not None:
            new = new[_passes(hashes[new], wanted)]
        at = whole[new, None] + np.arange(window)
        yield doc[whole[new]], place[new], hashes[new], plain[new], slots[at], values[at]
        before = hashes

    # A text with fewer words is one window of its own, which only an equal text has.
    sizes = np.bincount(doc, minlength=len(texts))
    short = np.flatnonzero((sizes > 0) & (sizes < window))
    first, hashes = np.searchsorted(doc, short), np.full(len(short), SHORT)
    place = text[short] + first
    for i in range(window):
        word = np.where(i < sizes[short], own[np.minimum(first + i, len(own) - 1)], np.uint64(0)) if len(short) else hashes
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word
    if wanted is not None:
        keep = _passes(hashes, wanted)
        short, place, hashes = short[keep], place[keep], hashes[keep]
    none = np.zeros((len(short), window), np.uint64)
    yield short, place, hashes, hashes, none, none


def _long_templates(
    text: bytes, window: int, wanted: np.ndarray | None, limit: int = PIECE
) -> Iterator[tuple[np.ndarray, ...]]:
    """``_templates`` of one text, read in pieces.

    Each piece comes after the last words before it: as many as a window less
    one, and one that shows whether the next is a unit or a name.  Between
    these words only single spaces matter, so whatever else was there is left out.
    """
    whole, before, rest, done = zlib.crc32(text) << 30, 0, b"", 0

    def placed(found: tuple[np.ndarray, ...], part: bytes, least: int) -> tuple[np.ndarray, ...]:
        doc, place, *values = found
        place = place - (zlib.crc32(part) << 30)
        return tuple(x[place >= least] for x in (doc, place + (whole + before), *values))

    for piece in pieces(text, limit):
        part = rest + (b"" if piece[:1].isspace() else b"\n") + piece
        tokens = Tokens([part])
        for found in list(_templates([part], window, wanted, tokens))[:-1]:
            yield placed(found, part, done)
        start, end = tokens.start[~tokens.symbol], tokens.end[~tokens.symbol]
        before += max(len(start) - window, 0)
        done = int(len(start) >= window)
        rest = b""
        for a, b, following in zip(start[-window:], end[-window:], [*start[1 - window :], len(part)][-len(start) :]):
            gap = part[b : min(following, b + 2)]
            rest += part[a:b] + (gap if gap in (b"", b" ") else b"\n")
    if not done:
        *_, short = _templates([rest], window, wanted)
        yield placed(short, rest, 0)


def windows(texts: DataFrame, window: int, wanted: np.ndarray | None = None) -> DataFrame:
    """The windows of ``id``, ``text``, with and without placeholders.

    ``hash`` is that of the template, ``unit`` that of the plain words.
    ``slots`` has the window's numbers, units and names, ``hidden`` those that
    the template has placeholders for.  ``wanted`` is a packed bit filter of
    hashes; others are dropped.
    """
    spark = texts.sparkSession
    shared = None if wanted is None else spark.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filtered = shared and shared.value
        for batch in batches:
            ids, bodies = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for a, b in slices(bodies):
                some = bodies[a:b]
                read = _long_templates(some[0], window, filtered) if is_long(some) else _templates(some, window, filtered)
                for doc, place, hashes, units, *values in read:
                    offsets = pa.array(np.arange(0, len(doc) * window + 1, window, dtype=np.int32))
                    columns = [pa.array(x) for x in (ids[a:b][doc], place, hashes.view(np.int64), units.view(np.int64))]
                    columns += [pa.ListArray.from_arrays(offsets, pa.array(v.view(np.int64).ravel())) for v in values]
                    yield pa.record_batch(columns, ["id", "place", "hash", "unit", "slots", "hidden"])

    return texts.mapInArrow(run, "id long, place long, hash long, unit long, slots array<bigint>, hidden array<bigint>")


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """The column ``hash`` as a packed bit filter, combined in Spark; its size doesn't depend on the rows."""
    bit = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1).cast("long"))
    words = hashes.select(F.floor(bit / 8).alias("at"), F.pow(F.lit(2), bit % 8).cast("int").alias("bits"))
    packed = words.groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    out[packed["at"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.uint8)
    return out


def units_held(item: dict[str, np.ndarray], doc: dict[str, np.ndarray], least: float) -> tuple[int, int]:
    """How many of an item's different windows a document has: word for word, and with consistent slots.

    The second is the most around one place of the document, and exact if it
    is at least ``least``.  Both have only windows whose hashes they share.
    """
    order = np.lexsort((doc["place"], doc["hash"]))
    doc = {name: values[order] for name, values in doc.items()}
    low, high = (np.searchsorted(doc["hash"], item["hash"], side).tolist() for side in ("left", "right"))
    rows = list(zip(item["place"].tolist(), item["unit"].tolist(), item["slots"], low, high))
    same = {u for _, u, slots, a, b in rows if ((doc["hidden"][a:b] == 0) | (doc["hidden"][a:b] == slots)).all(1).any()}
    count = Counter()
    for _, unit, _, a, b in rows:
        count[unit] += b - a
    if len(same) == len(count):
        return len(same), len(same)

    def consistent(start: int) -> int:
        # For each window of the item, its occurrence nearest to where it is expected.
        nearest = {}
        for place, unit, slots, a, b in rows:
            k = a + int(np.searchsorted(doc["place"][a:b], start + place))
            for k in range(max(k - 1, a), min(k + 1, b)):
                away = abs(int(doc["place"][k]) - start - place)
                if place not in nearest or away < nearest[place][0]:
                    nearest[place] = away, unit, slots, k
        pairs = []
        for _, unit, slots, k in nearest.values():
            ours = np.where(doc["hidden"][k] == 0, slots, doc["hidden"][k])
            pairs.append((unit, [p for p in zip(slots.tolist(), ours.tolist()) if p[0]]))
        # A value of the item stands for what it mostly does; windows with anything else don't count.
        usual = dict(p for p, _ in reversed(Counter(p for _, own in pairs for p in own).most_common()))
        return len({unit for unit, own in pairs if all(usual[theirs] == ours for theirs, ours in own)})

    # Whatever has enough windows has one of the rarest, so only their places can be those of the item.
    spare = max(int(len(count) - least), 0)
    rare = set(sorted(count, key=count.get)[: spare + 1])
    most = 0
    for start in np.unique(np.concatenate([doc["place"][a:b] - place for place, unit, _, a, b in rows if unit in rare])).tolist():
        most = max(most, consistent(start))
        if most == len(count):
            break
    return len(same), most


def _fields(rows: pa.StructArray) -> dict[str, np.ndarray]:
    """A list of structs as arrays, lists as rows of a matrix."""
    out = {}
    for field, values in zip(rows.type, rows.flatten()):
        nested = pa.types.is_list(field.type)
        out[field.name] = values.flatten().to_numpy().reshape(len(rows), -1) if nested else values.to_numpy()
    return out


def rarest(own: DataFrame, found: DataFrame, totals: DataFrame, share: float) -> DataFrame:
    """``item_id``, ``hash``: of every item the windows that fewest documents have, one more than a match may lack."""
    often = found.groupBy("hash").agg(F.count("*").alias("n"))
    units = own.select("item_id", "unit", "hash").distinct().join(often, "hash", "left").groupBy("item_id", "unit")
    units = units.agg(F.sum(F.coalesce("n", F.lit(0))).alias("n"), F.collect_set("hash").alias("hashes"))
    order = Window.partitionBy("item_id").orderBy("n", "unit")
    lacking = F.col("windows") - F.ceil(F.col("windows") * share - F.lit(1e-9))
    ranked = units.withColumn("rank", F.row_number().over(order)).join(totals, "item_id")
    return ranked.where(F.col("rank") <= lacking + 1).select("item_id", F.explode("hashes").alias("hash"))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = SHARE) -> DataFrame:
    """Documents and the benchmark items they hold.

    Columns: ``doc_id``, ``item_id``, ``share`` of the item's windows found,
    ``reworded``, whether numbers, units or names were changed.  Documents
    that hold no item have no row.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy("text")
    items = items.agg(F.min(F.col("item_id").cast("long")).alias("id")).select("id", utf8(F.col("text")).alias("text"))
    own = windows(items, window).withColumnRenamed("id", "item_id").checkpoint()
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), utf8(F.col("text")).alias("text"))
    found = windows(texts, window, hash_filter(own.select("hash"))).withColumnRenamed("id", "doc_id").checkpoint()
    # Windows that an item repeats are joined once.
    totals = own.groupBy("item_id").agg(F.countDistinct("unit").alias("windows"))
    item = own.groupBy("item_id", "hash").agg(F.collect_list(F.struct("hash", "place", "unit", "slots")).alias("theirs"))
    candidates = found.join(rarest(own, found, totals, share), "hash").select("doc_id", "item_id").distinct()
    ours = F.struct("hash", "place", "hidden").alias("ours")
    pairs = candidates.join(item.join(totals, "item_id"), "item_id").join(found.select("doc_id", "hash", ours), ["doc_id", "hash"])
    shared = pairs.groupBy("doc_id", "item_id", "windows").agg(
        F.flatten(F.collect_set("theirs")).alias("theirs"), F.collect_set("ours").alias("ours")
    )
    shared = shared.where(F.size(F.array_distinct("theirs.unit")) >= F.col("windows") * share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, item_id, total, theirs, ours in zip(*batch.columns):
                least = total.as_py() * share
                same, most = units_held(_fields(theirs.values), _fields(ours.values), least)
                if max(same, most) >= least:
                    rows.append((doc_id.as_py(), item_id.as_py(), max(same, most) / total.as_py(), most > same))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.float64(), pa.bool_()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "share", "reworded"])

    return shared.mapInArrow(run, "doc_id long, item_id long, share double, reworded boolean")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    name = free_name(docs, "held_id")
    held = find_passages(docs, benchmark).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(held, F.col("doc_id").cast("long") == F.col(name), "left_anti")
