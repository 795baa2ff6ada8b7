"""Token ids in compressed planes.

A *stretch* holds whole documents, one after the other, and cuts their ids
into blocks of a fixed number of ids.  A block is transposed into byte planes
(all lowest bytes, then all second bytes, ...), and each plane is compressed
by itself with zstandard: high bytes repeat a lot, and a plane of zeros costs
almost nothing.  Stretches are rows of a Parquet dataset:

- ``part``, ``place``: order of the stretches, by ascending ``doc_id``;
- ``doc_ids``, ``lengths``: its documents and their numbers of ids;
- ``blocks``: the chunk index, one entry per block with its number of ids and
  its planes, so a reader can inflate only what it needs.

Nulls: a null text is empty and holds only the end id.  A null ``doc_id`` sorts
first.  Repeated rows are written as often as they occur.  Other columns are
ignored.
"""

from __future__ import annotations

import os

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import run_folder
from .text import slices, utf8

END_ID = 2
BLOCK_IDS = 1 << 16
STRETCH_IDS = 1 << 20
PLANES = 4
# Ids of so many distinct words are remembered by a Python worker.
REMEMBERED = 1_000_000
MARKS = b".,;:!?#*$%&|)"

STRETCHES = pa.schema(
    [
        ("part", pa.int32()),
        ("place", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))]))),
    ]
)
STRETCHES_SQL = (
    "part int, place int, doc_ids array<bigint>, lengths array<bigint>, "
    "blocks array<struct<n_ids: int, planes: array<binary>>>"
)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    The tokenizer splits at white space and merges nothing across it, so a
    text's ids are those of its words in order.
    """

    _shared: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, path: str) -> WordEncoder:
        """One encoder per Python worker and tokenizer file."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def _learn(self, words: list[bytes]) -> None:
        """Remember words; those of letters only are encoded as one text and told apart by their closing tokens."""
        plain = {w: t for w in words if (t := w.decode()).isalpha()}
        groups = list(plain)
        for i in range(0, len(groups), 2000):
            group = groups[i : i + 2000]
            ids = np.array(self._ids([" ".join(plain[w] for w in group)])[0], "<u4")
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) == len(group):
                starts = [0, *ends[:-1].tolist()]
                self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(group, starts, ends.tolist()))
        others = [w for w in words if w not in self.known]
        for i in range(0, len(others), 2000):
            group = others[i : i + 2000]
            for word, ids in zip(group, self._ids([w.decode() for w in group])):
                self.known[word] = np.array(ids, "<u4").tobytes()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _split(self, word: bytes) -> tuple[bytes, bytes]:
        """Letters in lower case and the symbols after them, which the tokenizer never merges; other words whole."""
        core = word.rstrip(MARKS)
        return (core.lower(), word[len(core) :]) if core.isalpha() or core.decode().isalpha() else (word, b"")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [t.split() for t in texts]
        new = {w for words in split for w in words}.difference(self.known)
        parts = {w: self._split(w) for w in new}
        missing = {x for pair in parts.values() for x in pair if x}.difference(self.known)
        if missing:
            self._learn(list(missing))
        self.known[b""] = b""
        for word, (core, mark) in parts.items():
            self.known[word] = self.known[core] + self.known[mark]
        find = self.known.__getitem__
        return [b"".join(map(find, words)) for words in split]


def pack(ids: bytes) -> list[dict]:
    """The blocks of some ids."""
    press = zstandard.ZstdCompressor(level=1)
    size = BLOCK_IDS * PLANES
    blocks = []
    for i in range(0, len(ids), size):
        planes = np.frombuffer(ids[i : i + size], np.uint8).reshape(-1, PLANES).T
        blocks.append({"n_ids": planes.shape[1], "planes": [press.compress(p.tobytes()) for p in planes]})
    return blocks


def unpack(blocks: list[dict]) -> bytes:
    """The ids of some blocks, the inverse of ``pack``."""
    inflate = zstandard.ZstdDecompressor()
    out = []
    for block in blocks:
        planes = [np.frombuffer(inflate.decompress(p), np.uint8) for p in block["planes"]]
        out.append(np.stack(planes, axis=1).tobytes())
    return b"".join(out)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text, end it with ``end_id`` and write the stretches to ``path`` in order of ``doc_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, place = WordEncoder.load(tokenizer), TaskContext.get().partitionId(), 0
        names, lengths, held, size = [], [], [], 0

        def stretch() -> pa.RecordBatch:
            row = {"part": part, "place": place, "doc_ids": names, "lengths": lengths, "blocks": pack(b"".join(held))}
            return pa.RecordBatch.from_pylist([row], schema=STRETCHES)

        for batch in batches:
            texts, ids = batch.column(1).to_pylist(), batch.column(0).to_pylist()
            for a, b in slices(texts):
                for doc_id, own in zip(ids[a:b], encoder.encode(texts[a:b])):
                    names.append(doc_id)
                    lengths.append(len(own) // 4 + 1)
                    held += [own, end]
                    size += lengths[-1]
                    if size >= STRETCH_IDS:
                        yield stretch()
                        place += 1
                        names, lengths, held, size = [], [], [], 0
        if names:
            yield stretch()

    count = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = docs.select(F.col("doc_id").cast("long"), utf8(F.col("text")).alias("text"))
    ordered = ordered.repartitionByRange(int(count), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, STRETCHES_SQL).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``, little-endian 32-bit."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, at, start = memoryview(unpack(row["blocks"])), 0, row["start"]
                for a in range(0, len(row["doc_ids"]), 1000):
                    lengths = row["lengths"][a : a + 1000]
                    ends = np.cumsum([at, *lengths])
                    own = [bytes(ids[4 * x : 4 * y]) for x, y in zip(ends.tolist(), ends[1:].tolist())]
                    columns = [row["doc_ids"][a : a + 1000], (ends[:-1] + start).tolist(), lengths]
                    arrays = [pa.array(c, pa.int64()) for c in columns]
                    yield pa.record_batch([*arrays, pa.array(own, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                    at = int(ends[-1])

    stretches = spark.read.parquet(path)
    n_ids = F.aggregate("lengths", F.lit(0).cast("long"), lambda x, y: x + y)
    index = stretches.select("part", "place", n_ids.alias("n_ids"))
    # Ids before each part, then before each stretch of a part: both windows see one row per stretch at most.
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    index = index.select("part", "place", before(Window.partitionBy("part").orderBy("place")).alias("place_start"))
    starts = index.join(parts, "part").select("part", "place", (F.col("part_start") + F.col("place_start")).alias("start"))
    located = stretches.join(F.broadcast(starts) if starts.count() < 1_000_000 else starts, ["part", "place"])
    return located.select("start", "doc_ids", "lengths", "blocks").mapInArrow(
        decoded, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_index(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the documents' token files to a new folder and return what they hold.

    One row per document: ``doc_id``, ``start``, ``n_tokens`` and
    ``ids_crc32``, the CRC-32 of its ids.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "tokens")
    write_tokens(docs, path, tokenizer)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
