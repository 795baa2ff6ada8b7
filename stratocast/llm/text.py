"""Words, tokens and scans shared by the text operators.

A *word* is a run of characters other than ASCII white space.  Python code
works on UTF-8 bytes, for which ``bytes.split()`` cuts at exactly the same
characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Byte classes of the tokenizer: white space 0, letters, digits and non-ASCII bytes 1, other symbols 2.
_CLASS = np.full(256, 2, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    _CLASS[ord(_first) : ord(_last) + 1] = 1
_CLASS[0x80:] = 1

_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = np.zeros((2, 0), np.uint64)

# Texts above this many bytes are tokenised piece by piece, since array code needs many times their size.
PIECE = 1 << 21


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_array(text: Column) -> Column:
    """The words of a text, in order; none for null.

    Splitting at one plain character is far cheaper than at a pattern.
    """
    spaced = F.coalesce(text, F.lit(""))
    for other in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def utf8(text: Column) -> Column:
    """A text as bytes for Arrow functions; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    They come out of a one-row generator, which the optimizer doesn't inline
    into later expressions (inside a lambda that would repeat the work for
    every element) and doesn't push filters through.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(texts: list[bytes], limit: int = PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes each, which bound the memory of array code.

    A text of more than ``PIECE`` bytes has a range of its own.
    """
    start = size = 0
    for i, text in enumerate(texts):
        if len(text) > PIECE and start < i:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def is_long(texts: list[bytes]) -> bool:
    """Whether a range of ``slices`` is one text that has to be read in pieces."""
    return len(texts) == 1 and len(texts[0]) > PIECE


def pieces(text: bytes, limit: int = PIECE) -> Iterator[bytes]:
    """Consecutive parts of a text of at most ``limit`` bytes, cut before white space.

    So each word is whole in one part, but for a run without white space that
    is longer than a part.
    """
    start = 0
    while len(text) - start > limit:
        cut = max(text.rfind(space, start + 1, start + limit) for space in b" \t\n\x0b\f\r")
        cut = cut if cut > 0 else start + limit
        yield text[start:cut]
        start = cut
    yield text[start:]


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the Latin-1 capitals of UTF-8 bytes."""
    out = _LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = data[after]
    out[after[(second >= 0x80) & (second <= 0x9E) & (second != 0x97)]] += 32
    return out


def _powers_up_to(count: int) -> np.ndarray:
    """Powers of the hash's base and of its inverse, modulo 2**64, kept for later calls."""
    global _powers
    if _powers.shape[1] < count:
        bases = np.array([_BASE, pow(_BASE, -1, 2**64)], np.uint64)
        powers = np.repeat(bases[:, None], count, axis=1)
        powers[:, 0] = 1
        _powers = np.multiply.accumulate(powers, axis=1)
    return _powers


class Tokens:
    """Hashed tokens of some texts.

    Tokens are runs of letters and digits, or runs of other symbols.
    ``hashes`` has one 64-bit hash per token, ``doc`` the index of its text,
    ``start`` and ``end`` its place in ``data``, the joined bytes; ``bounds``
    has the number of tokens before each text, and in all.
    """

    def __init__(self, texts: list[bytes], lower: bool = True, symbols: bool = True):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        kind = _CLASS[self.data]
        change = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        edges = np.concatenate(([0], change, [len(kind)]))
        keep = kind[edges[:-1]] != 0 if symbols else kind[edges[:-1]] == 1
        self.start, self.end = edges[:-1][keep], edges[1:][keep]
        self.symbol = kind[self.start] == 2
        self.texts = len(texts)
        firsts = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.bounds = np.searchsorted(self.start, firsts)
        self.doc = np.repeat(np.arange(self.texts), np.diff(self.bounds))
        self.folded = fold_case(self.data) if lower else self.data
        powers, inverse = _powers_up_to(len(kind))
        sums = np.zeros(len(kind) + 1, np.uint64)
        np.cumsum(_CODES[self.folded] * powers[: len(kind)], out=sums[1:])
        self._sums, self._inverse = sums, inverse
        self.hashes = self.hash_between(self.start, self.end)

    def hash_between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of other byte ranges, equal where their bytes are."""
        h = (self._sums[end] - self._sums[start]) * self._inverse[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))
