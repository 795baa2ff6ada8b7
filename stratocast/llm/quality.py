"""Document quality from pooled random-indexing word vectors.

Each word has a fixed sparse random vector.  A word's own vector is the sum of
those of its neighbours over the whole corpus, so words used alike lie close.
Words share a fixed number of slots by hash, which bounds the table whatever
the vocabulary.  A document is the mean vector of its words and of its distinct
words, and a network with two layers, trained here in numpy on a bounded sample
of labelled documents, turns that into a probability.  A temperature fitted to
documents that the weights have not seen keeps the probabilities honest.

Symbols count as words, and capitals matter, since junk differs in both.
Nulls: null and empty texts have no words and get the score of a zero vector.
Repeated rows get equal scores.  Only the text enters a score.  Very long texts
are read whole, in pieces, so memory doesn't grow with them by more than their
own size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import held_out, sample
from .network import Adam, sigmoid
from .text import PIECE, Tokens, is_long, pieces, slices, utf8

FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3
SAMPLE = 6_000
SLOT_BITS, SIZE, REACH = 14, 32, 2
SLOTS = 1 << SLOT_BITS
HIDDEN = 24

_draw = np.random.default_rng(6)
# The random vectors: two places of each slot's vector are 1 or -1.
PLACES = _draw.integers(0, SIZE, (SLOTS, 2))
SIGNS = _draw.choice([-1.0, 1.0], (SLOTS, 2))


def _slots(t: Tokens) -> np.ndarray:
    return (t.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def context_sums(texts: list[bytes]) -> np.ndarray:
    """For each slot the sum of its neighbours' random vectors in these texts."""
    if not is_long(texts):
        t = Tokens(texts, lower=False)
        return _neighbour_sums(t.doc, _slots(t))
    return long_context_sums(texts[0])


def long_context_sums(text: bytes, limit: int = PIECE) -> np.ndarray:
    """``context_sums`` of one text, read in pieces that know the last words before them."""
    total, before = np.zeros((SLOTS, SIZE)), np.zeros(0, np.int64)
    for piece in pieces(text, limit):
        slots = np.concatenate((before, _slots(Tokens([piece], lower=False))))
        total += _neighbour_sums(np.zeros(len(slots)), slots, len(before))
        before = slots[-REACH:]
    return total


def _neighbour_sums(doc: np.ndarray, slots: np.ndarray, known: int = 0) -> np.ndarray:
    """Sums over the pairs of neighbours within a text, without the pairs among the first ``known`` words."""
    sums = np.zeros(SLOTS * SIZE)
    for reach in range(1, REACH + 1):
        near = np.flatnonzero(doc[reach:] == doc[:-reach])
        near = near[near + reach >= known]
        for own, other in ((slots[near], slots[near + reach]), (slots[near + reach], slots[near])):
            for k in range(2):
                sums += np.bincount(own * SIZE + PLACES[other, k], weights=SIGNS[other, k], minlength=SLOTS * SIZE)
    return sums.reshape(SLOTS, SIZE)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every slot, from all documents.

    Each task adds up its texts; Spark adds up the tasks' sums by slot.
    """
    names = [f"v{i}" for i in range(SIZE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS, SIZE))
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in slices(texts):
                total += context_sums(texts[a:b])
        used = np.flatnonzero(total.any(axis=1))
        columns = [pa.array(used), *(pa.array(total[used, i].astype(np.int64)) for i in range(SIZE))]
        yield pa.record_batch(columns, ["slot", *names])

    schema = ", ".join(["slot long", *(f"{n} long" for n in names)])
    sums = docs.select(utf8(F.col("text")).alias("text")).mapInArrow(run, schema)
    rows = sums.groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    vectors = np.zeros((SLOTS, SIZE), np.float32)
    vectors[rows["slot"].to_numpy(np.int64)] = rows[names].to_numpy(np.float32)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(length, 1)


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """The inputs of the network: mean vectors over words and distinct words, and how many of each there are."""
    if is_long(texts):
        return long_pooled(texts[0], vectors)
    t = Tokens(texts, lower=False)
    slots = _slots(t)
    distinct = np.unique(t.doc * SLOTS + slots)
    out = []
    for doc, own in ((t.doc, slots), (distinct // SLOTS, distinct % SLOTS)):
        count = np.bincount(doc, minlength=len(texts))
        sums = np.zeros((len(texts), SIZE), np.float32)
        if len(own):
            firsts = np.flatnonzero(np.diff(doc, prepend=-1))
            sums[doc[firsts]] = np.add.reduceat(vectors[own], firsts, axis=0)
        out += [sums / np.maximum(count, 1)[:, None], np.log1p(count)[:, None]]
    return np.concatenate(out, axis=1)


def long_pooled(text: bytes, vectors: np.ndarray, limit: int = PIECE) -> np.ndarray:
    """``pooled`` for one text, from the number of its words in each slot."""
    found = np.zeros(SLOTS)
    for piece in pieces(text, limit):
        found += np.bincount(_slots(Tokens([piece], lower=False)), minlength=SLOTS)
    out = []
    for weight in (found, (found > 0).astype(float)):
        out += [weight @ vectors / max(weight.sum(), 1), [np.log1p(weight.sum())]]
    return np.concatenate(out)[None]


def _logits(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    x = (x - model["mean"]) / model["spread"]
    return np.tanh(x @ model["in"] + model["off"]) @ model["out"] + model["bias"]


def train(x: np.ndarray, labels: np.ndarray, steps: int = 3000, batch: int = 128) -> dict[str, np.ndarray]:
    """A network for pooled vectors, with its temperature already applied."""
    draw = np.random.default_rng(7)
    mean, spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (0.0, 1.0)
    wide = 2 * SIZE + 2
    weights = {"in": draw.normal(0, wide**-0.5, (wide, HIDDEN)), "off": np.zeros(HIDDEN), "out": np.zeros(HIDDEN), "bias": np.zeros(1)}
    model = {**weights, "mean": mean, "spread": spread}
    if len(np.unique(labels)) < 2:
        weights["bias"][:] = 4.0 if len(labels) and labels[0] else -4.0 if len(labels) else 0.0
        return model
    order = draw.permutation(len(x))
    unseen, seen = order[: len(x) // 5], order[len(x) // 5 :]
    adam = Adam(weights, 0.01, 0.01)
    scaled = (x - mean) / spread
    for step in range(steps):
        at = draw.choice(seen, batch)
        own = scaled[at]
        hidden = np.tanh(own @ weights["in"] + weights["off"])
        slope = (sigmoid(hidden @ weights["out"] + weights["bias"]) - labels[at]) / batch
        d_hidden = slope[:, None] * weights["out"] * (1 - hidden**2)
        adam.rate = 0.01 * (1 - step / steps)
        adam.step({"in": own.T @ d_hidden, "off": d_hidden.sum(0), "out": hidden.T @ slope, "bias": slope.sum(keepdims=True)})
    logits, truth = _logits(model, x[unseen]), labels[unseen]
    loss = lambda heat: np.logaddexp(0, np.where(truth == 1, -logits, logits) / heat).mean()
    heat = min(np.geomspace(0.5, 8, 60), key=loss)
    weights["out"] /= heat
    weights["bias"] /= heat
    return model


def score(docs: DataFrame, vectors: np.ndarray, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            scores = [sigmoid(_logits(model, pooled(texts[a:b], shared.value))) for a, b in slices(texts)]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    own = docs.select(F.col("doc_id").cast("long"), utf8(F.col("text")).alias("text"))
    return own.mapInArrow(run, "doc_id long, score double")


def quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """Learn word vectors from all documents, fit on labelled ones outside the held-out fold, score every document.

    Columns: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``,
    1 from ``THRESHOLD`` on.
    """
    vectors = word_vectors(docs)
    rows = sample(docs, labels, "quality", FOLDS, HELD_OUT, most)
    texts = list(rows["text"])
    x = [pooled(texts[a:b], vectors) for a, b in slices(texts)]
    x = np.concatenate([np.zeros((0, 2 * SIZE + 2)), *x])
    return score(docs, vectors, train(x, rows["label"].to_numpy(np.float64))).select(
        "doc_id",
        held_out(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
