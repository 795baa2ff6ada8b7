"""Toxicity scores from a recurrent network over overlapping windows of words.

A word enters with three inputs: the vector of the word and that of its first
characters, if they are among those that told the classes apart in the labelled
sample, and a summary of all its characters.  A gated recurrent network reads each window in both directions,
attention weighs its states, and the document's score is that of its most
toxic window.  Windows cover the whole text and overlap by half.

The network is trained here, in numpy, on a bounded sample of labelled
documents.  Nulls: null and empty texts have one empty window and get its
score.  Repeated rows get equal scores.  Only the text enters a score.  Very long
texts are read whole, in pieces, so memory doesn't grow with them by more than
their own size.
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

FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.7
SAMPLE = 4_000
WINDOW, STEP = 32, 16
WORDS, WORD_SIZE, CHAR_SIZE, HIDDEN = 1024, 6, 4, 8
# How clearly a word must tell the classes apart to get a vector (a log-likelihood ratio).
EVIDENCE = 15.0
# Bytes of a word's beginning; a language forms related words from it.
BEGINNING = 5
CHARS = np.random.default_rng(3).normal(0, 1, (CHAR_SIZE, 256))
AT_ONCE = 2048


def _word_keys(t: Tokens) -> np.ndarray:
    """Keys of each word and of its beginning, in two rows."""
    return np.stack([t.hashes, ~t.hash_between(t.start, np.minimum(t.end, t.start + BEGINNING))])


class Words:
    """Inputs of the network for the words of some texts."""

    def __init__(self, texts: list[bytes], vocabulary: np.ndarray):
        t = Tokens(texts, symbols=False)
        self.bounds = t.bounds
        keys = _word_keys(t)
        at = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
        self.word = np.where(vocabulary[at] == keys, at + 1, 0).T.astype(np.int16)
        self.chars = np.empty((len(t.start), CHAR_SIZE), np.float32)
        for i in range(CHAR_SIZE):
            sums = np.concatenate(([0.0], np.cumsum(CHARS[i][t.folded])))
            self.chars[:, i] = (sums[t.end] - sums[t.start]) / (t.end - t.start)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each window the text, its first word and the end of the text's words."""
        first, last = self.bounds[:-1], self.bounds[1:]
        count = 1 + np.maximum(0, -(-(last - first - WINDOW) // STEP))
        text = np.repeat(np.arange(len(first)), count)
        place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        return text, first[text] + place * STEP, last[text]

    def take(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, characters and presence in the windows that begin at ``first``, each by time and window."""
        at = first + np.arange(WINDOW)[:, None]
        there = (at < last).astype(np.float32)
        if not len(self.word):
            return np.zeros((*at.shape, 2), np.int16), np.zeros((*at.shape, CHAR_SIZE), np.float32), there
        at = np.minimum(at, len(self.word) - 1)
        return self.word[at], self.chars[at], there


def new_weights(vectors: np.ndarray, seed: int = 1) -> dict[str, np.ndarray]:
    """Starting weights; ``vectors`` are those of the vocabulary."""
    draw = np.random.default_rng(seed)
    size, wide = 2 * WORD_SIZE + CHAR_SIZE, 3 * HIDDEN
    weights = {"words": vectors, "attention": np.zeros(2 * HIDDEN), "out": draw.normal(0, 0.5, 2 * HIDDEN), "bias": np.full(1, -2.0)}
    for way in "fb":
        weights[f"in_{way}"] = draw.normal(0, size**-0.5, (size, wide))
        weights[f"own_{way}"] = draw.normal(0, HIDDEN**-0.5, (HIDDEN, wide))
        weights[f"off_{way}"] = np.zeros(wide)
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _read(inputs: np.ndarray, own: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction for inputs of shape (time, windows, gates)."""
    state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states, steps = np.empty((*inputs.shape[:2], HIDDEN), np.float32), []
    for t in range(len(inputs)):
        gates = sigmoid(inputs[t, :, : 2 * HIDDEN] + state @ own[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN] * there[t][:, None], gates[:, HIDDEN:]
        new = 2 * sigmoid(2 * (inputs[t, :, 2 * HIDDEN :] + (reset * state) @ own[:, 2 * HIDDEN :])) - 1
        steps.append((state, update, reset, new))
        state = state + update * (new - state)
        states[t] = state
    return states, steps


def _unread(slopes: np.ndarray, steps: list, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the inputs and of the recurrent weights, from those of the states."""
    inputs = np.empty((*slopes.shape[:2], 3 * HIDDEN), np.float32)
    weights, carried = np.zeros_like(own), 0
    for t in reversed(range(len(slopes))):
        state, update, reset, new = steps[t]
        slope = slopes[t] + carried
        d_new = slope * update * (1 - new**2)
        d_reset_state = d_new @ own[:, 2 * HIDDEN :].T
        d_update = slope * (new - state) * update * (1 - update)
        d_reset = d_reset_state * state * reset * (1 - reset)
        gates = np.concatenate([d_update, d_reset], axis=1)
        inputs[t] = np.concatenate([gates, d_new], axis=1)
        weights[:, : 2 * HIDDEN] += state.T @ gates
        weights[:, 2 * HIDDEN :] += (reset * state).T @ d_new
        carried = slope * (1 - update) + d_reset_state * reset + gates @ own[:, : 2 * HIDDEN].T
    return inputs, weights


def forward(weights: dict[str, np.ndarray], windows: tuple[np.ndarray, ...]) -> tuple[np.ndarray, tuple]:
    """The windows' logits, and what ``backward`` needs."""
    word, chars, there = windows
    x = np.concatenate([weights["words"][word].reshape(*there.shape, -1), chars], axis=2)
    gates = x.reshape(-1, x.shape[2]) @ np.hstack([weights["in_f"], weights["in_b"]])
    gates += np.hstack([weights["off_f"], weights["off_b"]])
    gates = gates.reshape(*there.shape, -1)
    front, front_steps = _read(gates[:, :, : 3 * HIDDEN], weights["own_f"], there)
    back, back_steps = _read(gates[::-1, :, 3 * HIDDEN :], weights["own_b"], there[::-1])
    states = np.concatenate([front, back[::-1]], axis=2)
    share = np.exp(np.clip(states @ weights["attention"], -30, 30)) * there
    share /= share.sum(0) + 1e-9
    pooled = np.einsum("tn,tnh->nh", share, states)
    return pooled @ weights["out"] + weights["bias"], (word, x, front_steps, back_steps, states, share, pooled)


def backward(weights: dict[str, np.ndarray], kept: tuple, slope: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of all weights from those of the logits."""
    word, x, front_steps, back_steps, states, share, pooled = kept
    d_pooled = slope[:, None] * weights["out"]
    d_share = np.einsum("tnh,nh->tn", states, d_pooled)
    d_score = share * (d_share - (share * d_share).sum(0))
    d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * weights["attention"]
    out = {"out": pooled.T @ slope, "bias": slope.sum(keepdims=True), "attention": np.einsum("tn,tnh->h", d_score, states)}
    d_x = 0
    for way, steps, part in (("f", front_steps, d_states[:, :, :HIDDEN]), ("b", back_steps, d_states[::-1, :, HIDDEN:])):
        d_in, out[f"own_{way}"] = _unread(part, steps, weights[f"own_{way}"])
        d_in = d_in if way == "f" else d_in[::-1]
        out[f"in_{way}"] = np.einsum("tni,tng->ig", x, d_in, optimize=True)
        out[f"off_{way}"] = d_in.sum((0, 1))
        d_x = d_x + d_in @ weights[f"in_{way}"].T
    out["words"] = np.zeros_like(weights["words"])
    np.add.at(out["words"], word.ravel(), d_x[:, :, : 2 * WORD_SIZE].reshape(-1, WORD_SIZE))
    out["words"][0] = 0
    return out


def telling_words(texts: list[bytes], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the words and beginnings that tell the classes apart, and their starting vectors."""
    found = [np.zeros((4, 0), np.uint64)]
    for a, b in slices(texts):
        t = Tokens(texts[a:b], symbols=False)
        h = np.concatenate(([0], t.hashes, [0])).astype(np.uint64)
        around = (h[:-2] * np.uint64(3) + h[1:-1]) * np.uint64(5) + h[2:]
        found.append(np.stack([around, *_word_keys(t), (t.doc + a).astype(np.uint64)]))
    # A word between the same neighbours counts once, so copies of a passage are no evidence of their own.
    found = np.concatenate(found, axis=1)
    _, *keys, doc = found[:, np.unique(found[0], return_index=True)[1]]
    pairs = np.unique(np.stack([np.concatenate(keys), np.tile(doc, 2)]), axis=1)
    known, index = np.unique(pairs[0], return_inverse=True)
    toxic = np.bincount(index, weights=labels[pairs[1].astype(np.int64)], minlength=len(known))
    clean = np.bincount(index, minlength=len(known)) - toxic
    n_toxic, n_clean = labels.sum(), len(labels) - labels.sum()
    share = (toxic + clean) / max(len(labels), 1)
    ratio = 0.0
    for n, total in ((toxic, n_toxic), (clean, n_clean)):
        for seen, due in ((n, total * share), (total - n, total * (1 - share))):
            ratio = ratio + 2 * seen * np.log(np.maximum(seen, 1e-9) / np.maximum(due, 1e-9))
    best = np.argsort(-ratio, kind="stable")[:WORDS]
    best = np.sort(best[ratio[best] >= EVIDENCE])
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    vectors = np.random.default_rng(2).normal(0, 0.1, (len(best) + 1, WORD_SIZE))
    vectors[1:, 0] = odds[best] / 2
    vectors[0] = 0
    hashes = known[best] if len(best) else np.zeros(1, np.uint64)
    return hashes, vectors if len(best) else np.zeros((2, WORD_SIZE))


def top_windows(weights: dict[str, np.ndarray], words: Words) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Each text's largest window logit, and where those windows begin and their texts end."""
    text, first, last = words.windows()
    logits = np.empty(len(text), np.float32)
    for i in range(0, len(text), AT_ONCE):
        logits[i : i + AT_ONCE], _ = forward(weights, words.take(first[i : i + AT_ONCE], last[i : i + AT_ONCE]))
    order = np.lexsort((-logits, text))
    top = order[np.flatnonzero(np.diff(text[order], prepend=-1))]
    return logits[top], (first[top], last[top])


def long_top(weights: dict[str, np.ndarray], text: bytes, vocabulary: np.ndarray, limit: int = PIECE) -> np.ndarray:
    """The largest window logit of one text, read in pieces.

    The windows are those of the whole text: each piece begins with the words
    that the windows before it have not finished.
    """
    found, rest = [], None
    for piece in pieces(text, limit):
        words = Words([piece], vocabulary)
        if rest is not None:
            words.word, words.chars = (np.concatenate(x) for x in zip(rest, (words.word, words.chars)))
        # All windows that end before the last word, so one window is always left for the end.
        whole = max(0, -(-(len(words.word) - WINDOW) // STEP))
        if whole:
            words.bounds = np.array([0, (whole - 1) * STEP + WINDOW])
            found.append(top_windows(weights, words)[0])
        rest = words.word[whole * STEP :], words.chars[whole * STEP :]
    words.word, words.chars = rest
    words.bounds = np.array([0, len(words.word)])
    return np.max([*found, top_windows(weights, words)[0]], axis=0)


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 4, steps: int = 100, batch: int = 128) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The vocabulary and weights of a network fitted to labelled texts.

    A document is learnt from by its most toxic window, which each round looks
    for anew among all its windows.  Half of each batch is toxic; the bias is
    then set back to the share of toxic documents in the sample.  After the
    first round, documents labelled toxic that score far below the others
    count as mislabelled and are left out.
    """
    vocabulary, vectors = telling_words(texts, labels)
    weights = new_weights(vectors)
    classes = [np.flatnonzero(labels == c) for c in (0, 1)]
    if not all(map(len, classes)):
        weights["out"][:] = 0
        weights["bias"][:] = 4.0 if len(classes[1]) else -4.0
        return vocabulary, weights
    draw, adam = np.random.default_rng(4), Adam(weights, 0.01, 0.001)
    parts = [Words(texts[a:b], vocabulary) for a, b in slices(texts, 1 << 20)]
    for turn in range(rounds):
        found = [top_windows(weights, p) for p in parts]
        logits = np.concatenate([f[0] for f in found])
        inputs = [np.concatenate(x, axis=1) for x in zip(*(p.take(*f[1]) for p, f in zip(parts, found)))]
        toxic = classes[1]
        if turn:
            trusted = toxic[sigmoid(logits[toxic]) > 0.2]
            toxic = trusted if len(trusted) else toxic
        for _ in range(steps):
            chosen = np.concatenate([draw.choice(c, batch // 2) for c in (classes[0], toxic)])
            own, kept = forward(weights, [x[:, chosen] for x in inputs])
            slope = ((sigmoid(own) - labels[chosen]) / batch).astype(np.float32)
            adam.rate = 0.01 / (1 + turn)
            adam.step(backward(weights, kept, slope))
    weights["bias"] += np.float32(np.log(len(classes[1]) / len(classes[0])))
    return vocabulary, weights


def score(docs: DataFrame, vocabulary: np.ndarray, weights: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores = batch.column(1).to_pylist(), []
            for a, b in slices(texts, 1 << 20):
                if is_long(texts[a:b]):
                    logits = long_top(weights, texts[a], vocabulary)
                else:
                    logits, _ = top_windows(weights, Words(texts[a:b], vocabulary))
                scores.append(sigmoid(logits.astype(np.float64)))
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["doc_id", "score"])

    own = docs.select(F.col("doc_id").cast("long"), utf8(F.col("text")).alias("text"))
    return own.mapInArrow(run, "doc_id long, score double")


def toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """Fit on labelled documents outside the held-out fold and score every document.

    Columns: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``,
    1 from ``THRESHOLD`` on.
    """
    rows = sample(docs, labels, "toxic", FOLDS, HELD_OUT, most)
    vocabulary, weights = train(list(rows["text"]), rows["label"].to_numpy(np.float64))
    return score(docs, vocabulary, weights).select(
        "doc_id",
        held_out(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
