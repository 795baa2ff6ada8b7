"""Removal of repeated passages against brute force, on small texts made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from stratocast.llm import repeats

DOCS = "doc_id long, text string, key string, start int, marks int"
LENGTH = repeats.LENGTH


def brute_force(rows):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = Counter(t[k : k + LENGTH] for _, t in texts for k in range(len(t) - LENGTH + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - LENGTH + 1):
            if seen[t[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def corpus():
    draw = random.Random(2)
    prose = lambda n: "".join(draw.choice("abcdefg é\n") for _ in range(n))
    passages = [prose(n) for n in (390, 400, 401, 520, 900)]
    texts = [None, "", "short", "a" * 399, "b" * 400, "c" * 401, "ab" * 500, prose(400)]
    for i in range(40):
        text = prose(draw.randrange(700))
        for p in draw.sample(passages, i % 3):
            text += p + prose(draw.randrange(40))
        texts.append(text)
    near = list(texts[-1])
    near[len(near) // 2] = "#"
    texts += ["".join(near), texts[-1], texts[-2], passages[3] + passages[3]]
    return [(i, t, "x", 1, 2) for i, t in enumerate(texts)] + [(None, texts[-1], None, None, None)]


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_removal_equals_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = corpus()
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows)


def test_nothing_to_remove(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
    assert repeats.remove_repeats(spark.createDataFrame([(1, "few words", "", 1, 1)], DOCS)).first().n_removed == 0


@pytest.mark.parametrize("letters", [1, 2, 3, 200])
def test_suffixes_are_sorted(letters):
    draw = np.random.default_rng(letters)
    for n in [0, 1, 2, 3, 4, 5, 6, 7, 50, 301]:
        data = draw.integers(0, letters, n).astype(np.uint8)
        text = data.tobytes()
        assert repeats.suffix_order(data).tolist() == sorted(range(n), key=lambda i: text[i:])


def test_pieces_hold_every_window_once(monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 600)
    texts = [t.encode() for _, t, *_ in corpus() if t] + [bytes(range(65, 91)) * 200]
    found = Counter()
    for index, offset, parts in repeats.pieces(texts):
        text, start, starts, _, _ = repeats.anchored_spans(parts)
        for i, a, n in zip(text, start, starts):
            found.update((index[i], offset[i] + k) for k in range(a, a + n))
    assert found == Counter((i, k) for i, t in enumerate(texts) for k in range(len(t) - LENGTH + 1))
