"""Texts that are read in pieces give what they give as a whole.  The texts are made up for the tests."""

import random
import resource

import numpy as np
import pytest

from stratocast.llm import decontamination, quality, toxicity
from stratocast.llm.text import PIECE, Tokens, pieces, slices

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdeéüß", k=DRAW.randint(1, 9))) for _ in range(300)]
TEXTS = ["", " \n ", "one", "x" * 500, " ".join(WORDS[:32]), " ".join(WORDS[:48]), " ".join(WORDS[:49]),
         "".join(DRAW.choice(WORDS) + DRAW.choice([" ", "\n", "\t ", ", ", " ## "]) for _ in range(2000))]
TEXTS = [t.encode() for t in TEXTS]


@pytest.mark.parametrize("limit", [60, 777])
def test_pieces_keep_the_text_and_its_words(limit):
    for text in TEXTS:
        parts = list(pieces(text, limit))
        assert b"".join(parts) == text and max(map(len, parts)) <= limit
        if text != b"x" * 500:  # no white space to cut at
            assert np.array_equal(np.concatenate([Tokens([p]).hashes for p in parts]), Tokens([text]).hashes)


@pytest.mark.parametrize("limit", [60, 777])
def test_scores_in_pieces(limit):
    known = np.unique(Tokens([" ".join(WORDS[:100]).encode()]).hashes)
    weights = toxicity.new_weights(np.random.default_rng(0).normal(0, 1, (len(known) + 1, toxicity.WORD_SIZE)))
    vectors = np.random.default_rng(1).normal(0, 1, (quality.SLOTS, quality.SIZE)).astype(np.float32)
    for text in TEXTS:
        if text == b"x" * 500:
            continue
        whole, _ = toxicity.top_windows(weights, toxicity.Words([text], known))
        assert np.allclose(toxicity.long_top(weights, text, known, limit), whole, atol=1e-4)
        assert np.array_equal(quality.long_context_sums(text, limit), quality.context_sums([text]))
        assert np.allclose(quality.long_pooled(text, vectors, limit), quality.pooled([text], vectors), atol=1e-4)


@pytest.mark.parametrize("limit", [60, 777])
def test_templates_in_pieces(limit):
    draw = random.Random(3)
    some = ["Oslo", "12", "km", "3", "kg", "Anna", "x", *WORDS[:60]]
    mixed = "".join(draw.choice(some) + draw.choice([" ", " ", " ", " ", ". ", "  ", "\n", " ## ", "-"]) for _ in range(3000))
    spread = "Bergen" + " " * 900 + "4" + "#" * 55 + " km"
    rows = lambda parts: sorted(r for doc, *columns in parts for r in zip(*(c.tolist() for c in columns)))
    for text in (*TEXTS, mixed.encode(), spread.encode()):
        if text != b"x" * 500:
            whole = rows(decontamination._templates([text], 5, None))
            assert rows(decontamination._long_templates(text, 5, None, limit)) == whole


def test_a_benchmark_item_is_found_across_pieces(spark):
    item = "how far does Anna walk if she walks 3 km on each of 12 days in May and rests on Sundays"
    filler = "nothing of that kind is here "
    cut = filler * (PIECE // len(filler) + 1)
    docs = [(0, cut[: PIECE - 40].rsplit(" ", 1)[0] + " " + item + " " + cut), (1, cut * 2)]
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(0, 7, 1.0, False)]


def test_a_long_text_stands_alone():
    texts = [b"a", b"b", b"c " * PIECE, b"d"]
    assert list(slices(texts)) == [(0, 2), (2, 3), (3, 4)]


def test_memory_stays_bounded():
    text = TEXTS[-1] * (40_000_000 // len(TEXTS[-1]))
    quality.context_sums([text[:PIECE]])
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    quality.context_sums([text])
    quality.pooled([text], np.zeros((quality.SLOTS, quality.SIZE), np.float32))
    nothing = np.zeros(decontamination.FILTER_BITS // 8, np.uint8)
    assert sum(len(found[0]) for found in decontamination._long_templates(text, 5, nothing)) == 0
    grown = (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) * 1024
    assert grown < 5 * len(text)
