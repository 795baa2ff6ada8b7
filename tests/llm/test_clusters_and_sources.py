"""Clusters and source divergence against brute force, on small rows made up for the tests, odd ones included."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from stratocast.llm import centroids, divergence

VECTORS = "vec_id long, embedding array<float>, label int, cluster string, v int"


def brute_force_clusters(rows, clusters=16, rounds=3):
    kept = [
        (i, [math.floor(64 * float(np.float32(x))) for x in v])
        for i, v, *_ in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(middle))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        for k, own in members.items():
            middle[k] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = Counter()
    for _, k, d in found:
        total[k] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return sorted((i, k, d, total[k], sum(total.values()), digest[k]) for i, k, d in found)


def vectors(count, seed=3):
    draw = random.Random(seed)
    rows = [(i, [draw.gauss(0, 0.125) for _ in range(64)], 1, "x", 2) for i in range(count)]
    same = [0.1] * 64
    odd = [None, [], [0.5] * 63, [0.5] * 63 + [None], [math.nan] + [0.0] * 63, [math.inf] * 64, same, same, [0.0] * 64]
    return rows + [(count + i, v, None, None, None) for i, v in enumerate(odd)] + rows[:2]


def test_clusters_equal_brute_force(spark):
    for count in (300, 3):
        rows = vectors(count)
        found = centroids.cluster(spark.createDataFrame(rows, VECTORS).repartition(3))
        assert sorted(map(tuple, found.collect())) == brute_force_clusters(rows)


def test_clusters_of_nothing_and_of_huge_components(spark):
    assert centroids.cluster(spark.createDataFrame([], VECTORS)).count() == 0
    rows = [(1, [3e38] * 64, 1, "", 1), (2, [-3e38] * 64, 1, "", 1)]
    found = centroids.cluster(spark.createDataFrame(rows, VECTORS), clusters=1, rounds=1).collect()
    assert len(found) == 2 and all(r.distance == 64 * centroids.LIMIT**2 for r in found)


DOCS = "doc_id long, text string, lang string, source string, n long, term string, counts int"


def brute_force_divergence(rows, top=200):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])

        def share(own):
            size = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (own[t] + 1) // size for t in kept}

        shares, all_shares = {s: share(counts[lang, s]) for s in sources}, share(whole)
        value = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pair = [(o, sum(value(shares[s][t], shares[o][t]) for t in kept)) for o in sources if o != s]
            more = [t for t in kept if counts[lang, s][t] and shares[s][t] > all_shares[t]]
            term = [(t, value(shares[s][t], all_shares[t])) for t in more]
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, v, r + 1) for r, (item, v) in enumerate(found[:most])]
    return sorted(out)


def documents():
    draw = random.Random(5)
    words = ["the", "The", "Été", "été", "été", "日本", "x1y", "a_b", "ß"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    rows = []
    for i in range(160):
        text = " ".join(draw.choice(words[: 20 + i % 60]) for _ in range(draw.randrange(40)))
        rows.append((i, text, draw.choice(["en", "fr", None]), draw.choice(["a", "b", "é", "c", None]), 1, "t", 2))
    odd = [(900, None, "en", "silent", 1, "", 1), (901, "", "xx", "only", 1, "", 1), (902, "one two", "yy", "a", 1, "", 1), (903, "", "yy", "b", 1, "", 1)]
    return rows + odd + rows[:3]


def test_divergence_equals_brute_force(spark, monkeypatch):
    rows = documents()
    monkeypatch.setattr(divergence, "SEGMENT", 16)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for top in (200, 4):
        found = divergence.divergence(docs, top=top)
        assert sorted(map(tuple, found.collect())) == brute_force_divergence(rows, top)
    assert divergence.divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_terms_of_very_long_texts(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 10)
    text = "Short words, then averyveryverylongone; és más" * 7
    expected = Counter(re.findall(rb"[a-z\x80-\xff]+", text.encode().lower()))
    assert divergence.term_counts(text.encode()) == expected


def test_equal_count_subtrees_share_nodes():
    counts = np.zeros((3, 1 << 12), np.int64)
    counts[1, 5] = counts[2, 4001] = 7
    trees = divergence.SharedTrees(counts)
    # Besides the chain of empty subtrees there is one chain for each of the two places.
    assert sum(len(left) for left, _ in trees.levels) <= 3 * 12
    which, left, right, times = trees.leaf_pairs(np.array([0]), np.array([1]))
    assert sorted(zip(left, right, times)) == [(0, 0, 4095), (0, 7, 1)]


def test_shares_do_not_overflow():
    count, size = 3 * 10**13, 4 * 10**13
    assert divergence.shares(np.array([count]), np.array([size]))[0] == 1 + 10**9 * (count + 1) // size


def test_chunks_keep_every_vector(monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK", 7)
    vectors = np.random.default_rng(1).integers(-3, 4, (40, 64))
    batch = pa.record_batch([pa.array(range(40)), pa.array(vectors.tolist(), pa.list_(pa.int32()))], ["vec_id", "v"])
    ids, distances = [], []
    for out in centroids._encode(iter([batch.slice(0, 17), batch.slice(17)])):
        chunk = centroids.Chunk(out.to_pylist()[0], 64)
        ids += chunk.ids
        distances += chunk.nearest(vectors[:1])[1].tolist()
    assert ids == list(range(40)) and distances == ((vectors - vectors[0]) ** 2).sum(axis=1).tolist()
