"""Corpus operators against brute force, on small rows made up for the tests, odd ones included."""

import os
import random
import re
import struct
import zlib

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from stratocast.llm import decontamination, html, licenses, mixing, quality, rules, simhash, token_files, toxicity, urls

# The last three columns clash with names that operators use themselves.
DOCS = "doc_id long, text string, source string, size long, row string, hash int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("r", "nd", "vel", "st", "")]


def prose(draw, n):
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    long = prose(draw, 3000)
    base = [prose(draw, 60) for _ in range(12)]
    near = base[0].split()
    near[-1] = "other"
    odd = [None, "", " \n\t ", "one", "a b", long, long + " end", " ".join(near), base[0], base[0].upper(), "### $$ || &&"]
    return base + odd + ["same line here\nsame line here\nthird\n\n\nthird"] + ["A b c d e f g h i " * 9]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], i, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], rows[-1], (None, texts[0], "a", 0, "x", 1)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_rules_measure_every_text(docs, none, texts):
    for r in rules.quality_rules(docs).collect():
        text = texts[0 if r.doc_id is None else r.doc_id] or ""
        own = words(text)
        runs = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)} if len(own) < 500 else set()
        lines = [x for x in text.split("\n") if words(x)]
        assert r.n_words == len(own) and r.word_chars == sum(map(len, own))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))
        assert not (r.kept and r.base_failed)
    assert rules.quality_rules(none).count() == 0
    assert rules.keep_good(docs).columns == docs.columns


def test_ablation_counts_what_one_rule_rejects(docs):
    entries = rules.ledger(docs)
    policy = rules.POLICIES[rules.CURRENT]
    names = [n for n, _ in rules.RULES]
    masks = [r.failures & policy.mask for r in entries.select("failures").collect()]
    for r in rules.ablations(entries, [policy]).collect():
        bit = 1 << names.index(r.rule)
        assert r.failed == sum(bool(m & bit) for m in masks)
        assert r.rejected_alone == masks.count(bit)


def fingerprint(text):
    own = (text or "").encode().lower().split()
    runs = [b" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxh64_intdigest(x, 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, none, texts):
    prints = [fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    for r in simhash.near_duplicates(docs).collect():
        own = 0 if r.doc_id is None else r.doc_id
        assert (r.fingerprint, r.component_id) == (f"{prints[own]:016x}", component[own])
    assert simhash.near_duplicates(none).count() == 0
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component))


def test_rows_without_an_id_stay_unless_a_document_says_the_same(spark):
    rows = [(1, "the first text here"), (None, "the first text here"), (None, "THE first text here"), (None, "another text of its own"),
            (None, "another text of its own"), (2, "something else again, said"), (None, "last words without any number")]
    docs = spark.createDataFrame([(i, t, "a", 0, "x", 1) for i, t in rows], DOCS)
    kept = [(r.doc_id or 0, r.text) for r in simhash.keep_first(docs).collect()]
    assert sorted(kept) == sorted([(1, rows[0][1]), (0, rows[3][1]), (2, rows[5][1]), (0, rows[6][1])])


def test_large_groups_of_near_fingerprints_are_split_and_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 40)
    draw = random.Random(5)
    centre = draw.getrandbits(63)
    prints = list({centre ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for _ in range(400)})
    prints += [draw.getrandbits(63) for _ in range(200)]
    points = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fp long, node long")
    roots = simhash.connected_components(simhash.near_links(points, 4, 2))
    got = {r.node: r.component for r in roots.collect()}
    label = list(range(len(prints)))
    for _ in range(6):
        label = [min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4) for a in prints]
    assert [got.get(i, i) for i in range(len(prints))] == label


def test_mix_meets_targets_and_reruns_agree(spark, none):
    draw = random.Random(2)
    rows = [(i, prose(draw, draw.randrange(0, 60)), draw.choice(["a", "b", "c", None]), 0, "", 0) for i in range(1500)]
    docs = spark.createDataFrame(rows, DOCS)
    taken = mixing.mixed_sizes(docs).collect()
    assert sorted(taken) == sorted(mixing.mixed_sizes(docs.repartition(7)).collect())
    source = {r[0]: r[2] for r in rows}
    for name in ("a", "b", "c", None):
        own = [r for r in taken if source[r.doc_id] == name]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
        assert all(r.taken <= 3 * r.size for r in own)
    total = sum(r.size for r in taken)
    targets = {source[r.doc_id]: r.target for r in taken}
    assert sum(targets.values()) == pytest.approx(total)
    assert targets["a"] / targets["b"] == pytest.approx(2.5)
    assert mixing.mixed_sizes(none).count() == 0


def test_mix_settles_open_fractions_over_several_levels(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 2)
    monkeypatch.setattr(mixing, "FAN_IN", 2)
    taken = mixing.mixed_sizes(docs).collect()
    assert len(taken) == docs.count()
    assert all(r.taken % max(r.size, 1) == 0 for r in taken)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_token_files_return_the_tokenizers_ids(docs, none, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, start = Tokenizer.from_file(path), 0
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    index = sorted(token_files.token_index(docs, path).collect(), key=lambda r: r.start)
    for row, r in zip(rows, index, strict=True):
        ids = plain.encode(row.text or "", add_special_tokens=False).ids + [2]
        data = struct.pack(f"<{len(ids)}I", *ids)
        assert tuple(r) == (row.doc_id, start, len(ids), zlib.crc32(data))
        start += len(ids)
    assert token_files.token_index(none, path).count() == 0


def test_planes_round_trip():
    for n in (0, 1, token_files.BLOCK_IDS, token_files.BLOCK_IDS + 1):
        data = random.Random(n).randbytes(4 * n)
        assert token_files.unpack(token_files.pack(data)) == data


@pytest.mark.parametrize(
    "text", ["It's don't 'STREET' l'été", "İstanbul ΣΑΣ é ﬁ", "a<|endoftext|>b x.y, z.", "1234 5,6. ,. ..", "ÉTÉ!! Été, it's% don't?! a1. ###", "a b c\x1cd"]
)
def test_words_encode_like_whole_texts(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert token_files.WordEncoder(path).encode([text.encode()])[0] == struct.pack(f"<{len(ids)}I", *ids)


def test_benchmark_passages_are_found_with_other_numbers(spark, none):
    draw = random.Random(3)
    plain = prose(draw, 30)
    sum_ = "A train leaves Oslo with 40 people and after 40 minutes it has 3 km to go before the town where 12 get off"
    items = spark.createDataFrame([(1, plain), (2, sum_), (3, None), (4, "too short"), (5, plain)], "item_id long, text string")
    other = sum_.replace("40", "55").replace("12", "9").replace("Oslo", "Bergen")
    uneven = sum_.replace("40 people", "55 people").replace("12", "9")
    bodies = [prose(draw, 50) + ". " + plain + ". " + prose(draw, 20), other, uneven, prose(draw, 90), None, "", plain.upper(), "too short"]
    docs = spark.createDataFrame([(i, t, "a", 0, "", 0) for i, t in enumerate(bodies)] + [(0, bodies[0], "b", 0, "", 0)], DOCS)
    found = {(r.doc_id, r.item_id, r.reworded) for r in decontamination.find_passages(docs, items).collect()}
    # An item with fewer words than a window is found where it is the whole text.
    assert found == {(0, 1, False), (1, 2, True), (6, 1, False), (7, 4, False)}
    assert sorted(r.doc_id for r in decontamination.clean_documents(docs, items).collect()) == [2, 3, 4, 5]
    assert decontamination.find_passages(none, items).count() == 0
    assert decontamination.find_passages(docs, items.limit(0)).count() == 0


def test_benchmark_passages_equal_brute_force_with_a_phrase_in_common(spark):
    draw = random.Random(9)
    phrase = "which of these is the right answer"
    bodies = [f"{phrase} {prose(draw, draw.choice([3, 12, 30]))}" for _ in range(40)]
    texts = [f"{phrase} {prose(draw, 9)}" for _ in range(60)]
    for _ in range(60):  # an item, of which some words at the end may be missing
        own = draw.choice(bodies).split()
        texts.append(" ".join([prose(draw, 4), *own[: len(own) - draw.choice([0, 0, 1, 2, 5, 9])], prose(draw, 4)]))
    runs = lambda text: {tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)}
    expected = {(d, i) for d, t in enumerate(texts) for i, b in enumerate(bodies) if len(runs(b) & runs(t)) >= 0.8 * len(runs(b))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame(list(enumerate(bodies)), "item_id long, text string"))
    assert len(expected) > 20 and {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_benchmark_passages_with_repeated_patterns_are_found(spark):
    draw = random.Random(5)
    rice = "Anna buys 3 kg of rice at the market and then her brother buys 5 kg of rice at the shop so how much is it"
    items = spark.createDataFrame([(1, rice)], "item_id long, text string")
    other = rice.replace("3", "7").replace("5", "8")
    swapped = rice.replace("her brother buys", "her very own brother buys").replace("3", "7")
    bodies = [rice, rice + ". " + prose(draw, 30) + " and he buys 9 kg of rice at the market", rice + ". " + other, other, swapped]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string")
    found = {r.doc_id: r.reworded for r in decontamination.find_passages(docs, items).collect()}
    assert found == {0: False, 1: False, 2: False, 3: True, 4: True}


def test_benchmark_passages_are_found_in_other_letter_case(spark):
    text = "Im alten Hafen von Hamburg liegen 4 Schiffe und der Kapitän zählt jeden Morgen die Kisten auf dem Deck vor der Abfahrt"
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    bodies = [text, text.lower(), text.upper(), text.lower().replace("4", "7"), text.lower().replace("schiffe", "boote").replace("morgen", "tag")]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string")
    found = {r.doc_id: r.reworded for r in decontamination.find_passages(docs, items).collect()}
    assert found == {0: False, 1: False, 2: False, 3: True}


def test_longest_url_rule_wins(spark):
    cases = {
        "https://Example.org/es/1?x": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://a.example.org/en/17": ("a.example.org", "/en/17", "example.org/en/1", "block"),
        "http://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/#a": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com?/de/": ("x.com", "", None, "allow"),
        "http://x.net/": ("x.net", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(cases)] * 2, "page_id long, url string, host string")
    got = urls.filter_urls(pages).collect()
    assert len(got) == 2 * len(cases)
    expected = list(cases.values())
    assert all(tuple(r)[1:] == expected[r.page_id] for r in got)
    assert urls.filter_urls(pages.limit(0)).count() == 0


def test_licences_are_recognised_in_other_spellings(spark, none):
    mit = licenses.TEXTS["MIT"]
    bodies = ["Copyright (c) 2020 A. Person\n" + mit.upper(), "Some text.\nreleased under the M.I.T. licence", "x\nReleased under the MIT Licence", None, ""]
    docs = spark.createDataFrame([(i, t, "a", 0, "", 0) for i, t in enumerate(bodies)], DOCS)
    got = {r.doc_id: (r.text_license, r.notices) for r in licenses.scan_licenses(docs).collect()}
    assert got == {0: ("MIT", []), 1: (None, []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}
    assert licenses.scan_licenses(none).count() == 0


def test_whole_licence_texts_are_recognised_with_and_without_title(spark):
    text = licenses.TEXTS
    titles = {"ISC": "ISC License", "Zlib": "zlib License", "0BSD": "BSD Zero Clause License", "MIT": "MIT License"}
    bodies = text | {f"{n} titled": f"{title}\n\nCopyright (c) 2020 A. Person\n{text[n]}" for n, title in titles.items()}
    apache = text["Apache-2.0"]
    bodies["Apache-2.0 terms"] = apache[apache.index("TERMS AND") : apache.index("APPENDIX:")]
    gpl = text["GPL-3.0-only"]
    bodies["GPL-3.0-only untitled"] = gpl[gpl.index("Copyright (C)") :]
    docs = spark.createDataFrame(list(enumerate([*bodies.values(), "zlib"])), "doc_id long, text string")
    got = {r.doc_id: r.text_license for r in licenses.scan_licenses(docs).collect()}
    assert len(text) > 15 and [got[i] for i in range(len(got))] == [n.split()[0] for n in bodies] + [None]


@pytest.mark.parametrize("few", [0, 1000])
def test_page_text_without_templates(spark, monkeypatch, few):
    monkeypatch.setattr(html, "FEW_PER_HOST", few)
    bar = "<div><span>Read our daily letter</span></div>"
    page = lambda i: f"<html><head><title>t</title></head><body>{bar}<div><p>Text {i} &amp; more<br>of it<p>Second  one</div></body></html>"
    rows = [(i, f"http://a.org/{i}", page(i)) for i in range(12)] + [(100, "http://b.org/", page(100)), (101, None, None), (102, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in html.extract(pages).collect()}
    assert got[3].text == "Text 3 & more of it\n\nSecond one"
    assert got[100].text == "Read our daily letter\n\nText 100 & more of it\n\nSecond one"
    assert (got[101].text, got[101].n_chars, got[102].text) == ("", 0, "")
    assert html.extract(pages.limit(0)).count() == 0


def test_what_recurs_in_articles_stays(spark):
    tools = "<ul><li>A bowl</li><li>A spoon</li></ul>"
    links = "<div>More recipes: <a href='/'>soups</a></div>"
    page = lambda i: f"<body><div>{links}<article><p>Recipe {i}</p>{tools}</article></div>{links}</body>"
    rows = [(i, f"http://a.org/{i}", page(i)) for i in range(12)]
    # The same recipe with other links around it, so its surroundings recur as well.
    rows += [(20 + i, f"http://b.org/{i}", f"<body><p>{i}</p><div><article>Soup</article></div></body>") for i in range(12)]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Recipe {i}\n\nA bowl\n\nA spoon" for i in range(12)} | {20 + i: "Soup" for i in range(12)}


def test_templates_of_large_hosts_are_left_out(spark):
    bar = "<div>Read our daily letter</div>"
    rows = [(i, f"http://a.org/{i}", f"<body>{bar if i < 12 else ''}<p>Text {i}</p></body>") for i in range(1000)]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text {i}" for i in range(1000)}


def test_page_text_of_broken_and_deep_markup():
    deep = "<div>" * 3000 + "in<" + "</div>" * 3000
    assert html.main_text(deep, set()) == "in<"
    article = "<nav>menu</nav><article><header><h1>Head</h1></header><p>One<script>var t='</p>'</script> <b>two<p>3 < 4</article><div class='comments'>no</div>"
    assert html.main_text(article, set()) == "Head\n\nOne two\n\n3 < 4"


@pytest.mark.parametrize(
    "tag",
    [
        'div style="overflow:hidden"',
        'div aria-hidden="false"',
        'a href="/hidden-valley"',
        'div class="content no-sidebar"',
        "div class=long-form",
        'article class="post category-social"',
        'article class="widget"',
    ],
)
def test_page_text_keeps_what_only_sounds_like_boilerplate(tag):
    assert html.main_text(f"<body><{tag}><p>Text</p></{tag.split()[0]}></body>", set()) == "Text"


def test_page_text_leaves_out_what_is_named_boilerplate():
    for name in ("class='site-footer x'", "id=comments", "class='cookie-banner'", "class='ad-3'", "hidden", "role='navigation'", "class='page-header'"):
        assert html.main_text(f"<div {name}>No</div><p>Text</p>", set()) == "Text"
    page = "<div class='widget'><article>Text</article></div><div class='comments-area'><article class='comment'>No</article></div>"
    assert html.main_text(page, set()) == "Text"


@pytest.mark.parametrize("module, column, bad", [(toxicity, "toxic", "grumblesnatch"), (quality, "quality", "### %%")])
def test_classifiers_tell_held_out_documents_apart(spark, none, module, column, bad):
    draw = random.Random(4)
    rows, marks = [], []
    for i in range(700):
        mark = i % 3 == 0
        own = prose(draw, 40).split()
        if mark:
            for k in range(0, 40, 5):
                own[k] = bad
        rows.append((i, " ".join(own), "a", 0, "", 0))
        marks.append((i, int(mark) if column == "toxic" else int(not mark)))
    rows += [(1000, None, None, 0, "", 0), (1001, "", None, 0, "", 0), (None, "a b", None, 0, "", 0)]
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(marks, f"doc_id long, {column} int")
    run = getattr(module, "toxicity" if column == "toxic" else "quality")
    got, truth = run(docs, labels).collect(), dict(marks)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(got) == len(rows) and len(held) > 100
    assert sum(r.predicted == truth[r.doc_id] for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got)
    assert run(none, labels).count() == 0
    assert run(docs, labels.limit(0)).count() == len(rows)
