"""Every corpus operator on small rows, odd ones included, against brute force, round trips or held-out rows.

All texts, pages and personal data here are made up for the tests.
"""

from __future__ import annotations

import os
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickscore.llm import golay, licenses, mixing, packing, personal, simhash, templates, threshold, toxicity, vantage, warc

DOCS = "doc_id long, text string, lang string, source string, kind string, score double"


def docs(spark, texts):
    """Documents with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 3 else None, f"s{(i or 0) % 2}", "x", 0.5) for i, t in texts], DOCS)


@pytest.mark.parametrize("whole", [False, True])
def test_vector_search_equals_brute_force(spark, whole):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(900, 8)).round(2)
    vectors[300:400] = vectors[5]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1150, [None] * 8), (1200, [1.0]), rows[7]]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    queries = table.where("id % 50 = 0")
    found = threshold.top_inner_products(table, queries) if whole else vantage.nearest_by_cosine(table, queries, 10, factor=1.0)
    got = defaultdict(list)
    for r in sorted(found.where("query_id < 900").collect()):
        got[r["query_id"]].append(r["vec_id"])
    x = np.floor(vectors * 1024) if whole else vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for q in range(0, 900, 50):
        scores = (x @ x[q]).round(10)
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q]
        assert got[q] == order[:10]
    assert vantage.nearest_by_cosine(table.limit(0), queries.limit(0)).count() == 0


def test_golay_keys_meet_within_two_bits():
    random = np.random.default_rng(2)
    words = random.integers(0, 1 << 23, 2000)
    other = words ^ (1 << random.integers(0, 23, 2000)) ^ (1 << random.integers(0, 23, 2000))
    assert all(set(a[a >= 0]) & set(b[b >= 0]) for a, b in zip(golay.keys(words), golay.keys(other), strict=True))


def test_fingerprint_groups_equal_brute_force(spark, monkeypatch):
    random = np.random.default_rng(3)
    centres = random.integers(-(2**62), 2**62, 30)
    prints = np.unique([int(c) ^ sum(1 << int(b) for b in random.integers(0, 62, 3)) for c in centres for _ in range(20)])
    near = np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= 4
    want = np.arange(len(prints))
    while ((low := np.where(near, want, len(want)).min(axis=1)) != want).any():
        want = low
    table = spark.createDataFrame([(int(p),) for p in prints], "print long")
    for most in (4096, 4):  # the second makes every larger key take the divided way
        monkeypatch.setattr(simhash, "BUCKET_ROWS", most)
        links = simhash.links_between(table, 4)
        root = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
        assert [root.get(int(p), int(p)) for p in prints] == prints[want].tolist()


def test_near_duplicate_documents(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = docs(spark, [(5, text), (3, text.upper()), (9, text + " end"), (4, "else entirely"), (7, None), (8, " \n"), (8, " \n")])
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(rows).collect())
    assert got == [(3, 3), (4, 4), (5, 3), (7, 7), (8, 7), (8, 7), (9, 3)]
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    texts = [(5, text), (3, text.upper()), (3, "else entirely"), (None, "another text"), (None, text), (7, None), (8, ""), (8, None)]
    kept = simhash.first_of_groups(docs(spark, texts)).collect()
    assert sorted(str((r["doc_id"], r["text"])[:1]) for r in kept).count("(None,)") == 1 and len(kept) == 4
    assert {(r["text"] or "").lower() for r in kept} == {text, "else entirely", "another text", ""}
    assert all(r["kind"] == "x" for r in kept) and simhash.first_of_groups(docs(spark, []).limit(0)).count() == 0


def test_page_text_without_templates_and_asides(spark):
    def page(i, url="http://a.example/x"):
        body = f"<article><h1>Title {i}</h1><p>One &amp; <b>two\n {i}<br>x<p>Last<div class=comments>no</div></article>"
        return i, url, f"<nav>menu</nav><script>'</p>'</script>{body}<div>Visit our shop</div><footer>f</footer>"

    plain = [(100 + i, "http://b.example/", f"<body><div>Same words here</div><p>Own text {i}</p></body>") for i in range(9)]
    rows = [page(i) for i in range(9)] + plain + [(200, None, None), (201, "", "<p")]
    got = {r["page_id"]: r for r in templates.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3]["text"] == "Title 3\nOne & two 3 x\nLast" and got[3]["n_chars"] == len(got[3]["text"])
    assert got[104]["text"] == "Own text 4" and got[200]["text"] == got[201]["text"] == ""


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post category-social tag-newsletter">{}</article>',
        '<body class="no-sidebar">{}</body>',
        '<body class="sidebar">{}</body>',
        "<form id=aspnetForm>{}</form>",
        '<div class="sidebar-right">{}</div>',
        '<article>{}</article><ol class="comment-list"><li><article class="comment-body"><p>no</article></ol>',
        '<div class="site-footer"><p>no</div>{}',
    ],
)
def test_names_and_wrappers_do_not_hide_the_main_text(page):
    text = "<p>The first paragraph of the text.<p>The second one."
    assert templates.main_text(templates.parse(page.format(text)), set()) == "The first paragraph of the text.\nThe second one."


def test_archives_give_back_every_page(spark):
    rows = [(1, "u", "same"), (2, "u\n", "same"), (3, None, None), (4, "", "ü" * 5), (None, "u", "same"), (6, "u", "WARC/1.1\r\n\r\n" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.archive_pages(pages).collect()}
    assert len(got) == 6 and got[1]["refers_to"] == 2 and got[1]["payload_bytes"] == 4 and got[1]["record_type"] == "revisit"
    assert got[2]["record_type"] == "response" and got[4]["payload_bytes"] == 10 and got[6]["payload_bytes"] == 108
    assert got[6]["payload_digest"] == warc.digest_of(rows[5][2].encode())
    assert all(r["record_type"] == "response" for r in warc.archive_pages(pages, min_bytes=1000).collect())
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_packing_keeps_every_token_once_and_needs_no_padding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [(i, "some words, " * (i * 7 % 90)) for i in range(60)] + [(90, None), (91, "<|endoftext|> é　 x"), (92, "long " * 5000)]
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs(spark, texts), path, capacity=256).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in texts:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : at].tobytes())
        assert at == len(ids)
    sizes = [sum(r["length"] for r in s) for s in sequences.values()]
    assert max(sizes) == 256 and all(n & (n - 1) == 0 for n in sizes)


def test_ids_of_very_long_runs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    encode, tokenizer = packing.encoder(definition), Tokenizer.from_str(definition)
    for text in (" " * 1_000_000, "\n" * 1_000_000, "a" * 1_000_000, "x" + " \n" * 500_000 + "y"):
        assert np.array_equal(encode(text), tokenizer.encode(text, add_special_tokens=False).ids)


def test_fullest_window_equals_brute_force():
    random = np.random.default_rng(4)
    for _ in range(50):
        lengths = random.integers(1, 40, 8).tolist()
        sums = {0}
        top = max(lengths)
        for n in sorted(lengths)[:-1]:
            sums |= {s + n for s in sums}
        chosen = packing.fullest({n: lengths.count(n) for n in lengths}, 64)
        assert sum(k * v for k, v in chosen.items()) == top + max(s for s in sums if s <= 64 - top)
        assert all(lengths.count(k) >= v for k, v in chosen.items())


def test_personal_data_and_redaction(spark):
    text = "é jo@mail.example.com, 10.0.0.1, 300.1.1.1, 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (555) 123-4567"
    rows = docs(spark, [(1, text), (2, None), (3, ""), (1, text)])
    got = sorted(personal.find_personal_data(rows).collect())
    assert [tuple(r)[:5] for r in got] == [(1, 1, 1, 1, 1), (1, 1, 1, 1, 1), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert got[0]["spans"].startswith("email:2:21,ip:23:31,card:")
    clean = {r["doc_id"]: r for r in personal.redact(rows).collect()}
    assert clean[1]["text"].startswith("é [EMAIL], [IP], 300.1.1.1, [CARD], 4111") and clean[1]["text"].endswith(" [PHONE]")
    assert clean[2]["text"] is None and clean[1]["kind"] == "x"


def test_written_out_addresses_and_phone_numbers_without_country_code(spark):
    texts = ["write to jo [at] mail.one.two.three.four.five.example.org now", "call (555) 123-4567", "Tel. 030 123-4567 or 030 765-4321", "lot (212) 555-0188", "rows 12 345 and 4111 1111 1111 1112"]
    clean = [r["text"] for r in sorted(personal.redact(docs(spark, list(enumerate(texts)))).collect())]
    assert clean == ["write to [EMAIL] now", "call [PHONE]", "Tel. [PHONE] or [PHONE]", "lot [PHONE]", texts[4]]


def test_license_phrases_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any (edited) person obtaining a copy of this software"
    rows = docs(spark, [(1, "CC-BY x All rights reserved; cc by"), (2, notice), (3, None), (4, "general public. license"), (5, "rights reserved")])
    got = {r["doc_id"]: r for r in licenses.find_licenses(rows).collect()}
    assert (got[1]["n_words"], got[1]["n_base"], got[1]["first_word"], got[1]["last_word"]) == (8, 3, 0, 6)
    assert got[1]["base_labels"] == "cc-by,reserved" and got[2]["labels"] == "mit" and got[2]["n_base"] == 0
    assert got[3]["n_words"] == 0 and got[4]["base_labels"] == "gpl" and got[5]["labels"] == "" and got[5]["first_word"] is None


@pytest.mark.parametrize("clusters", [1, 40])
def test_relaxed_vector_search_finds_nine_in_ten(spark, clusters):
    random = np.random.default_rng(clusters)
    centres = random.normal(size=(clusters, 16)) * (clusters > 1)
    vectors = centres[random.integers(clusters, size=6000)] + 0.5 * random.normal(size=(6000, 16))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, vector array<double>")
    found = defaultdict(set)
    for r in vantage.nearest_by_cosine(table, table.where("id % 50 = 0"), k=5).collect():
        found[r["query_id"]].add(r["vec_id"])
    x = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 6000, 50):
        scores = x @ x[q]
        scores[q] = -2
        hits += len(found[q] & set(np.argsort(-scores)[:5].tolist()))
    assert hits >= 0.9 * 5 * 120


def test_license_words_out_of_order_or_far_apart_are_no_notice(spark):
    passages = [text.split() for texts in licenses.NOTICES.values() for text in texts]
    pairs = [[f"{a} {b}" for a, b in zip(words, words[1:])] for words in passages]
    reverse, scattered = [" ".join(p[::-1]) for p in pairs], [" away from here ".join(p) for p in pairs]
    edited = [" ".join([*w[:5], "really", *w[5:8], *w[9:]]) for w in passages if len(w) > 12]
    rows = docs(spark, list(enumerate([*reverse, *scattered, *edited, " ".join(edited * 3)])))
    got = {r["doc_id"]: (r["labels"], r["base_labels"], r["score"]) for r in licenses.find_licenses(rows).collect()}
    wrong = {i: got[i] for i in range(2 * len(pairs)) if got[i][0] != got[i][1]}
    assert not wrong
    expected = [label for label, texts in licenses.NOTICES.items() for text in texts if len(text.split()) > 12]
    assert all(label in got[2 * len(pairs) + i][0].split(",") for i, label in enumerate(expected))
    assert set(got[len(got) - 1][0].split(",")) == set(expected)


@pytest.mark.parametrize("k", [63, 64, 100, 126])
def test_top_products_of_many_neighbours(k):
    random = np.random.default_rng(k)
    for _ in range(60):
        matrix = np.unique(random.integers(-900, 900, size=(400, 2)), axis=0)
        shard, query = threshold.SortedLists(np.arange(len(matrix)), matrix), random.integers(-900, 900, size=2)
        _, found = threshold.top_products(shard, query, k)
        assert np.sort(found)[::-1][:k].tolist() == np.sort(matrix @ query)[::-1][:k].tolist()


def test_stray_closing_tags_cost_no_search():
    start = time.perf_counter()
    root = templates.parse("<b>" * 20_000 + "</i>" * 40_000 + "<td>" + "<p>kept</p>")
    assert time.perf_counter() - start < 5 and templates.main_text(root, set()) == "kept"


def test_mix_meets_given_targets(spark):
    rows = docs(spark, [(i, "word " * (1 + i % 5)) for i in range(600)] + [(600, None)])
    mixed = mixing.mix(rows, {"source": {"s0": 0.75, "s1": 0.25}}, evenness=0).collect()
    cells = {(r["doc"]["source"], r["doc"]["lang"], r["topic"]): r["weight"] for r in mixed}
    assert sum(w for (s, _, _), w in cells.items() if s == "s0") == pytest.approx(0.75, abs=1e-3)
    assert len(mixed) == 601 and all(0 <= r["probability"] <= 1 for r in mixed)
    assert mixing.mix(rows.limit(0)).count() == 0


def test_sampled_documents_meet_targets_that_need_growth(spark):
    rows = spark.createDataFrame([(i, "word " * 20, "en", "s1" if i % 10 == 0 else "s0", "x", 0.5) for i in range(3000)], DOCS)
    mixed = mixing.mix(rows, {"source": {"s0": 0.5, "s1": 0.5}}, evenness=0)
    sources = [r["source"] for r in mixing.sample(mixed).collect()]
    assert sources.count("s1") / len(sources) == pytest.approx(0.5, abs=0.03) and len(sources) == pytest.approx(3000, rel=0.05)


def test_toxicity_on_held_out_misspellings(spark):
    random = np.random.default_rng(5)
    words = ["lamp", "river", "stone", "green", "cloud", "paper", "table", "window"]
    texts, labels = [], []
    for i in range(800):
        text = random.choice(words, 40).tolist()
        if i % 4 == 0:
            text[int(random.integers(40))] = "blockheadd" if zlib.crc32(str(i).encode()) % 5 == 0 else "blockhead"
        texts.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    rows, known = docs(spark, [*texts, (900, None)]), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(rows, known)
    got = {r["doc_id"]: r for r in toxicity.score(rows, model).collect()}
    held = [i for i, r in got.items() if r["held_out"] and i < 800]
    assert np.mean([got[i]["predicted"] == (i % 4 == 0) for i in held]) > 0.97
    assert toxicity.without_toxic(rows, model).count() == sum(r["predicted"] == 0 for r in got.values())
    assert all(r["predicted"] == 0 for r in toxicity.score(rows, toxicity.fit(rows, known.limit(0))).collect())


@pytest.mark.parametrize("chars", [toxicity.SAMPLE_CHARS, 400_000])
def test_toxicity_learns_from_long_texts(spark, chars):
    random = np.random.default_rng(6)
    words = ["lamp", "river", "stone", "green", "cloud", "paper", "table", "window"]
    texts = [(i, " ".join(["blockhead"] * (i % 2) + random.choice(words, 30 if i % 2 else 2500).tolist())) for i in range(120)]
    rows, known = docs(spark, texts), spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, toxic int")
    got = toxicity.score(rows, toxicity.fit(rows, known, chars=chars)).collect()
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in got]) > 0.95
