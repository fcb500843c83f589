"""Token files, hash manifests and draws towards a target, on small made-up rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickscore.llm import merkle, perfect_hash, resampling, token_files

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, path string, tree int, start double"


def table(spark, rows):
    """(doc_id, text, lang, source) rows, with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, g, s, None if t is None else len(t), "x", "x", 1, 0.5) for i, t, g, s in rows], DOCS)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root of a list of hashes, and each leaf's (left, right) siblings level by level."""
    paths, where = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, at in enumerate(where):
            run = at - at % 3
            paths[i].append(("".join(leaves[run:at]), "".join(leaves[at + 1 : run + 3])))
        leaves, where = [sha("".join(leaves[i : i + 3])) for i in range(0, len(leaves), 3)], [at // 3 for at in where]
    return leaves[0], paths


@pytest.mark.parametrize("levels", [5, 1])  # one level a block makes every tree take several stages
def test_manifest_equals_a_plain_hash_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    rows = [(i, f"line {i}\nü" * (i % 4), None if i % 5 else "en", f"s{i % 7 % 3}") for i in range(60)]
    rows += [(100, None, None, None), (101, "a\nb", "de", "é"), (None, "", "", ""), (7, "again", None, "s0"), (7, "again", None, "s0")]
    rows += [(200 + i, "x", "en", "large") for i in range(250 if levels == 5 else 10)]
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = merkle.dataset_manifest(table(spark, rows), {"text": changed}).collect()

    def leaf(i, text, lang, source):
        fields = (i, source, lang, None if text is None or text is changed else len(text), text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))

    def now(i, text, lang, source):
        same = leaf(i, text, lang, source)
        if text is None or i is None or i % 2:
            return same
        fields = (i, source, lang, len(text), text.replace("\n", ""))
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))

    by_source = defaultdict(list)
    for row in rows:
        by_source[row[3]].append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        by_source[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees[source] = tree([leaf(*r) for r in by_source[source]])
    root, above = tree([trees[s][0] for s in order])
    want = []
    for source, tail in zip(order, above, strict=True):
        for row, path in zip(by_source[source], trees[source][1], strict=True):
            node = now(*row)
            for left, right in path + tail:
                node = sha(left + node + right)
            want.append((row[0], leaf(*row), trees[source][0], root, sha("".join(a + b for a, b in path + tail)), node, node == root))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert merkle.dataset_manifest(table(spark, rows).limit(0)).count() == 0
    assert merkle.dataset_manifest(table(spark, rows)).where("not verified").count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    for keys in (np.arange(-700, 700), np.array([5]), np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000))):
        seeds = perfect_hash.build(keys)
        assert np.array_equal(np.sort(perfect_hash.slots(seeds, keys)), np.arange(len(keys)))


@pytest.mark.parametrize("shard_bytes", [token_files.SHARD_BYTES, 100])
def test_token_files_give_back_every_document(spark, monkeypatch, tmp_path, shard_bytes):
    monkeypatch.setattr(token_files, "SHARD_BYTES", shard_bytes)
    texts = [(i * 3 % 80, "Some words, " * (i % 9)) for i in range(80)] + [(90, None), (-4, "<|endoftext|> É　x\n\ny"), (91, "long " * 4000), (None, "no id"), (None, "")]
    texts += [(95, f"copy {i} " * 9) for i in range(12)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = table(spark, [(i, t, None, None) for i, t in texts])
    got = token_files.store_and_read(docs, path, end_id=2, by_word=True).collect()
    found = defaultdict(list)
    at = 0
    for r in sorted(got, key=lambda r: r["start"]):
        assert r["start"] == at
        at += r["n_tokens"]
        found[r["doc_id"]].append((r["n_tokens"], r["ids_crc32"]))
    want = defaultdict(list)
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[i].append((len(ids), zlib.crc32(ids.tobytes())))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}
    order = [r["doc_id"] for r in sorted(got, key=lambda r: r["start"])]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))
    shards, kind = token_files.write_documents(docs, path, str(tmp_path), 2)
    unknown = spark.createDataFrame([(1000,), (5,), (-100,)], "doc_id long")
    assert [r["doc_id"] for r in token_files.read_documents(shards, kind, unknown).collect()] == [5]
    assert token_files.store_and_read(docs.limit(0), path, end_id=2).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text("abcdefghijklmnoprstuwyATéÑß ,.'%-_>", max_size=80) | st.text(st.one_of(st.sampled_from(" \n\t\x1c\x85　́'ΣİstA1<|>"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_ids_of_words_equal_ids_of_the_text(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    by_word, whole = encoders(definition)
    assert by_word(text) == whole(text)


def encoders(definition, made={}):
    if not made:
        made["both"] = token_files.word_encoder(definition, np.dtype("<u2")), token_files.text_encoder(definition, np.dtype("<u2"))
    return made["both"]


def test_draw_towards_a_target_equals_a_plain_version(spark):
    random = np.random.default_rng(8)
    words = ["lamp", "River", "stone", "été", "x1", "paper", "Über", "window"]
    texts = [(i, ", ".join(random.choice(words[i % 5 :], int(random.integers(15, 60))))) for i in range(120)] + [(500, None), (501, ""), (502, "a\x00b\nC")]
    target = [(1, "window paper, stone " * 9), (2, None), (3, "Über window")]
    got = {r["doc_id"]: r for r in resampling.resample(table(spark, [(i, t, None, None) for i, t in texts]), spark.createDataFrame(target, "item_id long, text string")).collect()}

    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(found), [zlib.crc32(f.encode()) % 10_000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:], strict=False)]]

    s, t = Counter(), Counter()
    for _, text in texts:
        s.update(features(text)[1])
    for _, text in target:
        t.update(features(text)[1])
    scores, open_to_draw = {}, []
    for i, text in texts:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha(f"7:{i}")[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (got[i]["n_features"], got[i]["weight"], got[i]["score"]) == (len(found), weight, scores[i])
        open_to_draw += [i] if n >= 20 else []
    drawn = sorted(open_to_draw, key=lambda i: (-scores[i], i))[: 25 * len(open_to_draw) // 100]
    assert {i: r["rank"] for i, r in got.items() if r["rank"]} == {i: rank for rank, i in enumerate(drawn, 1)}
    assert resampling.resample(table(spark, []), spark.createDataFrame([], "text string")).count() == 0
