"""The corpus pipeline from raw documents to packed pieces on a small made-up corpus with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_on_odd_rows(spark, tmp_path):
    words = [f"word{i}" for i in range(40)]
    texts = [" ".join(words[(i * 7 + k * (i + 1)) % 40] for k in range(30 + i % 50)) for i in range(120)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", len(t)) for i, t in enumerate(texts)]
    rows += [(500, texts[0], "en", None, 9), (None, texts[1], None, None, None), (None, "a text without an id", "en", "s1", 20), (3, "its id is taken twice", "en", "s1", 20)]
    rows += [(501, None, "en", "s1", None), (502, "", "", "", 0), (503, " " * 300_000, "en", "s1", 300_000), (504, "write to jo@mail.example.com", "en", "s1", 28)]
    rows += [(600 + i, texts[i] + " blockhead", "en", "s1", 9) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i in range(100)] + [(600 + i, 0, 1) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept, columns = {}, {"doc_id", "text", "lang", "source", "n_chars"}
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = docs.collect()
        assert name == "packing" or set(docs.columns) == columns
    toxic = [r for r in kept["toxicity"] if (r["text"] or "").endswith("blockhead")]
    assert len(toxic) <= 6 and len(kept["toxicity"]) >= 120
    texts_left = [r["text"] or "" for r in kept["near_duplicates"]]
    assert len(texts_left) == len(set(texts_left)) and "a text without an id" in texts_left and "its id is taken twice" in texts_left
    assert len(kept["personal_data"]) == len(texts_left)
    assert any(r["text"] == "write to [EMAIL]" for r in kept["personal_data"])
    assert kept["packing"] and all(0 < r["length"] <= 2048 for r in kept["packing"])
    empty = spark.createDataFrame([], docs.schema).sparkSession.read.parquet(str(tmp_path / "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
