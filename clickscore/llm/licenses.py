"""License notices in documents, found by voting of word pairs on offset diagonals.

Every pair of neighbouring words is joined to the positions at which license
templates hold the same pair. Where a template stands in a text, its pairs all
have the same offset between text and template position: they vote for one
diagonal. An inserted or missing word moves the rest to a neighbouring one, so
neighbouring diagonals are merged. What they hold is then verified as a span: the
pairs must follow one another in the template's order and stand close together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscore.llm.storage import written

#: Phrases that count wherever their words stand in full.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Passages of common notices, which may differ in a few words.
NOTICES = {
    "apache-2.0": (
        "licensed under the apache license version 2 0",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
    ),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties",
    ),
    "zlib": ("in no event will the authors be held liable for any damages arising from the use of this software",),
    "gpl": ("you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license v 2 0",),
    "cc-by": ("this work is licensed under a creative commons attribution 4 0 international license",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
}
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a notice's pairs, and of the span they cover, that must stand in order, and diagonals that an edit may shift it by.
LEAST_SHARE, SHIFT = 0.6, 3


def template_pairs(spark: SparkSession) -> DataFrame:
    """(pair, template, label, exact, at, pairs, one, two): each word pair of each template with its position."""
    rows = []
    passages = [(label, True, text) for label, text in PHRASES.items()]
    passages += [(label, False, text) for label, texts in NOTICES.items() for text in texts]
    for number, (label, exact, text) in enumerate(passages):
        words = text.split()
        rows += [(f"{label}:{number}", label, exact, at, len(words) - 1, *words[at : at + 2]) for at in range(len(words) - 1)]
    known = spark.createDataFrame(rows, "template string, label string, exact boolean, at int, pairs int, one string, two string")
    return known.withColumn("pair", F.xxhash64("one", "two"))


def share_in_order(hits: Column, pairs: Column) -> Column:
    """Best share that pairs in the template's order have of a template of ``pairs`` pairs, or of their own span if that is longer.

    ``hits`` holds (place, at), sorted: where a pair stands in the text and in the
    template. The longest chain up to each hit extends that of an earlier one.
    """

    def extend(chains: Column, hit: Column) -> Column:
        def before(chain: Column) -> Column:
            shift = (hit["place"] - hit["at"]) - (chain["place"] - chain["at"])
            return (chain["place"] < hit["place"]) & (chain["at"] < hit["at"]) & (F.abs(shift) <= SHIFT)

        best = F.array_max(F.transform(F.filter(chains, before), lambda c: F.struct(c["n"].alias("n"), c["start"].alias("start"))))
        n, start = F.coalesce(best["n"], F.lit(0)) + 1, F.coalesce(best["start"], hit["place"])
        return F.concat(chains, F.array(F.struct(hit["place"].alias("place"), hit["at"].alias("at"), n.alias("n"), start.alias("start"))))

    none = F.array().cast("array<struct<place:int,at:int,n:int,start:int>>")
    return F.aggregate(hits, none, extend, lambda chains: F.array_max(F.transform(chains, lambda c: c["n"] / F.greatest(pairs, c["place"] - c["start"] + 1))))


def verified_notices(runs: DataFrame) -> DataFrame:
    """(doc_id, label, share) of the merged diagonals whose pairs form a span in the template's order.

    Spans are sought in overlapping stretches of four template lengths, so a
    text full of notices costs no more per word than a short one.
    """
    run, enough = ["doc_id", "template", "label", "pairs", "run"], F.col("found") >= LEAST_SHARE * F.col("pairs")
    merged = runs.groupBy(*run).agg(F.collect_list(F.struct("diagonal", "seen")).alias("votes"))
    merged = merged.withColumn("found", F.size(F.array_distinct(F.flatten("votes.seen")))).where(enough)
    hits = merged.select(*run, F.explode("votes").alias("vote")).select(*run, "vote.diagonal", F.explode("vote.seen").alias("at"))
    hits = hits.withColumn("place", F.col("diagonal") + F.col("at"))
    stretch = F.floor(F.col("place") / (2 * F.col("pairs")))
    hits = hits.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    spans = hits.groupBy(*run, "stretch").agg(F.array_sort(F.collect_list(F.struct("place", "at"))).alias("hits"))
    spans = spans.withColumn("found", F.size(F.array_distinct("hits.at"))).where(enough)
    return spans.select("doc_id", "label", share_in_order(F.col("hits"), F.col("pairs")).alias("share")).where(F.col("share") >= LEAST_SHARE)


def find_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices in every document.

    Words are runs of letters and digits of the lower-cased text. A phrase counts
    at each place where its words stand consecutively; a notice counts where
    at least ``LEAST_SHARE`` of its word pairs stand in order and close together. A null or
    empty text has no words. Rows that share a doc_id give one row, in which equal
    places count once.

    Returns doc_id, n_words, n_base, first_word, last_word, base_labels, labels and
    score: the best share of a phrase or notice found, else 0.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), SEPARATORS), "")
    texts = docs.select(F.col("doc_id").cast("long"), words.alias("words"))
    pair = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.struct(F.xxhash64(a, b).alias("pair"), a.alias("a"), b.alias("b")))
    # A first entry without words stands for the document itself, so that each keeps a row.
    itself = F.array(F.struct(F.lit(0).cast("long").alias("pair"), F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    pairs = texts.select("doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode(F.concat(itself, pair)).alias("place", "word"))
    known = template_pairs(docs.sparkSession)
    whole = known.limit(1).select(*(F.lit(0 if c in ("pair", "at", "pairs") else None).cast(t).alias(c) for c, t in known.dtypes))
    hits = pairs.join(F.broadcast(known.unionByName(whole)), F.col("word.pair") == F.col("pair"))
    hits = hits.where(F.col("template").isNull() | ((F.col("word.a") == F.col("one")) & (F.col("word.b") == F.col("two"))))
    diagonal = (F.col("place") - 1 - F.col("at")).alias("diagonal")
    hits = hits.select("doc_id", "n_words", "template", "label", "exact", "pairs", "at", diagonal)
    votes = hits.groupBy("doc_id", "template", "label", "exact", "pairs", "diagonal").agg(F.max("n_words").alias("n_words"), F.collect_set("at").alias("seen"))
    votes = written(votes, "license-votes")

    line = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > SHIFT, F.lit(True))
    runs = votes.where("not exact").withColumn("run", F.sum(apart.cast("int")).over(line))
    notices = verified_notices(runs).withColumn("start", F.lit(None).cast("long"))
    phrases = votes.where(F.col("exact") & (F.size("seen") == F.col("pairs"))).select("doc_id", "label", F.col("diagonal").cast("long").alias("start"), F.lit(1.0).alias("share"))
    itself = votes.where("template is null").select("doc_id", "n_words")
    found = itself.unionByName(phrases.unionByName(notices), allowMissingColumns=True)
    base = F.when(F.col("start").isNotNull(), F.col("label"))
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count("start").alias("n_base"),
        F.min("start").alias("first_word"),
        F.max("start").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
