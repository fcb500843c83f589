"""Importance resampling: draw the documents whose wording is closest to a target set.

Words and pairs of words are hashed into buckets. A bucket gains by how much more
often the target uses it than the corpus does, a document weighs the mean gain of
its features, and a draw without replacement follows from adding noise to the
weights and keeping the highest sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from clickscore.llm.storage import written

#: What parts words: ASCII characters other than digits and lower-case letters.
BETWEEN_WORDS = Regex(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORDS = Split(BETWEEN_WORDS, behavior="removed")


def feature_buckets(text: str, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` consecutive words joined by one space.

    A run's checksum goes on from that of the run without its last word, so each
    window of word positions costs one short step whatever its width.
    """
    pieces = [word.encode() for word, _ in WORDS.pre_tokenize_str(text.encode().lower().decode())]
    sums = [crc32(word) for word in pieces]
    found = list(sums)
    following = [b" " + word for word in pieces]
    for width in range(1, longest):
        sums = [crc32(word, start) for start, word in zip(sums, following[width:], strict=False)]
        found += sums
    return len(pieces), np.array(found, np.uint32) % np.uint32(buckets)


def hashed_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """doc_id, words and features (32-bit bucket numbers of the whole text) of each row (doc_id, text)."""
    width = np.uint16 if buckets <= 1 << 16 else np.uint32

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [feature_buckets(text.as_py() or "", longest, buckets) for text in batch.column(1)]
            features = pa.array([found.astype(width).tobytes() for _, found in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in rows], pa.int64()), features], names=["doc_id", "words", "features"])

    return texts.mapInArrow(hashed, "doc_id long, words long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows lie in each bucket."""
    width = np.uint16 if buckets <= 1 << 16 else np.uint32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_buffer(), width), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    summed = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in summed.collect():  # a row per bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    buckets = len(corpus)
    over, under = float(corpus.sum() + buckets), float(target.sum() + buckets)
    ratios = ((t + 1.0) * over / ((s + 1.0) * under) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, words, n_features and weight: the mean gain of a document's features, rounded down; 0 without any."""
    width = np.uint16 if len(gains) <= 1 << 16 else np.uint32

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for row in batch.column(2):
                found = np.frombuffer(row.as_buffer(), width)
                sizes.append(len(found))
                weights.append(int(gains[found].sum()) // max(1, len(found)))
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "words", "n_features", "weight"])

    return features.select("doc_id", "words", "features").mapInArrow(add, "doc_id long, words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, fewest_words: int = 20, longest: int = 2, buckets: int = 10_000
) -> DataFrame:
    """Score every document (doc_id, text) by its likeness to ``target`` (text) and draw ``percent`` of them.

    Only documents of at least ``fewest_words`` words can be drawn; ties go to the
    smaller doc_id. The noise depends on seed and doc_id alone, so a draw repeats.
    Null and empty texts have no words and weigh 0, a null doc_id counts as an
    empty one and stands first, rows that repeat a doc_id are documents of their
    own, and an empty target makes rare features gain. Other columns are ignored.

    Returns doc_id, n_features, weight, score and rank (from 1 in order of the
    draw, null if not drawn).
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    features = written(hashed_features(rows, longest, buckets), "word-features")
    wanted = hashed_features(target.select(F.lit(None).cast("long"), F.col("text").cast("string")), longest, buckets)
    weighed = weigh(features, bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets)))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("words") >= fewest_words).alias("open"))
    scored = written(scored, "document-scores")

    # Scores are whole numbers within a narrow range, so there are few of them however many documents.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    per_score = scored.where("open").groupBy("score").agg(F.count("*").alias("n"))
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn")
    places = per_score.select("score", F.lit(True).alias("open"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("ahead"), drawn)
    rank = F.col("ahead") + F.row_number().over(Window.partitionBy("score", "open").orderBy("doc_id"))
    ranked = scored.join(places, ["score", "open"], "left").withColumn("rank", rank)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank"))
