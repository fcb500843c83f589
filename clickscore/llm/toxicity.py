"""Toxicity scores from character n-gram vectors and a linear softmax, trained together.

A word's vector is the mean of its n-grams' vectors, so a misspelt insult stays
near the words it resembles. Words are averaged over short windows, and a text is
as toxic as its worst window: one insult in a long text is not diluted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS, DIMENSIONS, WINDOW = 1 << 17, 16, 8
GRAMS = (3, 4, 5)
EDGES = re.compile(r"^\W+|\W+$")
#: Bounds of the fitted sample: rows of each label, and characters of all texts together.
SAMPLE_ROWS, SAMPLE_CHARS = 3000, 60_000_000
#: Rounds in all, those that use every window, and those between two choices of the highest window.
ROUNDS, SOFT_ROUNDS, CHOICE_ROUNDS = 120, 40, 5
RATE, DECAY = 0.2, 1e-5
#: Words whose weight a task remembers.
CACHE_WORDS = 400_000


def grams(word: str) -> list[int]:
    """Buckets of a word's character n-grams and of the word itself."""
    marked = f"<{EDGES.sub('', word)}>".encode("utf-8", "surrogatepass")
    found = [zlib.crc32(marked[i : i + n]) % BUCKETS for n in GRAMS for i in range(len(marked) - n + 1)]
    return [*found, zlib.crc32(marked) % BUCKETS]


def words_of(text: str | None) -> list[str]:
    """Lower-cased words; an empty text is one empty word."""
    return (text or "").lower().split() or [""]


@dataclass
class Model:
    """The fitted model reduced to one weight per n-gram bucket, which is all that scoring needs."""

    weights: np.ndarray
    bias: float


def starts_of(sizes: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these sizes follow one another."""
    return np.cumsum(sizes) - sizes


@dataclass
class Windows:
    """Short runs of words from a sample's texts, in text order.

    ``words`` numbers the words of all windows, ``sizes`` counts each window's words
    and ``doc`` names its text; ``grams`` and ``gram_counts`` list every numbered
    word's n-gram buckets.
    """

    words: np.ndarray
    sizes: np.ndarray
    doc: np.ndarray
    grams: np.ndarray
    gram_counts: np.ndarray

    def values(self, weights: np.ndarray) -> np.ndarray:
        """Each window's mean over its words' mean n-gram weights."""
        word = np.add.reduceat(weights[self.grams], starts_of(self.gram_counts)) / self.gram_counts
        return np.add.reduceat(word[self.words], starts_of(self.sizes)) / self.sizes

    def by_gram(self, error: np.ndarray) -> np.ndarray:
        """The windows' errors spread over the n-gram buckets that ``values`` averages."""
        word = np.bincount(self.words, np.repeat(error / self.sizes, self.sizes), len(self.gram_counts))
        return np.bincount(self.grams, np.repeat(word / self.gram_counts, self.gram_counts), BUCKETS)

    def highest(self, weights: np.ndarray) -> Windows:
        """Only the highest window of every text (the first of equals)."""
        order = np.lexsort((-self.values(weights), self.doc))
        chosen = np.zeros(len(self.doc), bool)
        chosen[order[np.unique(self.doc, return_index=True)[1]]] = True
        used, words = np.unique(self.words[np.repeat(chosen, self.sizes)], return_inverse=True)
        kept = np.zeros(len(self.gram_counts), bool)
        kept[used] = True
        return Windows(words, self.sizes[chosen], self.doc[chosen], self.grams[np.repeat(kept, self.gram_counts)], self.gram_counts[used])


def windows_of(texts: list[str | None]) -> Windows:
    """All windows of the texts; the last of a text may be shorter."""
    number: dict[str, int] = {}
    docs = [np.array([number.setdefault(w, len(number)) for w in words_of(t)], np.int32) for t in texts]
    sizes = [np.diff(np.append(np.arange(0, len(d), WINDOW), len(d))) for d in docs]
    parts = [grams(w) for w in number]
    return Windows(
        np.concatenate(docs),
        np.concatenate(sizes),
        np.repeat(np.arange(len(docs)), [len(s) for s in sizes]),
        np.array([g for p in parts for g in p], np.int32),
        np.array([len(p) for p in parts]),
    )


def train(texts: list[str | None], labels: np.ndarray, importance: np.ndarray, seed: int = 7) -> Model:
    """Fit n-gram vectors and softmax weights on whole texts by gradient descent (Adagrad).

    The softmax of two classes needs only the difference of their weights. The
    first rounds spread a text's gradient over its windows by their scores, the
    later ones give it to the highest window, chosen anew every few rounds.
    """
    whole = now = windows_of(texts)
    random = np.random.default_rng(seed)
    vectors, weights = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)), random.normal(0, 0.1, DIMENSIONS)
    rate = np.clip((importance * labels).sum() / importance.sum(), 1e-3, 1 - 1e-3)
    bias = float(np.log(rate / (1 - rate)))
    past_vectors, past_weights, past_bias = np.full(BUCKETS, 1e-8), np.full(DIMENSIONS, 1e-8), 1e-8
    share = importance / importance.sum()
    for at in range(ROUNDS):
        flat = vectors @ weights
        if at >= SOFT_ROUNDS and (at - SOFT_ROUNDS) % CHOICE_ROUNDS == 0:
            now = whole.highest(flat)
        window = now.values(flat)
        first = np.unique(now.doc, return_index=True)[1]
        pull = np.exp(window - np.maximum.reduceat(window, first)[now.doc])
        pull /= np.add.reduceat(pull, first)[now.doc]
        logit = np.add.reduceat(pull * window, first) + bias
        error = share * (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels)
        by_gram = now.by_gram(error[now.doc] * pull)
        slope = vectors.T @ by_gram + DECAY * weights
        past_vectors += by_gram**2 * (weights @ weights) / DIMENSIONS
        past_weights += slope**2
        past_bias += error.sum() ** 2
        vectors -= RATE * ((by_gram / np.sqrt(past_vectors))[:, None] * weights + DECAY * vectors)
        weights -= RATE * slope / np.sqrt(past_weights)
        bias -= RATE * float(error.sum()) / past_bias**0.5
    return Model(vectors @ weights, bias)


class WordWeights(dict):
    """Mean n-gram weight by word, worked out when a word is first met; forgets all words once it holds too many."""

    def __init__(self, model: Model):
        super().__init__()
        self.weights, self.bias = model.weights.tolist(), model.bias

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHE_WORDS:
            self.clear()
        found = grams(word)
        value = self[word] = sum(map(self.weights.__getitem__, found)) / len(found)
        return value


def score_text(text: str | None, known: WordWeights) -> float:
    """Probability that a text is toxic, by its highest window."""
    words = words_of(text)
    values = np.fromiter(map(known.__getitem__, words), float, len(words))
    starts = np.arange(0, len(words), WINDOW)
    window = np.add.reduceat(values, starts) / np.diff(np.append(starts, len(words)))
    return float(1 / (1 + np.exp(-np.clip(window.max() + known.bias, -50, 50))))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents kept out of fitting: CRC-32 of the id's digits divisible by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def first_rows(batches: Iterator[pa.RecordBatch], chars: int) -> list[tuple]:
    """Rows (doc_id, toxic, text) in the order given, until their texts have ``chars`` characters and both labels are met."""
    rows, size, met = [], 0, set()
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            if size >= chars and len(met) == 2:
                break
            rows.append(tuple(value.as_py() for value in row))
            size += len(rows[-1][2] or "")
            met.add(rows[-1][1])
    return rows


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> Model:
    """Fit on labelled documents that are not held out.

    At most about ``rows`` documents of each label are used, of every length and
    chosen by a hash of their id; importance weights restore the labels' true
    shares. The sample is chosen before any text is read, and one task fits the
    model. Where the texts have more than ``chars`` characters together, that task
    uses fewer documents, the same share of each label, rather than shorter ones. Without both labels every score is the same: about 1 if
    all are toxic, else about 0.
    """
    known = labels.select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    known = known.where(~held_out(F.col("label_id"))).distinct()
    found = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    count = [found.get(0, 0), found.get(1, 0)]
    place = F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, rows / max(1, count[1])).otherwise(rows / max(1, count[0]))
    known = known.withColumn("place", place / share).where("place < 1")
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = texts.join(F.broadcast(known), F.col("doc_id") == F.col("label_id")).select("doc_id", "toxic", "text", "place")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = sorted(first_rows(batches, chars), key=lambda r: r[:2])
        toxic = np.array([r[1] for r in sample], np.int64)
        have = np.bincount(toxic, minlength=2)
        if have.all():
            importance = np.where(toxic == 1, count[1] / have[1], count[0] / have[0])
            model = train([r[2] for r in sample], toxic, importance)
        else:
            model = Model(np.zeros(BUCKETS), 50.0 if have[1] else -50.0)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    fitted = chosen.repartition(1).sortWithinPartitions("place", "doc_id").drop("place").mapInArrow(learn, "weights binary, bias double").collect()
    return Model(np.frombuffer(fitted[0]["weights"]), fitted[0]["bias"]) if fitted else Model(np.zeros(BUCKETS), -50.0)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.5) for every document; a null text counts as empty."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordWeights(model)
        for batch in batches:
            scores = pa.array([score_text(text.as_py(), known) for text in batch.column(2)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), scores], names=["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string"))
    scored = rows.mapInArrow(rate, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordWeights(model)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([score_text(text.as_py(), known) < 0.5 for text in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
