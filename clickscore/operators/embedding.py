"""Token embeddings and their pooling into per-user features.

Each event is one sentence: its label's tokens in order (equal text at
different levels is one word; repeated events are repeated sentences).
Skip-gram with window 1 and minimum count 1 learns a short vector per word:
only neighbouring tokens matter then, so their pairs are counted in one
distributed pass. A word predicts its neighbour by hierarchical softmax: the words
are the leaves of a Huffman tree, and the word's vector chooses left or right at
each node on the way to the neighbour, so a prediction costs as many steps as the
tree is deep. An event's vector is the sum of its tokens' vectors; a user's
feature is the mean of event vectors over the user's events with a label.

The pooled mean is computed from token counts, not per event:
sum over tokens of (count x vector) / labelled events, which needs no
per-event vectors at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscore.functions.labels import LABEL_SEPARATOR, label_tokens
from clickscore.operators.activity import DAY
from clickscore.operators.boosting import draws
from clickscore.operators.shared_sums import sums_over, task_number
from clickscore.session import materialize, work_path

KEY = "USRID"
VECTOR_SIZE = 5
#: Different choices (a word at a node of the tree) that one task holds.
TASK_CHOICES = 4_000_000
#: Gradients are rounded to this unit, so that their sums don't depend on the order.
UNIT = 2.0**-42
PLAIN_NUMBER = r"^[0-9]+$"
ROWS = pa.schema([("word", pa.string()), *((name, pa.int64()) for name in ("place", "node", "rights", "n"))])


def neighbour_counts(events: DataFrame, separator: str = LABEL_SEPARATOR) -> DataFrame:
    """(word, other, n): how often ``other`` stands next to ``word`` in an event; a null ``other`` counts the word itself."""
    tokens = label_tokens(F.col("EVT_LBL"), separator)
    alone = F.transform(tokens, lambda t: F.struct(t.alias("word"), F.lit(None).cast("string").alias("other")))
    after = F.slice(tokens, F.lit(2), F.greatest(F.size(tokens), F.lit(1)))
    pairs = F.filter(F.zip_with(tokens, after, lambda a, b: F.struct(a.alias("word"), b.alias("other"))), lambda p: p["other"].isNotNull())
    back = F.transform(pairs, lambda p: F.struct(p["other"].alias("word"), p["word"].alias("other")))
    rows = events.where(F.col("EVT_LBL").isNotNull()).groupBy("EVT_LBL").agg(F.count("*").alias("copies"))
    rows = rows.select(F.explode(F.concat(alone, pairs, back)).alias("pair"), "copies")
    return rows.groupBy("pair.word", "pair.other").agg(F.sum("copies").alias("n"))


def huffman_paths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The way from the root of a Huffman tree to each leaf of the given weight, as one list after another.

    Returns where each leaf's list starts (and the last one ends), the inner nodes
    on the way (the root has the highest number) and whether the way goes right.
    """
    leaves = len(counts)
    parent, right = np.zeros(2 * leaves - 1, np.int64), np.zeros(2 * leaves - 1, bool)
    order, weight = np.argsort(counts, kind="stable").tolist(), [*np.asarray(counts, float).tolist(), *[0.0] * (leaves - 1)]
    next_leaf, next_inner = 0, leaves
    for made in range(leaves, 2 * leaves - 1):
        for goes_right in (False, True):  # inner nodes are made in order of weight, so the lightest node heads one of two queues
            if next_leaf < leaves and (next_inner == made or weight[order[next_leaf]] <= weight[next_inner]):
                child, next_leaf = order[next_leaf], next_leaf + 1
            else:
                child, next_inner = next_inner, next_inner + 1
            parent[child], right[child] = made, goes_right
            weight[made] += weight[child]
    leaf, at, steps = np.arange(leaves), np.arange(leaves), []
    while (left := at < 2 * leaves - 2).any():
        leaf, at = leaf[left], at[left]
        steps.append((leaf, parent[at] - leaves, right[at]))
        at = parent[at]
    leaf, nodes, turns = (np.concatenate(part) for part in zip(*steps, strict=True)) if steps else (np.zeros(0, np.int64),) * 3
    by_leaf = np.argsort(leaf, kind="stable")
    return np.searchsorted(leaf[by_leaf], np.arange(leaves + 1)), nodes[by_leaf], turns[by_leaf].astype(bool)


def word_choices(neighbours: DataFrame) -> tuple[DataFrame, int]:
    """(word, place, node, rights, n): how often a word's neighbours lie below a tree node, and how often to its right.

    Words have their place in the order of their text. One without neighbours has a
    single row without a node. Also returns the number of words.
    """
    alone = neighbours.where("other is null").select("word", "n").toArrow().sort_by("word")  # a row per word
    if not alone.num_rows:
        return neighbours.select("word", *(F.lit(None).cast("long").alias(c) for c in ("place", "node", "rights", "n"))), 0
    starts, nodes, turns = huffman_paths(alone["n"].to_numpy())
    lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values)) for values in (nodes, turns)]
    tree = pa.table({"word": alone["word"], "place": np.arange(alone.num_rows), "nodes": lists[0], "turns": lists[1]})
    tree = materialize(neighbours.sparkSession.createDataFrame(tree))
    way = tree.select(F.col("word").alias("other"), F.explode(F.arrays_zip("nodes", "turns")).alias("step"))
    met = neighbours.where("other is not null").join(way, "other").groupBy("word", F.col("step.nodes").alias("node"))
    met = met.agg(F.sum(F.when(F.col("step.turns"), F.col("n")).otherwise(0)).alias("rights"), F.sum("n").alias("n"))
    return tree.select("word", "place").join(met, "word", "left").select("word", "place", "node", "rights", "n"), alone.num_rows


def fit_token_vectors(
    events: DataFrame,
    vector_size: int = VECTOR_SIZE,
    rounds: int = 100,
    seed: int = 1,
    separator: str = LABEL_SEPARATOR,
    task_choices: int = TASK_CHOICES,
) -> DataFrame:
    """word and vector (array of ``vector_size`` doubles) for every token text.

    Each task holds the vectors of its own words and their neighbour counts; after
    every gradient step the tasks add up what they found for the nodes of the tree.
    The result doesn't depend on the size of the log, its partitions or the number
    of tasks. Words without neighbours keep the small vector they start with.
    """
    choices, words = word_choices(materialize(neighbour_counts(events, separator)))
    choices = materialize(choices)
    size = choices.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    tasks, everything = task_number(events.sparkSession, size[0], task_choices), float(size[1])
    folder = work_path(events.sparkSession, "shared-sums")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sums_over(tasks, folder)
        rows = pa.Table.from_batches(batches, schema=ROWS).sort_by([("place", "ascending"), ("node", "ascending")])
        places, first, word = np.unique(rows["place"].to_numpy(), return_index=True, return_inverse=True)
        met = rows["node"].is_valid().to_numpy()
        word, node = word[met], rows["node"].drop_null().to_numpy()
        rights, n = (rows[name].drop_null().to_numpy() / everything for name in ("rights", "n"))
        vectors = np.stack([0.2 * draws(places, seed * vector_size + d) - 0.1 for d in range(vector_size)], axis=1)
        nodes = np.zeros((max(1, words - 1), vector_size))
        past = [np.full(vectors.shape, 1e-8), np.full(nodes.shape, 1e-8)]

        def summed(at: np.ndarray, terms: np.ndarray, like: np.ndarray) -> np.ndarray:
            terms = np.rint(terms / UNIT) * UNIT
            return np.stack([np.bincount(at, column, len(like)) for column in terms.T], axis=1)

        for _ in range(rounds):
            miss = rights - n / (1 + np.exp(-(vectors[word] * nodes[node]).sum(axis=1)))
            steps = summed(word, miss[:, None] * nodes[node], vectors), total(summed(node, miss[:, None] * vectors[word], nodes))
            for values, step, seen in zip((vectors, nodes), steps, past, strict=True):
                seen += step**2
                values += 0.1 * step / np.sqrt(seen)
        found = pa.ListArray.from_arrays(np.arange(len(places) + 1, dtype=np.int32) * vector_size, vectors.ravel())
        yield pa.RecordBatch.from_arrays([rows["word"].take(first).combine_chunks(), found], names=["word", "vector"])

    rows = choices.select("word", *(F.col(c).cast("long") for c in ("place", "node", "rights", "n"))).repartition(tasks, "word")
    return materialize(rows.mapInArrow(fit, "word string, vector array<double>", barrier=tasks > 1))


def stand_in_vectors(events: DataFrame, separator: str = LABEL_SEPARATOR) -> DataFrame:
    """A fixed vector per token: [token as a decimal number, 1], [0, 1] if not a plain number."""
    tokens = label_levels_words(events, separator).select("token").distinct()
    value = F.when(F.col("token").rlike(PLAIN_NUMBER), F.col("token").cast("double")).otherwise(F.lit(0.0))
    return tokens.select(F.col("token").alias("word"), F.array(value, F.lit(1.0)).alias("vector"))


def label_levels_words(events: DataFrame, separator: str = LABEL_SEPARATOR) -> DataFrame:
    return events.where(F.col("EVT_LBL").isNotNull()).select(
        KEY, F.explode(label_tokens(F.col("EVT_LBL"), separator)).alias("token")
    )


def _token_number(token):
    return F.when(token.rlike(PLAIN_NUMBER), token.cast("double")).otherwise(F.lit(0.0))


def event_vectors_stand_in(events: DataFrame, separator: str = LABEL_SEPARATOR) -> DataFrame:
    """USRID, EVT_LBL and vec = sum of stand-in token vectors, per labelled event."""
    tokens = label_tokens(F.col("EVT_LBL"), separator)
    total = F.aggregate(tokens, F.lit(0.0), lambda acc, t: acc + _token_number(t))
    return events.where(F.col("EVT_LBL").isNotNull()).select(
        KEY, "EVT_LBL", F.array(total, F.size(tokens).cast("double")).alias("vec")
    )


def pooled_vectors(
    counts: DataFrame, vectors: DataFrame, spine: DataFrame, size: int, prefix: str = "avg_vec_"
) -> DataFrame:
    """Mean of summed token vectors over each spine user's labelled events; 0 without any.

    ``counts`` is token_counts (USRID, level, token, n); ``vectors`` maps word to vector.
    """
    # A row per word, as few as the fit of the vectors itself takes, so that the counts are shuffled only as sums per user.
    weighted = counts.join(F.broadcast(vectors), F.col("token") == F.col("word"), "left")
    # Every labelled event has one token at level 0.
    sums = weighted.groupBy(KEY).agg(
        F.sum(F.when(F.col("level") == 0, F.col("n"))).alias("_events"),
        *[F.sum(F.col("n") * F.col("vector")[i]).alias(f"_s{i}") for i in range(size)],
    )
    per_user = sums.select(
        KEY, *[(F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) / F.col("_events")).alias(f"{prefix}{i}") for i in range(size)]
    )
    return spine.select(KEY).join(per_user, KEY, "left").fillna(0.0)


def faded_vectors(events: DataFrame, vectors: DataFrame, spine: DataFrame, size: int, half_lives: list[int], separator: str = LABEL_SEPARATOR) -> DataFrame:
    """USRID and, per half-life in days, ``faded_<days>``: the weighted mean of the user's event vectors; 0 without any.

    An event's weight halves with every half-life between it and the user's latest
    labelled event. Events are first summed per user, day and token, weighted by
    their time within the day; the days are then weighted among each other.
    """
    at, day = F.unix_seconds("OCC_TIM"), F.floor(F.unix_seconds("OCC_TIM") / DAY)
    # An entry without a token stands for the event itself.
    words = F.concat(label_tokens(F.col("EVT_LBL"), separator), F.array(F.lit(None).cast("string")))
    seen = events.where(F.col("EVT_LBL").isNotNull()).select(KEY, day.alias("_day"), (at / DAY - day - 1).alias("_time"), F.explode(words).alias("word"))
    daily = seen.groupBy(KEY, "_day", "word").agg(*(F.sum(F.pow(F.lit(2.0), F.col("_time") / h)).alias(f"_w{h}") for h in half_lives))
    age = F.max("_day").over(Window.partitionBy(KEY)) - F.col("_day")
    daily = daily.withColumn("_age", age).groupBy(KEY, "word").agg(*(F.sum(F.col(f"_w{h}") * F.pow(F.lit(2.0), -F.col("_age") / h)).alias(f"_w{h}") for h in half_lives))
    event = F.col("word").isNull()
    sums = [F.sum(F.when(event, F.col(f"_w{h}"))).alias(f"_n{h}") for h in half_lives]
    sums += [F.sum(F.col(f"_w{h}") * F.col("vector")[i]).alias(f"_s{h}_{i}") for h in half_lives for i in range(size)]
    users = spine.select(KEY).join(daily.join(vectors, "word", "left").groupBy(KEY).agg(*sums), KEY, "left")
    means = [F.array(*(F.coalesce(F.col(f"_s{h}_{i}") / F.col(f"_n{h}"), F.lit(0.0)) for i in range(size))).alias(f"faded_{h}") for h in half_lives]
    return users.select(KEY, *means)
