"""Label tokens: levels, per-user counts, the vocabulary and the count matrix.

A label ``a-b-c`` yields tokens at levels 0, 1, 2. Counts are kept long, one
row per (USRID, level, token), and widened only where a model needs a matrix.
The vocabulary - every (level, token) of the valid log named ``<level>_<token>``
and positioned by level then token in code-point order - is the fitted state
shared by the count matrix and the principal components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscore.functions.labels import LABEL_SEPARATOR, label_tokens
from clickscore.operators.evaluation import placed

KEY = "USRID"
COUNT_KEYS = (KEY, "level", "token")
MAX_VOCABULARY = 5000


def label_levels(events: DataFrame, separator: str = LABEL_SEPARATOR) -> DataFrame:
    """One row per (event, position): USRID, level (0-based) and token as stored."""
    return events.where(F.col("EVT_LBL").isNotNull()).select(
        KEY, F.posexplode(label_tokens(F.col("EVT_LBL"), separator)).alias("level", "token")
    ).select(KEY, F.col("level").cast("int").alias("level"), "token")


def token_counts(events: DataFrame, separator: str = LABEL_SEPARATOR) -> DataFrame:
    """n per (USRID, level, token); each repeated row and repeated token counted.

    Events are first counted per user and label, and every label is split once per
    user. A user's labels meet in one task, so their tokens aren't shuffled again.
    """
    labels = events.where(F.col("EVT_LBL").isNotNull()).groupBy(KEY, "EVT_LBL").agg(F.count("*").alias("n")).repartition(KEY)
    pieces = labels.select(KEY, F.posexplode(label_tokens(F.col("EVT_LBL"), separator)).alias("level", "token"), "n")
    return pieces.groupBy(KEY, F.col("level").cast("int").alias("level"), "token").agg(F.sum("n").alias("n"))


def merge_counts(*batches: DataFrame) -> DataFrame:
    """Sum per-batch count tables by key; a key absent from a batch counts 0."""
    stacked = batches[0]
    for b in batches[1:]:
        stacked = stacked.unionByName(b)
    return stacked.groupBy(*COUNT_KEYS).agg(F.sum("n").cast("long").alias("n"))


def vocabulary(counts: DataFrame) -> DataFrame:
    """level, token, name, position, users, events for every (level, token)."""
    per_token = counts.groupBy("level", "token").agg(
        F.count("*").alias("users"), F.sum("n").cast("long").alias("events")
    )
    return placed(per_token, "level", "token").select(
        "level",
        "token",
        F.concat_ws("_", F.col("level").cast("string"), F.col("token")).alias("name"),
        F.col("_place").cast("int").alias("position"),
        "users",
        "events",
    )


def vocabulary_names(vocab: DataFrame, limit: int = MAX_VOCABULARY) -> list[str]:
    """Column names in position order; a vocabulary above ``limit`` entries is an error."""
    rows = vocab.select("position", "name").orderBy("position").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"the token vocabulary has more than {limit} entries")
    return [r["name"] for r in rows]


def indexed_counts(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Counts with the vocabulary position of their (level, token): USRID, position, n."""
    # The vocabulary is bounded (MAX_VOCABULARY rows), so it is broadcast.
    return counts.join(F.broadcast(vocab.select("level", "token", "position")), ["level", "token"]).select(
        KEY, "position", "n"
    )


def sparse_rows(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per user with counts: USRID, idx (positions, ascending) and val (counts)."""
    pairs = indexed_counts(counts, vocab)
    g = pairs.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("position", "n"))).alias("_e"))
    return g.select(KEY, F.col("_e.position").alias("idx"), F.col("_e.n").cast("array<double>").alias("val"))


def token_matrix(
    counts: DataFrame, vocab: DataFrame, spine: DataFrame, active: DataFrame, names: list[str] | None = None
) -> DataFrame:
    """USRID plus one bigint column per vocabulary entry, for every spine user.

    ``active`` lists users with valid rows (USRID). Their missing tokens are 0;
    spine users without valid rows get -1 in every column. Each user's counts
    travel as one sparse row (positions, counts) and are widened in Arrow
    batches, costing O(non-zero entries) per user rather than one lookup per
    column.
    """
    names = names if names is not None else vocabulary_names(vocab)
    d = len(names)
    sparse = sparse_rows(counts, vocab)
    flagged = active.select(KEY).distinct().withColumn("_active", F.lit(True))
    users = spine.select(KEY).join(flagged, KEY, "left").join(sparse, KEY, "left")
    key = KEY

    def widen(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            block = np.zeros((len(pdf), d), dtype=np.int64)
            for i, (on, idx, val) in enumerate(zip(pdf["_active"], pdf["idx"], pdf["val"])):
                if on is not True:
                    block[i, :] = -1
                elif idx is not None and len(idx):
                    block[i, np.asarray(idx, dtype=int)] = np.asarray(val).astype(np.int64)
            out = pd.DataFrame(block, columns=names)
            out.insert(0, key, pdf[key].values)
            yield out

    schema = T.StructType([T.StructField(KEY, T.LongType())] + [T.StructField(n, T.LongType()) for n in names])
    return users.select(KEY, "_active", "idx", "val").mapInPandas(widen, schema)
