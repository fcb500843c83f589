"""Rank correlation of every pair of features.

Boosted trees see only the order of a feature's values, so two features whose
ranks agree are of no more use than one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.operators.evaluation import descending_totals

#: Decimals of a correlation; further ones depend on the order of sums.
DECIMALS = 12


def centred_ranks(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and ``ranks``: each feature's rank in the row, from -1 to 1, in the order of the ``features`` array.

    Equal values share the mean of their ranks, NaN ranks highest and the ranks of
    each feature have mean 0. Only distinct values are put in order.
    """
    values = rows.select(key, F.posexplode("features").alias("at", "value"))
    counts = values.groupBy("at", "value").agg(F.count("*").alias("n"))
    totals, _ = descending_totals(counts, ["at"], "value", ["n"])
    # Rows below less rows above; dividing whole numbers last keeps equal ranks equal.
    rank = (F.col("tot_n") - 2 * F.col("cum_n") + F.col("n")) / F.col("tot_n")
    ranked = values.join(totals.select("at", "value", rank.alias("rank")), ["at", "value"])
    sorted_ranks = F.array_sort(F.collect_list(F.struct("at", "rank")))  # as many as there are features
    return ranked.groupBy(key).agg(sorted_ranks["rank"].alias("ranks"))


def rank_correlations(rows: DataFrame, names: list[str], key: str) -> DataFrame:
    """feature_a, feature_b and correlation for every pair of the features ``names`` in ``rows`` (key, features).

    Null for a feature that has the same value everywhere. Keys are unique, and
    features have no nulls. An empty table gives every pair with null.
    """
    width = len(names)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, width)
            total += x.T @ x
        a, b = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b])], names=["a", "b", "product"])

    products = centred_ranks(rows, key).select("ranks").mapInArrow(multiply, "a long, b long, product double")
    found = np.zeros((width, width))
    for row in products.groupBy("a", "b").agg(F.sum("product").alias("product")).collect():  # a row per pair of features
        found[row["a"], row["b"]] = row["product"]
    spread = np.sqrt(np.diag(found))
    pairs = [(a, b, spread[a] * spread[b]) for a in range(width) for b in range(a + 1, width)]
    out = [(names[a], names[b], round(float(found[a, b] / scale), DECIMALS) if scale > 0 else None) for a, b, scale in pairs]
    return rows.sparkSession.createDataFrame(out, "feature_a string, feature_b string, correlation double")
