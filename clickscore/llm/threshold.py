"""Exact top-k inner products with the threshold algorithm over sorted per-dimension lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.vectors import Groups, best, build_index, finite, search_index

#: Depth of the first round of sorted access; it doubles from round to round.
FIRST_DEPTH = 64
#: Whole numbers up to here are exact in double precision.
EXACT = 2.0**53
LONG = np.iinfo(np.int64)


class SortedLists:
    """A shard's distinct whole-number vectors and, per dimension, their positions by ascending value."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.groups = Groups(ids, matrix)
        self.lists = np.ascontiguousarray(np.argsort(self.groups.matrix, axis=0, kind="stable").T.astype(np.int32))
        self.top = float(np.abs(self.groups.matrix.astype(float)).max())


def top_products(shard: SortedLists, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the vectors that can be among the query's ``k`` best, ties included.

    Each round reads the lists deeper from the end that the query's sign favours
    and scores what it meets. No unseen vector can beat the sum of the products
    at the current depth, so the search ends once the kth score exceeds it.
    """
    matrix = shard.groups.matrix
    n, dim = matrix.shape
    exact = shard.top * float(np.abs(query.astype(float)).max()) * dim < EXACT
    kind = np.float64 if exact else object
    weights = query.astype(kind)
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    seen = np.zeros(n, bool)
    at, score = np.empty(0, np.int64), np.empty(0, kind)
    before, depth = 0, FIRST_DEPTH
    while True:
        fresh = np.zeros(n, bool)
        if depth < n:
            fresh[shard.lists[up, n - depth : n - before]] = True
            fresh[shard.lists[down, before:depth]] = True
        else:
            fresh[:] = True
        fresh &= ~seen
        seen |= fresh
        new = np.flatnonzero(fresh)
        at = np.concatenate([at, new])
        score = np.concatenate([score, matrix[new].astype(kind) @ weights])
        if len(at) >= k:
            least = np.sort(score)[-k] if kind is object else np.partition(score, -k)[-k]
            at, score = at[score >= least], score[score >= least]
        if depth >= n:
            return at, score
        edge = [(up, matrix[shard.lists[up, n - depth], up]), (down, matrix[shard.lists[down, depth - 1], down])]
        bound = sum((weights[d] * v.astype(kind)).sum() for d, v in edge if len(d))
        if len(at) >= k and least > bound:
            return at, score
        before, depth = depth, 2 * depth


def search_lists(shard: SortedLists, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query, id, score) of each query's ``k`` best rows of one shard."""
    found = []
    for i, query in enumerate(queries):
        at, score = top_products(shard, query, k + 1)  # one more: the query's own row may be among them
        score = np.array([min(max(int(x), LONG.min), LONG.max) for x in score], np.int64) if score.dtype == object else score.astype(np.int64)
        found.append(best(*shard.groups.rows(np.full(len(at), i), at, score, query_ids, k), k))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """Exactly the ``k`` highest inner products for each query, both given as (id, vector).

    Components count as floor(scale * x). Null vectors and those with a null or
    non-finite component take no part, nor do rows of another vector length than
    the query's; a query never meets rows of its own id. Ties go to the smaller
    id, repeated ids count once, and empty tables give no rows. Components and
    scores beyond 64 bits are held at the limits of a long.

    Returns query_id, rank (from 1), vec_id, score (long).
    """

    def whole(df: DataFrame) -> DataFrame:
        vector = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
        return df.where(F.col("id").isNotNull() & finite(F.col("vector"))).select(F.col("id").cast("long"), vector.alias("vector"))

    index = build_index(whole(rows), SortedLists, "sorted-lists")
    return search_index(index, whole(queries), search_lists, k, "long")
