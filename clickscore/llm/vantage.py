"""Nearest neighbours by cosine with a vantage-point tree in every shard.

On unit vectors the largest cosine is the smallest Euclidean distance, so the
triangle inequality bounds how near a subtree can come to a query: it cannot be
nearer than the gap between the query's distance to the vantage point and the
range of distances inside the subtree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.vectors import Groups, best, build_index, finite, search_index

LEAF = 256


class VantageTree:
    """A balanced vantage-point tree over a shard's distinct unit vectors.

    Nodes are stored in depth-first order as (first row, end row, vantage point,
    nearest and farthest distance in the inner and in the outer half, outer node);
    a leaf has no outer node (-1).
    """

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.groups = Groups(ids, matrix)
        self.norms = np.sqrt((self.groups.matrix**2).sum(axis=1))
        unit = self.groups.matrix / self.norms[:, None]
        self.order = np.arange(len(unit))
        self.nodes: list[tuple] = []
        self._split(unit, 0, len(unit))
        self.unit = unit[self.order]

    def _split(self, unit: np.ndarray, start: int, end: int) -> int:
        at = len(self.nodes)
        if end - start <= LEAF:
            self.nodes.append((start, end, None, None, -1))
            return at
        rows = self.order[start:end]
        point = unit[rows[len(rows) // 2]]
        distance = chord(unit[rows] @ point)
        nearest_first = np.argsort(distance, kind="stable")
        self.order[start:end], distance = rows[nearest_first], distance[nearest_first]
        half = (end - start) // 2
        reach = (distance[0], distance[half - 1], distance[half], distance[-1])
        self.nodes.append(())
        self._split(unit, start, start + half)
        outer = self._split(unit, start + half, end)
        self.nodes[at] = (start, end, point, reach, outer)
        return at


def chord(cosine: np.ndarray) -> np.ndarray:
    """Distance between unit vectors of a given cosine."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def search_tree(tree: VantageTree, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
    """(query, id, cosine) of each query's ``k`` nearest rows in one tree.

    A first descent to each query's own leaf sets a radius; the walk over the
    whole tree then skips a subtree when ``factor`` times its distance bound
    exceeds the radius. Factor 1 is exact; larger factors skip more.
    """
    norms = np.sqrt((queries**2).sum(axis=1))
    unit = queries / norms[:, None]
    floor = np.full(len(queries), -np.inf)  # cosine of the kth match so far
    found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    home = np.full(len(queries), -1)

    def scan(node: int, asking: np.ndarray) -> None:
        nonlocal found
        start, end = tree.nodes[node][:2]
        cosine = unit[asking] @ tree.unit[start:end].T
        least = floor[asking]
        if end - start > k + 1:
            least = np.maximum(least, np.partition(cosine, -k - 1, axis=1)[:, -k - 1])
        row, column = np.nonzero(cosine >= least[:, None] - 1e-9)
        query, group = asking[row], tree.order[start + column]
        # Row-wise sums of products give equal vectors equal scores, which a matrix product does not.
        score = (queries[query] * tree.groups.matrix[group]).sum(axis=1) / (norms[query] * tree.norms[group])
        new = tree.groups.rows(query, group, score, query_ids, k)
        found = best(*(np.concatenate(x) for x in zip(found, new, strict=True)), k)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
        last = np.searchsorted(found[0], full, "right") - 1
        floor[full] = found[2][last]

    def descend(node: int, asking: np.ndarray) -> None:
        _, _, point, reach, outer = tree.nodes[node]
        if outer < 0:
            home[asking] = node
            scan(node, asking)
            return
        inside = chord(unit[asking] @ point) <= (reach[1] + reach[2]) / 2
        for child, own in ((node + 1, asking[inside]), (outer, asking[~inside])):
            if len(own):
                descend(child, own)

    def walk(node: int, asking: np.ndarray) -> None:
        _, _, point, reach, outer = tree.nodes[node]
        if outer < 0:
            asking = asking[home[asking] != node]
            if len(asking):
                scan(node, asking)
            return
        distance = chord(unit[asking] @ point)
        for child, low, high in ((node + 1, *reach[:2]), (outer, *reach[2:])):
            bound = np.maximum(np.maximum(distance - high, low - distance), 0)
            near = factor * bound <= chord(floor[asking]) + 1e-7
            if near.any():
                walk(child, asking[near])

    everyone = np.arange(len(queries))
    descend(0, everyone)
    walk(0, everyone)
    return found


def nearest_by_cosine(rows: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.5) -> DataFrame:
    """The ``k`` rows of largest cosine for each query, both given as (id, vector).

    Every row is indexed. ``factor`` trades recall for speed (see ``search_tree``).
    Null, zero and non-finite vectors take no part, nor do rows of another vector
    length than the query's; a query never meets rows of its own id. Ties go to
    the smaller id, and repeated ids count once. Empty tables give no rows.

    Returns query_id, rank (from 1), vec_id, score (cosine in double precision).
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("vector").cast("array<double>")
        some = F.exists("vector", lambda x: x != 0)
        return df.where(F.col("id").isNotNull() & finite(F.col("vector")) & some).select(F.col("id").cast("long"), vector.alias("vector"))

    def search(tree: VantageTree, query_ids: np.ndarray, matrix: np.ndarray, k: int):
        return search_tree(tree, query_ids, matrix, k, factor)

    index = build_index(usable(rows), VantageTree, "vantage-trees")
    return search_index(index, usable(queries), search, k, "double")
