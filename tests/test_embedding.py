"""Token vectors: the tree behind them, independence of partitions and tasks, and what they learn."""

from __future__ import annotations

import heapq

import numpy as np

from clickscore.operators import embedding


def events(spark, labels):
    return spark.createDataFrame([(i, label) for i, label in enumerate(labels)], "USRID long, EVT_LBL string")


def vectors(df):
    return {r["word"]: r["vector"] for r in df.collect()}


def test_huffman_tree_is_as_short_as_can_be():
    random = np.random.default_rng(2)
    for words in (1, 2, 3, 50, 400):
        counts = random.integers(1, 1000, words) ** 2
        starts, nodes, turns = embedding.huffman_paths(counts)
        heap, cost = counts.tolist(), 0
        heapq.heapify(heap)
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            cost += both
            heapq.heappush(heap, both)
        assert (np.diff(starts) * counts).sum() == cost
        ways = {tuple(zip(nodes[a:b].tolist(), turns[a:b].tolist())) for a, b in zip(starts, starts[1:])}
        assert len(ways) == words and len(set(nodes.tolist())) == words - 1


def test_vectors_do_not_depend_on_partitions_or_tasks(spark):
    labels = [f"{i % 7}-{i % 11 + 20}-{i % 13 + 40}" for i in range(500)] + [None, "alone", "", "1--1"]
    one = vectors(embedding.fit_token_vectors(events(spark, labels).repartition(1), rounds=30))
    many = vectors(embedding.fit_token_vectors(events(spark, labels).repartition(5), rounds=30, task_choices=200))
    assert one == many and set(one) == {t for label in labels if label is not None for t in label.split("-")}
    assert vectors(embedding.fit_token_vectors(events(spark, [None]))) == {}


def test_words_with_the_same_neighbours_come_close(spark):
    # Made up: a1 and a2 stand beside x words only, b1 and b2 beside y words only.
    labels = [f"{side}{i % 2 + 1}-{other}{i % 5}" for i in range(1000) for side, other in (("a", "x"), ("b", "y"))]
    found = {w: np.array(v) / np.linalg.norm(v) for w, v in vectors(embedding.fit_token_vectors(events(spark, labels))).items()}
    assert found["a1"] @ found["a2"] > 0.9 > 0.5 > found["a1"] @ found["b1"]
