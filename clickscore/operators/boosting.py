"""Gradient-boosted trees with logistic loss over binned features.

Each round samples rows and columns, then grows one tree level by level: sums of
gradients and curvatures per node and bin give the best split of every node at
once. A tree is a complete binary tree stored in arrays, the root first.

The rows may lie in one task or be spread over several that add up their sums.
Gradients are rounded to a unit so small that their sums are exact, and rows are
sampled by their key, so the trees are the same however the rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

#: Curvature added to every leaf, which shrinks leaves of few rows.
SHRINKAGE = 1.0
#: Rows whose bins are summed at a time, and the cut number of a node that sends every row left.
CHUNK = 1 << 14
NO_CUT = 255


@dataclass
class Trees:
    """Fitted trees: feature and threshold per inner node (rows at or below go left), value per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        return self.staged(x, max(1, len(self.feature)))[-1]

    def staged(self, x: np.ndarray, every: int) -> list[np.ndarray]:
        """The probabilities that the first ``every`` trees give, then twice as many, and so on to all of them."""
        margin, rows, found = np.zeros(len(x)), np.arange(len(x)), []
        inner = self.feature.shape[1]
        for tree, (feature, threshold, value) in enumerate(zip(self.feature, self.threshold, self.value, strict=True), 1):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += value[node - inner]
            if tree % every == 0:
                found.append(1 / (1 + np.exp(-margin)))
        return found or [np.full(len(x), 0.5)]

    def leaf_counts(self, x: np.ndarray) -> np.ndarray:
        """How many rows of ``x`` reach each leaf of each tree."""
        inner, rows = self.feature.shape[1], np.arange(len(x))
        counts = np.zeros(self.value.shape, np.int64)
        for tree, (feature, threshold) in enumerate(zip(self.feature, self.threshold, strict=True)):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            counts[tree] = np.bincount(node - inner, minlength=inner + 1)
        return counts

    def node_values(self, counts: np.ndarray) -> np.ndarray:
        """Every node's mean leaf value over the rows behind ``counts`` (see ``leaf_counts``), the root first."""
        inner = self.feature.shape[1]
        value = np.concatenate([np.zeros(self.feature.shape), self.value], axis=1)
        rows = np.concatenate([np.zeros(self.feature.shape, np.int64), counts], axis=1)
        for node in range(inner - 1, -1, -1):
            left, right = 2 * node + 1, 2 * node + 2
            rows[:, node] = rows[:, left] + rows[:, right]
            share = rows[:, right] / np.maximum(rows[:, node], 1)
            value[:, node] = np.where(share == 1, value[:, right], value[:, left] + share * (value[:, right] - value[:, left]))
        return value

    def contributions(self, x: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Per row and feature, the changes in node value along the row's paths that the feature decides."""
        inner, rows, out = self.feature.shape[1], np.arange(len(x)), np.zeros(x.shape)
        for feature, threshold, value in zip(self.feature, self.threshold, values, strict=True):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                used = feature[node]
                child = 2 * node + 1 + (x[rows, used] > threshold[node])
                out[rows, used] += value[child] - value[node]
                node = child
        return out


def cut_points(x: np.ndarray, bins: int) -> list[np.ndarray]:
    """Per column, up to ``bins`` - 1 values that part its rows into bins of similar size."""
    shares = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(column, shares, method="lower")) for column in x.T]


def binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Each value's bin: how many of its column's cut points lie below it."""
    codes = np.empty(x.shape, np.uint8)
    for i, (cut, column) in enumerate(zip(cuts, x.T, strict=True)):
        codes[:, i] = np.searchsorted(cut, column)
    return codes


def draws(keys: np.ndarray, seed: int) -> np.ndarray:
    """A number in [0, 1) for each key, by key and seed alone."""
    mixed = keys.astype(np.uint64) + np.array([seed + 1], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(11)) / 2.0**53


def fit_trees(x: np.ndarray, y: np.ndarray, keys: np.ndarray, params, columns: np.ndarray | None = None) -> Trees:
    """Fit ``params.rounds`` trees to labels 0 and 1, using only ``columns`` where given."""
    cuts = cut_points(x, params.max_bins)
    return grow(binned(x, cuts), cuts, y, keys, params, columns)


def in_pairs(columns: np.ndarray, bins: int) -> np.ndarray:
    """One code for every two columns' bins; a last column without a partner is paired with itself."""
    pairs = np.empty((-(-len(columns) // 2), columns.shape[1]), np.uint16)
    for i, pair in enumerate(pairs):
        np.multiply(columns[2 * i], np.uint16(bins), out=pair)
        pair += columns[min(2 * i + 1, len(columns) - 1)]
    return pairs


def node_sums(columns: np.ndarray, pairs: np.ndarray, slopes: np.ndarray, rows: np.ndarray, node: np.ndarray, nodes: int, bins: int) -> np.ndarray:
    """Sums of both ``slopes`` over ``rows`` per node, column and bin; ``node`` holds the node of each of ``rows``.

    The many rows of a large node are summed by the bins of two columns at once (see
    ``in_pairs``), which takes half the passes; each column's sums are then those over
    its partner's bins. Nodes are summed one by one, so that the sums in use stay small.
    """
    found = np.empty((2, nodes, len(columns), bins))
    for i in range(nodes):
        own = rows[node == i]
        paired = 2 * len(own) > bins**2
        codes, cells = (pairs, bins**2) if paired else (columns, bins)
        sums = np.zeros((2, len(codes), cells))
        for at in range(0, len(own), CHUNK):
            part = own[at : at + CHUNK]
            weights = slopes.take(part, axis=1, mode="clip")
            for k, code in enumerate(codes):
                cell = code.take(part, mode="clip").astype(np.int64)
                for total_of, weight in zip(sums, weights, strict=True):
                    total_of[k] += np.bincount(cell, weight, cells)
        if paired:
            both = sums.reshape(2, len(codes), bins, bins)
            sums = np.stack([both.sum(axis=3), both.sum(axis=2)], axis=2).reshape(2, -1, bins)[:, : len(columns)]
        found[:, i] = sums
    return found


def grow(
    codes: np.ndarray,
    cuts: list[np.ndarray],
    y: np.ndarray,
    keys: np.ndarray,
    params,
    columns: np.ndarray | None = None,
    total: Callable[[np.ndarray], np.ndarray] = lambda sums: sums,
) -> Trees:
    """Fit trees to binned rows; ``total`` adds up an array over all tasks that hold a part of the rows.

    Below the root, only the lighter child of each node is summed. Sums are exact, so
    its sibling's are what remains of their parent's.
    """
    usable = np.arange(codes.shape[1]) if columns is None else columns
    n, depth, bins = len(codes), params.max_depth, params.max_bins
    everyone = int(total(np.array([float(n)]))[0])
    random, inner = np.random.default_rng(params.seed), 2**depth - 1
    feature = np.zeros((params.rounds, inner), np.int32)
    threshold = np.full((params.rounds, inner), np.inf)
    value = np.zeros((params.rounds, inner + 1))
    margin, by_column = np.zeros(n), np.ascontiguousarray(codes.T)
    unit = 2.0 ** (50 - everyone.bit_length())
    for tree in range(params.rounds if everyone else 0):
        chance = 1 / (1 + np.exp(-margin))
        slopes = np.rint(np.stack([chance - y, chance * (1 - chance)]) * unit) / unit
        rows = np.flatnonzero(draws(keys, params.seed * params.rounds + tree) < params.row_sample)
        picked = np.sort(random.permutation(usable)[: max(1, round(params.col_sample * len(usable)))])
        node, cut = np.zeros(n, np.min_scalar_type(2 * inner)), np.full(inner, NO_CUT)
        chosen = by_column[picked]
        pairs = in_pairs(chosen, bins)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            if level == 0:
                sums = total(node_sums(chosen, pairs, slopes, rows, node[rows], 1, bins))
            else:
                child = node[rows] - first
                light = np.flatnonzero(child % 2 == lighter[child // 2])
                part = total(node_sums(chosen, pairs, slopes, rows[light], child[light] // 2, width // 2, bins))
                pair = np.where(lighter[:, None, None, None] == np.arange(2)[:, None, None], part[:, :, None], (sums - part)[:, :, None])
                sums = pair.reshape(2, width, len(picked), bins)
            left_g, left_h = sums.cumsum(axis=3)
            sum_g, sum_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = left_g**2 / (left_h + SHRINKAGE) + (sum_g - left_g) ** 2 / (sum_h - left_h + SHRINKAGE) - sum_g**2 / (sum_h + SHRINKAGE)
            gain[(left_h < params.min_child_weight) | (sum_h - left_h < params.min_child_weight)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for i, at in enumerate(best.tolist()):
                column, place = int(picked[at // bins]), at % bins
                if gain[i].flat[at] > 1e-12 and place < len(cuts[column]):
                    feature[tree, first + i], threshold[tree, first + i], cut[first + i] = column, cuts[column][place], place
            # The child, 0 or 1, with the smaller curvature; a node without a cut has nothing on its right.
            best_h = left_h.reshape(width, -1)[np.arange(width), best]
            lighter = ((cut[first : first + width] == NO_CUT) | (2 * best_h >= sum_h[:, 0, 0])).astype(np.int64)
            right = np.zeros(n, bool)
            for i in range(first, first + width):
                if cut[i] != NO_CUT:
                    right |= (node == i) & (by_column[feature[tree, i]] > cut[i])
            node = 2 * node + 1 + right
        # The last level's sums hold those of the leaves; a node without a cut sends every row left.
        whole = cut[first:] == NO_CUT
        leaf_g, leaf_h = (
            np.stack([left := np.where(whole, every_row, part.reshape(width, -1)[np.arange(width), best]), every_row - left], axis=1).ravel()
            for part, every_row in ((left_g, sum_g[:, 0, 0]), (left_h, sum_h[:, 0, 0]))
        )
        value[tree] = -params.learning_rate * leaf_g / (leaf_h + SHRINKAGE)
        margin += value[tree, node - inner]
    return Trees(feature, threshold, value)
