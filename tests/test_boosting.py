"""Boosted trees: the same however the rows are spread over tasks, and right about NaN."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clickscore.operators import boosting, model
from clickscore.operators.model import BoostingParams
from clickscore.operators.shared_sums import task_number

SMALL = BoostingParams(rounds=12, min_child_weight=2.0, learning_rate=0.2)


def made_up(spark, n=900):
    random = np.random.default_rng(5)
    x = random.normal(size=(n, 6)).round(1)
    x[::17, 2] = np.nan
    y = (x[:, 0] + x[:, 1] > 0.5).astype(int)
    rows = [(i * 7 % n, int(y[i]), x[i].tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "USRID long, FLAG int, features array<double>")


def test_spread_fit_gives_the_trees_of_one_task(spark):
    frame = made_up(spark)
    rows = model.training_rows(frame, 10**6)
    cuts = model.shared_cuts(frame, SMALL.max_bins)
    one = boosting.grow(boosting.binned(rows.x, cuts), cuts, rows.y, rows.keys, SMALL)
    for rows_per_task in (1000, 250):
        many = model.fit_spread(frame, SMALL, rows_per_task)
        for name in ("feature", "threshold", "value"):
            assert np.array_equal(getattr(one, name), getattr(many, name))
    assert (one.threshold < np.inf).any()


def test_a_single_fit_uses_free_cores_and_gives_the_same_trees(spark):
    rows = model.training_rows(made_up(spark).withColumn("fold", F.col("USRID") % 3), 10**6)
    fits = [(SMALL, 1, None), (SMALL, None, np.array([0, 2, 4]))]
    for one, many in zip(model.fit_models(spark, rows, fits), model.fit_models(spark, rows, fits, rows_per_task=250), strict=True):
        assert all(np.array_equal(getattr(one, name), getattr(many, name)) for name in ("feature", "threshold", "value"))


def test_no_labelled_user_is_left_out_of_a_large_fit(spark):
    frame = made_up(spark)
    limited = BoostingParams(rounds=3, min_child_weight=2.0, max_rows=100)
    fitted = model.fit(frame, limited)
    # With half the users added again under new keys, the leaves must change.
    more = frame.union(frame.where("USRID % 2 = 0").withColumn("USRID", F.col("USRID") + 10_000))
    assert not np.array_equal(fitted.value, model.fit(more, limited).value)


def test_nan_counts_as_the_largest_value(spark):
    # Made up: buyers are exactly the users whose attribute is NaN.
    rows = [(i, int(i % 3 == 0), [float("nan") if i % 3 == 0 else float(i % 5)]) for i in range(300)]
    frame = spark.createDataFrame(rows, "USRID long, FLAG int, features array<double>")
    scores = model.purchase_probability(model.fit(frame, SMALL), frame).collect()
    assert min(r["score"] for r in scores if r["FLAG"]) > max(r["score"] for r in scores if not r["FLAG"])


def test_sums_by_pairs_of_columns_equal_plain_ones():
    random, bins = np.random.default_rng(6), 4
    columns = random.integers(0, bins, (3, 500)).astype(np.uint8)
    slopes, node, rows = random.integers(0, 9, (2, 500)).astype(float), random.integers(0, 2, 400), np.arange(100, 500)
    found = boosting.node_sums(columns, boosting.in_pairs(columns, bins), slopes, rows, node, 2, bins)
    for i, column in enumerate(columns):
        for slope, sums in zip(slopes, found, strict=True):
            assert (sums[:, i].ravel() == np.bincount(node * bins + column[rows], slope[rows], 2 * bins)).all()


def test_nodes_are_summed_one_by_one(monkeypatch):
    random, bins, cells, count = np.random.default_rng(8), 4, [], np.bincount
    columns = random.integers(0, bins, (5, 900)).astype(np.uint8)
    slopes, node, rows = random.integers(0, 9, (2, 900)).astype(float), np.repeat([0, 2, 3], [700, 197, 3]), np.arange(900)
    monkeypatch.setattr(np, "bincount", lambda codes, weights, least: cells.append(least) or count(codes, weights, least))
    found = boosting.node_sums(columns, boosting.in_pairs(columns, bins), slopes, rows, node, 4, bins)
    plain = [[count(node * bins + column, slope, 4 * bins).reshape(4, bins) for column in columns] for slope in slopes]
    assert (found == np.array(plain).swapaxes(1, 2)).all()
    assert set(cells) == {bins, bins**2}  # however many nodes there are


def test_fits_side_by_side_share_the_cores(spark):
    assert [task_number(spark, 10**9, 1000, beside) for beside in (1, 4, 99)] == [8, 2, 1]
