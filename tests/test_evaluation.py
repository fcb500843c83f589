"""ROC, exact and binned AUC, folds: fixed cases and brute-force checks."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from clickscore.operators import evaluation


def _brute_auc(pos, neg):
    pairs = [(1.0 if p > n else 0.5 if p == n else 0.0) for p, n in itertools.product(pos, neg)]
    return sum(pairs) / len(pairs)


def _scored(spark, pos, neg, groups=None):
    rows = [(i, 1, float(s), 0) for i, s in enumerate(pos)] + [(100 + i, 0, float(s), 0) for i, s in enumerate(neg)]
    return spark.createDataFrame(rows, "USRID long, FLAG int, score double, g int")


def test_auc_with_tie(spark):
    out = evaluation.roc_auc(_scored(spark, [0.9, 0.8, 0.4], [0.8, 0.3, 0.1])).first()
    assert (out["positives"], out["negatives"]) == (3, 3)
    assert out["auc"] == pytest.approx(7.5 / 9)


def test_roc_points(spark):
    pts = evaluation.roc_curve(_scored(spark, [0.9, 0.8, 0.4], [0.8, 0.3, 0.1])).collect()
    got = sorted((round(r["fpr"], 9), round(r["tpr"], 9)) for r in pts)
    want = [(0, 0), (0, 1 / 3), (1 / 3, 2 / 3), (1 / 3, 1), (2 / 3, 1), (1, 1)]
    # The tie at 0.8 is one point; the start row is (0, 0).
    assert got == sorted((round(a, 9), round(b, 9)) for a, b in want)


def test_auc_null_with_one_class(spark):
    assert evaluation.roc_auc(_scored(spark, [0.1, 0.2], [])).first()["auc"] is None


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_grouped_auc_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(3):
        for i in range(300):
            # Few distinct scores so ties are common; made-up scores for the test.
            rows.append((g * 1000 + i, int(rng.random() < 0.3), float(rng.integers(0, 40)), g))
    df = spark.createDataFrame(rows, "USRID long, FLAG int, score double, g int")
    got = {r["g"]: r["auc"] for r in evaluation.grouped_auc(df, "score", "FLAG", ["g"]).collect()}
    for g in range(3):
        pos = [r[2] for r in rows if r[3] == g and r[1] == 1]
        neg = [r[2] for r in rows if r[3] == g and r[1] == 0]
        assert got[g] == pytest.approx(_brute_auc(pos, neg), abs=1e-12)


def test_binned_auc_close_to_exact(spark):
    rng = np.random.default_rng(7)
    rows = [(i, int(rng.random() < 0.2), float(rng.normal()) + 0.0, 0) for i in range(5000)]
    rows = [(u, f, s + f * 0.8, g) for u, f, s, g in rows]
    df = spark.createDataFrame(rows, "USRID long, FLAG int, score double, g int")
    exact = evaluation.roc_auc(df).first()
    approx = evaluation.binned_auc(df).first()
    assert (approx["positives"], approx["negatives"]) == (exact["positives"], exact["negatives"])
    assert abs(approx["auc"] - exact["auc"]) <= 0.01


def test_stratified_folds_balanced_and_stable(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "USRID long, FLAG int")
    a = evaluation.stratified_folds(df).toPandas()
    b = evaluation.stratified_folds(df.repartition(13)).toPandas()
    assert len(a) == 2000 and a.USRID.is_unique
    for _, part in a.groupby("FLAG"):
        sizes = part.fold.value_counts()
        assert set(sizes.index) == set(range(5)) and sizes.max() - sizes.min() <= 1
    merged = a.merge(b, on="USRID")
    assert (merged.fold_x == merged.fold_y).all()
    # Shuffled: not simply USRID ranges.
    assert a.sort_values("USRID").fold.head(20).nunique() > 1


@pytest.mark.parametrize("users", [0, 7, 10, 1003])
def test_calibration_bins_hold_consecutive_users(spark, users):
    rng = np.random.default_rng(users)
    rows = [(i, int(rng.random() < 0.3), float(rng.integers(0, 5)) / 5) for i in range(users)]
    got = sorted(evaluation.calibration(spark.createDataFrame(rows, "USRID long, FLAG int, score double")).collect())
    want = [part for part in np.array_split(sorted((s, u, f) for u, f, s in rows), 10) if len(part)]
    assert [r["bin"] for r in got] == list(range(1, len(want) + 1))
    for r, part in zip(got, want, strict=True):
        assert (r["users"], r["buyers"]) == (len(part), part[:, 2].sum())
        assert (r["min_score"], r["max_score"]) == (part[0][0], part[-1][0])
        assert r["mean_score"] == pytest.approx(part[:, 0].mean()) and r["observed_rate"] == pytest.approx(part[:, 2].mean())


def test_drift_between_two_groups(spark):
    nan = float("nan")
    one = [[1.0, 0.0, 5.0], [2.0, 0.0, 5.0], [3.0, 1.0, 5.0], [4.0, 2.0, nan]]
    two = [[3.0, 0.0, 5.0], [4.0, 3.0, 5.0]]
    rows = [(True, x) for x in one] + [(False, x) for x in two]
    kinds = [("a", "continuous"), ("b", "discrete"), ("c", "continuous")]
    values = spark.createDataFrame(rows, "first boolean, features array<double>")
    got = {r["feature"]: r for r in evaluation.drift(values, kinds).collect()}
    assert (got["a"]["first_mean"], got["a"]["second_mean"], got["a"]["drift"]) == (2.5, 3.5, 0.5)
    assert got["b"]["drift"] == 0.5 and got["c"]["drift"] == 0.25
    alone = evaluation.drift(values.where("first"), kinds).collect()
    assert all(r["drift"] is None and r["second_mean"] is None for r in alone) and len(alone) == 3
