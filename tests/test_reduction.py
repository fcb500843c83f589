"""Principal components against NumPy, including the closed-form inactive rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import TaskContext
from clickscore.operators import activity, reduction, tokens
from clickscore.plans import features
from clickscore.plans.features import FeatureInputs, FeatureParams
from clickscore.sources.tables import TableSet
from tests.fixtures import write_golden


def _sparse_df(spark, dense):
    rows = []
    for u, row in enumerate(dense):
        idx = [int(j) for j in np.nonzero(row)[0]]
        rows.append((u, idx, [float(row[j]) for j in idx]))
    return spark.createDataFrame(rows, "USRID long, idx array<int>, val array<double>")


def _numpy_pca(x, k):
    cov = np.cov(x, rowvar=False)
    w, v = np.linalg.eigh(cov)
    o = np.argsort(w)[::-1][:k]
    return x.mean(0), w[o], reduction.orient(v[:, o].T)


def test_centring_example(spark):
    dense = np.array([[1.0, 1.0], [2.0, 2.0], [3.0, 3.0]])
    fit = reduction.fit_pca(_sparse_df(spark, dense), 0, ["a", "b"], k=1)
    active = spark.createDataFrame([(u, True) for u in range(3)], "USRID long, _active boolean")
    values = {r["USRID"]: r["pca"][0] for r in reduction.project(fit, _sparse_df(spark, dense), active).collect()}
    assert [values[u] for u in range(3)] == pytest.approx([-np.sqrt(2), 0.0, np.sqrt(2)])
    assert fit.eigenvalues[0] / fit.total_variance == pytest.approx(1.0)


def test_matches_numpy_with_inactive_rows(spark):
    rng = np.random.default_rng(3)
    active = rng.poisson(0.7, size=(40, 12)).astype(float)
    inactive = 25
    full = np.vstack([active, -np.ones((inactive, 12))])
    mean, eig, comps = _numpy_pca(full, 5)
    fit = reduction.fit_pca(_sparse_df(spark, active), inactive, [f"c{i}" for i in range(12)], k=5)
    assert fit.mean == pytest.approx(mean)
    assert fit.eigenvalues == pytest.approx(eig, rel=1e-9)
    assert np.abs(fit.components - comps).max() < 1e-8
    assert fit.total_variance == pytest.approx(np.trace(np.cov(full, rowvar=False)))


def test_randomized_close_to_exact(spark):
    rng = np.random.default_rng(5)
    scales = np.linspace(3, 0.2, 30)
    active = np.abs(rng.normal(size=(200, 30)) * scales).round()
    exact = reduction.fit_pca(_sparse_df(spark, active), 50, [f"c{i}" for i in range(30)], k=8)
    approx = reduction.randomized_pca(_sparse_df(spark, active), 50, [f"c{i}" for i in range(30)], k=8, seed=1)
    assert approx.eigenvalues.sum() >= 0.98 * exact.eigenvalues.sum()
    assert np.abs(approx.eigenvalues[:5] - exact.eigenvalues[:5]).max() <= 0.05 * exact.eigenvalues[0]
    again = reduction.randomized_pca(_sparse_df(spark, active), 50, [f"c{i}" for i in range(30)], k=8, seed=1)
    assert np.array_equal(again.components, approx.components)


def test_too_few_users_is_an_error(spark):
    with pytest.raises(ValueError):
        reduction.fit_pca(_sparse_df(spark, np.eye(3)), 0, ["a", "b", "c"], k=5)


def test_covariance_takes_one_pass_over_the_rows(spark):
    dense = np.random.default_rng(4).poisson(0.5, size=(30, 6)).astype(float)
    dense[3] = 0
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = _sparse_df(spark, dense)
    gram, sums, users = reduction.gram_and_sum(rows.mapInArrow(count, rows.schema), 6)
    assert (gram == dense.T @ dense).all() and (sums == dense.sum(axis=0)).all() and users == 30
    assert seen.value == 30


def test_covariance_makes_a_matrix_for_every_core_at_most(spark, tmp_path):
    dense = np.random.default_rng(4).poisson(0.5, size=(60, 6)).astype(float)

    def note(batches):
        (tmp_path / str(TaskContext.get().taskAttemptId())).touch()
        yield from batches

    rows = _sparse_df(spark, dense).repartition(30)
    gram, _, users = reduction.gram_and_sum(rows.mapInArrow(note, rows.schema), 6)
    assert (gram == dense.T @ dense).all() and users == 60
    assert len(list(tmp_path.iterdir())) <= spark.sparkContext.defaultParallelism


def test_active_users_come_from_their_tokens_and_rows_without_a_label(spark, tmp_path, monkeypatch):
    # Made-up clicks: user 2 has no label, user 3 no valid time.
    rows = [(1, "a-b", "2018-03-01 00:00:00", 0), (2, None, "2018-03-01 00:00:00", 0), (3, "a", "2018-02-30 00:00:00", 0)]
    folder = write_golden(str(tmp_path), log_train=rows, log_test=rows[:1])
    monkeypatch.delattr(activity, "click_counts")
    assert sorted(r["USRID"] for r in FeatureInputs(spark, TableSet(folder)).active.collect()) == [1, 2]


def test_fit_and_projection_share_the_users_counts(spark, tmp_path, monkeypatch):
    # Made-up clicks: user 3 has a click without a label, user 4 none.
    rows = [(1, "a-b", "2018-03-01 00:00:00", 0), (1, "a-c", "2018-03-01 00:00:01", 0), (2, "a-c", "2018-03-01 00:00:00", 0), (3, None, "2018-03-01 00:00:00", 0)]
    folder = write_golden(str(tmp_path), log_train=rows[:3], log_test=rows[3:], labels=[(1, 0), (2, 1), (3, 0), (4, 0)])
    counted, once = [], tokens.sparse_rows
    monkeypatch.setattr(tokens, "sparse_rows", lambda *tables: counted.append(tables) or once(*tables))
    inputs = FeatureInputs(spark, TableSet(folder), FeatureParams(components=2))
    found = {r["USRID"]: r["pca"] for r in features.component_block(inputs).collect()}
    assert len(counted) == 1
    # Columns 0_a, 1_b and 1_c; users without clicks are rows of -1.
    x = np.array([{1: [2, 1, 1], 2: [1, 0, 1], 3: [0, 0, 0]}.get(user, [-1, -1, -1]) for user in sorted(found)], float)
    mean, _, components = _numpy_pca(x, 2)
    assert np.allclose([found[user] for user in sorted(found)], (x - mean) @ components.T)
