"""Rank correlations against pandas, fading vectors against a loop, and forecasts that don't see the future."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from clickscore.operators import correlation, embedding, evaluation
from clickscore.operators.model import BoostingParams
from clickscore.plans import features, forecast
from clickscore.plans.features import FeatureInputs
from clickscore.sources.tables import TableSet
from tests.fixtures import LOG_TEST, LOG_TRAIN, write_golden


def correlations(spark, x):
    names = [f"f{i}" for i in range(x.shape[1])]
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "USRID long, features array<double>")
    return {(r[0], r[1]): r[2] for r in correlation.rank_correlations(rows, names, "USRID").collect()}


def test_rank_correlations_equal_pandas(spark):
    assert correlations(spark, np.array([[1.0, 10], [2, 20], [2, 30], [4, 40]]))["f0", "f1"] == pytest.approx(0.948683, abs=1e-6)
    random = np.random.default_rng(2)
    x = random.normal(size=(500, 6)).round(1)
    x[:, 1] = np.exp(x[:, 0])
    x[:200, 2], x[300:330, 3], x[:, 5] = 0.0, np.nan, 7.0
    x[:50, 2] = -0.0
    got = correlations(spark, x)
    want = pd.DataFrame(np.where(np.isnan(x), np.inf, x)).rank().corr().to_numpy()
    assert len(got) == 15 and got["f0", "f1"] == 1
    for (a, b), value in got.items():
        expected = want[int(a[1]), int(b[1])]
        assert value is None if np.isnan(expected) else value == pytest.approx(expected, abs=1e-11)


def test_faded_vectors_equal_a_loop(spark, tmp_path):
    inputs = FeatureInputs(spark, TableSet(write_golden(str(tmp_path / "data"))))
    vectors = embedding.stand_in_vectors(inputs.events)
    got = {r["USRID"]: r for r in embedding.faded_vectors(inputs.events, vectors, inputs.spine, 2, [1, 30]).collect()}
    by_user = defaultdict(list)
    for user, label, time, _ in LOG_TRAIN + LOG_TEST:
        by_user[user].append((pd.Timestamp(time), sum(map(int, label.split("-")))))
    for user in range(1, 7):
        for half_life in (1, 30):
            ages = [(max(by_user[user])[0] - t) / pd.Timedelta(days=1) for t, _ in by_user[user]]
            weights = [0.5 ** (age / half_life) for age in ages]
            mean = np.average([v for _, v in by_user[user]], weights=weights) if weights else 0
            assert got[user][f"faded_{half_life}"] == pytest.approx([mean, 3.0 if weights else 0], rel=1e-12)


def test_later_events_never_change_the_tested_forecast(spark, data_root):
    params = BoostingParams(rounds=60, learning_rate=0.1)
    inputs = FeatureInputs(spark, TableSet(str(data_root / "sf0.01")))
    whole = forecast.return_forecast(inputs, params).toPandas().set_index("USRID").sort_index()
    assert len(whole) == inputs.spine.count() and whole.notna().all().all()
    cut = FeatureInputs(spark, inputs.tables)
    late = F.col("OCC_TIM") >= F.lit("2018-03-25").cast("timestamp")
    # Of the last week only its last second stays, by one user outside the spine.
    mark = inputs.events.limit(1).withColumns({"USRID": F.lit(-1).cast("long"), "OCC_TIM": F.lit("2018-03-31 23:59:59").cast("timestamp")})
    cut.events = inputs.events.where(~late).unionByName(mark)
    early = forecast.return_forecast(cut, params).toPandas().set_index("USRID").sort_index()
    assert (early["test_score"] == whole["test_score"]).all() and early["returned"].sum() == 0 < whole["returned"].sum()
    scored = spark.createDataFrame(whole.reset_index()[["returned", "test_score"]])
    assert evaluation.grouped_auc(scored, "test_score", "returned").first()["auc"] > 0.7
