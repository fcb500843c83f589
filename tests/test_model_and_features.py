"""Feature table layout, learned embeddings and the boosted-tree model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from clickscore.operators import embedding, model
from clickscore.operators.boosting import Trees
from clickscore.operators.model import BoostingParams
from clickscore.plans import blocks, features
from clickscore.sources.tables import TableSet
from examples.active_days import features_with_active_days

# Few rounds keep the test quick; the job defaults stay at 800.
QUICK = BoostingParams(rounds=10, min_child_weight=2.0)


def test_a_block_of_ones_own_joins_the_table(spark, sf0001):
    table = features_with_active_days(spark, sf0001)
    assert blocks.kinds_from_schema(table)[-1] == ("active_days", "continuous")
    assert table.where("active_days > user_click_times or (active_days = 0) <> (user_click_times = 0)").isEmpty()
    standard = features.feature_store(spark, TableSet(sf0001))
    same = ["USRID", "FLAG", "profile", "EVT_LBL_set_len", "next_time_mean", "avg_vec"]
    assert sorted(table.select(same).collect()) == sorted(standard.select(same).collect())


def test_a_faulty_block_is_named(spark, sf0001):
    inputs = features.FeatureInputs(spark, TableSet(sf0001))
    kinds = {"extra": "continuous"}
    rows = inputs.spine.select("USRID", F.lit(1).alias("extra"))
    missing = blocks.Block("few", lambda _: rows.where("USRID % 2 = 0"), kinds)
    with pytest.raises(Exception, match="few misses user"):
        blocks.assemble((missing,), inputs).collect()
    repeated = blocks.Block("twice", lambda _: rows.union(rows), kinds)
    with pytest.raises(Exception, match="twice repeats user"):
        blocks.assemble((repeated,), inputs).collect()
    whole = blocks.Block("whole", lambda _: rows, kinds)
    with pytest.raises(ValueError, match="again uses column names a second time"):
        blocks.assemble((whole, blocks.Block("again", lambda _: rows, kinds)), inputs)


def test_reasons_of_one_split(spark):
    trees = Trees(np.array([[0]], np.int32), np.array([[0.5]]), np.array([[-0.2, 0.6]]))
    frame = spark.createDataFrame([(i, 0, [float(i == 3), 7.0]) for i in range(4)], "USRID long, FLAG int, features array<double>")
    got = {r["USRID"]: r for r in model.explain(trees, frame, frame).collect()}
    assert got[0]["base"] == pytest.approx(0)
    assert got[0]["contributions"] == pytest.approx([-0.2, 0]) and got[3]["contributions"] == pytest.approx([0.6, 0])


def test_token_embeddings_do_not_depend_on_partitions(spark, sf0001):
    events = features.FeatureInputs(spark, TableSet(sf0001)).events
    one = {r["word"]: r["vector"] for r in embedding.fit_token_vectors(events.repartition(1)).collect()}
    many = {r["word"]: r["vector"] for r in embedding.fit_token_vectors(events.repartition(7)).collect()}
    assert one == many
