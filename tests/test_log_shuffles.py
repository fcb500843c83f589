"""Jobs over the whole log shuffle its rows once and store no more than they return."""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow.parquet as pq
from clickscore.operators import activity, embedding, tokens, visits
from clickscore.sources.log import EVENT_SCHEMA


def made_up_events(spark):
    """One user's made-up clicks around midnight, with equal times and a null label."""
    times = [(1, 23, 50), (1, 23, 55), (2, 0, 5), (2, 0, 5), (2, 0, 40), (2, 9, 0)]
    labels = ["a", "b", "a", "c", "d", None]
    return spark.createDataFrame([(7, e, datetime(2018, 3, *t), 0, i) for i, (t, e) in enumerate(zip(times, labels, strict=True))], EVENT_SCHEMA)


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_visit_goes_on_past_midnight(spark):
    found = visits.user_visits(made_up_events(spark))
    rows = [(r["visit"], r["clicks"], r["distinct_labels"], r["first_label"], r["last_label"]) for r in found.orderBy("visit").collect()]
    assert rows == [(1, 4, 3, "a", "c"), (2, 1, 1, "d", "d"), (3, 1, 0, None, None)]
    assert exchanges(visits.user_visits(made_up_events(spark))) == 2


def test_gaps_go_on_past_midnight(spark):
    found = activity.event_gaps(made_up_events(spark))
    assert sorted(found.collect(), key=lambda r: (r["OCC_TIM"], r["EVT_LBL"] or ""))[1]["next_gap"] == 600
    assert sorted(r["next_gap"] for r in found.collect() if r["next_gap"] is not None) == [0, 300, 600, 2100, 30000]
    assert exchanges(activity.event_gaps(made_up_events(spark))) <= 4


def test_labels_are_split_once_per_user_after_the_shuffle(spark):
    counts = tokens.token_counts(made_up_events(spark))
    assert sorted((r["level"], r["token"], r["n"]) for r in counts.collect()) == [(0, "a", 2), (0, "b", 1), (0, "c", 1), (0, "d", 1)]
    plan = tokens.token_counts(made_up_events(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")  # the last step comes first


def test_pooling_shuffles_sums_and_not_the_counts(spark):
    counts = spark.createDataFrame([(7, 0, "a", 2), (7, 1, "a", 1), (7, 1, "b", 1), (8, 0, "new", 4)], "USRID long, level int, token string, n long")
    vectors = spark.createDataFrame([("a", [1.0, 0.5]), ("b", [4.0, 0.0])], "word string, vector array<double>")
    spine = spark.createDataFrame([(7, 1), (8, 0), (9, 0)], "USRID long, FLAG int")
    pooled = embedding.pooled_vectors(counts, vectors, spine, 2)
    assert sorted(tuple(r) for r in pooled.collect()) == [(7, 3.5, 0.75), (8, 0.0, 0.0), (9, 0.0, 0.0)]
    assert not re.search(r"hashpartitioning\([^)]*(token|word)", embedding.pooled_vectors(counts, vectors, spine, 2)._jdf.queryExecution().executedPlan().toString())
