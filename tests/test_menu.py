"""Menu reach from stored summaries against exact counts, and quality by boosting rounds."""

from __future__ import annotations

import re

import pytest

from clickscore import sql
from clickscore.operators import menu
from clickscore.plans import features
from clickscore.sources.tables import TableSet

EXACT = """
, items AS (
    SELECT DISTINCT USRID, CAST(OCC_TIM AS DATE) AS day, array_to_string(string_split(EVT_LBL, '-')[1:n], '-') AS item
    FROM log, range(1, 4) levels(n) WHERE n <= len(string_split(EVT_LBL, '-'))
), days AS (SELECT DISTINCT item, day FROM items)
SELECT d.item, d.day, count(DISTINCT CASE WHEN i.day = d.day THEN USRID END),
       count(DISTINCT CASE WHEN i.day > d.day - 7 THEN USRID END), count(DISTINCT USRID)
FROM days d JOIN items i ON i.item = d.item AND i.day BETWEEN d.day - 29 AND d.day GROUP BY ALL
"""


def test_lift_splits_a_label_once_per_user(spark):
    # Made-up clicks: both users click one label several times.
    events = spark.createDataFrame([(1, "a-b"), (1, "a-b"), (1, "a-c"), (2, "a-b"), (2, "a-b"), (2, None)], "USRID long, EVT_LBL string")
    found = menu.buyer_lift(events, spark.createDataFrame([(1, 1), (2, 0)], "USRID long, FLAG int"))
    assert sorted((r["item"], r["users"], r["buyers"]) for r in found.collect()) == [("a", 2, 1), ("a-b", 2, 1), ("a-c", 1, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Generate explode[^$]*Aggregate \[USRID#\d+L, EVT_LBL#\d+\]", plan)
