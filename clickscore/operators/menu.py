"""The menu that labels name: how many users each item reaches, and which items later buyers prefer.

A label counts for its first token, its first two and its first three, joined as
stored: ``226-267-1120`` for ``226``, ``226-267`` and itself. Deeper tokens are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscore.functions.labels import LABEL_SEPARATOR, label_tokens

KEY = "USRID"
LEVELS = 3
#: Base-2 logarithm of a sketch's size; estimates then err by about 1.6%.
SKETCH_SIZE = 12
#: Days, ending with the row's own, over which users are counted.
PERIODS = (1, 7, 30)


def label_items(label: Column) -> Column:
    """Every item that a label counts for."""
    tokens = label_tokens(label)
    depths = F.sequence(F.lit(1), F.least(F.size(tokens), F.lit(LEVELS)))
    return F.transform(depths, lambda n: F.array_join(F.slice(tokens, F.lit(1), n), LABEL_SEPARATOR))


def clicked_items(events: DataFrame) -> DataFrame:
    """USRID, day (UTC) and item for every item that a labelled event counts for."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("OCC_TIM") / 86_400).cast("int")).alias("day")
    return events.where(F.col("EVT_LBL").isNotNull()).select(KEY, day, F.explode(label_items(F.col("EVT_LBL"))).alias("item"))


def daily_users(events: DataFrame) -> DataFrame:
    """item, day and a sketch of the users who clicked it: small summaries that can be stored and merged."""
    return clicked_items(events).groupBy("item", "day").agg(F.hll_sketch_agg(KEY, SKETCH_SIZE).alias("users"))


def reach(summaries: list[DataFrame]) -> DataFrame:
    """item, day, users_1, users_7 and users_30 from the ``daily_users`` of one or more batches.

    Merging a batch a second time changes nothing. An item has as many rows as days
    on which it was clicked.
    """
    merged = reduce(DataFrame.unionByName, summaries).groupBy("item", "day").agg(F.hll_union_agg("users").alias("users"))
    number = F.unix_date("day")

    def users(days: int):
        until = Window.partitionBy("item").orderBy(number).rangeBetween(1 - days, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("users").over(until)).alias(f"users_{days}")

    return merged.select("item", "day", *map(users, PERIODS))


def buyer_lift(events: DataFrame, labelled: DataFrame) -> DataFrame:
    """How much more often buyers use an item than equally active users do.

    ``labelled`` holds USRID and FLAG. Users with 2^b to 2^(b+1) - 1 events form a band; a
    user is expected to buy as often as their band does.

    Returns item, users, buyers, expected_buyers and lift (null where none are expected).
    """
    bought = (F.col("FLAG") == 1).cast("long")
    active = events.groupBy(KEY).agg(F.count("*").alias("n")).join(labelled, KEY)
    active = active.select(KEY, bought.alias("bought"), (F.length(F.bin("n")) - 1).alias("band"))
    bands = active.groupBy("band").agg(F.avg("bought").alias("expected"))
    users = active.join(bands, "band").select(KEY, "bought", "expected")
    # Users click the same labels again and again, so each is split into its items once per user.
    labels = events.where(F.col("EVT_LBL").isNotNull()).select(KEY, "EVT_LBL").distinct()
    items = labels.select(KEY, F.explode(label_items(F.col("EVT_LBL"))).alias("item")).distinct()
    per_item = items.join(users, KEY).groupBy("item")
    found = per_item.agg(F.count("*").alias("users"), F.sum("bought").alias("buyers"), F.sum("expected").alias("expected_buyers"))
    return found.withColumn("lift", F.when(F.col("expected_buyers") > 0, F.col("buyers") / F.col("expected_buyers")))
