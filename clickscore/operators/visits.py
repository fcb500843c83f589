"""Visits: a user's clicks up to the next pause of more than half an hour.

Clicks are put in order within a user's day and cut there into pieces of visits, so the
log is shuffled once and a user with a large share of it is spread over as many tasks as
days. Only pieces near midnight can belong together, so only they keep their labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "USRID"
PAUSE = 1800
DAY = 86_400


def user_visits(events: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per visit: a user's rows in time order without a pause of more than ``pause`` seconds.

    Ties in time stand by arrival. Returns USRID, visit (from 1), start_time, end_time, clicks,
    distinct_labels, first_label and last_label.
    """
    rows = events.select(KEY, "EVT_LBL", "seq", F.unix_seconds("OCC_TIM").alias("_t")).withColumn("_day", F.floor(F.col("_t") / DAY))
    in_day = Window.partitionBy(KEY, "_day").orderBy("_t", "seq")
    rows = rows.withColumn("_pause", (F.col("_t") - F.lag("_t").over(in_day) > pause).cast("int"))
    pieces = rows.withColumn("_piece", F.coalesce(F.sum("_pause").over(in_day), F.lit(0))).groupBy(KEY, "_day", "_piece").agg(
        F.min("_t").alias("_start"),
        F.max("_t").alias("_end"),
        F.count("*").alias("_clicks"),
        F.collect_set("EVT_LBL").alias("_labels"),  # at most the items of the menu
        F.min_by("EVT_LBL", F.struct("_t", "seq")).alias("_first"),
        F.max_by("EVT_LBL", F.struct("_t", "seq")).alias("_last"),
    )
    near_midnight = (F.col("_start") - F.col("_day") * DAY <= pause) | ((F.col("_day") + 1) * DAY - F.col("_end") <= pause)
    pieces = pieces.withColumn("_distinct", F.size("_labels")).withColumn("_labels", F.when(near_midnight, F.col("_labels")))
    of_user = Window.partitionBy(KEY).orderBy("_start")
    pieces = pieces.withColumn("_opens", F.coalesce(F.col("_start") - F.lag("_end").over(of_user) > pause, F.lit(True)).cast("long"))
    together = F.size(F.array_distinct(F.flatten(F.collect_list("_labels"))))
    return pieces.withColumn("visit", F.sum("_opens").over(of_user)).groupBy(KEY, "visit").agg(
        F.timestamp_seconds(F.min("_start")).alias("start_time"),
        F.timestamp_seconds(F.max("_end")).alias("end_time"),
        F.sum("_clicks").alias("clicks"),
        F.when(F.count("*") > 1, together).otherwise(F.max("_distinct")).cast("long").alias("distinct_labels"),
        F.min_by("_first", "_start").alias("first_label"),
        F.max_by("_last", "_start").alias("last_label"),
    )
