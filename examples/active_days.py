"""A feature block of one's own: on how many days each user was active.

Run with the repository on the Python path:

    table = features_with_active_days(spark, "/data/propensity")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.plans.blocks import Block
from clickscore.plans.features import BLOCKS, FeatureInputs, feature_store
from clickscore.sources.tables import TableSet


def active_days(inputs: FeatureInputs) -> DataFrame:
    """Distinct UTC dates among each spine user's valid log rows; 0 without any."""
    days = inputs.events.select("USRID", F.to_date("OCC_TIM").alias("day")).distinct()
    counts = days.groupBy("USRID").agg(F.count("*").alias("active_days"))
    return inputs.spine.select("USRID").join(counts, "USRID", "left").fillna(0)


def features_with_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """The standard feature table followed by ``active_days``."""
    own = Block("active_days", active_days, {"active_days": "continuous"})
    return feature_store(spark, TableSet(folder), blocks=(*BLOCKS, own))
