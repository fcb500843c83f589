"""The spine: every user who gets a feature row.

Labelled users (``train_flg``, FLAG 0 or 1) plus users to score
(``submit_sample``, FLAG -1; its placeholder score is dropped). A null or
out-of-range FLAG or a USRID listed twice stops the job; ``spine_problems``
lists such keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.sources.tables import LABEL_SCHEMA, LABEL_TABLE, SAMPLE_SCHEMA, SAMPLE_TABLE, TableSet

SCORE_FLAG = -1
SPINE_TABLES = (LABEL_TABLE, SAMPLE_TABLE)


def _to_score(spark: SparkSession, tables: TableSet) -> DataFrame:
    sample = tables.read(spark, SAMPLE_TABLE, SAMPLE_SCHEMA)
    return sample.select("USRID", F.lit(SCORE_FLAG).alias("FLAG"), F.lit(False).alias("_bad"))


def _stacked(spark: SparkSession, tables: TableSet, names: tuple[str, ...] = SPINE_TABLES) -> DataFrame:
    if names == (SAMPLE_TABLE,):
        return _to_score(spark, tables)
    flg = tables.read(spark, LABEL_TABLE, LABEL_SCHEMA).select(
        "USRID", "FLAG", (F.col("FLAG").isNull() | ~F.col("FLAG").isin(0, 1)).alias("_bad")
    )
    return flg if names == (LABEL_TABLE,) else flg.unionByName(_to_score(spark, tables))


def load_labels(spark: SparkSession, tables: TableSet, names: tuple[str, ...] = SPINE_TABLES) -> DataFrame:
    """USRID and FLAG (0, 1, or -1 to score), one row per spine user, checked lazily."""
    g = _stacked(spark, tables, names).groupBy("USRID").agg(
        F.count("*").alias("_n"), F.max("_bad").alias("_bad"), F.first("FLAG", ignorenulls=True).alias("FLAG")
    )
    problem = (
        F.when(F.col("_n") > 1, F.lit("is listed more than once"))
        .when(F.col("_bad"), F.lit("has a null or out-of-range FLAG"))
    )
    message = F.concat(F.lit("spine USRID "), F.col("USRID").cast("string"), F.lit(" "), problem)
    # The check sits in the key, which every job reads, whatever else it needs.
    key = F.when(problem.isNotNull(), F.raise_error(message).cast("long")).otherwise(F.col("USRID"))
    return g.select(key.alias("USRID"), F.col("FLAG").cast("int").alias("FLAG"))


def spine_problems(spark: SparkSession, tables: TableSet) -> DataFrame:
    """One row per offending USRID and problem ('repeated' or 'bad_flag') with occurrences."""
    s = _stacked(spark, tables)
    g = s.groupBy("USRID").agg(F.count("*").alias("_n"), F.sum(F.col("_bad").cast("long")).alias("_b"))
    repeated = g.where(F.col("_n") > 1).select("USRID", F.lit("repeated").alias("problem"), F.col("_n").alias("occurrences"))
    bad = g.where(F.col("_b") > 0).select("USRID", F.lit("bad_flag").alias("problem"), F.col("_b").alias("occurrences"))
    return repeated.unionByName(bad)


def split_sides(spine: DataFrame) -> DataFrame:
    """USRID, FLAG and side: 'train' for FLAG 0 or 1, 'score' for users to score."""
    side = F.when(F.col("FLAG") == SCORE_FLAG, F.lit("score")).otherwise(F.lit("train"))
    return spine.select("USRID", "FLAG", side.alias("side"))
