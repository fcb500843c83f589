"""The click log with parsed times, stored once and read by every step of a feature build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.functions.time import EVENT_TIME_SHAPE
from clickscore.session import work_path
from clickscore.sources import log as log_source
from clickscore.sources import store as stores
from clickscore.sources.tables import LOG_TABLES, TableSet


def stored_log(spark: SparkSession, tables: TableSet, names: tuple[str, ...] = LOG_TABLES) -> DataFrame:
    """``read_log`` from the store when complete and current, else parsed and stored in one pass.

    Rows with a valid time and quarantined ones lie in folders of their own, so
    reading one kind skips the other; the column ``valid`` holds 'true' or 'false'.
    Only quarantined rows keep their time as text.
    """
    params = {"table": "parsed_log", "time_rule": EVENT_TIME_SHAPE, "fmt": tables.fmt}
    key = stores.fingerprint(spark, [tables.path(n) for n in names], params)

    def build() -> DataFrame:
        valid = F.col("ts").isNotNull()
        log = log_source.read_log(spark, tables, names)
        return log.withColumn("OCC_TIM", F.when(~valid, F.col("OCC_TIM"))).withColumn("valid", valid.cast("string"))

    return stores.reuse_or_build(spark, work_path(spark, "parsed-log"), key, build, partition_by="valid")


def stored_events(spark: SparkSession, tables: TableSet, names: tuple[str, ...] = LOG_TABLES) -> DataFrame:
    """The stored log's rows with a valid time (see ``valid_events``)."""
    return log_source.valid_events(stored_log(spark, tables, names).where("valid = 'true'"))


def stored_quarantine(spark: SparkSession, tables: TableSet, names: tuple[str, ...] = LOG_TABLES) -> DataFrame:
    """The log's rows with a null or invalid time (see ``quarantine``), stored on their own: they are few, the log is not."""
    params = {"table": "quarantine", "time_rule": EVENT_TIME_SHAPE, "fmt": tables.fmt}
    key = stores.fingerprint(spark, [tables.path(n) for n in names], params)
    return stores.reuse_or_build(spark, work_path(spark, "quarantine"), key, lambda: log_source.quarantine(log_source.read_log(spark, tables, names)))
