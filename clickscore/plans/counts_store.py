"""Token counts kept in a store, reused only when complete and built from the same inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscore.functions.time import EVENT_TIME_SHAPE
from clickscore.operators import tokens
from clickscore.session import work_path
from clickscore.sources import log as log_source
from clickscore.sources import store as stores
from clickscore.sources.tables import LOG_TABLES, TableSet


def cached_token_counts(
    spark: SparkSession,
    tables: TableSet,
    separator: str = "-",
    rebuild: bool = False,
    events: DataFrame | None = None,
    names: tuple[str, ...] = LOG_TABLES,
) -> DataFrame:
    """token_counts over the valid log, from the store when complete and current.

    ``events`` are the log's valid rows where the caller has them at hand.
    """
    paths = [tables.path(n) for n in names]
    params = {"table": "token_counts", "separator": separator, "time_rule": EVENT_TIME_SHAPE, "fmt": tables.fmt}
    key = stores.fingerprint(spark, paths, params)

    def build() -> DataFrame:
        return tokens.token_counts(events if events is not None else log_source.load_log(spark, tables, names), separator)

    return stores.reuse_or_build(spark, work_path(spark, "token-counts"), key, build, rebuild)
