"""Tables written to the shared folder and read back, to cut a plan where several steps need its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscore.session import fresh_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str, rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and return the stored table.

    The files survive lost executors. A stored table also has no partitioning of
    its own, so a join with it shuffles both sides and Spark can split hot keys.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    writer = df.write
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
