"""Delimited-text exchange: writing tables as text and reading them back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.sources.tables import read_tsv, write_tsv


def export_and_read(spark: SparkSession, table: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write ``table`` as comma-separated UTF-8 text with a header, then read it back under its schema.

    Doubles are written in their shortest round-tripping form, so values read
    back equal the originals. An existing ``path`` is an error unless ``overwrite``.
    """
    (
        table.write.mode("overwrite" if overwrite else "errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return (
        spark.read.schema(table.schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def tsv_round_trip(spark: SparkSession, table: DataFrame, order: str, path: str) -> DataFrame:
    """Write ``table`` twice as tab-separated text (declared and reversed column order), read both back.

    The rows are written in the order of column ``order``, which is left out, over
    as many files as the session has shuffle partitions. Both copies are read under
    the table's schema, binding columns by header name. Returns the rows of the
    reordered copy after checking that both copies read back identically.
    """
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = table.repartitionByRange(files, order).sortWithinPartitions(order).drop(order)
    names = ordered.columns
    write_tsv(ordered, f"{path}/declared")
    write_tsv(ordered.select(*reversed(names)), f"{path}/reordered")
    declared = read_tsv(spark, f"{path}/declared", ordered.schema, line_breaks=True)
    reordered = read_tsv(spark, f"{path}/reordered", ordered.schema, line_breaks=True).select(*names)
    both = declared.withColumn("_copies", F.lit(1)).unionByName(reordered.withColumn("_copies", F.lit(-1)))
    if not both.groupBy(*names).agg(F.sum("_copies").alias("_copies")).where("_copies <> 0").isEmpty():
        raise ValueError("the two text copies do not read back identically")
    return reordered
