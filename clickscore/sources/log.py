"""The click log: both log tables as one event table in arrival order.

Arrival order is train_log before test_log, each in stored row order (a table
stored as several files: files in name order). It is carried as ``seq``, a
bigint that is distinct and increasing with arrival:

    seq = source rank << 60 | file rank << 40 | row position in the file

Parquet gives the row position directly (``_metadata.row_index``). For
tab-separated text it is the start offset of the file split plus the row's
place inside the split, from one counting pass over the splits.

Rows whose event time is null or invalid are set aside (``quarantine``), not
dropped silently and never a reason to fail the job.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscore.functions.time import event_time_problem, with_parsed_time
from clickscore.sources.tables import LOG_SCHEMA, LOG_TABLES, TableSet, conform, read_tsv

_SOURCE_SHIFT = 60
_FILE_SHIFT = 40
_MAX_FILES = 1 << (_SOURCE_SHIFT - _FILE_SHIFT)
_MAX_ROWS_PER_FILE = 1 << _FILE_SHIFT


# A URI with an empty authority is listed as ``scheme:///path`` by the file index
# but carried as ``scheme:/path`` in ``_metadata.file_path``; the listing is
# brought to the short form.
_EMPTY_AUTHORITY = re.compile(r"^([A-Za-z][A-Za-z0-9+.-]*):///")


def _short_form(path: str) -> str:
    return _EMPTY_AUTHORITY.sub(r"\1:/", path)


def rank_files(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """(_file, _file_rank) for several files in name order; None for a single file."""
    if len(paths) > _MAX_FILES:
        raise ValueError(f"a log table has {len(paths)} files; at most {_MAX_FILES} are supported")
    if len(paths) <= 1:
        return None
    rows = [(p, i) for i, p in enumerate(sorted(_short_form(p) for p in paths))]
    return spark.createDataFrame(rows, "_file string, _file_rank long")


def with_file_rank(df: DataFrame, ranks: DataFrame | None) -> DataFrame:
    if ranks is None:
        return df.withColumn("_file_rank", F.lit(0).cast("long"))
    # One row per input file: the driver already holds this listing to plan the scan.
    joined = df.join(F.broadcast(ranks), "_file", "left")
    rank = F.when(F.col("_file_rank").isNull(), F.raise_error(F.concat(F.lit("file not in the listing: "), F.col("_file"))))
    return joined.withColumn("_file_rank", rank.otherwise(F.col("_file_rank")))


def _parquet_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    base = spark.read.parquet(path)
    df = conform(
        base.select(
            *[F.col(f"`{c}`") for c in base.columns],
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        ),
        LOG_SCHEMA,
        name,
        keep=("_file", "_row"),
    )
    # The file listing comes from the driver's file index: no pass over the data.
    return with_file_rank(df, rank_files(spark, base.inputFiles()))


def _tsv_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = read_tsv(spark, path, LOG_SCHEMA, name=name, file_info=True).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    # One counting pass: rows and first row id of every file split (a split lies in one task).
    splits = df.groupBy("_file", "_block").agg(F.count("*").alias("_n"), F.min("_mono").alias("_mono0")).collect()
    base_rows, files = [], sorted({r["_file"] for r in splits})
    rank = {f: i for i, f in enumerate(files)}
    offset, current = 0, None
    for r in sorted(splits, key=lambda r: (rank[r["_file"]], r["_block"])):
        if r["_file"] != current:
            current, offset = r["_file"], 0
        base_rows.append((r["_file"], r["_block"], rank[r["_file"]], offset - r["_mono0"]))
        offset += r["_n"]
    if len(files) > _MAX_FILES:
        raise ValueError(f"{name} has {len(files)} files; at most {_MAX_FILES} are supported")
    bases = spark.createDataFrame(base_rows, "_file string, _block long, _file_rank long, _shift long")
    # One row per file split, a size the driver already holds to plan the scan.
    out = df.join(F.broadcast(bases), ["_file", "_block"], "left")
    return out.withColumn("_row", F.col("_mono") + F.col("_shift")).drop("_block", "_mono", "_shift")


def raw_log(spark: SparkSession, tables: TableSet, names: tuple[str, ...] = LOG_TABLES) -> DataFrame:
    """All rows of the log tables as stored, with ``source`` and ``seq``; times are not parsed."""
    parts = []
    for rank, name in enumerate(names):
        path = tables.path(name)
        part = _parquet_source(spark, path, name) if tables.fmt == "parquet" else _tsv_source(spark, path, name)
        seq = (
            F.shiftleft(F.lit(rank).cast("long"), _SOURCE_SHIFT)
            + F.shiftleft(F.col("_file_rank"), _FILE_SHIFT)
            + F.col("_row")
        )
        parts.append(
            part.select(
                *[f.name for f in LOG_SCHEMA.fields],
                F.lit(name).alias("source"),
                seq.alias("seq"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_log(spark: SparkSession, tables: TableSet, names: tuple[str, ...] = LOG_TABLES) -> DataFrame:
    """All rows of the log tables with ``source``, ``seq`` and the parsed time ``ts``.

    Columns: USRID, EVT_LBL, OCC_TIM (text as stored), TCH_TYP, source, seq, ts.
    """
    return with_parsed_time(raw_log(spark, tables, names))


def valid_events(log: DataFrame) -> DataFrame:
    """Rows with a valid event time: USRID, EVT_LBL, OCC_TIM (UTC timestamp), TCH_TYP, seq."""
    return log.where(F.col("ts").isNotNull()).select(
        "USRID", "EVT_LBL", F.col("ts").alias("OCC_TIM"), "TCH_TYP", "seq"
    )


def quarantine(log: DataFrame) -> DataFrame:
    """Rows set aside for a null or invalid event time, with the reason."""
    reason = event_time_problem(F.col("OCC_TIM"), F.col("ts"))
    return log.where(F.col("ts").isNull()).select(
        "source", "USRID", "EVT_LBL", "OCC_TIM", "TCH_TYP", reason.alias("reason")
    )


def load_log(spark: SparkSession, tables: TableSet, names: tuple[str, ...] = LOG_TABLES) -> DataFrame:
    """The click logs as one event table in arrival order, invalid times set aside."""
    return valid_events(read_log(spark, tables, names))


EVENT_SCHEMA = T.StructType(
    [
        T.StructField("USRID", T.LongType()),
        T.StructField("EVT_LBL", T.StringType()),
        T.StructField("OCC_TIM", T.TimestampType()),
        T.StructField("TCH_TYP", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]
)
