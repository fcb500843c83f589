"""Table access with declared schemas bound by column name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the fixed-width inputs.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("USRID", T.LongType()),
        T.StructField("EVT_LBL", T.StringType()),
        T.StructField("OCC_TIM", T.StringType()),
        T.StructField("TCH_TYP", T.IntegerType()),
    ]
)
LABEL_SCHEMA = T.StructType([T.StructField("USRID", T.LongType()), T.StructField("FLAG", T.IntegerType())])
SAMPLE_SCHEMA = T.StructType([T.StructField("USRID", T.LongType()), T.StructField("RST", T.DoubleType())])

# Names of the six inputs, in the order train first, then test.
PROFILE_TABLES = ("train_agg", "test_agg")
LOG_TABLES = ("train_log", "test_log")
LABEL_TABLE = "train_flg"
SAMPLE_TABLE = "submit_sample"


@dataclass(frozen=True)
class TableSet:
    """Where the six inputs live and how they are stored.

    ``root`` holds one entry per table: ``<root>/<name>.parquet`` for Parquet,
    ``<root>/<name>`` (a file or a folder of files) for tab-separated text.
    """

    root: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        root = self.root.rstrip("/")
        return f"{root}/{name}.parquet" if self.fmt == "parquet" else f"{root}/{name}"

    def read(self, spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
        return read_table(spark, self.path(name), schema, fmt=self.fmt, name=name)


def conform(
    df: DataFrame, schema: T.StructType, name: str, extra_ok: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by name and cast them to the declared types.

    A missing column, or an extra one unless ``extra_ok``, is an error naming the
    table. Columns named in ``keep`` are carried along after the declared ones.
    """
    have = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    extra = [c for c in df.columns if c.lower() not in {f.name.lower() for f in schema.fields} and c not in keep]
    if missing or (extra and not extra_ok):
        raise ValueError(f"{name}: columns do not match the declared schema (missing {missing}, unknown {extra})")
    cols = []
    for field in schema.fields:
        src = df.schema[have[field.name.lower()]]
        col = F.col(f"`{src.name}`")
        if src.dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols, *keep)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    name: str | None = None,
) -> DataFrame:
    """Read one table; with a schema, bind columns by name and check them."""
    name = name or path
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return conform(df, schema, name) if schema is not None else df
    if fmt == "tsv":
        if schema is None:
            raise ValueError(f"{name}: tab-separated text needs a declared schema")
        return read_tsv(spark, path, schema, name=name)
    raise ValueError(f"unknown table format {fmt!r}")


def read_tsv(
    spark: SparkSession, path: str, schema: T.StructType, name: str | None = None, file_info: bool = False, line_breaks: bool = False
) -> DataFrame:
    """Read tab-separated text with a header under ``schema``, binding columns by header name.

    Every file's header must name exactly the declared columns, in any order
    shared by the files; a value that does not fit its declared type is an error
    naming the file. Empty fields read as null. With ``file_info`` the result also
    carries ``_file`` and ``_block`` (file path and start of the file split). Quoted
    values can hold line breaks with ``line_breaks``; each file is then one task's work.
    """
    name = name or path
    header = spark.read.option("header", True).option("sep", "\t").csv(path).columns
    declared = {f.name: f for f in schema.fields}
    unknown = [c for c in header if c not in declared]
    missing = [c for c in declared if c not in header]
    if unknown or missing or len(set(header)) != len(header):
        raise ValueError(f"{name}: header {header} does not match the declared columns {list(declared)}")
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("sep", "\t")
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", line_breaks)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        text = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            cols.append(text.alias(field.name))
            continue
        typed = F.expr(f"try_cast(`{field.name}` as {field.dataType.simpleString()})")
        bad = text.isNotNull() & typed.isNull()
        message = F.concat(
            F.lit(f"{name}: value '"), text, F.lit(f"' of column {field.name} is not {field.dataType.simpleString()} in "),
            F.col("_metadata.file_path"),
        )
        cols.append(F.when(bad, F.raise_error(message)).otherwise(typed).cast(field.dataType).alias(field.name))
    if file_info:
        cols += [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block")]
    return raw.select(*cols)


def write_tsv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write tab-separated UTF-8 text with a header line; nulls and empty strings as empty fields."""
    (
        df.write.mode("overwrite" if overwrite else "errorifexists")
        .option("header", True)
        .option("sep", "\t")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
