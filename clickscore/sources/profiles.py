"""User profiles: ``USRID`` plus numeric attributes, train rows first.

The attribute columns are declared from the training table's header and bound
by name in both tables; a missing, extra or non-numeric attribute is an error.
Attributes 2, 4 and 5 (counted from 1) are discrete codes, the rest continuous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscore.sources.tables import PROFILE_TABLES, TableSet, conform

KEY = "USRID"
# 1-based positions of the discrete profile attributes.
DISCRETE_ATTRIBUTES = (2, 4, 5)


def _attribute_names(df: DataFrame, name: str) -> list[str]:
    attrs = [f for f in df.schema.fields if f.name != KEY]
    if KEY not in df.columns:
        raise ValueError(f"{name}: no {KEY} column")
    bad = [f.name for f in attrs if not isinstance(f.dataType, T.NumericType)]
    if bad:
        raise ValueError(f"{name}: attribute columns {bad} are not numeric")
    return [f.name for f in attrs]


def profile_schema(attributes: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(KEY, T.LongType())] + [T.StructField(a, T.DoubleType()) for a in attributes]
    )


def load_profiles(spark: SparkSession, tables: TableSet, names: tuple[str, ...] = PROFILE_TABLES) -> DataFrame:
    """Both profile tables as one, values unchanged, repeated rows kept."""
    if tables.fmt == "parquet":
        frames = [spark.read.parquet(tables.path(n)) for n in names]
        attrs = _attribute_names(frames[0], names[0])
        for df, n in zip(frames[1:], names[1:]):
            other = _attribute_names(df, n)
            if sorted(other) != sorted(attrs):
                raise ValueError(f"{n}: attributes {other} differ from {names[0]}'s {attrs}")
        schema = profile_schema(attrs)
        parts = [conform(df, schema, n) for df, n in zip(frames, names)]
    else:
        header = spark.read.option("header", True).option("sep", "\t").csv(tables.path(names[0])).columns
        schema = profile_schema([c for c in header if c != KEY])
        parts = [tables.read(spark, n, schema) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attribute_columns(profiles: DataFrame) -> list[str]:
    return [c for c in profiles.columns if c != KEY]


def attribute_kinds(attributes: list[str]) -> list[str]:
    """'discrete' or 'continuous' for each attribute, by 1-based position."""
    return ["discrete" if i + 1 in DISCRETE_ATTRIBUTES else "continuous" for i in range(len(attributes))]


def _collapsed(profiles: DataFrame) -> DataFrame:
    """One row per USRID: copies, whether any two rows differ, and the attribute values.

    Grouping by the whole row (nulls equal) counts each distinct row once; a
    user with more than one distinct row has conflicting rows. Both steps are
    hash aggregations.
    """
    attrs = attribute_columns(profiles)
    distinct_rows = profiles.groupBy(KEY, *attrs).agg(F.count("*").alias("_copies"))
    return distinct_rows.groupBy(KEY).agg(
        F.sum("_copies").alias("copies"),
        (F.count("*") > 1).alias("conflicting"),
        *[F.first(a).alias(a) for a in attrs],
    )


def profile_duplicates(profiles: DataFrame) -> DataFrame:
    """USRIDs with two or more profile rows: copies and whether any two rows differ."""
    return _collapsed(profiles).where(F.col("copies") >= 2).select(KEY, "copies", "conflicting")


def unique_profiles(profiles: DataFrame) -> DataFrame:
    """One row per USRID; identical repeats collapse, conflicting ones stop the job."""
    attrs = attribute_columns(profiles)
    c = _collapsed(profiles)
    message = F.concat(F.lit("conflicting profile rows for USRID "), F.col(KEY).cast("string"))
    key = F.when(F.col("conflicting"), F.raise_error(message)).otherwise(F.col(KEY)).cast("long")
    return c.select(key.alias(KEY), *attrs)
