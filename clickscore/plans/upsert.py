"""Keeping a stored per-user activity table current as log batches arrive.

Users are dealt to buckets by a hash of their key, and everything stored is cut
by bucket, so a batch reads and rewrites only the buckets of its own users:

    <root>/seconds/part=<id>/bucket=<b>   log rows counted per user and second
    <root>/labels/part=<id>/bucket=<b>    users' distinct labels
    <root>/table/part=<id>/bucket=<b>     the activity table
    <root>/versions/...                   which parts make up each bucket, written last

Merging a batch adds a part with its own rows and recomputes the users in it, so
gaps across the batch boundary and late rows are placed by time and first touch
stays the first row by arrival. A bucket that has gathered ``MOST_PARTS`` parts is
merged into one. The list of applied batches (by input fingerprint) is stored with
each version, so applying a batch a second time changes nothing, and a stop before
the version is written leaves the one before in force.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.operators import activity
from clickscore.sources import labels as spine_source
from clickscore.sources import log as log_source
from clickscore.sources import store as stores
from clickscore.sources.tables import TableSet

KEY = "USRID"
VERSIONS = "versions"
SCHEMAS = {
    "seconds": "USRID long, _t long, _rows long, _touch_seq long, _touch int, _last_seq long",
    "labels": "USRID long, EVT_LBL string",
    "table": "USRID long, EVT_LBL_set_len long, next_time_mean double, next_time_std double, next_time_min double, next_time_max double, TCH_TYP int, user_click_times long",
}
#: Buckets of a new store; an existing one keeps its number.
BUCKETS = 64
#: Parts that a bucket may gather before they are merged into one.
MOST_PARTS = 8


@dataclass
class Version:
    """The parts that hold each bucket's log rows (oldest first) and its piece of the table, and the applied batches."""

    logs: list[list[str]]
    tables: list[str]
    applied: list[str]

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(KEY), F.lit(len(self.logs))).cast("int")


def current_version(spark: SparkSession, root: str, buckets: int = BUCKETS) -> Version:
    """The newest complete version of the store, or an empty one of ``buckets`` buckets."""
    manifest = stores.latest_manifest(spark, root, VERSIONS)
    if manifest is None:
        return Version([[] for _ in range(buckets)], [""] * buckets, [])
    rows = spark.read.parquet(f"{root}/{VERSIONS}/{manifest['build']}/data").orderBy("bucket").collect()  # a row per bucket
    return Version([list(r["logs"]) for r in rows], [r["table"] for r in rows], json.loads(manifest["applied"]))


def _write(df: DataFrame, version: Version, root: str, kind: str, part: str) -> None:
    bucketed = df.withColumn("bucket", version.bucket())
    bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{root}/{kind}/part={part}")


def _stored(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMAS[kind]}, part string, bucket int").parquet(f"{root}/{kind}")


def _read(spark: SparkSession, root: str, kind: str, parts: dict[int, list[str]]) -> DataFrame:
    """The rows that ``parts`` (by bucket) hold; no other folder is read."""
    buckets: dict[str, list[int]] = {}
    for bucket, names in parts.items():
        for name in names:
            buckets.setdefault(name, []).append(bucket)
    wanted = F.lit(False)
    for name, inside in buckets.items():
        wanted = wanted | ((F.col("part") == name) & F.col("bucket").isin(inside))
    return _stored(spark, root, kind).where(wanted).drop("part", "bucket")


def stored_table(spark: SparkSession, root: str, version: Version) -> DataFrame:
    return _read(spark, root, "table", {b: [part] for b, part in enumerate(version.tables)})


def apply_batch(
    spark: SparkSession, root: str, spine: DataFrame, batch: DataFrame, batch_key: str, buckets: int = BUCKETS, most_parts: int = MOST_PARTS
) -> DataFrame:
    """Merge one batch of valid events into the stored table below ``root``; idempotent by ``batch_key``."""
    version = current_version(spark, root, buckets)
    if batch_key in version.applied:
        return stored_table(spark, root, version)
    part, first = f"p{uuid.uuid4().hex}", not version.applied
    _write(activity.per_second(batch), version, root, "seconds", part)
    _write(activity.user_labels(batch), version, root, "labels", part)
    new = _stored(spark, root, "seconds").where(F.col("part") == part)
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]  # at most all buckets
    for bucket in touched:
        version.logs[bucket].append(part)

    if full := {b: version.logs[b] for b in touched if len(version.logs[b]) > most_parts}:
        merged = f"p{uuid.uuid4().hex}"
        _write(activity.merge_seconds(_read(spark, root, "seconds", full)), version, root, "seconds", merged)
        _write(_read(spark, root, "labels", full).distinct(), version, root, "labels", merged)
        for bucket in full:
            version.logs[bucket] = [merged]

    users = new.select(KEY).distinct()
    logs = {b: version.logs[b] for b in touched}
    seconds = activity.merge_seconds(_read(spark, root, "seconds", logs).join(users, KEY, "left_semi"))
    labels = _read(spark, root, "labels", logs).join(users, KEY, "left_semi").distinct()
    table = activity.activity_of(seconds, labels, spine.join(users, KEY, "left_semi"))
    if first:
        idle = spine.select(KEY).join(users, KEY, "left_anti")
        table = table.unionByName(activity.activity_of(seconds.where("false"), labels.where("false"), idle))
    else:
        stored = _read(spark, root, "table", {b: [version.tables[b]] for b in touched})
        table = table.unionByName(stored.join(users, KEY, "left_anti"))
    _write(table, version, root, "table", part)
    for bucket in range(len(version.tables)) if first else touched:
        version.tables[bucket] = part

    rows = [(b, version.logs[b], version.tables[b]) for b in range(len(version.logs))]
    version.applied.append(batch_key)
    listing = spark.createDataFrame(rows, "bucket int, logs array<string>, table string").coalesce(1)
    stores.write_build(spark, listing, root, VERSIONS, extra={"applied": json.dumps(version.applied)})
    return stored_table(spark, root, version)


def activity_upsert(
    spark: SparkSession, tables: TableSet, root: str, base: tuple[str, ...] = ("train_log",), later: tuple[str, ...] = ("test_log",)
) -> DataFrame:
    """Store activity from the ``base`` log tables, then merge the ``later`` ones as a new batch."""
    spine = spine_source.load_labels(spark, tables)
    log = log_source.read_log(spark, tables, (*base, *later))
    for group in (base, later):
        key = stores.fingerprint(spark, [tables.path(n) for n in group], {"tables": list(group)})
        out = apply_batch(spark, root, spine, log_source.valid_events(log.where(F.col("source").isin(*group))), key)
    return out
