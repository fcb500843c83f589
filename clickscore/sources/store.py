"""Stored results that are reused only when complete and current.

A store lives in a folder below the shared work folder:

    <store>/<fingerprint>/<build id>/data        the table (Parquet)
    <store>/<fingerprint>/<build id>/_manifest   written last: build id, rows, time

The fingerprint covers the inputs (path, size and modification time of every
input file) and the parameters. A build without a manifest - a stop during
writing - is never accepted; the newest complete build of the current
fingerprint is. Rebuilding writes a new build folder, so the previous store
stays readable until the new one is complete.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_listing(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """(path, length, modification time in ms) of every file below ``paths``; content is not read."""
    out = []
    for p in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(p)
        rows = files.select("path", "length", F.unix_millis("modificationTime").alias("mtime")).collect()
        out.extend((r["path"], int(r["length"]), int(r["mtime"])) for r in rows)
    return sorted(out)


def fingerprint(spark: SparkSession, paths: list[str], params: dict) -> str:
    """Hash of the input files' identity and of the parameters."""
    text = json.dumps({"files": file_listing(spark, paths), "params": params}, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def _read_manifests(spark: SparkSession, folder: str) -> list:
    try:
        return spark.read.json(f"{folder}/*/_manifest").collect()
    except AnalysisException:
        return []


def _complete(spark: SparkSession, path: str, rows: int) -> bool:
    """True if the table at ``path`` still has the recorded number of rows."""
    try:
        return spark.read.parquet(path).count() == rows
    except AnalysisException:
        return False


def latest_manifest(spark: SparkSession, store: str, key: str):
    """The manifest row of the newest complete build for ``key``, or None; a build that lost files is passed over."""
    manifests = [m for m in _read_manifests(spark, f"{store}/{key}") if m["key"] == key]
    for m in sorted(manifests, key=lambda m: (m["written_ms"], m["build"]), reverse=True):
        if _complete(spark, f"{store}/{key}/{m['build']}/data", m["rows"]):
            return m
    return None


def latest_build(spark: SparkSession, store: str, key: str) -> str | None:
    """Data path of the newest complete build for ``key``, or None."""
    newest = latest_manifest(spark, store, key)
    return None if newest is None else f"{store}/{key}/{newest['build']}/data"


def write_build(
    spark: SparkSession, df: DataFrame, store: str, key: str, extra: dict | None = None, partition_by: str | None = None
) -> str:
    """Write ``df`` as a new build of ``key`` and mark it complete; returns the data path."""
    build = uuid.uuid4().hex
    path = f"{store}/{key}/{build}/data"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    rows = spark.read.parquet(path).count()
    manifest = {"key": key, "build": build, "rows": rows, "written_ms": int(time.time() * 1000)}
    manifest.update(extra or {})
    spark.createDataFrame([manifest]).coalesce(1).write.mode("errorifexists").json(f"{store}/{key}/{build}/_manifest")
    return path


def reuse_or_build(
    spark: SparkSession,
    store: str,
    key: str,
    build,
    rebuild: bool = False,
    partition_by: str | None = None,
) -> DataFrame:
    """Read the newest complete build of ``key``; otherwise run ``build()``, store it and read it back."""
    path = None if rebuild else latest_build(spark, store, key)
    if path is None:
        path = write_build(spark, build(), store, key, partition_by=partition_by)
    return spark.read.parquet(path)
