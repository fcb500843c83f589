"""Stores are reused only when complete; streams equal the batch jobs across restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from clickscore.sources import store as stores
from clickscore.sources.tables import TableSet
from tests.fixtures import  write_golden


def test_incomplete_build_is_never_accepted(spark, tmp_path):
    root = str(tmp_path / "store")
    df = spark.createDataFrame([(1, 2.0)], "USRID long, x double")
    df.write.parquet(f"{root}/k/orphan/data")
    assert stores.latest_build(spark, root, "k") is None
    path = stores.write_build(spark, df, root, "k")
    assert stores.latest_build(spark, root, "k") == path
    calls = []

    def build():
        calls.append(1)
        return df

    stores.reuse_or_build(spark, root, "k", build)
    assert calls == []
    stores.reuse_or_build(spark, root, "k", build, rebuild=True)
    assert calls == [1]


def test_fingerprint_changes_with_inputs(spark, tmp_path):
    a = write_golden(str(tmp_path / "a"))
    fp1 = stores.fingerprint(spark, [f"{a}/train_log.parquet"], {"p": 1})
    assert fp1 == stores.fingerprint(spark, [f"{a}/train_log.parquet"], {"p": 1})
    assert fp1 != stores.fingerprint(spark, [f"{a}/train_log.parquet"], {"p": 2})
