"""A maintained activity table equals one computed at once, and a batch touches only its users' buckets."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from clickscore.operators import activity
from clickscore.plans import upsert
from clickscore.sources import labels as spine_source
from clickscore.sources import log as log_source
from clickscore.sources.tables import TableSet
from tests.conftest import assert_same_rows
from tests.fixtures import write_golden


@pytest.mark.parametrize("most_parts", [1, 8])
def test_batches_equal_one_pass(spark, odd, tmp_path, most_parts):
    tables, root = TableSet(odd), str(tmp_path / "store")
    events, spine = log_source.load_log(spark, tables), spine_source.load_labels(spark, tables)
    for number in range(3):
        batch = events.where(F.pmod(F.floor(F.col("seq") / 40), F.lit(3)) == number)
        got = upsert.apply_batch(spark, root, spine, batch, f"batch {number}", buckets=4, most_parts=most_parts)
    want = activity.user_activity(events, spine)
    assert_same_rows(got.select(want.columns).collect(), want.collect(), want.columns)
    version = upsert.current_version(spark, root)
    assert len(version.logs) == 4 and max(map(len, version.logs)) == (3 if most_parts == 8 else 1)


def test_a_batch_of_one_user_reads_and_rewrites_one_bucket(spark, tmp_path):
    tables, root = TableSet(write_golden(str(tmp_path / "data"))), str(tmp_path / "store")
    events, spine = log_source.load_log(spark, tables), spine_source.load_labels(spark, tables)
    upsert.apply_batch(spark, root, spine, events.where("USRID <> 5"), "first")
    before = upsert.current_version(spark, root)
    got = upsert.apply_batch(spark, root, spine, events.where("USRID = 5"), "second")
    after = upsert.current_version(spark, root)
    changed = [b for b in range(len(after.tables)) if after.tables[b] != before.tables[b]]
    assert len(changed) == 1 and sum(a != b for a, b in zip(after.logs, before.logs)) == 1
    assert len(glob.glob(f"{root}/table/part={after.tables[changed[0]]}/bucket=*")) == 1
    want = activity.user_activity(events, spine)
    assert_same_rows(got.select(want.columns).collect(), want.collect(), want.columns)

    files = glob.glob(f"{root}/**/*.parquet", recursive=True)
    again = upsert.apply_batch(spark, root, spine, events.where("USRID = 5"), "second")
    assert_same_rows(again.select(want.columns).collect(), want.collect(), want.columns)
    assert files == glob.glob(f"{root}/**/*.parquet", recursive=True)


def test_an_empty_first_batch_gives_idle_users(spark, tmp_path):
    tables, root = TableSet(write_golden(str(tmp_path / "data"))), str(tmp_path / "store")
    events, spine = log_source.load_log(spark, tables), spine_source.load_labels(spark, tables)
    got = upsert.apply_batch(spark, root, spine, events.where("false"), "nothing", buckets=2).collect()
    assert len(got) == 6 and all(r["user_click_times"] == 0 for r in got)
