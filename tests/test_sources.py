"""Reading under declared schemas, time validity, spine and profile checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from clickscore.functions.time import parse_event_time
from clickscore.plans import text_export
from clickscore.sources.tables import LOG_SCHEMA, read_tsv, write_tsv

TIMES = {
    "2018-03-01 00:01:00": True,
    "2018-3-1 0:05:53": True,
    "2018-02-29 10:15:00": False,
    "2018-03-05 24:00:01": False,
    "2018-03-05T08:00:00": False,
    "2018-03-05 08:00:00.250": False,
    "": False,
    "NULL": False,
    "\\N": False,
    "2018-03-05 08:00:60": False,
    " 2018-03-05 08:00:00": False,
    "2018/03/05 08:00:00": False,
}


def test_event_time_rule(spark):
    df = spark.createDataFrame([(t,) for t in TIMES], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", parse_event_time(F.col("t")).isNotNull().alias("ok")).collect()}
    assert got == TIMES


def test_time_is_utc_wall_clock(spark):
    r = spark.createDataFrame([("2018-3-1 0:05:53",)], "t string").select(
        F.unix_seconds(parse_event_time(F.col("t"))).alias("s")
    ).first()
    assert r["s"] == 1519862753


def test_tsv_binds_by_header_name(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "a-b", "2018-03-01 00:00:00", 0), (2, None, "", 1), (3, "x", None, None)],
        LOG_SCHEMA,
    )
    write_tsv(df.select("TCH_TYP", "OCC_TIM", "USRID", "EVT_LBL").repartition(2), str(tmp_path / "t"))
    back = read_tsv(spark, str(tmp_path / "t"), LOG_SCHEMA)
    assert back.columns == ["USRID", "EVT_LBL", "OCC_TIM", "TCH_TYP"]
    assert sorted(back.collect(), key=lambda r: r[0]) == [
        (1, "a-b", "2018-03-01 00:00:00", 0), (2, None, None, 1), (3, "x", None, None)
    ]


def test_tsv_header_mismatch_is_an_error(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "USRID long, OTHER string")
    write_tsv(df, str(tmp_path / "bad"))
    with pytest.raises(ValueError, match="header"):
        read_tsv(spark, str(tmp_path / "bad"), LOG_SCHEMA)


def test_tsv_bad_value_names_the_file(spark, tmp_path):
    df = spark.createDataFrame([("notanumber", "x", "t", "1")], "USRID string, EVT_LBL string, OCC_TIM string, TCH_TYP string")
    write_tsv(df, str(tmp_path / "badval"))
    with pytest.raises(Exception, match="part-"):
        read_tsv(spark, str(tmp_path / "badval"), LOG_SCHEMA).collect()


def test_text_copies_keep_row_order(spark, tmp_path):
    rows = [(f"row {i}", i) for i in range(500)]
    table = spark.createDataFrame(rows[::-1], "name string, seq long").repartition(5)
    got = text_export.tsv_round_trip(spark, table, "seq", str(tmp_path / "text"))
    assert sorted(r["name"] for r in got.collect()) == sorted(name for name, _ in rows)
    files = sorted((tmp_path / "text" / "reordered").glob("part-*"))
    assert len(files) > 1
    assert [line for f in files for line in f.read_text().splitlines()[1:]] == [name for name, _ in rows]


def test_text_round_trip_keeps_line_breaks_and_quotes(spark, tmp_path):
    labels = ["a\nb", "a\r\nb", 'say "x"', "tab\tbed", "back\\slash", '"', " spaced ", "\n", None, '\\"', "é\n\n"]
    rows = [(i, label, "2018-03-01 00:00:00", 0, i) for i, label in enumerate(labels)]
    table = spark.createDataFrame(rows, "USRID long, EVT_LBL string, OCC_TIM string, TCH_TYP int, seq long")
    got = {r["USRID"]: r["EVT_LBL"] for r in text_export.tsv_round_trip(spark, table, "seq", str(tmp_path / "tsv")).collect()}
    assert got == dict(enumerate(labels))
