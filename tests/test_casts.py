"""Typing rules: strict casts, rounding half away from zero, exact money,
wall-clock timestamps whatever the session time zone, elapsed days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.functions import casts


def test_integer_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("40.0",), ("2.5",), ("-2.5",), (None,)], "v string")
    got = [r[0] for r in df.select(casts.to_integer(F.col("v"))).collect()]
    assert got == [40, 3, -3, None]
    dbl = spark.createDataFrame([(2.5,), (-2.5,), (7.0,)], "v double")
    assert [r[0] for r in dbl.select(casts.to_integer(F.col("v"))).collect()] == [3, -3, 7]


def test_money_is_exact(spark):
    df = spark.createDataFrame([(58.9,), (0.1,)], "v double")
    got = [r[0] for r in df.select(casts.to_money(F.col("v"))).collect()]
    assert got == [Decimal("58.900000000"), Decimal("0.100000000")]


@pytest.mark.parametrize("bad", ["nope", "2021-13-45 00:00:00"])
def test_bad_timestamp_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception, match="cannot convert"):
        df.select(casts.to_timestamp(F.col("v"), "t.v")).collect()


def test_bad_integer_fails_the_job(spark):
    df = spark.createDataFrame([("forty",)], "v string")
    with pytest.raises(Exception, match="cannot convert"):
        df.select(casts.to_integer(F.col("v"), "t.v")).collect()


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kolkata", "America/New_York"])
def test_elapsed_days_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [
            ("2021-03-13 23:00:00", "2021-03-14 01:00:00", 0),
            ("2021-01-01 00:00:00", "2021-01-03 00:00:00", 2),
            ("2021-01-02 12:00:00", "2021-01-01 00:00:00", -1),
            ("2021-01-01 00:00:00", None, None),
            # 23.5 wall-clock hours across a daylight-saving gap in New York
            ("2021-03-13 03:00:00", "2021-03-14 02:30:00", 0),
        ]
        df = spark.createDataFrame(rows, "a string, b string, want int")
        got = df.select(
            casts.elapsed_days(casts.to_timestamp(F.col("a")), casts.to_timestamp(F.col("b"))).alias("d"),
            "want",
            F.to_date(casts.to_timestamp(F.col("a"))).alias("day"),
        ).collect()
        assert [r.d for r in got] == [r.want for r in got]
        assert got[0].day == dt.date(2021, 3, 13)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_sql_text_and_column_casts_agree(spark):
    rows = [("40.0", "58.9", "2021-01-01 10:00:00"), ("-2.5", "0.105", None), (None, None, "2020-02-29 23:59:59")]
    df = spark.createDataFrame(rows, "i string, m string, t string")
    by_column = df.select(
        casts.to_integer(F.col("i")).alias("i"), casts.to_money(F.col("m")).alias("m"),
        casts.to_timestamp(F.col("t")).alias("t"),
    )
    by_sql = df.selectExpr(
        f"{casts.sql_cast('integer', '`i`', 'x.i')} AS i",
        f"{casts.sql_cast('money', '`m`', 'x.m')} AS m",
        f"{casts.sql_cast('timestamp', '`t`', 'x.t')} AS t",
    )
    assert by_column.schema == by_sql.schema
    assert by_column.collect() == by_sql.collect()


def test_timestamps_with_an_offset_become_utc(spark):
    """In views too, and whatever the session's zone."""
    texts = {
        "2021-03-01 10:00:00+03:00": "2021-03-01 07:00:00",
        "2021-03-01T10:00:00Z": "2021-03-01 10:00:00",
        "2018-11-04 00:30:00.25-02:00": "2018-11-04 02:30:00.250000",
        "2021-03-01 10:00:00.5": "2021-03-01 10:00:00.500000",
        "2018-11-04 00:30:00": "2018-11-04 00:30:00",
        "2021-03-01": "2021-03-01 00:00:00",
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", casts.to_timestamp(F.col("t")).alias("a"), F.expr(casts.sql_cast("timestamp", "`t`", "t")).alias("b")).collect()
    assert {r.t: str(r.a) for r in rows} == {r.t: str(r.b) for r in rows} == texts
