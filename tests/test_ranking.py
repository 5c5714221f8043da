"""Skew-safe ranking within groups equals a per-group window rank, including
ties, null values, a null group and one group holding most rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.ranking import rank_within_groups


def test_matches_window_rank(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", None])
        value = None if rng.random() < 0.05 else rng.choice(range(200))
        rows.append((f"s{i}", group, value))
    df = spark.createDataFrame(rows, "id string, g string, v int")
    got = rank_within_groups(df, "g", "v", "rk", "n").select("id", "rk", "n")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.select(
        "id",
        F.rank().over(w).alias("rk"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"),
    )
    assert got.count() == 3000
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_every_row_is_ranked_however_the_result_is_used(spark):
    sellers = spark.range(200_000).select(F.col("id"), (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 100_003 - 50_000).alias("v"))
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(setting, "2")
    try:
        ranked = rank_within_groups(sellers, "g", "v", "rk", "n")
        assert ranked.count() == 200_000
        assert {r["g"]: r["count"] for r in ranked.groupBy("g").count().collect()} == {0: 66_667, 1: 66_667, 2: 66_666}
        assert ranked.where("rk = 1").select("g").distinct().count() == 3
    finally:
        spark.conf.unset(setting)
