"""Load modes and atomic publishing."""

from __future__ import annotations

import pytest

from emporium.sources.warehouse import DuplicateKeyError, Warehouse


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def batch(spark):
    return spark.createDataFrame([("o1", "a"), ("o2", None), ("o3", "c")], "order_id string, status string")


def test_replace_twice_equals_once(spark, scratch, batch):
    wh = Warehouse(spark, scratch)
    wh.write("raw", "orders", batch)
    result = wh.write("raw", "orders", batch)
    assert result.rows == 3
    assert _rows(wh.read("raw", "orders")) == _rows(batch)


def test_append_keeps_everything(spark, scratch, batch):
    wh = Warehouse(spark, scratch)
    wh.write("raw", "orders", batch, mode="append")
    wh.write("raw", "orders", batch, mode="append")
    assert _rows(wh.read("raw", "orders")) == sorted(_rows(batch) * 2)
    # a merge without keys appends too
    wh.write("raw", "orders", batch, mode="merge")
    assert wh.read("raw", "orders").count() == 9


def test_named_segment_is_applied_once(spark, scratch, batch):
    wh = Warehouse(spark, scratch)
    wh.write("raw", "orders", batch, mode="append", segment="batch-1")
    again = wh.write("raw", "orders", batch, mode="append", segment="batch-1")
    assert again.rows == 0
    assert wh.read("raw", "orders").count() == 3


def test_merge_upserts_and_rejects_repeated_keys(spark, scratch, batch):
    wh = Warehouse(spark, scratch)
    wh.write("raw", "orders", batch)
    incoming = spark.createDataFrame([("o2", "updated"), ("o4", "new")], "order_id string, status string")
    wh.write("raw", "orders", incoming, mode="merge", keys=["order_id"])
    assert _rows(wh.read("raw", "orders")) == [("o1", "a"), ("o2", "updated"), ("o3", "c"), ("o4", "new")]
    repeated = spark.createDataFrame([("o1", "x"), ("o1", "y")], "order_id string, status string")
    before = _rows(wh.read("raw", "orders"))
    with pytest.raises(DuplicateKeyError):
        wh.write("raw", "orders", repeated, mode="merge", keys=["order_id"])
    assert _rows(wh.read("raw", "orders")) == before


def test_staged_load_needs_a_location(spark, scratch, batch):
    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(ValueError):
        wh.write("raw", "orders", batch, staged=True)
    wh.write("raw", "orders", batch, staged=True, staging_dir=f"{scratch}/staging")
    direct = Warehouse(spark, f"{scratch}/direct")
    direct.write("raw", "orders", batch)
    assert _rows(wh.read("raw", "orders")) == _rows(direct.read("raw", "orders"))
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/staging").count() == 3


def test_catalog_view_sees_new_rows(spark, scratch, batch):
    wh = Warehouse(spark, scratch)
    wh.write("raw", "orders", batch)
    spark.sql(f"CREATE OR REPLACE VIEW default.orders_view_{wh.prefix} AS SELECT * FROM {wh.qualified_name('raw', 'orders')}")
    assert spark.table(f"default.orders_view_{wh.prefix}").count() == 3
    wh.write("raw", "orders", batch.limit(1))
    assert spark.table(f"default.orders_view_{wh.prefix}").count() == 1


def test_broadcast_only_when_provably_small(spark):
    from emporium.operators.enrich import broadcast_if_small

    lookup = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    assert "broadcast" in broadcast_if_small(lookup, max_rows=10)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_small(big, max_rows=10)._jdf.queryExecution().logical().toString().lower()


def test_attach_registers_tables_found_on_disk(spark, scratch, batch):
    Warehouse(spark, scratch, database_prefix="first_view").write("raw", "orders", batch)
    again = Warehouse(spark, scratch, database_prefix="second_view")
    again.attach(["raw"])
    assert spark.table(again.qualified_name("raw", "orders")).count() == 3


def test_append_with_other_columns_is_rejected(spark, scratch, batch):
    wh = Warehouse(spark, scratch)
    wh.write("raw", "orders", batch, mode="append")
    other = spark.createDataFrame([("o9", 1)], "order_id string, status int")
    with pytest.raises(ValueError):
        wh.write("raw", "orders", other, mode="append")
    assert wh.read("raw", "orders").count() == 3
