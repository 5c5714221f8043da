"""Export files: choosing them, parsing awkward CSV, headers, inference."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emporium import schemas
from emporium.plans import refresh
from emporium.sources import exports
from emporium.sources.fs import HadoopFS
from emporium.sources.warehouse import Warehouse


def _write(path: str, text: str, encoding: str = "utf-8") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def _local(scratch: str) -> str:
    return scratch.replace("file:", "", 1)


def test_awkward_fields_parse_as_one_value(spark, scratch):
    folder = _local(scratch)
    # Made-up review rows exercising quoting: comma, doubled quote, line
    # break, trailing backslash, leading spaces, null tokens.
    _write(
        f"{folder}/order_reviews.csv",
        'review_id,order_id,review_comment_message\r\n'
        'r1,o1,"ok, ""fine""\r\nsecond line"\r\n'
        'r2,o2,ends with backslash\\\r\n'
        'r3,o3,  leading spaces\r\n'
        'r4,NA,\r\n'
        'r5,o5,""\r\n',
    )
    rows = [tuple(r) for r in exports.read_export_csv(spark, f"{folder}/order_reviews.csv").collect()]
    # A CRLF inside a quoted field may come back as LF.
    rows[0] = (rows[0][0], rows[0][1], rows[0][2].replace("\r\n", "\n"))
    assert rows == [
        ("r1", "o1", 'ok, "fine"\nsecond line'),
        ("r2", "o2", "ends with backslash\\"),
        ("r3", "o3", "  leading spaces"),
        ("r4", None, None),
        ("r5", "o5", None),
    ]


def test_short_row_fails(spark, scratch):
    folder = _local(scratch)
    _write(f"{folder}/t.csv", "a,b,c\n1,2,3\n4,5\n")
    with pytest.raises(Exception):
        exports.read_export_csv(spark, f"{folder}/t.csv").collect()


def test_headers_are_normalised(spark, scratch):
    folder = _local(scratch)
    _write(f"{folder}/Orders.csv", "﻿ Order_ID ,\tCustomer Id\t\no1,c1\n")
    selection = exports.select_source_files(spark, folder, expected=["missing_one"])
    assert selection.files == [("orders", "Orders.csv")]
    table = exports.read_export_csv(spark, f"{folder}/Orders.csv")
    assert table.columns == ["order_id", "customer id"]


def test_zip_prefix_keeps_zeros_unless_inferred(spark, scratch):
    folder = _local(scratch)
    _write(f"{folder}/sellers.csv", "seller_id,seller_zip_code_prefix,qty,flag\ns1,01037,40.0,true\ns2,12345,2,False\n")
    text = exports.read_export_csv(spark, f"{folder}/sellers.csv")
    assert [r.seller_zip_code_prefix for r in text.collect()] == ["01037", "12345"]
    typed = exports.read_export_typed(spark, f"{folder}/sellers.csv")
    assert dict(typed.dtypes) == {"seller_id": "string", "seller_zip_code_prefix": "bigint", "qty": "double",
                                  "flag": "boolean"}
    assert [r.seller_zip_code_prefix for r in typed.collect()] == [1037, 12345]


def test_expected_files_win_and_missing_are_reported(spark, scratch):
    folder = _local(scratch)
    _write(f"{folder}/shop_orders.csv", "order_id\no1\n")
    _write(f"{folder}/sellers.csv", "seller_id\ns1\n")
    _write(f"{folder}/extra.csv", "x\n1\n")
    _write(f"{folder}/sub/order_items.csv", "order_id\no1\n")
    selection = exports.select_source_files(spark, folder)
    assert selection.files == [("shop_orders", "shop_orders.csv"), ("sellers", "sellers.csv")]
    assert set(selection.missing) == set(schemas.EXPECTED_EXPORTS) - {"shop_orders", "sellers"}


def test_glob_fallback_and_no_csv(spark, scratch):
    folder = _local(scratch)
    _write(f"{folder}/b/Alpha.csv", "x\n1\n")
    _write(f"{folder}/a/alpha.csv", "x\n2\n")
    _write(f"{folder}/c/beta.csv", "x\n3\n")
    _write(f"{folder}/notes.txt", "hello")
    selection = exports.select_source_files(spark, folder)
    assert selection.files == [("alpha", "b/Alpha.csv"), ("beta", "c/beta.csv")]
    empty = f"{folder}/empty"
    _write(f"{empty}/readme.txt", "nothing here")
    with pytest.raises(FileNotFoundError):
        exports.select_source_files(spark, empty)


def test_exports_load_by_mapped_name_from_part_files(spark, scratch):
    fs = HadoopFS(spark)
    for part, rows in enumerate(("s1,SP\ns2,PR\n", "s3,RJ\n")):
        fs.write_text(f"{scratch}/in/vendors 2021.csv/part-{part}.csv", "seller_id,seller_state\n" + rows)
    lines = "".join(f"c{i},SP\n" for i in range(20_000))
    fs.write_text(f"{scratch}/in/clients.csv", "customer_id,customer_state\n" + lines)
    names = {"vendors 2021": schemas.RAW_SELLERS, "clients": schemas.RAW_CUSTOMERS, "absent": schemas.RAW_ORDERS}
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    report = refresh.ingest_exports(spark, f"{scratch}/in", warehouse, expected=names, multi_line=[schemas.RAW_SELLERS])
    assert dict(report.rows) == {schemas.RAW_SELLERS: 3, schemas.RAW_CUSTOMERS: 20_000}
    assert report.missing == ["absent"]
    assert sorted(r.seller_state for r in warehouse.read("raw", schemas.RAW_SELLERS).collect()) == ["PR", "RJ", "SP"]


def test_export_without_line_breaks_is_split_over_tasks(spark, scratch):
    fs = HadoopFS(spark)
    fs.write_text(f"{scratch}/clients.csv", "customer_id,customer_state\n" + "".join(f"c{i},SP\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        table = exports.read_export_csv(spark, f"{scratch}/clients.csv", multi_line=False)
        assert table.select(F.spark_partition_id()).distinct().count() > 1
        assert table.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_delivery_parts_map_columns_by_their_own_headers(spark, scratch):
    fs = HadoopFS(spark)
    fs.write_text(f"{scratch}/in/lojas_a.csv", "seller_id,seller_state\ns1,SP\ns2,NA\ns1,SP\n")
    fs.write_text(f"{scratch}/in/lojas_b.csv", " SELLER_STATE ,Seller_Id\nRJ,s3\n")
    fs.write_text(f"{scratch}/in/other.csv", "seller_id,seller_state\ns9,XX\n")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    files = {"lojas_a": "sellers", "lojas_b": "sellers", "lojas_c": "sellers"}
    report = refresh.ingest_exports(spark, f"{scratch}/in", warehouse, expected=files)
    assert report.rows == [("sellers", 4)] and report.missing == ["lojas_c"]
    rows = warehouse.read("raw", "sellers").select("seller_id", "seller_state").collect()
    assert sorted(map(tuple, rows), key=str) == [("s1", "SP"), ("s1", "SP"), ("s2", None), ("s3", "RJ")]


def test_large_file_with_line_breaks_in_fields_is_read_by_many_tasks(spark, scratch):
    # Made up for the test: breaks, quotes and commas that could be mistaken for the end of a record.
    notes = ['a\nb', 'say "no",\n"never"\n', '\n\n', '5" pipe', 'plain', '",\n"', None, ' x\\', '"', 'long\n' * 60, 'é\n"",']
    rows = spark.createDataFrame([(str(i), notes[i % len(notes)], f"e{i}") for i in range(700)], "id string, note string, last string")
    exports.write_export_csv(rows.coalesce(1), f"{scratch}/notes")
    whole = exports.read_export_csv(spark, f"{scratch}/notes")
    assert whole.rdd.getNumPartitions() == 1
    for split_bytes in (97, 1000, 4096):
        split = exports.read_export_csv(spark, f"{scratch}/notes", split_bytes=split_bytes)
        assert split.rdd.getNumPartitions() > 5
        assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_large_file_keeps_bare_quotes_and_rejects_short_rows(spark, scratch):
    fs = HadoopFS(spark)
    fs.write_text(f"{scratch}/bare.csv", "a,b\r\n" + '5" pipe,"x\ny"\r\n' * 50)
    rows = exports.read_export_csv(spark, f"{scratch}/bare.csv", split_bytes=64).collect()
    assert [tuple(r) for r in rows] == [('5" pipe', "x\ny")] * 50
    fs.write_text(f"{scratch}/short.csv", "a,b\n" + "1,2\n" * 50 + "3\n")
    with pytest.raises(Exception, match="MALFORMED"):
        exports.read_export_csv(spark, f"{scratch}/short.csv", split_bytes=64).collect()
