"""Appended tables as the catalog shows them, and headers and types of exports."""

from __future__ import annotations

from emporium.sources.exports import export_headers, infer_column_types
from emporium.sources.warehouse import Warehouse


def test_catalog_table_holds_every_append(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    for number in range(3):
        rows = spark.createDataFrame([(f"o{number}{i}",) for i in range(2)], "order_id string")
        warehouse.write("raw", "appended_orders", rows, mode="append", segment=f"load{number}")
        assert warehouse.read("raw", "appended_orders").count() == 2 * (number + 1)
        assert spark.table(warehouse.qualified_name("raw", "appended_orders")).count() == 2 * (number + 1)
    warehouse.write("raw", "appended_orders", rows, mode="append", segment="load2")
    assert spark.table(warehouse.qualified_name("raw", "appended_orders")).count() == 6


def test_marked_and_quoted_header_is_clean(spark, scratch, tmp_path):
    export = tmp_path / "orders.csv"
    export.write_text('"order_id","status"\n1,x\n', encoding="utf-8-sig")
    assert export_headers(spark, f"file://{export}") == ["order_id", "status"]


def test_numbers_with_a_type_letter_stay_text(spark):
    table = spark.createDataFrame([("10D", "1.5", "7"), ("20F", "-2e3", "8")], "code string, amount string, n string")
    assert {name: kind.simpleString() for name, kind in infer_column_types(table).items()} == {"code": "string", "amount": "double", "n": "bigint"}
