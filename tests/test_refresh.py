"""The whole job: load exports, stage, check, build, check, publish; a failed
check keeps the published tables; a stopped run restarts cleanly."""

from __future__ import annotations

import csv
import os

import pytest

from emporium import schemas
from emporium.operators.quality import QualityGateError
from emporium.plans import refresh as jobs
from emporium.sources.warehouse import Warehouse
from tests.golden import RAW_ROWS, raw_columns


def write_golden_exports(folder: str, overrides: dict | None = None) -> str:
    folder = folder.replace("file:", "", 1)
    os.makedirs(folder, exist_ok=True)
    data = dict(RAW_ROWS)
    data.update(overrides or {})
    for table in schemas.EXPECTED_EXPORTS:
        columns = raw_columns(table)
        given, rows = data.get(table, ((), []))
        with open(f"{folder}/{table}.csv", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f)
            writer.writerow(columns)
            for row in rows:
                values = dict(zip(given, row))
                writer.writerow(["" if values.get(c) is None else values[c] for c in columns])
    return folder


def _published(warehouse: Warehouse) -> dict[str, int]:
    return {name: warehouse.read(layer, name).count() for layer, name in jobs.PUBLISHED_MODELS}


def test_refresh_publishes_checked_tables(spark, scratch):
    folder = write_golden_exports(f"{scratch}/exports")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    result = jobs.refresh(spark, folder, warehouse)
    assert dict(result.load.rows)["shop_orders"] == 5
    assert dict(result.load.rows)["geolocation"] == 0
    summary = dict(tuple(r) for r in result.summary(spark).collect())
    assert summary == {"order_lines": 7, "daily_sales": 3, "seller_performance": 3, "state_sales": 3}
    assert _published(warehouse) == summary
    outputs = {r.table_name: (r.present, r.ok) for r in jobs.validate_outputs(spark, warehouse).collect()}
    assert all(v == (True, True) for v in outputs.values())
    assert len(outputs) == 13


def test_failed_check_keeps_previous_marts(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    jobs.refresh(spark, write_golden_exports(f"{scratch}/good"), warehouse)
    before = _published(warehouse)
    bad = write_golden_exports(
        f"{scratch}/bad",
        {"shop_orders": (("order_id", "customer_id", "order_purchase_timestamp"), [(None, "c1", "2018-01-01 00:00:00")])},
    )
    with pytest.raises(QualityGateError) as failure:
        jobs.refresh(spark, bad, warehouse)
    assert any(r.table_name == "stg_orders" and r.column_name == "order_id" for r in failure.value.failed)
    assert _published(warehouse) == before


def test_null_purchase_time_fails_at_mart_check(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    bad = write_golden_exports(
        f"{scratch}/bad",
        {"shop_orders": (("order_id", "customer_id", "order_purchase_timestamp"), [("o1", "c1", None)])},
    )
    build_failure = None
    try:
        jobs.refresh(spark, bad, warehouse)
    except QualityGateError as err:
        build_failure = err
    assert build_failure is not None
    assert [(r.table_name, r.failures) for r in build_failure.failed] == [("daily_sales", 1)]
    assert not warehouse.exists("marts", "daily_sales")


@pytest.mark.parametrize("stop_after", ["load", "stage", "order_lines", "marts", "check_marts"])
def test_restart_after_stop_equals_clean_run(spark, scratch, stop_after):
    folder = write_golden_exports(f"{scratch}/exports")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")

    class Stop(RuntimeError):
        pass

    def stop(step):
        if step == stop_after:
            raise Stop(step)

    with pytest.raises(Stop):
        jobs.refresh(spark, folder, warehouse, on_step=stop)
    for layer, name in jobs.PUBLISHED_MODELS:
        assert not warehouse.exists(layer, name)
    jobs.refresh(spark, folder, warehouse)
    first = {name: sorted(tuple(r) for r in warehouse.read(layer, name).collect()) for layer, name in jobs.PUBLISHED_MODELS}
    jobs.refresh(spark, folder, warehouse)
    second = {name: sorted(tuple(r) for r in warehouse.read(layer, name).collect()) for layer, name in jobs.PUBLISHED_MODELS}
    assert first == second
    assert len(first["order_lines"]) == 7


def test_transform_build_statuses(spark, scratch, data_dir):
    statuses = dict(tuple(r) for r in jobs.transform_build(spark, f"{data_dir}/sf0.001", f"{scratch}/wh").collect())
    assert len(statuses) == 28
    assert set(statuses.values()) == {"pass"}


def test_transform_build_reports_mart_failure_on_odd_rows(spark, scratch, data_dir):
    statuses = dict(tuple(r) for r in jobs.transform_build(spark, f"{data_dir}/odd", f"{scratch}/wh").collect())
    failed = sorted(n for n, s in statuses.items() if s == "fail")
    assert failed == ["not_null:daily_sales.order_date"]
    assert statuses["daily_sales"] == "pass"


def test_transform_build_skips_after_staging_failure(spark, scratch):
    from tests.golden import raw_frames

    overrides = {"sellers": (("seller_id", "seller_state"), [("s1", "SP"), ("s1", "PR")])}
    raw_dir = f"{scratch}/raw"
    for name, frame in raw_frames(spark, overrides).items():
        frame.write.parquet(f"{raw_dir}/{name}.parquet")
    statuses = dict(tuple(r) for r in jobs.transform_build(spark, raw_dir, f"{scratch}/wh").collect())
    assert [n for n, s in statuses.items() if s == "fail"] == ["unique:stg_sellers.seller_id"]
    for name in ("order_lines", "daily_sales", "seller_performance", "state_sales",
                 "not_null:daily_sales.order_date", "not_null:state_sales.customer_state",
                 "not_null:seller_performance.seller_id"):
        assert statuses[name] == "skipped"


def test_bad_export_fails_the_load(spark, scratch):
    folder = write_golden_exports(f"{scratch}/exports")
    with open(f"{folder}/sellers.csv", "a", encoding="utf-8") as f:
        f.write("s7,1234\n")  # a made-up short row: fewer fields than the header
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    with pytest.raises(Exception):
        jobs.ingest_exports(spark, folder, warehouse)


def test_refresh_with_inferred_types_builds_the_same_marts(spark, scratch):
    folder = write_golden_exports(f"{scratch}/exports")
    text = Warehouse(spark, f"{scratch}/text")
    typed = Warehouse(spark, f"{scratch}/typed")
    jobs.refresh(spark, folder, text)
    jobs.refresh(spark, folder, typed, infer_types=True)
    assert dict(typed.read("raw", "order_items").dtypes)["price"] == "double"
    for layer, name in jobs.PUBLISHED_MODELS:
        a, b = text.read(layer, name), typed.read(layer, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_validate_outputs_reports_missing_and_empty_tables(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    folder = write_golden_exports(f"{scratch}/exports")
    jobs.ingest_exports(spark, folder, warehouse)
    empty = spark.createDataFrame([], "order_date date")
    warehouse.write("marts", "daily_sales", empty)
    rows = {r.table_name: (r.present, r.row_count, r.ok) for r in jobs.validate_outputs(spark, warehouse).collect()}
    assert rows["geolocation"] == (True, 0, True)
    assert rows["daily_sales"] == (True, 0, False)
    assert rows["order_lines"] == (False, None, False)
    assert rows["shop_orders"] == (True, 5, True)
