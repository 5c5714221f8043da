"""Incremental refresh equals a full rebuild; streams load each row exactly
once across stops and restarts."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from emporium import schemas
from emporium.operators import enrich, marts
from emporium.operators.staging import Staged
from emporium.plans import queries
from emporium.plans.incremental import LOOKUP_KEYS, UNPLACED, MonthlyModels
from emporium.sources.fs import HadoopFS
from emporium.sources.keyed import KeyedTable
from emporium.sources.monthly import MONTH, MonthTable
from emporium.sources.tables import DataFrames
from emporium.streaming import jobs as streams
from tests.golden import raw_columns, raw_frames


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def _raw(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_incremental_equals_full_rebuild(spark, scratch, small):
    cutoff = "2021-01-01"
    orders = _raw(spark, small, schemas.RAW_ORDERS)
    early = F.coalesce(F.col("order_purchase_timestamp") < cutoff, F.lit(False))
    ids = orders.where(early).select("order_id")
    reviews = _raw(spark, small, schemas.RAW_REVIEWS)
    early_review = F.coalesce(F.col("review_creation_date") < cutoff, F.lit(False))
    first = {n: _raw(spark, small, n) for n in schemas.MODEL_INPUTS}
    first[schemas.RAW_ORDERS] = orders.where(early)
    first[schemas.RAW_REVIEWS] = reviews.where(early_review)
    batch = {schemas.RAW_ORDERS: orders.where(~early), schemas.RAW_REVIEWS: reviews.where(~early_review)}
    for name in (schemas.RAW_ITEMS, schemas.RAW_PAYMENTS):
        first[name] = _raw(spark, small, name).join(ids, "order_id", "left_semi")
        batch[name] = _raw(spark, small, name).join(ids, "order_id", "left_anti")

    models = MonthlyModels(spark, f"models_{uuid.uuid4().hex}", scratch)
    models.full_build(first)
    months = models.apply_batch("b1", batch)
    assert len(months) > 0
    assert _same(models.order_lines(), queries.order_lines(spark, small))
    assert _same(models.daily_sales(), queries.daily_sales(spark, small))
    key = ["seller_id", "seller_state", "total_orders", "total_item_revenue", "total_freight_value"]
    assert _same(models.seller_performance().select(*key), queries.seller_performance(spark, small).select(*key))
    key = ["customer_state", "total_orders", "gross_merchandise_value"]
    assert _same(models.state_sales().select(*key), queries.state_sales(spark, small).select(*key))
    models.apply_batch("b1", batch)
    assert _same(models.order_lines(), queries.order_lines(spark, small))


def _land(spark, df, folder, pieces):
    positioned = df.withColumn("_k", F.monotonically_increasing_id())
    ordered = sorted(r[0] for r in positioned.select("_k").collect())
    size = -(-len(ordered) // pieces)
    bounds = [ordered[i * size] for i in range(pieces)] + [ordered[-1] + 1]
    for i in range(pieces):
        chunk = positioned.where((F.col("_k") >= bounds[i]) & (F.col("_k") < bounds[i + 1])).drop("_k")
        chunk.coalesce(1).write.parquet(f"{folder}/chunk-{i:03d}")


def test_append_stream_is_exactly_once(spark, scratch, small):
    items = _raw(spark, small, schemas.RAW_ITEMS)
    _land(spark, items, f"{scratch}/landing-a", 2)
    target, checkpoint = f"{scratch}/items", f"{scratch}/cp"
    source = streams.parquet_stream(spark, f"{scratch}/landing-a/*", items.schema, files_per_batch=1)
    streams.append_stream(source, target, checkpoint)
    streams.append_stream(source, target, checkpoint)
    assert _same(spark.read.parquet(target), items)


def test_upsert_stream_keeps_latest_row(spark, scratch, small):
    orders = _raw(spark, small, schemas.RAW_ORDERS)
    _land(spark, orders, f"{scratch}/landing", 3)
    table = KeyedTable(spark, f"orders_{uuid.uuid4().hex}", f"{scratch}/orders", ["order_id"], parts=4)
    source = streams.parquet_stream(spark, f"{scratch}/landing/*", orders.schema, files_per_batch=1)
    streams.upsert_stream(source, table, f"{scratch}/cp")
    assert _same(table.read(), orders)


def test_latest_per_key_within_batch(spark):
    batch = spark.createDataFrame(
        [("o1", "second", 2), ("o2", "x", 3), ("o1", "first", 1)], f"order_id string, status string, {streams.ARRIVAL} int"
    )
    got = dict(tuple(r) for r in streams.latest_per_key(batch, ["order_id"]).collect())
    assert got == {"o1": "second", "o2": "x"}


ORDER_ROW = "order_id string, order_purchase_timestamp string, status string"


def _land_file(spark, folder, name, rows, minute):
    """One Parquet file of ``rows``, landed ``minute`` minutes after a fixed time."""
    fs = HadoopFS(spark)
    spark.createDataFrame(rows, ORDER_ROW).coalesce(1).write.parquet(f"{folder}/parts/{name}")
    part = next(f.path for f in fs.list_files(f"{folder}/parts/{name}") if f.path.endswith(".parquet"))
    fs.rename(part, f"{folder}/in/{name}.parquet")
    fs.set_modified(f"{folder}/in/{name}.parquet", 1_600_000_000_000 + minute * 60_000)


def test_later_file_wins_within_one_micro_batch(spark, scratch):
    # The earlier file is the larger one and sorts last by name.
    early = [(f"o{i}", "2021-01-05 10:00:00", "old") for i in range(500)]
    _land_file(spark, scratch, "z", early, 0)
    _land_file(spark, scratch, "a", [("o7", "2021-01-05 10:00:00", "new"), ("o7", "2021-01-05 10:00:00", "newest")], 1)
    table = KeyedTable(spark, f"orders_{uuid.uuid4().hex}", f"{scratch}/orders", ["order_id"], parts=4)
    source = streams.parquet_stream(spark, f"{scratch}/in", spark.createDataFrame([], ORDER_ROW).schema)
    streams.upsert_stream(source, table, f"{scratch}/cp")
    assert table.read().count() == 500
    assert [r.order_id for r in table.read().where("status <> 'old'").collect()] == ["o7"]
    assert table.read().where("order_id = 'o7'").first().status == "newest"


def test_late_rows_are_counted_against_earlier_files_and_batches(spark):
    def row(file, bought):
        return ((file, f"f{file}", 0), bought)

    schema = (
        f"{streams.ARRIVAL} struct<file_modification_time: int, file_path: string, row_index: int>,"
        " order_purchase_timestamp string"
    )
    batch = spark.createDataFrame([row(1, "2021-03-05"), row(1, "2021-03-01"), row(2, "2021-03-04"), row(2, None)], schema)
    assert tuple(streams.count_late_rows(batch, None).first()) == (4, 1, "2021-03-05")
    assert tuple(streams.count_late_rows(batch, "2021-03-02").first()) == (4, 2, "2021-03-05")


def test_export_with_reordered_columns_stops_the_watch(spark, scratch):
    fs = HadoopFS(spark)
    header = ["seller_state", "seller_zip_code_prefix", "seller_city", "seller_id"]
    fs.write_text(f"{scratch}/in/sellers-1.csv", ",".join(header) + "\nSP,01000,sao paulo,s1\n")
    with pytest.raises(StreamingQueryException):
        streams.watch_exports(spark, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/cp", [schemas.RAW_SELLERS])
    assert not [f for f in fs.list_files(f"{scratch}/raw") if f.path.endswith(".parquet")]


def test_continuous_append_stream(spark, scratch, small):
    items = _raw(spark, small, schemas.RAW_ITEMS)
    _land(spark, items, f"{scratch}/landing-c", 2)
    target = f"{scratch}/items-c"
    source = streams.parquet_stream(spark, f"{scratch}/landing-c/*", items.schema)
    query = streams.append_stream(source, target, f"{scratch}/cp-c", continuous=True, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert _same(spark.read.parquet(target), items)


def test_batch_that_empties_a_month(spark, scratch):
    first = raw_frames(spark)
    models = MonthlyModels(spark, f"models_{uuid.uuid4().hex}", scratch)
    models.full_build(first)
    # Every order of January 2018 is restated into February.
    moved = first[schemas.RAW_ORDERS].withColumn(
        "order_purchase_timestamp", F.regexp_replace("order_purchase_timestamp", "^2018-01", "2018-02")
    )
    months = models.apply_batch("move", {schemas.RAW_ORDERS: moved})
    assert sorted(str(m) for m in months) == ["2018-01-01", "2018-02-01"]
    final = dict(first)
    final[schemas.RAW_ORDERS] = moved
    expected = Staged.from_source(DataFrames(final))
    assert _same(models.order_lines(), enrich.order_lines(expected))
    assert _same(models.daily_sales(), marts.daily_sales(enrich.order_lines(expected)))
    assert all(r.order_date.month == 2 for r in models.daily_sales().collect())


def _rows(spark, table, *rows):
    """All-text rows of a raw table; columns not given are null."""
    columns = raw_columns(table)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"`{c}` string" for c in columns))


def _batches(spark):
    """A batch that moves an order to another month, brings a new order with
    its customer, product and seller, and the late customer of an old order;
    and a later batch that changes the same orders."""
    first = {
        schemas.RAW_ORDERS: _rows(
            spark, schemas.RAW_ORDERS,
            {"order_id": "o1", "customer_id": "c1", "order_purchase_timestamp": "2018-02-03 10:00:00"},
            {"order_id": "o9", "customer_id": "c10", "order_purchase_timestamp": "2018-03-01 10:00:00"},
        ),
        schemas.RAW_ITEMS: _rows(
            spark, schemas.RAW_ITEMS,
            {"order_id": "o9", "order_item_id": "2", "product_id": "p10", "seller_id": "s10", "price": "3.00", "freight_value": "1.00"},
        ),
        schemas.RAW_CUSTOMERS: _rows(
            spark, schemas.RAW_CUSTOMERS,
            {"customer_id": "c10", "customer_state": "BA"}, {"customer_id": "c9", "customer_state": "CE"},
        ),
        schemas.RAW_PRODUCTS: _rows(spark, schemas.RAW_PRODUCTS, {"product_id": "p10", "product_category_name": "livros"}),
        schemas.RAW_SELLERS: _rows(spark, schemas.RAW_SELLERS, {"seller_id": "s10", "seller_state": "BA"}),
    }
    second = {
        schemas.RAW_ORDERS: _rows(
            spark, schemas.RAW_ORDERS,
            {"order_id": "o1", "customer_id": "c2", "order_purchase_timestamp": "2018-04-03 10:00:00"},
        ),
        schemas.RAW_REVIEWS: _rows(spark, schemas.RAW_REVIEWS, {"review_id": "r9", "order_id": "o2", "review_score": "5"}),
    }
    return first, second


KEYS = {schemas.RAW_ORDERS: "order_id", schemas.RAW_CUSTOMERS: "customer_id", schemas.RAW_PRODUCTS: "product_id",
        schemas.RAW_SELLERS: "seller_id"}


def _after(frames, *batches):
    """The raw tables after ``batches``, as plain joins and unions."""
    out = dict(frames)
    for batch in batches:
        for name, rows in batch.items():
            kept = out[name].join(rows, KEYS[name], "left_anti") if name in KEYS else out[name]
            out[name] = kept.select(*rows.columns).union(rows)
    return enrich.order_lines(Staged.from_source(DataFrames(out)))


def _assert_current(models, lines):
    assert sorted(map(str, models.order_lines().collect())) == sorted(map(str, lines.collect()))
    assert _same(models.daily_sales(), marts.daily_sales(lines))
    assert _same(models.seller_performance(), marts.seller_performance(lines))
    assert _same(models.state_sales(), marts.state_sales(lines))


def test_batches_with_new_lookups_equal_a_full_rebuild(spark, scratch):
    start = raw_frames(spark)
    first, second = _batches(spark)
    models = MonthlyModels(spark, f"models_{uuid.uuid4().hex}", scratch)
    models.full_build(start)
    models.apply_batch("b1", first)
    _assert_current(models, _after(start, first))
    models.apply_batch("b2", second)
    _assert_current(models, _after(start, first, second))
    assert models.apply_batch("b1", first) == []
    _assert_current(models, _after(start, first, second))


def test_stopped_batch_is_finished_by_applying_it_again(spark, scratch, monkeypatch):
    start = raw_frames(spark)
    first, second = _batches(spark)
    models = MonthlyModels(spark, f"models_{uuid.uuid4().hex}", scratch)
    models.full_build(start)
    before = sorted(map(str, models.order_lines().collect()))
    for method, stop_after in (("write", 6), ("show", 1), ("show", 5)):
        step, done = getattr(MonthTable, method), []

        def stopping(self, *args):
            if len(done) == stop_after:
                raise KeyboardInterrupt
            done.append(self.name)
            return step(self, *args)

        with monkeypatch.context() as patched:
            patched.setattr(MonthTable, method, stopping)
            with pytest.raises(KeyboardInterrupt):
                models.apply_batch("b1", first)
        if method == "write":
            assert sorted(map(str, models.order_lines().collect())) == before
    with pytest.raises(RuntimeError, match="b1 was stopped"):
        models.apply_batch("b2", second)
    models.apply_batch("b1", first)
    _assert_current(models, _after(start, first))
    for name, rows in first.items():
        kept = start[name].join(rows, KEYS[name], "left_anti") if name in KEYS else start[name]
        expected = kept.select(*rows.columns).union(rows)
        assert sorted(map(str, models.read(name).select(*rows.columns).collect())) == sorted(map(str, expected.collect()))


def test_batch_leaves_other_months_alone(spark, scratch):
    start = raw_frames(spark)
    old = {"order_id": "o0", "customer_id": "c1", "order_purchase_timestamp": "2017-05-01 00:00:00"}
    start[schemas.RAW_ORDERS] = start[schemas.RAW_ORDERS].union(_rows(spark, schemas.RAW_ORDERS, old))
    start[schemas.RAW_ITEMS] = start[schemas.RAW_ITEMS].union(_rows(spark, schemas.RAW_ITEMS, {"order_id": "o0", "seller_id": "s1", "price": "1"}))
    models = MonthlyModels(spark, f"models_{uuid.uuid4().hex}", scratch)
    models.full_build(start)

    def files(month):
        tables = [*start, "order_lines", "daily_sales", "seller_months", "state_months"]
        return {
            f for name in tables if name not in LOOKUP_KEYS
            for f in spark.table(f"{models.database}.{name}").inputFiles() if f"={month}/" in f
        }

    untouched, rebuilt = files("2017-05"), files("2018-02")
    _, batch = _batches(spark)
    models.apply_batch("b", batch)
    assert len(untouched) == 6 and files("2017-05") == untouched
    assert not files("2018-02") & rebuilt


def test_rows_that_wait_for_their_order_join_it(spark, scratch):
    start = raw_frames(spark)
    early = _rows(spark, schemas.RAW_ITEMS, {"order_id": "o8", "order_item_id": "1", "seller_id": "s1", "price": "5.00"})
    models = MonthlyModels(spark, f"models_{uuid.uuid4().hex}", scratch)
    models.full_build(start)
    models.apply_batch("items", {schemas.RAW_ITEMS: early})
    items = spark.table(f"{models.database}.{schemas.RAW_ITEMS}").where("order_id = 'o8'")
    assert [r[MONTH] for r in items.collect()] == [UNPLACED]
    order = _rows(
        spark, schemas.RAW_ORDERS,
        {"order_id": "o8", "customer_id": "c1", "order_purchase_timestamp": "2018-05-02 10:00:00"},
    )
    models.apply_batch("orders", {schemas.RAW_ORDERS: order})
    items = spark.table(f"{models.database}.{schemas.RAW_ITEMS}").where("order_id = 'o8'")
    assert [r[MONTH] for r in items.collect()] == ["2018-05"]
    _assert_current(models, _after(start, {schemas.RAW_ITEMS: early, schemas.RAW_ORDERS: order}))
