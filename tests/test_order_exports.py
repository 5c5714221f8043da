"""Histories and delays from streamed exports: hand-worked rows, any order of
arrival, any batch size, restarts."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from emporium.operators import history
from emporium.operators.staging import stage_order_exports
from emporium.plans import queries_sql
from emporium.sources.keyed import KeyedTable, RepeatedKeys
from emporium.streaming import exports as streams
from tests.helpers import assert_same_rows

SCHEMA = (
    "order_id string, exported_at string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string"
)


def export(order: str, night: int, status: str | None, bought: str | None = "2021-03-01 10:00:00") -> tuple:
    return order, f"2021-03-{night:02d} 02:00:00", status, bought, None, None, None


EXPORTS = [
    export("a", 2, "created"),
    export("a", 3, "created"),
    export("a", 5, "shipped"),
    export("a", 5, "shipped"),
    export("a", 4, "canceled"),
    export("a", 6, "created"),
    export("b", 9, None, None),
    export("c", 2, "created", "2021-03-01 02:00:00"),
    export("d", 2, "created", "2021-03-01 01:59:59"),
    export("d", 8, "created", "2021-02-01 00:00:00"),
]


def new_table(spark, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"exports_{uuid.uuid4().hex}", folder, ["order_id"], parts=4)


def land(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_periods_by_hand(spark):
    typed = stage_order_exports(spark.createDataFrame(EXPORTS, SCHEMA))
    rows = history.status_periods(history.with_validity(history.one_per_night(typed))).orderBy("order_id", "valid_from").collect()
    night = lambda n: dt.datetime(2021, 3, n, 2)
    assert [tuple(r)[:5] for r in rows if r.order_id in "ab"] == [
        ("a", night(2), night(4), False, "created"),
        ("a", night(4), night(5), False, "canceled"),
        ("a", night(5), night(6), False, "shipped"),
        ("a", night(6), None, True, "created"),
        ("b", night(9), None, True, None),
    ]


def test_delays_by_hand(spark):
    typed = stage_order_exports(spark.createDataFrame(EXPORTS, SCHEMA))
    got = {r.order_date: tuple(r)[1:] for r in history.order_delays(history.first_arrivals(typed)).collect()}
    # Order c took exactly 24 hours, d a second more.
    assert got == {None: (1, 0, dt.datetime(2021, 3, 9, 2)), dt.date(2021, 3, 1): (3, 1, dt.datetime(2021, 3, 2, 2))}


@pytest.mark.parametrize("seed", [1, 2])
def test_arrival_order_batches_and_restarts_change_nothing(spark, scratch, seed):
    rows = EXPORTS + EXPORTS[:3]
    random.Random(seed).shuffle(rows)
    states, arrivals = new_table(spark, f"{scratch}/states"), new_table(spark, f"{scratch}/arrivals")
    size = 3 if seed == 1 else 6
    for start in range(0, len(rows), size):
        land(spark, f"{scratch}/in", rows[start : start + size])
        source = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")
        streams.stream_status_history(source, states, f"{scratch}/progress-1")
        streams.stream_first_arrivals(source, arrivals, f"{scratch}/progress-2")
    typed = stage_order_exports(spark.createDataFrame(EXPORTS, SCHEMA))
    whole = history.status_periods(history.with_validity(history.one_per_night(typed)))
    key = lambda r: (r[0], r[1])
    assert sorted(streams.status_history(states).collect(), key=key) == sorted(whole.collect(), key=key)
    whole = history.order_delays(history.first_arrivals(typed))
    assert {tuple(r) for r in streams.order_delays(arrivals).collect()} == {tuple(r) for r in whole.collect()}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_exports_match_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    typed = stage_order_exports(spark.read.parquet(f"{path}/order_exports.parquet"))
    periods = history.status_periods(history.with_validity(history.one_per_night(typed)))
    assert_same_rows(periods, queries_sql.ORDER_STATUS_HISTORY_SQL, path)
    assert_same_rows(history.order_delays(history.first_arrivals(typed)), queries_sql.ORDER_DELAYS_SQL, path)


def test_upsert_rewrites_only_touched_parts(spark, scratch):
    table = KeyedTable(spark, f"keyed_{uuid.uuid4().hex}", scratch, ["id"], parts=8)
    first = spark.range(100).select("id", F.lit("old").alias("state"))
    assert len(table.upsert(first)) == 8
    before = {f.split("part=")[1][0]: f for f in spark.table(table.name).inputFiles()}
    touched = table.upsert(spark.createDataFrame([(5, "new"), (200, "new")], "id long, state string"))
    after = {f.split("part=")[1][0]: f for f in spark.table(table.name).inputFiles()}
    assert {int(part) for part in after if after[part] != before[part]} == set(touched) and len(touched) <= 2
    assert {r.id for r in table.read().where("state = 'new'").collect()} == {5, 200}
    assert table.read().count() == 101
    with pytest.raises(RepeatedKeys):
        table.upsert(first.union(first))
    assert table.read().count() == 101
    assert table.upsert(first.limit(0)) == []
