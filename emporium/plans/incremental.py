"""Incremental refresh: rebuild only the purchase months a batch touches.

Orders, their items, payments and reviews, the order lines and the daily mart
are stored by purchase month. All-time seller and state marts are kept as
per-month partial aggregates (distinct orders, sums and counts) and
re-aggregated on read. Because every line of an order carries the order's
purchase time, an order lives in exactly one month, so summing per-month
distinct order counts gives the exact all-time distinct count, and sums and
counts combine into exact means.

Applying a batch:

1. Changed orders are those named by any batch row, and those whose customer,
   product or seller comes with the batch. Their months, before and after the
   batch, are the only ones rebuilt (a late review restates its order's month).
   Only this month list reaches the driver.
2. All rows of the changed orders, as they are after the batch, are set down in a
   folder of the batch. Items, payments and reviews have the month of their order;
   those that arrive before it wait in a part of their own until it comes.
3. Only changed orders go through the join. In each touched month of each table,
   their rows replace the earlier ones; all other rows are carried over.
4. Once everything is written, the partitions are pointed at the new folders and
   the batch is noted as done. A batch that was stopped, wherever that was, is
   finished by applying it again: step 3 starts from the folder of step 2, so it
   gives the same tables however often it runs.

One job at a time may write; between the first and the last pointed partition
readers can see some tables after the batch and others before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import schemas
from emporium.functions.casts import to_timestamp
from emporium.operators import enrich, marts
from emporium.operators.staging import Staged
from emporium.sources.keyed import KeyedTable, require_unique
from emporium.sources.monthly import MONTH, NO_MONTH, MonthTable, month_of
from emporium.sources.tables import DataFrames

DETAILS = (schemas.RAW_ITEMS, schemas.RAW_PAYMENTS, schemas.RAW_REVIEWS)
ORDER_KEYED = (schemas.RAW_ORDERS, *DETAILS)
LOOKUP_KEYS = {
    schemas.RAW_CUSTOMERS: "customer_id",
    schemas.RAW_PRODUCTS: "product_id",
    schemas.RAW_SELLERS: "seller_id",
}
# The month of rows whose order has not arrived.
UNPLACED = "unplaced"
# Steps of a batch.
STAGED, DONE = "staged", "done"


def seller_month_partials(lines: DataFrame) -> DataFrame:
    """Per (month, seller): distinct orders, sums and counts that combine
    exactly across months."""
    return (
        lines.where(F.col("seller_id").isNotNull())
        .groupBy(MONTH, "seller_id", "seller_state")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
            F.sum("avg_review_score").alias("score_sum"),
            F.count("avg_review_score").alias("score_n"),
            F.sum("delivery_days").alias("days_sum"),
            F.count("delivery_days").alias("days_n"),
        )
    )


def state_month_partials(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("customer_state").isNotNull())
        .groupBy(MONTH, "customer_state")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum(F.col("price") + F.col("freight_value")).alias("gmv"),
            F.sum("avg_review_score").alias("score_sum"),
            F.count("avg_review_score").alias("score_n"),
            F.sum("delivery_days").alias("days_sum"),
            F.count("delivery_days").alias("days_n"),
        )
    )


def _mean(total: str, count: str) -> F.Column:
    n = F.sum(count)
    return F.when(n > 0, F.sum(total).cast("double") / n)


def _order_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(MONTH, month_of(to_timestamp(F.col("order_purchase_timestamp"))))


def _placed(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """``rows`` with the month of their order, or ``UNPLACED`` if it is not in
    ``orders``."""
    months = orders.groupBy("order_id").agg(F.min(MONTH).alias("_order_month"))
    month = F.coalesce("_order_month", F.lit(UNPLACED)).alias(MONTH)
    columns = [c for c in rows.columns if c != MONTH]
    return rows.join(months, "order_id", "left").select(*columns, month)


def _lines(frames: Mapping[str, DataFrame]) -> DataFrame:
    lines = enrich.order_lines(Staged.from_source(DataFrames(frames)))
    return lines.withColumn(MONTH, month_of(F.col("order_purchase_timestamp")))


class MonthlyModels:
    """Raw tables, order lines and marts as tables of the catalog's ``database``,
    with their files below ``root``. The catalog must outlive the job (a Hive
    metastore) if the tables are to."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        self.batches = f"{database}.batches"

    # Reading

    def _table(self, name: str) -> MonthTable:
        return MonthTable(self.spark, f"{self.database}.{name}", f"{self.root}/{name}")

    def _lookup(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.database}.{name}", f"{self.root}/{name}", [LOOKUP_KEYS[name]])

    def exists(self) -> bool:
        """Whether a full build has finished."""
        return self.spark.catalog.databaseExists(self.database) and self.spark.catalog.tableExists(self.batches)

    def read(self, name: str) -> DataFrame:
        """Current raw table ``name``."""
        return self._lookup(name).read() if name in LOOKUP_KEYS else self._table(name).read().drop(MONTH)

    def order_lines(self) -> DataFrame:
        return self.read("order_lines").select(*schemas.ORDER_LINE_COLUMNS)

    def daily_sales(self) -> DataFrame:
        return self.read("daily_sales").select(*schemas.DAILY_SALES_COLUMNS)

    def seller_performance(self) -> DataFrame:
        return (
            self.read("seller_months")
            .groupBy("seller_id", "seller_state")
            .agg(
                F.sum("orders").alias("total_orders"),
                F.sum("revenue").alias("total_item_revenue"),
                F.sum("freight").alias("total_freight_value"),
                _mean("score_sum", "score_n").alias("avg_review_score"),
                _mean("days_sum", "days_n").alias("avg_delivery_days"),
            )
        )

    def state_sales(self) -> DataFrame:
        return (
            self.read("state_months")
            .groupBy("customer_state")
            .agg(
                F.sum("orders").alias("total_orders"),
                F.sum("gmv").alias("gross_merchandise_value"),
                _mean("score_sum", "score_n").alias("avg_review_score"),
                _mean("days_sum", "days_n").alias("avg_delivery_days"),
            )
        )

    # Writing

    def _write(self, raw: Mapping[str, DataFrame], lines: DataFrame, months: Collection[str] | None) -> None:
        """Make ``raw`` and ``lines`` all rows of ``months`` (None: of every month),
        and build the marts from the written lines, so that the join runs once."""
        fresh = {name: self._table(name).write(rows) for name, rows in raw.items()}
        fresh["order_lines"] = self._table("order_lines").write(lines)
        written = self._table("order_lines").written(fresh["order_lines"])
        daily = marts.daily_sales(written)
        fresh["daily_sales"] = self._table("daily_sales").write(daily.withColumn(MONTH, month_of(F.col("order_date"))))
        fresh["seller_months"] = self._table("seller_months").write(seller_month_partials(written))
        fresh["state_months"] = self._table("state_months").write(state_month_partials(written))
        for name, rows in fresh.items():
            waiting = {UNPLACED} if name in DETAILS else set()
            self._table(name).show(rows, None if months is None else waiting.union(months))

    def full_build(self, frames: Mapping[str, DataFrame]) -> None:
        """Load ``frames`` as the raw tables (replacing them) and build every
        month."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.batches}")
        orders = _order_month(frames[schemas.RAW_ORDERS])
        raw = {schemas.RAW_ORDERS: orders}
        for name, frame in frames.items():
            if name in DETAILS:
                raw[name] = _placed(frame, orders)
            elif name in LOOKUP_KEYS:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{name}")
                self._lookup(name).upsert(frame, unique=True)
            elif name != schemas.RAW_ORDERS:
                raw[name] = frame.withColumn(MONTH, F.lit(NO_MONTH))
        self._write(raw, _lines(frames), None)
        self.spark.sql(
            f"CREATE TABLE {self.batches} (batch string, step string, folder string, months array<string>)"
            f" USING parquet LOCATION '{self.root}/batches/{uuid.uuid4().hex}'"
        )

    def _note(self, batch_id: str, step: str, folder: str, months: Collection[str]) -> None:
        row = self.spark.createDataFrame([(batch_id, step, folder, sorted(months))], self.spark.table(self.batches).schema)
        row.coalesce(1).write.insertInto(self.batches)

    def _stage(self, folder: str, frames: Mapping[str, DataFrame]) -> set[str]:
        """Write the changed orders' ids and all their rows, as they are after the
        batch, to ``folder``. Returns their months before and after it."""
        named = [f.select(F.col("order_id").cast("string")) for name, f in frames.items() if name in ORDER_KEYED]
        for name, key in LOOKUP_KEYS.items():
            if name in frames:
                users = schemas.RAW_ORDERS if name == schemas.RAW_CUSTOMERS else schemas.RAW_ITEMS
                named.append(self.read(users).join(frames[name].select(key), key, "left_semi").select("order_id"))
        reduce(DataFrame.unionByName, named).distinct().write.parquet(f"{folder}/changed")
        changed = self.spark.read.parquet(f"{folder}/changed")

        stored = self._table(schemas.RAW_ORDERS).read()
        before = {r[0] for r in stored.join(changed, "order_id", "left_semi").select(MONTH).distinct().collect()}
        for name in ORDER_KEYED:
            stored = self._table(name).read(before if name == schemas.RAW_ORDERS else before | {UNPLACED})
            rows = stored.join(changed, "order_id", "left_semi").select(*stored.columns)
            if name == schemas.RAW_ORDERS and name in frames:
                rows = rows.join(frames[name], "order_id", "left_anti").select(*stored.columns)
                rows = rows.unionByName(_order_month(frames[name]).select(*stored.columns))
            elif name in frames:
                rows = rows.unionByName(frames[name].withColumn(MONTH, F.lit(UNPLACED)).select(*stored.columns))
            if name in DETAILS:
                rows = _placed(rows, self.spark.read.parquet(f"{folder}/{schemas.RAW_ORDERS}"))
            rows.write.parquet(f"{folder}/{name}")
        after = self.spark.read.parquet(f"{folder}/{schemas.RAW_ORDERS}").select(MONTH).distinct().collect()
        return before | {r[0] for r in after}

    def apply_batch(self, batch_id: str, frames: Mapping[str, DataFrame], orders_unique: bool = False) -> list:
        """Apply one batch of raw rows and rebuild the months it touches.
        Orders, customers, products and sellers replace stored rows with their
        id; items, payments and reviews are added. A batch id that has been
        applied before changes nothing, even after later batches; one that was
        stopped is finished, and until then no other batch is accepted.

        Returns the first days of the months rebuilt (None for orders without
        a purchase time). ``orders_unique`` skips the repeated-key check on
        the batch's orders when the caller already keeps one row per order."""
        unknown = set(frames) - set(ORDER_KEYED) - set(LOOKUP_KEYS)
        if unknown:
            raise ValueError(f"batches cannot carry {sorted(unknown)}")
        noted = self.spark.table(self.batches)
        steps = {row.step: row for row in noted.where(F.col("batch") == batch_id).collect()}
        if DONE in steps:
            return []
        stopped = noted.join(noted.where(F.col("step") == DONE).select("batch"), "batch", "left_anti")
        stopped = stopped.where(F.col("batch") != batch_id).first()
        if stopped:
            raise RuntimeError(f"batch {stopped.batch} was stopped; apply it again first")
        if STAGED in steps:
            folder, months = steps[STAGED].folder, set(steps[STAGED].months)
        else:
            for name in set(frames) & set(LOOKUP_KEYS):
                require_unique(frames[name], [LOOKUP_KEYS[name]])
            if schemas.RAW_ORDERS in frames and not orders_unique:
                require_unique(frames[schemas.RAW_ORDERS], ["order_id"])
            folder = f"{self.root}/staged/{uuid.uuid4().hex}"
            months = self._stage(folder, frames)
            self._note(batch_id, STAGED, folder, months)

        for name in set(frames) & set(LOOKUP_KEYS):
            self._lookup(name).upsert(frames[name], unique=True)
        changed = self.spark.read.parquet(f"{folder}/changed")
        staged = {name: self.spark.read.parquet(f"{folder}/{name}") for name in ORDER_KEYED}
        others = {name: self.read(name) for name in (*LOOKUP_KEYS, schemas.RAW_CATEGORIES)}

        def replaced(name: str, rows: DataFrame) -> DataFrame:
            stored = self._table(name).read(months | {UNPLACED})
            kept = stored.join(changed, "order_id", "left_anti").select(*stored.columns)
            return kept.unionByName(rows.select(*stored.columns))

        # Without new orders no other row changes its month.
        rewritten = ORDER_KEYED if schemas.RAW_ORDERS in frames else set(DETAILS) & set(frames)
        lines = _lines({name: rows.drop(MONTH) for name, rows in staged.items()} | others)
        self._write({name: replaced(name, staged[name]) for name in rewritten}, replaced("order_lines", lines), months)
        self._note(batch_id, DONE, folder, months)
        return [None if m == NO_MONTH else date.fromisoformat(f"{m}-01") for m in sorted(months)]
