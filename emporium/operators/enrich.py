"""The order-line table: every order joined to its items and lookups.

Join plan (chosen for scale, same rows as joining everything onto orders):

* Item lookups first, at item grain: products on ``product_id``, the
  category translation on the category name, sellers on ``seller_id``.
  Orders without items never reach these joins, so their null keys cannot
  pile up in one shuffle partition.
* Order grain: orders join customers on ``customer_id`` (both grow with the
  data, so neither is broadcast by hint; AQE broadcasts only what it
  measures as small at runtime).
* Payments and reviews are aggregated per ``order_id`` *before* joining, so
  several payments or reviews never multiply lines. Their aggregation
  already hash-partitions them by ``order_id``, so the last three joins on
  ``order_id`` share one partitioning with no extra shuffle of the
  aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium import schemas
from emporium.functions.casts import elapsed_days
from emporium.sources.fs import HadoopFS
from emporium.operators.staging import Staged


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: exact sum of payment values and the plain mean of
    installment counts. Repeated rows count again; a null order id forms
    its own row."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.avg("payment_installments").alias("avg_payment_installments"),
    )


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Per order: mean of non-null review scores over every review row."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
    )


def with_delivery_days(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "delivery_days",
        elapsed_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")),
    )


def delivery_days(orders: DataFrame) -> DataFrame:
    """Per order: whole days from purchase to customer delivery."""
    return with_delivery_days(orders).select("order_id", "delivery_days")


# A lookup is broadcast only after a bounded count shows it has at most this
# many rows (two short text columns: a few MB at most).
LOOKUP_BROADCAST_MAX_ROWS = 100_000


# Verdicts of the checks below, by check, plan and unchanged files.
_LOOKUP_CHECKS: dict[tuple, bool] = {}


def _lookup_key(lookup: DataFrame, check: object) -> tuple | None:
    """The lookup's plan and the size and age of every file it reads; None
    when it reads no files (then it is always counted)."""
    files = lookup.inputFiles()
    if not files:
        return None
    fs = HadoopFS(lookup.sparkSession)
    stamps = []
    for path in sorted(files):
        infos = fs.list_files(path, recursive=False)
        stamps.append((path, tuple((i.size, i.modified) for i in infos)))
    plan = lookup._jdf.queryExecution().analyzed().semanticHash()
    return (plan, check, tuple(stamps))


def _checked(lookup: DataFrame, check: object, run: Callable[[], bool]) -> bool:
    """What ``run`` finds, remembered for the same plan over unchanged files."""
    key = _lookup_key(lookup, check)
    if key is None:
        return run()
    if key not in _LOOKUP_CHECKS:
        _LOOKUP_CHECKS[key] = run()
    return _LOOKUP_CHECKS[key]


def repeats_a_key(lookup: DataFrame, key: str) -> bool:
    """Whether a left join to ``lookup`` can multiply rows: some ``key``,
    nulls aside, occurs twice."""
    def run() -> bool:
        repeated = lookup.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
        return not repeated.isEmpty()

    return _checked(lookup, ("repeats", key), run)


def broadcast_if_small(lookup: DataFrame, max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it provably holds at most
    ``max_rows`` rows (the check reads at most ``max_rows + 1`` rows);
    otherwise unchanged, and the planner picks a shuffle join. The verdict
    is remembered for the same plan over unchanged files."""
    small = _checked(lookup, max_rows, lambda: lookup.limit(max_rows + 1).count() <= max_rows)
    return F.broadcast(lookup) if small else lookup


CUSTOMER_COLUMNS = ("customer_state", "customer_city")
SELLER_COLUMNS = ("seller_state", "seller_city")
CATEGORY_COLUMNS = ("product_category_name", "product_category_name_english")


def enriched_items(staged: Staged, with_sellers: bool = True, with_categories: bool = True) -> DataFrame:
    """Items with their product category and English category name (unless
    ``with_categories`` is false and no category has several translations)
    and seller location (unless ``with_sellers`` is false). Each lookup joins the item
    rows directly, so every lookup is sized on its own. The translation
    table is keyed by a few dozen category names: shuffling item rows by
    that key would put a popular category in one task, so it is broadcast
    once a bounded count proves it small. Products and sellers grow with the
    data and are left to the planner and AQE. Unmatched lookups give nulls;
    a category with n translations gives n rows."""
    items = staged.items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )
    out = items
    categories = staged.categories.select(*CATEGORY_COLUMNS)
    if with_categories or repeats_a_key(categories, "product_category_name"):
        products = staged.products.select("product_id", "product_category_name")
        out = out.join(products, "product_id", "left").join(
            broadcast_if_small(categories), "product_category_name", "left"
        )
    if with_sellers:
        sellers = staged.sellers.select("seller_id", "seller_state", "seller_city")
        out = out.join(sellers, "seller_id", "left")
    return out


def order_lines(
    staged: Staged,
    keep_orders_without_items: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One line per item row of each order, plus one line with null item
    columns for an order without items (unless ``keep_orders_without_items``
    is false). Items of unknown orders are dropped. Payment totals and the
    review score repeat on every line of their order.

    ``columns`` narrows the output to what a caller reads. Customers, products
    and sellers are keyed by unique ids (declared, and checked by the quality
    gate), so their joins never change the number of lines and are left out
    when none of their columns is wanted. A category with several translations
    does multiply lines; the product and translation joins are left out only
    once the translation table, a few dozen rows, is found to have none."""
    wanted = list(schemas.ORDER_LINE_COLUMNS if columns is None else columns)
    need_customers = any(c in wanted for c in CUSTOMER_COLUMNS)
    need_sellers = any(c in wanted for c in SELLER_COLUMNS)
    need_categories = any(c in wanted for c in CATEGORY_COLUMNS)
    orders = with_delivery_days(staged.orders).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "delivery_days",
    )
    if need_customers:
        customers = staged.customers.select("customer_id", *CUSTOMER_COLUMNS)
        orders = orders.join(customers, "customer_id", "left")
    how = "left" if keep_orders_without_items else "inner"
    items = enriched_items(staged, with_sellers=need_sellers, with_categories=need_categories)
    lines = (
        orders.join(items, "order_id", how)
        .join(order_payment_totals(staged.payments), "order_id", "left")
        .join(order_review_scores(staged.reviews), "order_id", "left")
    )
    return lines.select(*[c for c in schemas.ORDER_LINE_COLUMNS if c in wanted])
