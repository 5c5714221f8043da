"""An audit of the keys that the order-line joins meet on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.staging import Staged

#: Joins by their key; each names its left and its right table.
JOINS = {
    "order_id": (("orders", "items"), ("orders", "payments"), ("orders", "reviews")),
    "customer_id": (("orders", "customers"),),
    "product_id": (("items", "products"),),
    "seller_id": (("items", "sellers"),),
    "product_category_name": (("products", "translation"),),
}


def _audit(key: str, joins: tuple[tuple[str, str], ...], tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each of ``joins``, from how often each table has each value of
    ``key``. Tables that share a key share its shuffle, and rows are counted
    before it, so that a frequent or missing value costs no more than others."""
    names = sorted({name for join in joins for name in join})
    rows = [
        tables[name].select(F.col(key).alias("key"), *[F.lit(int(other == name)).alias(other) for other in names])
        for name in names
    ]
    counts = reduce(DataFrame.unionByName, rows).groupBy("key").agg(*[F.sum(name).alias(name) for name in names])
    known = F.col("key").isNotNull()

    def figures(left: str, right: str) -> F.Column:
        here, there = F.col(left), F.col(right)
        total = lambda rows, condition: F.coalesce(F.sum(F.when(condition, rows)), F.lit(0))
        return F.struct(
            F.lit(f"{left}-{right}").alias("join_name"),
            F.coalesce(F.sum(here), F.lit(0)).alias("left_rows"),
            total(here, ~known).alias("left_null_keys"),
            total(here, known & (there == 0)).alias("left_unmatched"),
            total(there, ~known | (here == 0)).alias("right_unmatched"),
            F.count_if(known & (there > 1)).alias("right_repeated_keys"),
        )

    return counts.agg(F.array(*[figures(*join) for join in joins]).alias("joins")).select(F.inline("joins"))


def audit_join_keys(staged: Staged) -> DataFrame:
    """For each of the seven joins behind the order lines: rows of the left table,
    those without a key, those whose key the right table lacks (they lose its
    columns), rows of the right table that nothing on the left needs, and keys
    that stand on several right rows (they multiply lines). Tables are compared
    whole; keys must be equal to the letter. Nothing is changed."""
    tables = {
        "orders": staged.orders,
        "items": staged.items,
        "payments": staged.payments,
        "reviews": staged.reviews,
        "customers": staged.customers,
        "products": staged.products,
        "sellers": staged.sellers,
        "translation": staged.categories,
    }
    return reduce(DataFrame.unionByName, [_audit(key, joins, tables) for key, joins in JOINS.items()])
