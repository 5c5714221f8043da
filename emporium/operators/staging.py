"""Staging: one typed, 1:1 projection per raw table.

Staging never filters, trims or deduplicates rows; it only names and types
columns. The projections are lazy, so Catalyst inlines them into whatever
reads them and prunes the columns that reader does not need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from emporium import schemas
from emporium.functions.casts import sql_cast
from emporium.sources.tables import TableSource


def staging_expressions(raw_name: str) -> list[str]:
    """SQL expressions typing each staging column of ``raw_name``."""
    return [
        f"{sql_cast(kind, f'`{source}`', f'{raw_name}.{source}')} AS {out}"
        for out, source, kind in schemas.STAGING_COLUMNS[raw_name]
    ]


def stage(raw_name: str, raw: DataFrame) -> DataFrame:
    """Type the raw table ``raw_name``. Extra raw columns are ignored; a
    missing one is an analysis error. The typing rules are those of
    ``emporium.functions.casts``, written as SQL so the same text also
    defines the catalog views."""
    return raw.selectExpr(*staging_expressions(raw_name))


def stage_orders(raw: DataFrame) -> DataFrame:
    """Ids and status as text; five timestamps as timestamp_ntz."""
    return stage(schemas.RAW_ORDERS, raw)


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Ids as text, item number as bigint, deadline as timestamp_ntz,
    price and freight as decimal(28,9)."""
    return stage(schemas.RAW_ITEMS, raw)


def stage_order_payments(raw: DataFrame) -> DataFrame:
    return stage(schemas.RAW_PAYMENTS, raw)


def stage_reviews(raw: DataFrame) -> DataFrame:
    return stage(schemas.RAW_REVIEWS, raw)


def stage_customers(raw: DataFrame) -> DataFrame:
    """All text; zip prefixes stay exactly as stored."""
    return stage(schemas.RAW_CUSTOMERS, raw)


def stage_products(raw: DataFrame) -> DataFrame:
    """Seven measures as bigint; fixes the two misspelt length headers."""
    return stage(schemas.RAW_PRODUCTS, raw)


def stage_sellers(raw: DataFrame) -> DataFrame:
    return stage(schemas.RAW_SELLERS, raw)


def stage_category_translation(raw: DataFrame) -> DataFrame:
    return stage(schemas.RAW_CATEGORIES, raw)


def stage_geolocation(raw: DataFrame) -> DataFrame:
    """Geolocation passes through unchanged in its export column order."""
    return stage(schemas.RAW_GEOLOCATION, raw)


def stage_order_exports(raw: DataFrame) -> DataFrame:
    """Order id and status as text; export and order times as timestamp_ntz."""
    return stage(schemas.RAW_ORDER_EXPORTS, raw)


@dataclass(frozen=True)
class Staged:
    """The eight staging models the transformation reads."""

    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    categories: DataFrame

    @classmethod
    def from_source(cls, source: TableSource) -> "Staged":
        return cls(
            orders=stage_orders(source.read(schemas.RAW_ORDERS)),
            items=stage_order_items(source.read(schemas.RAW_ITEMS)),
            payments=stage_order_payments(source.read(schemas.RAW_PAYMENTS)),
            reviews=stage_reviews(source.read(schemas.RAW_REVIEWS)),
            customers=stage_customers(source.read(schemas.RAW_CUSTOMERS)),
            products=stage_products(source.read(schemas.RAW_PRODUCTS)),
            sellers=stage_sellers(source.read(schemas.RAW_SELLERS)),
            categories=stage_category_translation(source.read(schemas.RAW_CATEGORIES)),
        )

    def by_model_name(self) -> dict[str, DataFrame]:
        return {
            "stg_orders": self.orders,
            "stg_order_items": self.items,
            "stg_order_payments": self.payments,
            "stg_reviews": self.reviews,
            "stg_customers": self.customers,
            "stg_products": self.products,
            "stg_sellers": self.sellers,
            "stg_category_translation": self.categories,
        }


def _duckdb_cast(source: str, kind: str) -> str:
    column = f'"{source}"'
    if kind == "integer":
        return f"CAST(round(CAST({column} AS DECIMAL(38,9))) AS BIGINT)"
    if kind == "money":
        return f"CAST({column} AS DECIMAL(28,9))"
    if kind == "timestamp":
        return f"CAST({column} AS TIMESTAMP)"
    if kind == "double":
        return f"CAST({column} AS DOUBLE)"
    return f"CAST({column} AS VARCHAR)"


def _staging_ctes() -> str:
    ctes = []
    for raw_name, model in [
        *schemas.STAGING_NAMES.items(),
        (schemas.RAW_GEOLOCATION, "stg_geolocation"),
        (schemas.RAW_ORDER_EXPORTS, "stg_order_exports"),
    ]:
        cols = ",\n    ".join(
            f"{_duckdb_cast(src, kind)} AS {out}" for out, src, kind in schemas.STAGING_COLUMNS[raw_name]
        )
        ctes.append(f"{model} AS (\n  SELECT\n    {cols}\n  FROM {raw_name}\n)")
    return ",\n".join(ctes)


# Reference SQL (DuckDB) for the staging models, as common table expressions
# over the raw tables registered under their own names. Tests compare the
# staging functions and everything built on them with SQL that starts here.
STAGING_SQL_CTES = _staging_ctes()


def staging_view_sql(raw_name: str, raw_table: str) -> str:
    """Spark SQL text of the staging model for ``raw_name`` reading the
    catalog table ``raw_table``; the same typing rules as ``stage``, kept as
    SQL so a view re-reads the raw table each time it is queried."""
    cols = ",\n  ".join(staging_expressions(raw_name))
    return f"SELECT\n  {cols}\nFROM {raw_table}"
