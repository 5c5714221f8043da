"""Declared data-quality rules and the gate that enforces them.

A rule is evaluated as an aggregate returning its failure count, so each
check is one distributed pass over only the columns it reads; reports are a
handful of rows and are the only thing collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from emporium import schemas


class QualityGateError(RuntimeError):
    """Raised when a declared rule has failures; carries the report rows."""

    def __init__(self, failed: list[Row]):
        self.failed = failed
        names = ", ".join(f"{r.rule}:{r.table_name}.{r.column_name}={r.failures}" for r in failed)
        super().__init__(f"data-quality rules failed: {names}")


def not_null_failures(df: DataFrame, table_name: str, columns: Iterable[str]) -> DataFrame:
    """One report row per column: rows where it is null (every repeated row
    counts). All columns of a table are counted in one pass."""
    columns = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(columns)])
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit("not_null").alias("rule"),
                F.col(f"_c{i}").cast("long").alias("failures"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(rows))


def unique_failures(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One report row: distinct non-null values occurring on more than one
    row (a value on three rows counts once). Values compare exactly."""
    repeated = (
        df.select(column)
        .where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("rule"),
        "failures",
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _grouped(rules: Iterable[tuple[str, str, str]], rule: str) -> dict[str, list[str]]:
    grouped: dict[str, list[str]] = {}
    for table, column, kind in rules:
        if kind == rule:
            grouped.setdefault(table, []).append(column)
    return grouped


def rule_report(models: Mapping[str, DataFrame], rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Failures of ``rules`` ((model, column, rule) triples) over ``models``,
    in rule order."""
    rules = list(rules)
    frames = []
    for table, columns in _grouped(rules, "not_null").items():
        frames.append(not_null_failures(models[table], table, columns))
    for table, columns in _grouped(rules, "unique").items():
        for column in columns:
            frames.append(unique_failures(models[table], table, column))
    return _union(frames)


def check_not_null(staging: Mapping[str, DataFrame]) -> DataFrame:
    """The nine not-null rules declared on the staging models."""
    rules = [r for r in schemas.STAGING_RULES if r[2] == "not_null"]
    return rule_report(staging, rules)


def check_unique(staging: Mapping[str, DataFrame]) -> DataFrame:
    """The four unique rules declared on the staging models."""
    rules = [r for r in schemas.STAGING_RULES if r[2] == "unique"]
    return rule_report(staging, rules)


def check_translation_unique(categories: DataFrame) -> DataFrame:
    """Optional rule: category names with more than one English name. A
    repeated name would multiply order lines; this only reports it."""
    return unique_failures(categories, "stg_category_translation", "product_category_name")


def quality_report(staging: Mapping[str, DataFrame], marts: Mapping[str, DataFrame]) -> DataFrame:
    """All sixteen declared rules: thirteen on staging, three on the marts."""
    return rule_report(staging, schemas.STAGING_RULES).unionByName(
        rule_report(marts, schemas.MART_RULES)
    )


def enforce(report: DataFrame) -> list[Row]:
    """Raise QualityGateError when any rule in ``report`` has failures;
    otherwise return the report rows."""
    rows = report.collect()
    failed = [row for row in rows if row.failures and row.failures > 0]
    if failed:
        raise QualityGateError(failed)
    return rows
