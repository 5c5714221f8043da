"""Catalog tables whose partitions are pointed at freshly written folders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def create_partitioned(spark: SparkSession, table: str, schema: T.StructType, column: str, folder: str) -> None:
    """An empty Parquet table partitioned by ``column``. It is external, so that
    dropping it leaves its files."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({column}) LOCATION '{folder}'")


def partition_values(spark: SparkSession, table: str) -> set[str]:
    """The values of the partition column that ``table`` has, as text."""
    return {row[0].partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def point_partitions(spark: SparkSession, table: str, column: str, places: Mapping[str | int, str]) -> None:
    """Let each partition value in ``places`` be read from its folder there."""
    held = partition_values(spark, table)
    new = [value for value in places if str(value) not in held]
    if new:
        added = " ".join(f"PARTITION ({column} = {value!r}) LOCATION '{places[value]}'" for value in new)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
    for value in set(places).difference(new):
        spark.sql(f"ALTER TABLE {table} PARTITION ({column} = {value!r}) SET LOCATION '{places[value]}'")
