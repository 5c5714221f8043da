"""Tables stored by month, as partitions of ordinary Parquet tables in Spark's catalog.

A change writes the new contents of the months it touches to a fresh folder and
then points those partitions at it. Files of other months stay as they are, and
whatever reads the old files goes on undisturbed. Replaced folders stay on disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.sources.fs import HadoopFS
from emporium.sources.partitions import create_partitioned, partition_values, point_partitions

MONTH = "load_month"
NO_MONTH = "none"


def month_of(timestamp: Column) -> Column:
    """``YYYY-MM`` from the start of a timestamp or its text. No parsing, so an
    odd value cannot fail a load; rows without a value share ``NO_MONTH``."""
    text = F.substring(timestamp.cast("string"), 1, 7)
    return F.when(F.length(text) > 0, text).otherwise(F.lit(NO_MONTH))


class MonthTable:
    """The catalog table ``name``, whose files lie below ``folder``."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        self.folder = folder.rstrip("/")

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Rows of ``months`` (default all) with their ``MONTH``. Only the files
        of those months are read."""
        rows = self.spark.table(self.name)
        return rows if months is None else rows.where(F.col(MONTH).isin(sorted(months)))

    def write(self, rows: DataFrame) -> tuple[str, T.StructType]:
        """Write ``rows`` to a fresh folder that no reader sees before ``show``.
        The rebalance gathers a month into few files and splits one that is too
        large for a task."""
        fresh = f"{self.folder}/{uuid.uuid4().hex}"
        rows = rows.select(*[c for c in rows.columns if c != MONTH], MONTH)
        rows.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(fresh)
        return fresh, rows.schema

    def written(self, fresh: tuple[str, T.StructType]) -> DataFrame:
        """The rows of a ``write``."""
        folder, schema = fresh
        return self.spark.read.schema(schema).parquet(folder)

    def show(self, fresh: tuple[str, T.StructType], months: Collection[str] | None) -> None:
        """Make a ``write`` the contents of ``months``; None replaces the table."""
        folder, schema = fresh
        if months is None:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            create_partitioned(self.spark, self.name, schema, MONTH, self.folder)
        names = [name for name, is_folder in HadoopFS(self.spark).list_dir(folder) if is_folder]
        filled = {name.partition("=")[2]: f"{folder}/{name}" for name in names if name.startswith(f"{MONTH}=")}
        point_partitions(self.spark, self.name, MONTH, filled)
        emptied = partition_values(self.spark, self.name) & set(months or ()) - set(filled)
        if emptied:
            gone = ", ".join(f"PARTITION ({MONTH} = '{month}')" for month in sorted(emptied))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {gone}")
