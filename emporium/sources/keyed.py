"""Tables that grow by key: a batch rewrites only the parts that its keys live in.

The rows are dealt into a fixed number of parts by a hash of their keys. The
parts are partitions of an ordinary Parquet table in Spark's catalog. A merge
writes each touched part to a fresh folder and then points the partition at it,
so the files of other parts stay as they are, readers never see half a part, and
a merge that was stopped can simply run again. The catalog must outlive the job
(a Hive metastore) if the table is to. Replaced folders stay on disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.partitions import create_partitioned, point_partitions

#: The partition column.
PART = "part"


class RepeatedKeys(ValueError):
    """A batch has several rows for one key."""


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    if not rows.groupBy(*keys).count().where("count > 1").isEmpty():
        raise RepeatedKeys(f"the batch repeats a value of {', '.join(keys)}")


class KeyedTable:
    """The catalog table ``name``, whose files lie below ``folder``. ``parts``
    should leave about a gigabyte in each and is fixed once the table exists."""

    def __init__(self, spark: SparkSession, name: str, folder: str, keys: Sequence[str], parts: int = 32):
        self.spark = spark
        self.name = name
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.parts = parts

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(PART)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[int]:
        """Replace the touched parts by ``combine(stored, rows)``, where stored are
        all rows of those parts (None while there is no table). Applying the same
        rows twice must give what applying them once does. Returns the parts."""
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        rows = rows.persist()
        try:
            touched = sorted(row[0] for row in rows.select(part).distinct().collect())
            if not touched and self.exists():
                return []
            stored = None
            if self.exists():
                stored = self.spark.table(self.name).where(F.col(PART).isin(touched)).drop(PART)
            merged = combine(stored, rows).withColumn(PART, part)
            fresh = f"{self.folder}/{uuid.uuid4().hex}"
            merged.repartition(PART).write.partitionBy(PART).parquet(fresh)
        finally:
            rows.unpersist()
        if not self.exists():
            create_partitioned(self.spark, self.name, merged.schema, PART, self.folder)
        point_partitions(self.spark, self.name, PART, {part: f"{fresh}/{PART}={part}" for part in touched})
        return touched

    def upsert(self, rows: DataFrame, unique: bool = False) -> list[int]:
        """Add ``rows``; a row replaces the stored one with its keys. A batch that
        repeats a key is rejected and changes nothing; ``unique`` says that the
        caller has seen to that."""
        if not unique:
            require_unique(rows, self.keys)

        def replace(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
            if stored is None:
                return rows
            kept = stored.join(rows.select(*self.keys), self.keys, "left_anti").select(*stored.columns)
            return kept.unionByName(rows)

        return self.merge(rows, replace)
