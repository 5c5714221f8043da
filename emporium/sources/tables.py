"""Reading raw tables by name.

A table source is anything with ``read(name) -> DataFrame``. The simplest is a
folder holding one Parquet dataset per table, named ``<table>.parquet`` (a
single file or a directory of part files). The warehouse in
``emporium.sources.warehouse`` is another.
"""

from __future__ import annotations

import threading
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from emporium.sources.fs import HadoopFS


class TableSource(Protocol):
    def read(self, name: str) -> DataFrame: ...


def _nullable(schema: StructType) -> StructType:
    """The schema as Parquet reports it back: every column nullable."""
    return StructType([StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


class _SchemaCache:
    """Schemas of Parquet datasets already read by this process, keyed by
    path and the dataset's size and modification time. Inferring a schema
    runs a Spark job to read footers; an unchanged dataset is instead read
    with the schema found last time. Any change to the files (rewrite,
    append) changes the key, so the schema is inferred again."""

    def __init__(self, limit: int = 4096):
        self._lock = threading.Lock()
        self._schemas: dict[tuple, StructType] = {}
        self._limit = limit

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        key = self._fingerprint(spark, path)
        with self._lock:
            schema = self._schemas.get(key) if key else None
        if schema is not None:
            return spark.read.schema(schema).parquet(path)
        df = spark.read.parquet(path)
        if key:
            with self._lock:
                if len(self._schemas) >= self._limit:
                    self._schemas.clear()
                self._schemas[key] = df.schema
        return df

    def remember(self, spark: SparkSession, path: str, schema: StructType) -> None:
        """Record the schema of a dataset this process has just written."""
        key = self._fingerprint(spark, path)
        if key:
            with self._lock:
                self._schemas[key] = _nullable(schema)

    @staticmethod
    def _fingerprint(spark: SparkSession, path: str) -> tuple | None:
        try:
            files = HadoopFS(spark).list_files(path, recursive=True)
        except Exception:
            return None
        data = [f for f in files if not f.path.rsplit("/", 1)[-1].startswith(("_", "."))]
        if not data:
            return None
        return (path, len(data), sum(f.size for f in data), max(f.modified for f in data))


PARQUET_SCHEMAS = _SchemaCache()


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """``spark.read.parquet(path)``, skipping schema inference when this
    process has already read the unchanged dataset."""
    return PARQUET_SCHEMAS.read(spark, path)


class ParquetFolder:
    """Tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name))


class DataFrames:
    """Tables held as DataFrames in a mapping, e.g. built in memory by a test
    or derived by another job."""

    def __init__(self, frames: dict[str, DataFrame]):
        self.frames = dict(frames)

    def read(self, name: str) -> DataFrame:
        return self.frames[name]
