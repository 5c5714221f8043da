"""A folder-backed warehouse with atomic table replacement.

Layout: ``<root>/<layer>/<table>/v=<n>/seg-<k>/part-*.parquet``.

* A write first lands in ``<table>/_pending/<run>`` through Spark's own
  commit protocol, then the finished folder is renamed into place. Readers
  therefore never see a half-written table: a job that dies mid-write
  leaves only an unreferenced pending folder.
* Replace and merge publish a new version ``v=<n+1>``; the highest version
  is the current one and older versions stay readable until removed.
* Append publishes a new segment inside the current version, so appending
  never copies the rows already there.
* Each layer is also a database in the session catalog, whose tables point
  at the current versions. Staging views are SQL views over those tables,
  so they always show the raw data as it is when read.

One writer per table at a time is assumed. On object stores without atomic
directory renames, a rename is a copy and the guarantee weakens to "readers
see either version or a partial copy"; use a table format with a
transaction log there.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporium.sources.fs import HadoopFS
from emporium.sources.tables import PARQUET_SCHEMAS, read_parquet

_VERSION = re.compile(r"^v=(\d+)$")
_SEGMENT = re.compile(r"^seg-([A-Za-z0-9_.-]+)$")
_NUMBERED = re.compile(r"^seg-(\d{5})$")

LOAD_MODES = ("replace", "append", "merge")


class DuplicateKeyError(ValueError):
    """A merge batch holds the same key more than once."""


@dataclass
class WriteResult:
    layer: str
    name: str
    rows: int
    path: str


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter that fills in when an action runs on it,
    so counting costs no extra pass over the data."""
    observation = Observation(f"rows_{uuid.uuid4().hex[:12]}")
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def _ident(text: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", text.lower())


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database_prefix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark)
        digest = hashlib.sha1(self.root.encode()).hexdigest()[:10]
        self.prefix = _ident(database_prefix or f"emporium_{digest}")

    # Locations

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{_ident(layer)}"

    def qualified_name(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{_ident(name)}"

    def _versions(self, layer: str, name: str) -> list[int]:
        out = []
        for entry, is_dir in self.fs.list_dir(self.table_dir(layer, name)):
            m = _VERSION.match(entry)
            if is_dir and m:
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self, layer: str, name: str) -> str | None:
        versions = self._versions(layer, name)
        if not versions:
            return None
        return f"{self.table_dir(layer, name)}/v={versions[-1]:08d}"

    def _segments(self, version_dir: str) -> list[str]:
        segs = []
        for entry, is_dir in self.fs.list_dir(version_dir):
            if is_dir and _SEGMENT.match(entry):
                segs.append(entry)
        return sorted(segs)

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    def tables(self, layer: str) -> list[str]:
        return sorted(
            entry
            for entry, is_dir in self.fs.list_dir(f"{self.root}/{layer}")
            if is_dir and not entry.startswith(("_", ".")) and self.exists(layer, entry)
        )

    # Reading

    def read(self, layer: str, name: str) -> DataFrame:
        version = self.current_version(layer, name)
        if version is None:
            raise FileNotFoundError(f"table {layer}.{name} does not exist in {self.root}")
        segments = self._segments(version)
        if len(segments) == 1:
            return read_parquet(self.spark, f"{version}/{segments[0]}")
        # Appends are checked to match the table's columns, so every segment
        # has the first one's schema.
        schema = read_parquet(self.spark, f"{version}/{segments[0]}").schema
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(version)

    def source(self, layer: str) -> "LayerSource":
        return LayerSource(self, layer)

    # Writing

    def _pending(self, layer: str, name: str, run_id: str) -> str:
        return f"{self.table_dir(layer, name)}/_pending/{run_id}-{uuid.uuid4().hex[:8]}"

    def write_pending(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        run_id: str,
        partition_by: Sequence[str] = (),
    ) -> tuple[str, Observation]:
        """Write ``df`` to a pending folder of the table (not yet visible),
        counting rows as they are written. Returns (folder, observation)."""
        path = self._pending(layer, name, run_id)
        df, observation = counted(df)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        PARQUET_SCHEMAS.remember(self.spark, path, df.schema)
        return path, observation

    def segment_exists(self, layer: str, name: str, segment: str) -> bool:
        version = self.current_version(layer, name)
        return version is not None and f"seg-{segment}" in self._segments(version)

    def publish(self, layer: str, name: str, pending: str, as_new_version: bool = True,
                segment: str | None = None) -> str:
        """Make a pending folder visible: as version n+1 (replace) or as a
        new segment of the current version (append). A named ``segment``
        makes an append idempotent: publishing the same name twice fails
        instead of adding the rows again."""
        versions = self._versions(layer, name)
        if as_new_version or not versions:
            number = (versions[-1] + 1) if versions else 1
            target = f"{self.table_dir(layer, name)}/v={number:08d}/seg-{segment or '00000'}"
        else:
            version = f"{self.table_dir(layer, name)}/v={versions[-1]:08d}"
            if segment is None:
                numbered = [int(m.group(1)) for m in map(_NUMBERED.match, self._segments(version)) if m]
                segment = f"{(max(numbered) + 1) if numbered else 0:05d}"
            target = f"{version}/seg-{segment}"
        schema = read_parquet(self.spark, pending).schema
        self.fs.rename(pending, target)
        PARQUET_SCHEMAS.remember(self.spark, target, schema)
        self.register(layer, name)
        return target

    def discard(self, pending: str) -> None:
        """Remove a pending folder this run wrote and will not publish."""
        if self.fs.exists(pending):
            self.fs.delete(pending)

    def write(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        mode: str = "replace",
        keys: Sequence[str] | None = None,
        staging_dir: str | None = None,
        staged: bool = False,
        partition_by: Sequence[str] = (),
        run_id: str | None = None,
        segment: str | None = None,
    ) -> WriteResult:
        """Load ``df`` into table ``layer.name``.

        * ``replace``: the table holds only this batch.
        * ``append``: the batch is added; nothing is removed or deduplicated.
        * ``merge`` with ``keys``: rows whose key is in the batch are replaced
          by the batch rows, new keys are added; a batch holding a key twice
          is rejected before anything is written. Without keys it appends.

        With ``staged``, the batch is first written as Parquet below
        ``staging_dir`` (required) and loaded from there. An append with a
        ``segment`` name is applied at most once: if that segment is already
        in the table, nothing is written and ``rows`` is 0.
        """
        if mode not in LOAD_MODES:
            raise ValueError(f"unknown load mode {mode!r}; use one of {LOAD_MODES}")
        run_id = run_id or uuid.uuid4().hex[:12]
        if staged:
            if not staging_dir:
                raise ValueError("a staged load needs a staging location")
            stage_path = f"{staging_dir.rstrip('/')}/{_ident(name)}-{run_id}-{uuid.uuid4().hex[:8]}"
            df.write.mode("errorifexists").parquet(stage_path)
            df = self.spark.read.parquet(stage_path)
        if mode == "merge" and not keys:
            mode = "append"
        if mode == "append" and segment and self.segment_exists(layer, name, segment):
            return WriteResult(layer, name, 0, f"{self.current_version(layer, name)}/seg-{segment}")
        if mode in ("append", "merge") and self.exists(layer, name):
            current = [(f.name, f.dataType.simpleString()) for f in self.read(layer, name).schema.fields]
            incoming = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
            if current != incoming:
                raise ValueError(f"batch columns {incoming} do not match table {layer}.{name} {current}")
        if mode == "merge":
            # One pass gives the batch size and whether any key repeats.
            stats = (
                df.groupBy(*keys)
                .count()
                .agg(F.sum("count").alias("rows"), F.max("count").alias("most"))
                .first()
            )
            if stats["most"] is not None and stats["most"] > 1:
                raise DuplicateKeyError(f"merge batch for {name} repeats a key of {list(keys)}")
            rows = int(stats["rows"] or 0)
            if self.exists(layer, name):
                current = self.read(layer, name)
                kept = current.join(df.select(*keys), list(keys), "left_anti")
                df = kept.unionByName(df)
            pending, _ = self.write_pending(layer, name, df, run_id, partition_by)
        else:
            pending, observation = self.write_pending(layer, name, df, run_id, partition_by)
            rows = int(observation.get["rows"])
        try:
            path = self.publish(
                layer, name, pending, as_new_version=(mode != "append"),
                segment=segment if mode == "append" else None,
            )
        except Exception:
            self.discard(pending)
            raise
        return WriteResult(layer, name, rows, path)

    # Catalog

    def register(self, layer: str, name: str) -> None:
        """Point the catalog table for ``layer.name`` at its current
        version (creating database and table when needed)."""
        version = self.current_version(layer, name)
        if version is None:
            return
        segments = self._segments(version)
        location = f"{version}/{segments[0]}" if len(segments) == 1 else version
        self.register_location(layer, name, location, recursive=len(segments) != 1)

    def ensure_database(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")

    def register_location(self, layer: str, name: str, location: str, recursive: bool = False) -> None:
        """Point catalog table ``layer.name`` at ``location``. The table is
        declared with the data's schema (read through the schema cache), so
        registering never runs an inference job; a changed schema, or a second
        segment, which needs a recursive listing, re-creates the table entry (the data is external and stays)."""
        db = self.database(layer)
        table = self.qualified_name(layer, name)
        if recursive:
            first = self._segments(location)[0]
            schema = read_parquet(self.spark, f"{location}/{first}").schema
        else:
            schema = read_parquet(self.spark, location).schema
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        if self.spark.catalog.tableExists(table):
            entry = self.spark.sql(f"SHOW CREATE TABLE {table}").first()[0]
            if self.spark.table(table).schema == schema and ("recursiveFileLookup" in entry) == recursive:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(table)
                return
            self.spark.sql(f"DROP TABLE {table}")
        options = " OPTIONS (recursiveFileLookup 'true')" if recursive else ""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{options} LOCATION '{location}'")

    def attach(self, layers: Sequence[str] = ("raw", "intermediate", "marts")) -> None:
        """Register every table found on disk, e.g. in a new session."""
        for layer in layers:
            for name in self.tables(layer):
                self.register(layer, name)


class LayerSource:
    """A warehouse layer as a table source, read at call time."""

    def __init__(self, warehouse: Warehouse, layer: str):
        self.warehouse = warehouse
        self.layer = layer

    def read(self, name: str) -> DataFrame:
        return self.warehouse.read(self.layer, name)
