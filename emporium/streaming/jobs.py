"""Structured Streaming loads and the streaming daily mart.

Every stream records its progress in a checkpoint folder, so a stopped job
restarts where it left off. Exactly-once results come from idempotent
sinks rather than from hoping a batch never repeats:

* appends go to Spark's file sink, whose commit log makes each micro-batch
  visible exactly once;
* upserts replace rows by key in a table dealt by its keys, so replaying a
  micro-batch gives the same table; only the parts that its keys live in are
  rewritten;
* the streaming daily mart applies each micro-batch to the monthly models,
  which rewrite only the months that it touches.

``run`` drives a stream with ``availableNow``: it processes everything that
has arrived, in bounded micro-batches, and stops; scheduling it again picks
up new input. The same queries run continuously with a processing-time
trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from emporium import schemas
from emporium.plans.incremental import MonthlyModels
from emporium.sources.exports import NULL_TOKENS
from emporium.sources.keyed import KeyedTable
from emporium.sources.warehouse import Warehouse


def run(writer: DataStreamWriter, checkpoint: str, continuous: bool = False, interval: str = "1 minute"):
    """Start ``writer`` with its checkpoint; with ``continuous`` false,
    process what is available now and return when done."""
    writer = writer.option("checkpointLocation", checkpoint)
    if continuous:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# Where a streamed row stood in its input: later files, then later rows, count
# as newer.
ARRIVAL = "_arrival"


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files landing in ``folder``, oldest first, with the
    ``ARRIVAL`` of each row."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    place = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    return reader.parquet(folder).select("*", place.alias(ARRIVAL))


def latest_per_key(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``ARRIVAL``, which is left
    out of the result. An aggregate (``max_by``), so a hot key is reduced
    map-side."""
    row = F.struct(*[F.col(c) for c in batch.columns if c != ARRIVAL])
    return batch.groupBy(*keys).agg(F.max_by(row, F.col(ARRIVAL)).alias("_row")).select("_row.*")


def upsert_stream(
    source: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    continuous: bool = False,
    interval: str = "1 minute",
):
    """Upsert each micro-batch of ``source`` (rows with their ``ARRIVAL``)
    into ``table`` by its keys; the row that arrived last for a key wins. Only the
    parts that the batch's keys live in are rewritten, and replaying a micro-batch
    after a crash gives the same table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(latest_per_key(batch, table.keys), unique=True)

    return run(source.writeStream.foreachBatch(apply), checkpoint, continuous, interval)


def append_stream(source: DataFrame, target: str, checkpoint: str, continuous: bool = False,
                  interval: str = "1 minute"):
    """Append each micro-batch of ``source`` unchanged to the Parquet table
    at ``target``. The file sink's commit log makes every input row land
    exactly once across stops and restarts; read ``target`` with
    ``spark.read.parquet`` to see only committed batches."""
    rows = source.drop(ARRIVAL)
    return run(rows.writeStream.format("parquet").option("path", target), checkpoint, continuous, interval)


# Watched export folders


def _export_schema(table: str) -> T.StructType:
    names = [source for _, source, _ in schemas.STAGING_COLUMNS[table]]
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def export_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """CSV exports of ``table`` landing in ``folder`` (files named
    ``<table>*.csv``), parsed with the export conventions into text columns;
    null tokens read as null. A file whose header has other names, or the same
    names in another order, stops the stream."""
    reader = (
        spark.readStream.schema(_export_schema(table))
        .options(header=True, multiLine=True, quote='"', escape='"', mode="FAILFAST", enforceSchema=False)
        .option("pathGlobFilter", f"{table}*.csv")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.csv(folder)
    tokens = list(NULL_TOKENS)
    return raw.select(
        *[F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) for c in raw.columns]
    )


def watch_exports(
    spark: SparkSession,
    folder: str,
    target_root: str,
    checkpoint_root: str,
    tables: Sequence[str],
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> dict[str, str]:
    """Load each export file landing in ``folder`` into the raw table its
    name starts with, exactly once; files seen by an earlier run are
    remembered in the checkpoints. Returns {table: target folder}."""
    targets = {}
    for table in tables:
        target = f"{target_root.rstrip('/')}/{table}"
        append_stream(
            export_stream(spark, folder, table, files_per_batch),
            target,
            f"{checkpoint_root.rstrip('/')}/{table}",
            continuous,
        )
        targets[table] = target
    return targets


def table_row_counts(spark: SparkSession, targets: Mapping[str, str]) -> DataFrame:
    """(table_name, row_count) of Parquet tables, counted in one job."""
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in targets.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# The streaming daily mart


def stream_daily_sales(
    spark: SparkSession,
    orders: DataFrame,
    models: MonthlyModels,
    static_tables: Callable[[], Mapping[str, DataFrame]],
    checkpoint: str,
    continuous: bool = False,
):
    """Keep ``models``' daily mart current while raw order rows arrive on
    the ``orders`` stream; items, payments, reviews and lookups come from
    ``static_tables``, loaded once when the models are first built.

    Each micro-batch upserts its orders and rebuilds the purchase months they
    touch, so a row arriving weeks late updates its own date instead of being
    dropped. Rows older than the newest purchase time of earlier files are
    counted as late (``late_row_counts``).
    """
    progress = _progress(models)
    if not models.exists():
        frames = dict(static_tables())
        frames[schemas.RAW_ORDERS] = spark.createDataFrame([], orders.drop(ARRIVAL).schema)
        models.full_build(frames)

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = None
        if progress.exists("progress", "late_rows"):
            seen = progress.read("progress", "late_rows").where(F.col("batch_id") < batch_id)
            newest = seen.agg(F.max("max_purchase")).first()[0]
        row = count_late_rows(batch, newest).select(F.lit(batch_id).cast("long").alias("batch_id"), "*")
        # Numbers start again with a new checkpoint, the stream's id does not.
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        models.apply_batch(f"{stream}/{batch_id}", {schemas.RAW_ORDERS: latest_per_key(batch, ["order_id"])}, orders_unique=True)
        progress.write("progress", "late_rows", row, mode="append", segment=f"batch-{batch_id}")

    return run(orders.writeStream.foreachBatch(apply), checkpoint, continuous)


def _progress(models: MonthlyModels) -> Warehouse:
    return Warehouse(models.spark, f"{models.root}/progress")


def late_row_counts(models: MonthlyModels) -> DataFrame:
    """(batch_id, rows, late_rows, max_purchase) of each micro-batch applied."""
    return _progress(models).read("progress", "late_rows")


def count_late_rows(batch: DataFrame, newest: str | None) -> DataFrame:
    """One row: the rows of a micro-batch, how many were bought before the
    newest purchase of earlier files or before ``newest``, and the newest
    purchase. The running maximum is taken over one row per file."""
    file = F.struct(f"{ARRIVAL}.file_modification_time", f"{ARRIVAL}.file_path").alias("file")
    rows = batch.select(file, F.col("order_purchase_timestamp").alias("bought"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.max("bought").alias("last")).select(
        "file", F.greatest(F.max("last").over(earlier), F.lit(newest).cast("string")).alias("newest_before")
    )
    return rows.join(files, "file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("bought") < F.col("newest_before")).alias("late_rows"),
        F.max("bought").alias("max_purchase"),
    )
