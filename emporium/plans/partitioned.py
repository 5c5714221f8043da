"""Order lines stored partitioned by purchase month.

Readers that filter on ``purchase_month`` (or a refresh that rebuilds some
months) then touch only those folders. Before writing, lines are rebalanced
by month: rows of a month are gathered into few files instead of every task
opening a file in every month, and AQE splits a month larger than the
advisory partition size over several tasks, so a peak month never lands in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import enrich
from emporium.operators.staging import Staged
from emporium.session import new_run_folder
from emporium.sources.tables import ParquetFolder
from emporium.sources.warehouse import Warehouse

PARTITIONED_LINES = "order_lines_by_month"


def purchase_month(ts: F.Column) -> F.Column:
    """First day of the purchase month; null for a null purchase time."""
    return F.trunc(F.to_date(ts), "month")


def with_purchase_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("purchase_month", purchase_month(F.col("order_purchase_timestamp")))


def write_lines_by_month(warehouse: Warehouse, lines: DataFrame, layer: str = "intermediate") -> str:
    """Replace the partitioned table with ``lines`` (a full build replaces
    every partition). Returns the published folder."""
    laid_out = with_purchase_month(lines).hint("rebalance", "purchase_month")
    result = warehouse.write(layer, PARTITIONED_LINES, laid_out, partition_by=["purchase_month"])
    return result.path


def read_lines_by_month(warehouse: Warehouse, layer: str = "intermediate") -> DataFrame:
    table = warehouse.read(layer, PARTITIONED_LINES)
    return table.withColumn("purchase_month", F.col("purchase_month").cast("date"))


def partition_line_counts(table: DataFrame) -> DataFrame:
    """(purchase_month, line_count) per stored partition."""
    return table.groupBy("purchase_month").agg(F.count(F.lit(1)).alias("line_count"))


def monthly_partitioned_order_lines(
    spark: SparkSession, raw_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Build order lines from the raw tables in ``raw_dir``, store them
    partitioned by purchase month, and report lines per partition as read
    back from the stored table."""
    warehouse = Warehouse(spark, warehouse_root or new_run_folder(spark, "lines-by-month"))
    lines = enrich.order_lines(Staged.from_source(ParquetFolder(spark, raw_dir)))
    write_lines_by_month(warehouse, lines)
    return partition_line_counts(read_lines_by_month(warehouse))
