"""The place of every row in an order of the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import shared_root

#: Rows of one partition that ``monotonically_increasing_id`` can tell apart.
_ROW_BITS = 33


def with_position(rows: DataFrame, *order: str | Column) -> DataFrame:
    """``rows`` with ``position``: 0, 1, 2, ... in ``order``.

    The table is sorted by ranges, so no task sees more than its range, and rows
    with equal keys stand in any order. Only one number for each range is shared
    with all tasks. ``rows`` is read twice, once to find the ranges, so pass a
    table that is cheap to read. The sorted table is checkpointed in
    ``spark.checkpoint.dir``.
    """
    shared_root(rows.sparkSession)
    place = F.monotonically_increasing_id()
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).checkpoint()
    part = F.shiftright("_place", _ROW_BITS)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    row = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.join(F.broadcast(parts), part == F.col("_part")).select(*rows.columns, (F.col("_before") + row).alias("position"))
