"""Competition rank within groups that may be very unequal in size.

``Window.partitionBy(group).orderBy(value)`` sends every row of a group to
one task; when one group holds a third of all rows that task sorts a third
of the table. Here rows are first counted per distinct (group, value), and
each group is cut into slices of neighbouring values. A slice follows from the
value alone, so it is the same wherever the plan computes it, and ties share
one. Running counts stay within a slice; the totals of higher slices of the
same group come from a small table with one row per (group, slice).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices for each doubling of the value.
SLICES = 64


def _slice(value: Column) -> Column:
    """A number that never falls as ``value`` grows; null comes lowest."""
    size = value.cast("double")
    return F.coalesce(F.floor(SLICES * F.signum(size) * F.log2(F.abs(size) + 1)), F.lit(-(2**40)))


def rank_within_groups(
    df: DataFrame,
    group_col: str,
    value_col: str,
    rank_name: str = "rank",
    size_name: str = "group_size",
) -> DataFrame:
    """Add ``rank_name`` (int): 1 + the number of rows in the same group with
    a strictly higher ``value_col`` (a number), null values ranking after every value
    and sharing one rank; and ``size_name`` (bigint): rows in the group.
    A null group is a group of its own."""
    g, v = F.col(group_col), F.col(value_col)

    counts = df.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_n"))
    sliced = counts.withColumn("_slice", _slice(v))

    in_slice = Window.partitionBy(group_col, "_slice")
    ordered = in_slice.orderBy(v.desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.select(
        group_col,
        value_col,
        "_slice",
        F.coalesce(F.sum("_n").over(ordered), F.lit(0)).alias("_above_in_slice"),
        F.sum("_n").over(in_slice).alias("_slice_rows"),
    )

    slices = local.select(group_col, "_slice", "_slice_rows").distinct()
    earlier = Window.partitionBy(group_col).orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col(group_col).alias("_g"),
        F.col("_slice").alias("_s"),
        F.coalesce(F.sum("_slice_rows").over(earlier), F.lit(0)).alias("_above_before_slice"),
        F.sum("_slice_rows").over(Window.partitionBy(group_col)).alias("_group_rows"),
    )

    ranks = local.join(
        offsets,
        g.eqNullSafe(offsets["_g"]) & (local["_slice"] == offsets["_s"]),
        "inner",
    ).select(
        F.col(group_col).alias("_rg"),
        F.col(value_col).alias("_rv"),
        (F.col("_above_before_slice") + F.col("_above_in_slice") + 1).cast("int").alias(rank_name),
        F.col("_group_rows").cast("long").alias(size_name),
    )

    joined = df.join(
        ranks,
        df[group_col].eqNullSafe(ranks["_rg"]) & df[value_col].eqNullSafe(ranks["_rv"]),
        "inner",
    )
    return joined.drop("_rg", "_rv")
