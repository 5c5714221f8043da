"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b: long).

    component is the smallest node that can be reached. A node may be joined
    with itself. Each round links all neighbours of a node to the smallest of
    them, first the larger ones, then the smaller ones; chains halve and stars
    stay as they are, so few rounds are needed even for long chains. Hot nodes
    are safe: a node's neighbours are never gathered, only their minimum is.
    Rounds are checkpointed in ``spark.checkpoint.dir``. Their joins are shuffled
    at every size: many rounds of small broadcasts would fill the driver.
    """
    shared_root(edges.sparkSession)
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(smallest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = (
            larger.join(smallest.hint("merge"), "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(links.groupBy("a").agg(F.min("b").alias("b")), F.col("node") == F.col("a"), "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
