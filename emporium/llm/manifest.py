"""A Merkle manifest of a table: one digest that stands for all its rows, and a
short proof for each row.

Every row becomes a leaf. The leaves of a group, in order of their key, form a
tree in which up to ``FANOUT`` neighbours have one parent; the tops of all groups
form the last tree, whose top is the root. Digests are lower-case hex SHA-256,
and a parent is the digest of its children's digests, end to end.

The leaves are cut into aligned blocks of ``BLOCK``. One builder turns a block
into a log, to which each node is appended as soon as it is complete, children
before parents (postorder). Subtrees have known sizes, so the place of any node
in the log follows from its level and number: siblings are looked up, not
searched, and nodes carry no pointers. The tops of the blocks are the leaves of
the next builders, until one node is left. ``BLOCK`` bounds what a task holds at
a time, however many rows a group has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.ordering import with_position
from emporium.session import new_run_folder, shared_root

FANOUT = 8
#: Levels above the leaves that one builder adds.
LEVELS = 4
BLOCK = FANOUT**LEVELS

#: The columns of a document that its leaf covers.
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")

#: Siblings on one level of a row's way up, left and right of it, end to end.
_WAY = "array<struct<left: string, right: string>>"
_ARROW_WAY = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(columns: Sequence[str]) -> Column:
    """A row's leaf: the digest of its columns, each with its length in bytes, so
    that no text can pass for two. Null differs from empty."""

    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(name) for name in columns]), 256)


# Logs


def height(leaves: int) -> int:
    """Levels above ``leaves`` nodes until one is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def append_log(leaves: Sequence[str], levels: int) -> list[str]:
    """The nodes of a tree of ``levels`` over ``leaves``, as they are completed."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels)]

    def append(level: int, node: str) -> None:
        log.append(node)
        if level < levels:
            waiting[level].append(node)
            if len(waiting[level]) == FANOUT:
                close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        append(level + 1, digest(*children))

    for leaf in leaves:
        append(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def log_position(level: int, number: int, leaves: int) -> int:
    """Where the log holds node ``number`` of ``level``. A node follows its last
    leaf and that leaf's nodes on the levels between. Before the leaf stand whole
    subtrees: one digit of its number, to base ``FANOUT``, counts those of a size."""
    last = min((number + 1) * FANOUT**level, leaves) - 1
    position, size = level, 1
    while last:
        last, subtrees = divmod(last, FANOUT)
        position += subtrees * size
        size = size * FANOUT + 1
    return position


def siblings(log: Sequence[str], leaf: int, leaves: int, levels: int) -> list[tuple[str, str]]:
    """The siblings of a leaf and of its parents, level by level: those on the
    left and those on the right, end to end."""
    way, number, nodes = [], leaf, leaves
    for level in range(levels):
        first = number - number % FANOUT
        run = [log[log_position(level, n, leaves)] for n in range(first, min(first + FANOUT, nodes))]
        way.append(("".join(run[: number - first]), "".join(run[number - first + 1 :])))
        number, nodes = number // FANOUT, -(-nodes // FANOUT)
    return way


def fold(node: str, way: Sequence[tuple[str, str]]) -> str:
    """The root that ``node`` leads to by its siblings."""
    for left, right in way:
        node = digest(left, node, right)
    return node


# Trees of any size: layer after layer of blocks


def _layer(nodes: DataFrame) -> DataFrame:
    """One log for each block of ``nodes`` (tree, position, node, leaves: those of
    the tree in this layer): tree, block, held, levels, leaves, log."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        held, leaves = rows.num_rows, rows["leaves"][0].as_py()
        levels = height(leaves) if leaves <= BLOCK else LEVELS
        log = append_log(rows["node"].to_pylist(), levels)
        place = {"tree": rows["tree"][:1], "block": rows["block"][:1]}
        return pa.table(place | {"held": [held], "levels": [levels], "leaves": [leaves], "log": [log]})

    blocks = nodes.withColumn("block", F.floor(F.col("position") / BLOCK))
    return blocks.groupBy("tree", "block").applyInArrow(build, "tree long, block long, held long, levels long, leaves long, log array<string>")


def _grow(nodes: DataFrame, most: int, folder: str) -> list[str]:
    """Write the layers over ``nodes``, whose trees have ``most`` leaves or fewer,
    below ``folder``; returns their paths, the lowest first."""
    spark, paths = nodes.sparkSession, []
    while True:
        paths.append(f"{folder}/layer-{len(paths)}")
        _layer(nodes).write.parquet(paths[-1])
        if most <= BLOCK:
            return paths
        most = -(-most // BLOCK)
        top = F.element_at("log", -1).alias("node")
        above = F.ceil(F.col("leaves") / BLOCK).alias("leaves")
        nodes = spark.read.parquet(paths[-1]).where(F.col("leaves") > BLOCK).select("tree", F.col("block").alias("position"), top, above)


def _tops(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(tree, top) of every tree."""
    found = [spark.read.parquet(p).where(F.col("leaves") <= BLOCK).select("tree", F.element_at("log", -1).alias("top")) for p in paths]
    tops = found[0]
    for more in found[1:]:
        tops = tops.unionByName(more)
    return tops


def _ways_of_leaves(blocks: DataFrame) -> DataFrame:
    """(tree, position, way) of every leaf of ``blocks``, logs that also have the
    ``way`` from their top to the root."""

    def descend(rows: pa.Table) -> pa.Table:
        block = rows.to_pylist()[0]
        rest = [(step["left"], step["right"]) for step in block["way"]]
        ways = [siblings(block["log"], n, block["held"], block["levels"]) + rest for n in range(block["held"])]
        steps = [[{"left": left, "right": right} for left, right in way] for way in ways]
        positions = [block["block"] * BLOCK + n for n in range(block["held"])]
        return pa.table({"tree": [block["tree"]] * len(ways), "position": positions, "way": pa.array(steps, _ARROW_WAY)})

    return blocks.groupBy("tree", "block").applyInArrow(descend, f"tree long, position long, way {_WAY}")


def _lowest_blocks(spark: SparkSession, paths: Sequence[str], above: DataFrame) -> DataFrame:
    """The logs of the lowest layer, each with the ``way`` from its top to the
    root. ``above`` has (tree, way) from the top of each tree."""
    lower = None
    for path in reversed(paths):
        layer = spark.read.parquet(path)
        blocks = layer.where(F.col("leaves") <= BLOCK).join(above, "tree")
        if lower is not None:
            blocks = blocks.unionByName(layer.join(lower.withColumnRenamed("position", "block"), ["tree", "block"]))
        if path != paths[0]:
            lower = _ways_of_leaves(blocks)
    return blocks


# The manifest


@dataclass(frozen=True)
class Manifest:
    """A manifest written below ``folder``."""

    spark: SparkSession
    folder: str
    columns: tuple[str, ...]
    group: str
    key: str
    layers: tuple[str, ...]
    last_layers: tuple[str, ...]

    def leaves(self) -> DataFrame:
        """Every row's leaf: group, key, copy, tree, position, leaf. ``copy``
        numbers the rows that share group and key."""
        return self.spark.read.parquet(f"{self.folder}/leaves")

    def groups(self) -> DataFrame:
        """(group, tree, leaves, subroot) of every group."""
        return self.spark.read.parquet(f"{self.folder}/groups").join(_tops(self.spark, self.layers), "tree").withColumnRenamed("top", "subroot")

    def root(self) -> str | None:
        """The digest of the whole table; None if it has no rows."""
        top = _tops(self.spark, self.last_layers).first()
        return top["top"] if top else None


def _numbered(docs: DataFrame, columns: Sequence[str], group: str, key: str) -> DataFrame:
    """(group, key, copy, position, leaf) in order of group, key and leaf."""
    leaves = docs.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf_digest(columns).alias("leaf")).checkpoint()
    placed = with_position(leaves, "group", "key", "leaf")
    first = placed.groupBy("group", "key").agg(F.min("position").alias("first"), F.count("*").alias("rows"))
    repeated = first.where("rows > 1").select(F.col("group").alias("_group"), F.col("key").alias("_key"), "first")
    same = F.col("group").eqNullSafe(F.col("_group")) & F.col("key").eqNullSafe(F.col("_key"))
    copy = F.coalesce(F.col("position") - F.col("first"), F.lit(0)).alias("copy")
    return placed.join(repeated, same, "left").select("group", "key", copy, "position", "leaf")


def write_manifest(docs: DataFrame, folder: str | None = None, columns: Sequence[str] = DOCUMENT, group: str = "lang", key: str = "doc_id") -> Manifest:
    """Write the manifest of ``docs`` below ``folder`` (by default a new one in
    ``spark.checkpoint.dir``).

    A null group is a group of its own and comes first, as does a null key; other
    columns than ``columns`` do not count. Rows with the same key stand in order
    of their leaves, so any order of the table gives the same root. Texts are
    hashed where they lie, and only digests are moved. An empty table has no root.
    """
    spark = docs.sparkSession
    shared_root(spark)
    folder = folder or new_run_folder(spark, "manifest")
    placed = _numbered(docs, columns, group, key).checkpoint()
    sizes = placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("leaves"))
    with_position(sizes, "group").withColumnRenamed("position", "tree").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    trees = groups.withColumnRenamed("group", "_group")
    (
        placed.join(trees, F.col("group").eqNullSafe(F.col("_group")))
        .select("group", "key", "copy", "tree", (F.col("position") - F.col("first")).alias("position"), "leaf", "leaves")
        .write.parquet(f"{folder}/leaves")
    )
    leaves = spark.read.parquet(f"{folder}/leaves").select("tree", "position", F.col("leaf").alias("node"), "leaves")
    count, most = groups.agg(F.count("*"), F.coalesce(F.max("leaves"), F.lit(0))).first()
    layers = _grow(leaves, most, f"{folder}/trees")
    tops = _tops(spark, layers).select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("top").alias("node"), F.lit(count).alias("leaves"))
    return Manifest(spark, folder, tuple(columns), group, key, tuple(layers), tuple(_grow(tops, count, f"{folder}/root")))


def check_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Whether each row of ``docs`` is the one that the manifest recorded under
    its group and key.

    Returns for each row the key, then leaf, subroot and root (as recorded),
    proof_sha256 (the digest of its proof: the siblings on its way to the root,
    from the bottom up), folded_root (what the row as it is now leads to by that
    proof) and verified (whether that is the root). A row whose group and key the
    manifest lacks is not verified and has nulls. Rows that share group and key
    are compared in order of their leaves. The proof of a row has fewer than
    ``FANOUT`` digests a level; a task holds those of one block at a time.
    """
    spark, root = docs.sparkSession, manifest.root()
    now = _numbered(docs, manifest.columns, manifest.group, manifest.key)
    now = now.select(F.col("group").alias("_group"), F.col("key").alias("_key"), F.col("copy").alias("_copy"), F.col("leaf").alias("now"))
    same = F.col("group").eqNullSafe(F.col("_group")) & F.col("key").eqNullSafe(F.col("_key")) & (F.col("copy") == F.col("_copy"))
    block = F.floor(F.col("position") / BLOCK).alias("block")
    rows = now.join(manifest.leaves(), same, "left").select(F.col("_key").alias("key"), "tree", block, "position", "now").checkpoint()

    groups = _lowest_blocks(spark, manifest.last_layers, spark.createDataFrame([(0, [])], f"tree long, way {_WAY}"))
    tops = _ways_of_leaves(groups).select(F.col("position").alias("tree"), "way")
    logs = _lowest_blocks(spark, manifest.layers, tops).join(manifest.groups().select("tree", "subroot"), "tree")

    def prove(rows: pa.Table, logs: pa.Table) -> pa.Table:
        block = logs.to_pylist()[0]
        rest = [(step["left"], step["right"]) for step in block["way"]]
        leaves, proofs, roots = [], [], []
        for position, node in zip(rows["position"].to_pylist(), rows["now"].to_pylist()):
            number = position % BLOCK
            way = siblings(block["log"], number, block["held"], block["levels"]) + rest
            leaves.append(block["log"][log_position(0, number, block["held"])])
            proofs.append(digest(*[part for step in way for part in step]))
            roots.append(fold(node, way))
        text = {name: pa.array(values, pa.string()) for name, values in {
            "leaf": leaves, "subroot": [block["subroot"]] * len(leaves), "root": [root] * len(leaves), "proof_sha256": proofs, "folded_root": roots,
        }.items()}
        return pa.table({"key": rows["key"], **text, "verified": pa.array([r == root for r in roots], pa.bool_())})

    texts = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    key_type = docs.schema[manifest.key].dataType.simpleString()
    schema = f"key {key_type}, {', '.join(f'{name} string' for name in texts)}, verified boolean"
    known = rows.where("tree is not null").groupBy("tree", "block").cogroup(logs.groupBy("tree", "block")).applyInArrow(prove, schema)
    unknown = rows.where("tree is null").select("key", *[F.lit(None).cast("string").alias(name) for name in texts], F.lit(False).alias("verified"))
    return known.unionByName(unknown).withColumnRenamed("key", manifest.key)
