"""Near-duplicate texts: an exact Jaccard self-join on five-word shingles.

The documents and their shingles form a sparse matrix. The join is the product
of that matrix with its transpose, cut into blocks that fit into one task:

1. *Columns.* Each document's distinct shingles are dealt into column blocks
   by hash. A block drops the columns that only one text has; no pair can share
   them. What remains is a small part of the matrix.
2. *Rows.* A text can only have a partner if its shared columns reach the size
   bound (an overlap of 75% of its own size). The others are done.
3. *Groups.* Of the remaining texts, two can only be linked if they meet in one
   of the rarest columns of each, as many as the size bound leaves open. The
   connected components of that relation separate the product into diagonal
   blocks; a large component is cut into square tiles.
4. *Product.* Each tile multiplies its part, compares overlap counts with the
   bound for each pair's sizes and returns which rows hang together, never the
   pairs themselves.

Texts with equal shingle sets are one row of the matrix from the start, so
thousands of exact copies cost no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm import words
from emporium.llm.components import connected_components
from emporium.session import shared_root

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

#: Bits of a shingle's hash that name its column.
COLUMN_BITS = 48
#: Shingles that a task gathers before it deals them into column blocks.
GATHER = 3_000_000
#: Rows of a product tile.
TILE_ROWS = 2048

_ORDER = words.mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as column numbers.

    A text with fewer than five words has its whole word sequence as the only
    one; a text without words, or null, has none.
    """
    drop = np.uint64(64 - COLUMN_BITS)
    for part in words.texts(column):
        hashes = part.word_hashes()
        long = max(0, len(hashes) - SHINGLE_WORDS + 1)
        shingles = np.zeros(long, np.uint64)
        for place, factor in enumerate(_ORDER):
            shingles += hashes[place : place + long] * factor
        shingles = words.mix(shingles) >> drop
        for begin, end in zip(part.first_word[:-1].tolist(), part.first_word[1:].tolist()):
            if end - begin >= SHINGLE_WORDS:
                own = np.sort(shingles[begin : end - SHINGLE_WORDS + 1])
                keep = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            elif end > begin:
                sequence = (hashes[begin:end] * _ORDER[: end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
                yield words.mix(np.array([sequence], np.uint64)) >> drop
            else:
                yield np.zeros(0, np.uint64)


def _set_key(shingles: np.ndarray) -> int:
    """Names a shingle set; equal sets have equal keys."""
    total = words.mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(words.mix(np.array([total], np.uint64)).view(np.int64)[0])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys = [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            keys.append(_set_key(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "n_shingles", "set_key"]
        )


_PART = "part int, keys binary, sizes binary, counts binary, low binary, high binary, level binary"


def _deal(part: np.ndarray, parts: int, row: np.ndarray, keys: np.ndarray, sizes: np.ndarray, columns: np.ndarray, level: np.ndarray | None) -> pa.RecordBatch:
    """One record for each part: the entries (row, column) dealt to it, by row.

    ``row`` is sorted and points into ``keys`` and ``sizes``.
    """
    order = np.argsort(part.astype(np.uint16 if parts <= 65536 else np.uint32), kind="stable")
    row, columns = row[order], columns[order]
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    records = []
    for p in np.flatnonzero(np.diff(edges)).tolist():
        own = slice(edges[p], edges[p + 1])
        counts = np.bincount(row[own], minlength=len(keys)).astype(np.uint32)
        there = np.flatnonzero(counts)
        records.append(
            (
                p,
                keys[there].tobytes(),
                sizes[there].astype(np.uint32).tobytes(),
                counts[there].tobytes(),
                columns[own].astype(np.uint32).tobytes(),
                (columns[own] >> np.uint64(32)).astype(np.uint16).tobytes(),
                b"" if level is None else level[order[own]].tobytes(),
            )
        )
    kinds = [pa.int32()] + [pa.binary()] * 6
    names = ["part", "keys", "sizes", "counts", "low", "high", "level"]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*records) if records else [()] * 7, kinds)], names)


def _gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(keys, sizes, row, column, level) of all entries dealt to a part."""
    join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    columns = join("low", np.uint32).astype(np.uint64) | (join("high", np.uint16).astype(np.uint64) << np.uint64(32))
    counts = join("counts", np.uint32)
    return join("keys", np.int64), join("sizes", np.uint32), np.repeat(np.arange(len(counts)), counts), columns, join("level", np.uint8)


def _incidence(parts: int):
    """Deals the shingles of all texts into ``parts`` ranges of columns."""

    def deal(keys: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(own) for own in sets])
        columns = np.concatenate(sets)
        part = ((columns >> np.uint64(COLUMN_BITS - 32)) * np.uint64(parts)) >> np.uint64(32)
        return _deal(part, parts, np.repeat(np.arange(len(sets)), sizes), np.array(keys, np.int64), sizes, columns, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            for shingles in shingle_sets(batch["text"]):
                if len(shingles) and (key := _set_key(shingles)) not in held:
                    held[key] = shingles
                    size += len(shingles)
                    if size >= GATHER:
                        yield deal(list(held), list(held.values()))
                        held, size = {}, 0
        if held:
            yield deal(list(held), list(held.values()))

    return run


def _shared_columns(parts: int):
    """Keeps the columns of a block that several texts have, with how common
    they are, and deals them out by text."""

    def run(table: pa.Table) -> pa.Table:
        keys, sizes, row, columns, _ = _gathered(table)
        _, first = np.unique(keys, return_index=True)
        once = np.zeros(len(keys), bool)
        once[first] = True
        kept = once[row]
        row, columns = row[kept], columns[kept]
        order = np.argsort(columns)
        ordered = columns[order]
        begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        often = np.diff(np.append(begins, len(ordered)))
        frequency = np.empty(len(columns), np.int64)
        frequency[order] = np.repeat(often, often)
        shared = frequency > 1
        row, columns, frequency = row[shared], columns[shared], frequency[shared]
        level = np.minimum(255, 4 * np.log2(frequency)).astype(np.uint8)
        part = ((words.mix(keys.view(np.uint64)) >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        return pa.Table.from_batches([_deal(part[row], parts, row, keys, sizes, columns, level)])

    return run


def _candidates(percent: int):
    """The texts whose shared columns reach the size bound: their shared
    columns, rarest first, and how many of those every partner must meet."""

    def run(table: pa.Table) -> pa.Table:
        keys, sizes, row, columns, level = _gathered(table)
        names, first, text = np.unique(keys, return_index=True, return_inverse=True)
        size = sizes[first].astype(np.int64)
        text = text[row]
        shared = np.bincount(text, minlength=len(names))
        able = 100 * shared >= percent * size
        kept = able[text]
        text, columns, level = text[kept], columns[kept], level[kept]
        order = np.lexsort((columns, level, text))
        columns = columns[order].view(np.int64)
        names, size, shared = names[able], size[able], shared[able]
        least = -(-percent * size // 100)
        offsets = np.concatenate([[0], np.cumsum(shared)]).astype(np.int32)
        return pa.table(
            {
                "set_key": pa.array(names, pa.int64()),
                "size": pa.array(size, pa.int64()),
                "rare": pa.array(shared - least + 1, pa.int32()),
                "columns": pa.ListArray.from_arrays(pa.array(offsets), pa.array(columns, pa.int64())),
            }
        )

    return run


def _hang_together(columns: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each text of a tile, the first text that links lead to."""
    count = len(sizes)
    row = np.repeat(np.arange(count), [len(own) for own in columns])
    _, column, often = np.unique(np.concatenate(columns), return_inverse=True, return_counts=True)
    kept = often[column] > 1
    row, column = row[kept], column[kept]
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    column = rank[column]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((count, count), np.float32)
    width = 1024
    for begin in range(int(column[0]) if len(column) else 0, len(often), width):
        own = slice(*np.searchsorted(column, [begin, begin + width]))
        rows, place = np.unique(row[own], return_inverse=True)
        if len(rows):
            block = np.zeros((len(rows), width), np.float32)
            block[place, column[own] - begin] = 1
            if len(rows) == count:
                overlap += block @ block.T
            else:
                overlap[np.ix_(rows, rows)] += block @ block.T
    linked = (100 + percent) * overlap.astype(np.float64) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(linked, True)
    label = np.arange(count)
    while True:
        lower = np.where(linked, label[None, :], count).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _products(percent: int):
    def run(table: pa.Table) -> pa.Table:
        tile = table["tile"].to_numpy()
        order = np.argsort(tile, kind="stable")
        keys, sizes = table["set_key"].to_numpy()[order], table["size"].to_numpy()[order]
        lists = table["columns"].combine_chunks()
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(tile[order]) != 0)), len(order))
        ends = np.empty_like(keys)
        for begin, end in zip(cuts[:-1], cuts[1:]):
            columns = [values[offsets[i] : offsets[i + 1]] for i in order[begin:end]]
            ends[begin:end] = keys[begin:end][_hang_together(columns, sizes[begin:end], percent)]
        return pa.table({"a": pa.array(keys, pa.int64()), "b": pa.array(ends, pa.int64())})

    return run


def _links(docs: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between shingle sets whose components are those of all links."""
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 12)
    shared = (
        docs.select("text")
        .mapInArrow(_incidence(parts), _PART)
        .groupBy("part")
        .applyInArrow(_shared_columns(parts), _PART)
    )
    candidates = (
        shared.groupBy("part")
        .applyInArrow(_candidates(percent), "set_key long, size long, rare int, columns array<long>")
        .checkpoint()
    )
    rare = candidates.select("set_key", F.explode(F.slice("columns", 1, F.col("rare"))).alias("column"))
    meeting = rare.groupBy("column").agg(F.min("set_key").alias("b"), F.max("set_key").alias("last")).where("b < last")
    groups = connected_components(rare.join(meeting.hint("merge"), "column").select(F.col("set_key").alias("a"), "b").distinct())
    groups = groups.join(groups.groupBy("component").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("cuts")).hint("merge"), "component")
    strip = F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int")
    tiles = (
        groups.withColumn("strip", strip)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
        .select(
            F.col("node").alias("set_key"),
            F.xxhash64("component", F.least("strip", "other"), F.greatest("strip", "other")).alias("tile"),
        )
    )
    tiles = tiles.join(candidates.hint("merge"), "set_key")
    return tiles.groupBy(F.pmod("tile", F.lit(8 * parts)).alias("bin")).applyInArrow(_products(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Two documents are
    linked when their shingle sets have a Jaccard similarity of ``percent`` or
    more; component_id is the smallest doc_id that links lead to. Null and
    wordless texts have no shingles and stay alone. Repeated rows return
    repeated rows in one component. A null doc_id never names a component
    unless all its documents have none. An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = docs.mapInArrow(_sizes, "doc_id long, n_shingles long, set_key long").checkpoint()
    components = connected_components(_links(docs, percent))
    first = sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    first = first.join(components, F.col("set_key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(smallest, "component").select("set_key", "component_id")
    return sets.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates, with all columns.

    Of each group the document with the smallest doc_id stays. Rows with the
    same doc_id are one document, of which one row stays; rows without doc_id
    stay all.
    """
    groups = near_duplicate_groups(docs)
    dropped = groups.where("component_id <> doc_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 and doc_id is not null").select("doc_id").checkpoint()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
