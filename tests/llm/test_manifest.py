"""Manifests against a plain tree built in one piece."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.llm import manifest
from emporium.llm.manifest import DOCUMENT, digest, fold

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, position int, tree string"


def plain_leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and, for each leaf, its siblings from left to right."""
    ways = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    ways[leaf] += [nodes[j] for j in run if j != i]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], ways


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof) of every row."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in order:
        leaves = sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        trees[lang] = leaves, *plain_tree([plain_leaf(r) for r in leaves])
    root, tops = plain_tree([trees[lang][1] for lang in order])
    return [
        (row[0], plain_leaf(row), subroot, root, digest(*way, *tops[i]))
        for i, (leaves, subroot, ways) in enumerate(trees[lang] for lang in order)
        for row, way in zip(leaves, ways)
    ]


def documents(count: int) -> list[tuple]:
    langs = ["en", None, "de", "en", "", "é", "en", "z"]
    rows = [(i * 7 % 1000, f"s{i % 3}", langs[i % 8 if i % 5 else 0], i, f"Text {i} Ünï" * (i % 4), "x", 1, "y") for i in range(count)]
    odd = [(5000, None, "solo", None, None, None, None, None), (None, "s", "en", 1, "No id", "x", 1, "y"), (None, "s", "en", 1, "No id", "x", 1, "y")]
    return rows + odd + rows[:2] + [(6000, "s", "en", 9, "long " * 50_000, "x", 1, "y")]


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 100, 513])
def test_log_positions(leaves):
    nodes = [digest(str(i)) for i in range(leaves)]
    levels = manifest.height(leaves)
    log = manifest.append_log(nodes, levels)
    top, ways = plain_tree(list(nodes))
    assert log[-1] == top and len(log) == len(set(log))
    for i, node in enumerate(nodes):
        way = manifest.siblings(log, i, leaves, levels)
        assert log[manifest.log_position(0, i, leaves)] == node
        assert "".join(a + b for a, b in way) == "".join(ways[i])
        assert fold(node, way) == top


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_plain_tree(spark, monkeypatch, levels):
    """With one level a builder, even these few rows need several layers."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    rows = documents(90 if levels == 1 else 300)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    written = manifest.write_manifest(docs)
    got = manifest.check_documents(docs, written).collect()
    assert all(r.verified and r.folded_root == r.root == written.root() for r in got)
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, plain_manifest(rows)))


def test_changed_and_unknown_rows_fail(spark):
    docs = spark.createDataFrame(documents(40)[:40], SCHEMA)
    written = manifest.write_manifest(docs)
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 7, F.lit("text 1 ünï")).otherwise(F.col("text")))
    moved = changed.withColumn("lang", F.when(F.col("doc_id") == 14, F.lit("new")).otherwise(F.col("lang")))
    got = {r.doc_id: r for r in manifest.check_documents(moved, written).collect()}
    assert len(got) == 40
    assert {i for i, r in got.items() if not r.verified} == {7, 14}
    assert got[7].folded_root not in (None, got[7].root) and got[7].leaf == plain_leaf(documents(40)[1])
    assert got[14].folded_root is None and got[14].leaf is None
    assert manifest.check_documents(moved.limit(0), written).count() == 0


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    written = manifest.write_manifest(nothing, columns=DOCUMENT)
    assert written.root() is None
    assert manifest.check_documents(nothing, written).count() == 0
    one = spark.createDataFrame(documents(1)[:1], SCHEMA)
    assert [r.verified for r in manifest.check_documents(one, written).collect()] == [False]
