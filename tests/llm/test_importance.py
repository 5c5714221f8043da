"""The target draw against a plain version with regular expressions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from emporium.llm import importance

SCHEMA = "doc_id long, text string, weight string"


def features(text: str | None) -> list[int]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(run.encode()) % 10000 for run in runs]


def plain_draw(docs: list[tuple], target: list[str | None], percent: int, seed: int = 7) -> dict:
    here, there = Counter(), Counter()
    for _, text, *_ in docs:
        here.update(features(text))
    for text in target:
        there.update(features(text))
    s, t = here.total(), there.total()
    out = {}
    for doc_id, text, *_ in docs:
        found = features(text)
        gains = [math.floor(1000 * math.log((there[b] + 1) * (s + 10000) / ((here[b] + 1) * (t + 10000)))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
    able = sorted((-score, doc_id) for doc_id, (n, _, score, _) in out.items() if n >= 39)
    for rank, (_, doc_id) in enumerate(able[: percent * len(able) // 100], 1):
        out[doc_id][3] = rank
    return {doc_id: tuple(values) for doc_id, values in out.items()}


def documents() -> list[tuple]:
    words = "Spark reads the café's Tables; naïve über-fast joins 42 ЖУК жук 東京 don't_stop x\x7fy\tz".split(" ")
    docs = [(i, " ".join(words[(i * j) % len(words)] for j in range(1, 15 + i)), "w") for i in range(1, 40)]
    return docs + [(-1, None, None), (50, "", "w"), (51, " ,.;\n", "w"), (52, docs[0][1], "w"), (53, "one", "w")]


@pytest.mark.parametrize("stretch", [1 << 20, 7])
def test_draw_equals_plain_version(spark, monkeypatch, stretch):
    monkeypatch.setattr(importance, "STRETCH", stretch)
    for _, text, _ in documents():
        found = [b for part in importance.feature_buckets((text or "").encode()) for b in part]
        assert Counter(found) == Counter(features(text))
    target = ["joins the über-fast joins", None, "", "Tables 東京"]
    got = importance.target_draw(spark.createDataFrame(documents(), SCHEMA).repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), 40)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_draw(documents(), target, 40)


def test_draw_prefers_the_target(spark):
    docs = [(i, " ".join(["cats purr softly" if i % 2 else "stocks fell again"] * 10), "w") for i in range(400)]
    kept = importance.keep_drawn(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([("cats purr softly",) for _ in range(300)], "text string"))
    assert kept.columns == ["doc_id", "text", "weight"]
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == 100
    assert sum(i % 2 for i in ids) > 90


def test_draw_of_odd_tables(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    empty = spark.createDataFrame([], SCHEMA)
    assert importance.target_draw(empty, target).count() == 0
    text = "word " * 25
    repeated = spark.createDataFrame([(1, text, "w")] * 4 + [(None, text, "w")] * 3, SCHEMA)
    rows = importance.target_draw(repeated, empty, 50).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 0, 0, 0, 0, 1, 2]
    assert all(r.score is None and r["rank"] is None for r in rows if r.doc_id is None)
