"""Document quality scores learned from labels.

Each document is described by statistics of its whole text. Random Fourier
features turn them into an approximation of a Gaussian kernel; every task sums
its part of the normal equations, so a ridge fit over any number of labelled
rows solves one small system. An isotonic fit turns the raw scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm import words
from emporium.session import shared_root

FEATURES = 192
WIDTH = 2.5
RIDGE = 1e-3
#: Steps of the raw score that the isotonic fit tells apart.
STEPS = 2000

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:",
    "shout": b"!?",
    "symbol": b"#*$%&|<>{}[]\\^~_=+@/",
    "line": b"\n",
    "high": bytes(range(128, 256)),
}
_KIND_TABLE = np.zeros((len(_KINDS), 256), np.int64)
for _i, _members in enumerate(_KINDS.values()):
    _KIND_TABLE[_i, list(_members)] = 1


def _distinct(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Distinct values of each row; ``rows`` is sorted."""
    packed = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
    new = np.ones(len(packed), bool)
    np.not_equal(packed[1:], packed[:-1], out=new[1:])
    return np.bincount((packed[new] >> np.uint64(40)).astype(np.int64), minlength=count)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text, all of bounded size."""
    found = [np.zeros((0, len(_KINDS) + 8))]
    for part in words.texts(column):
        count, row, hashes = part.word_counts(), part.word_rows(), part.word_hashes()
        size = np.diff(part.offsets)
        per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(count, 1)
        sums = np.zeros(len(part.data) + 1, np.int64)
        shares = []
        for kind in _KIND_TABLE:
            np.cumsum(kind[part.data], out=sums[1:])
            shares.append((sums[part.offsets[1:]] - sums[part.offsets[:-1]]) * per_byte)
        lengths = part.ends - part.starts
        same_row = row[1:] == row[:-1] if len(row) else np.zeros(0, bool)
        repeated = np.bincount(row[1:][same_row & (hashes[1:] == hashes[:-1])], minlength=part.rows)
        pairs = words.mix(hashes[1:] * np.uint64(3) + hashes[:-1])[same_row]
        pair_rows = row[1:][same_row]
        mean = np.bincount(row, lengths, part.rows) * per_word
        spread = np.sqrt(np.maximum(0, np.bincount(row, lengths.astype(float) ** 2, part.rows) * per_word - mean**2))
        found.append(
            np.column_stack(
                [
                    *(np.sqrt(share) for share in shares),
                    np.log1p(count),
                    np.log1p(mean),
                    np.log1p(spread),
                    repeated * per_word,
                    _distinct(row, hashes, part.rows) * per_word,
                    _distinct(pair_rows, pairs, part.rows) / np.maximum(np.bincount(pair_rows, minlength=part.rows), 1),
                    np.bincount(row[lengths <= 3], minlength=part.rows) * per_word,
                    np.bincount(row[lengths == 1], minlength=part.rows) * per_word,
                ]
            )
        )
    return np.concatenate(found)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        statistics = text_statistics(batch["text"])
        offsets = np.arange(len(statistics) + 1, dtype=np.int32) * statistics.shape[1]
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(statistics.ravel()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), lists], ["doc_id", "statistics"])


def describe(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of each document."""
    return docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, statistics array<double>")


@dataclass
class QualityModel:
    """Maps text statistics to the probability of label 1."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.centre) / self.scale)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.features(statistics) @ self.weights, self.raw, self.probability), 0, 1)


def fourier_features(points: np.ndarray) -> np.ndarray:
    """Features whose products approximate a Gaussian kernel, and a constant."""
    random = np.random.default_rng(7)
    directions = random.normal(size=(points.shape[1], FEATURES)) / WIDTH
    waves = np.cos(np.clip(points, -8, 8) @ directions + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(points))])


def isotonic(target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``target``."""
    blocks: list[list[float]] = []
    for value, size in zip(target.tolist(), weight.tolist()):
        blocks.append([value, size, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            high, more, places = blocks.pop()
            low, size, before = blocks.pop()
            blocks.append([(low * size + high * more) / (size + more), size + more, before + places])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(sums_of, shape: tuple[int, int]):
    """Adds up ``sums_of(statistics, label)`` over a task, as (place, value) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += sums_of(_matrix(batch), batch["label"].to_numpy())
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there, pa.int64()), pa.array(total.ravel()[there])], ["place", "value"])

    return run


def _summed(labelled: DataFrame, sums_of, shape: tuple[int, int]) -> np.ndarray:
    rows = labelled.mapInArrow(_sums(sums_of, shape), "place long, value double").groupBy("place").agg(F.sum("value")).toPandas()
    total = np.zeros(shape[0] * shape[1])
    total[rows.iloc[:, 0].to_numpy(np.int64)] = rows.iloc[:, 1].to_numpy()
    return total.reshape(shape)


def fit(labelled: DataFrame) -> QualityModel | None:
    """Fit on all rows of ``labelled``: statistics array<double>, label double
    (0 to 1). None if there are no rows."""
    width = len(_KINDS) + 8
    moments = _summed(labelled, lambda x, y: np.stack([np.full(width, float(len(x))), x.sum(0), (x**2).sum(0)]), (3, width))
    if not moments[0, 0]:
        return None
    centre = moments[1] / moments[0]
    scale = np.sqrt(np.maximum(moments[2] / moments[0] - centre**2, 0)) + 1e-3
    model = QualityModel(centre, scale, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))

    def normal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return z.T @ np.column_stack([z, y])

    size = FEATURES + 1
    equations = _summed(labelled, normal, (size, size + 1))
    ridge = RIDGE * moments[0, 0] / FEATURES * np.eye(size)
    ridge[-1, -1] = 1e-9
    model.weights = np.linalg.solve(equations[:, :size] + ridge, equations[:, size])

    def steps(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        step = np.clip((model.features(x) @ model.weights + 0.5) * STEPS / 2, 0, STEPS - 1).astype(int)
        return np.stack([np.bincount(step, minlength=STEPS), np.bincount(step, y, STEPS)])

    counts = _summed(labelled, steps, (2, STEPS))
    there = np.flatnonzero(counts[0])
    model.raw = (there + 0.5) * 2 / STEPS - 0.5
    model.probability = isotonic(counts[1, there] / counts[0, there], counts[0, there])
    return model


def _labelled(described: DataFrame, labels: DataFrame) -> DataFrame:
    label = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.avg("quality").cast("double").alias("label"))
    return described.join(label, "doc_id").select("statistics", "label")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all columns.

    Learns from every label. Texts count as in ``quality_scores``; they are
    read twice and never shuffled.
    """
    shared_root(docs.sparkSession)
    model = fit(_labelled(describe(docs).checkpoint(), labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None:
                yield batch
            elif batch.num_rows:
                yield batch.filter(pa.array(model.score(text_statistics(batch["text"])) >= least))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: tuple[int, int] = (4, 2)) -> DataFrame:
    """(doc_id, held_out, score) for each row of ``docs``.

    ``labels`` has doc_id and quality (0 or 1). Rows for which crc32 of the
    doc_id's text leaves the remainder ``held_out[1]`` when divided by
    ``held_out[0]`` are never learned from. Only the text makes the score; a
    null text counts as empty, and both get the score of an empty text. A
    document with several labels counts with their mean; null labels and ids
    are not used. Without any usable label every score is 0.5.
    """
    shared_root(docs.sparkSession)
    parts, rest = held_out
    described = describe(docs).withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == rest, F.lit(False))).checkpoint()
    model = fit(_labelled(described.where("not held_out"), labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5) if model is None or not batch.num_rows else model.score(_matrix(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(scores)], ["doc_id", "held_out", "score"])

    return described.mapInArrow(score, "doc_id long, held_out boolean, score double")
