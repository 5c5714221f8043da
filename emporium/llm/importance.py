"""Draw the documents that look most like a target corpus.

A text's features are its words and its pairs of neighbouring words, hashed to a
fixed number of buckets. A bucket that is commoner in the target than in the
documents has a positive gain, and a document weighs the mean gain of its
features. Noise added to the weights turns the highest sums into a random draw
without replacement, in which heavier documents are likelier (Gumbel top-k).

A word is a run of ASCII letters, digits and bytes beyond ASCII; A-Z count as
a-z. One translation of a text's bytes lower-cases it and blanks everything
else, and the hash of a word continues into that of the pair it starts, so texts
are never decoded or joined again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.ordering import with_position
from emporium.session import shared_root

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Bytes of a text whose words are held at a time.
STRETCH = 1 << 20

_BLANK = b" "
_LOWER = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def feature_buckets(text: bytes) -> Iterator[map]:
    """The buckets of a text's features, one for each occurrence, in stretches."""
    text = text.translate(_LOWER)
    start, last = 0, None
    while start < len(text):
        end = text.find(_BLANK, start + STRETCH)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        start = end
        if not words:
            continue
        singles = list(map(crc32, words))
        pairs = list(map(crc32, words[1:], map(crc32, repeat(_BLANK), singles)))
        if last is not None:
            pairs.append(crc32(words[0], crc32(_BLANK, last)))
        last = singles[-1]
        yield map(BUCKETS.__rmod__, singles + pairs)


def _texts(column: pa.Array) -> Iterator[bytes]:
    for text in column:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def _bucket_counts(texts: DataFrame) -> Counter:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in _texts(batch.column(0)):
                for buckets in feature_buckets(text):
                    counts.update(buckets)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(counts.keys(), pa.int32()), "n": pa.array(counts.values(), pa.int64())})

    sums = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return Counter(dict(sums.collect()))  # no more than BUCKETS rows


def bucket_gains(source: Counter, target: Counter) -> list[int]:
    """For each bucket, how much commoner it is in ``target``: the log ratio of
    both smoothed shares, in thousandths, rounded down."""
    all_source, all_target = float(source.total() + BUCKETS), float(target.total() + BUCKETS)
    return [
        math.floor(1000 * math.log((target[b] + 1) * all_source / ((source[b] + 1) * all_target))) for b in range(BUCKETS)
    ]


def _weights(docs: DataFrame, gains: list[int]) -> DataFrame:
    """(doc_id, n_features, weight) of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, weights = [], []
            for text in _texts(batch.column(1)):
                count = total = 0
                for buckets in feature_buckets(text):
                    found = list(map(gains.__getitem__, buckets))
                    count += len(found)
                    total += sum(found)
                features.append(count)
                weights.append(total // count if count else 0)
            columns = [batch.column(0), pa.array(features, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_features long, weight long")


def target_draw(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank (all long but
    doc_id). Those with a rank are drawn: the ``percent`` of the documents of
    ``LEAST_WORDS`` words or more that score highest, from 1 on. Equal scores go
    by doc_id. The same tables and seed give the same draw.

    ``docs`` has doc_id and text, ``target`` has text; other columns are ignored.
    A null or empty text has no features and weight 0. A document without doc_id
    has no score and is not drawn. Rows that share a doc_id and a score have any
    order among themselves. Empty tables give no rows, or weights that compare
    the documents with a flat target. Texts are read in stretches, so their
    length costs time but not memory.
    """
    shared_root(docs.sparkSession)
    gains = bucket_gains(_bucket_counts(docs), _bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.ln(-F.ln(chance)))
    scored = _weights(docs, gains).withColumn("score", F.col("weight") + noise).checkpoint()

    # n words have n - 1 pairs.
    able = F.col("score").isNotNull() & (F.col("n_features") >= 2 * LEAST_WORDS - 1)
    drawn = scored.where(able).count() * percent // 100
    ranked = with_position(scored.where(able), F.desc("score"), F.asc("doc_id"))
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return ranked.select(*scored.columns, rank.alias("rank")).unionByName(
        scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    )


def keep_drawn(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` that ``target_draw`` draws, whole. Rows that share a
    doc_id are kept together."""
    drawn = target_draw(docs, target, percent, seed).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)
