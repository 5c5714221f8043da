"""Mix sources to target weights by Sainte-Lague apportionment.

Equal blocks of words go one by one to the source with the highest quotient of
target to places already held, which gives every source a whole number of blocks.
Documents are dealt into shards by a seeded hash, and each shard gets a quota of
its source's words in proportion to what it holds. The quota is then taken from
the source's shuffled documents, from a seeded block onwards and round again;
what a quota has beyond one round repeats documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm import words
from emporium.session import shared_root

WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 32
SHARD_WORDS = 4_000_000


def highest_quotients(targets: np.ndarray, places: int) -> np.ndarray:
    """Places for each target by the divisors 1, 3, 5, ...; ties go to the first."""
    targets = np.asarray(targets, float)
    if places <= 0 or targets.sum() <= 0:
        return np.zeros(len(targets), np.int64)
    held = lambda least: np.floor(targets / least / 2 + 0.5).astype(np.int64)
    low, high = targets.sum() / (4 * (places + len(targets))), 2 * targets.max()
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if held(middle).sum() > places else (low, middle)
    quota = held(high)
    for _ in range(places - int(quota.sum())):
        quota[np.argmax(targets / (2 * quota + 1))] += 1
    return quota


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """(source, source_size, target): ``share`` times all words, split by weight.

    A target stops at ``repeats`` times its source's size; what is over goes to
    the others by weight. That is one water level for all sources, found in
    closed form. Works on one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    sources = sources.withColumn("most", F.lit(float(repeats)) * F.col("source_size"))
    everything = Window.partitionBy()
    fuller = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(fuller), F.lit(0.0))
    wanted = share * F.sum("source_size").over(everything)
    sources = sources.withColumn("level", (wanted - before("most")) / (F.sum("weight").over(everything) - before("weight")))
    return sources.select("source", "source_size", F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 1,
    block_words: int = BLOCK_WORDS,
    keep_rows: bool = False,
) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for each row of ``docs``.

    Reads doc_id, text and source. size is the text's number of words (null:
    0), target what the mix wants of the document's source, taken how many
    words the mix takes of the document, repeats counted: never more than
    ``repeats`` times its size. Sources weigh ``weights`` in turn by code
    point; documents without a source are a source of their own, the last.
    Repeated rows are documents of their own. The same input gives the same
    mix. With ``keep_rows``, a struct ``row`` carries the columns of ``docs``, and
    ``stretches`` lists the words taken, once for each time: array<struct<first,
    end>>, counted from 0, without the end.
    """
    shared_root(docs.sparkSession)
    kept = [F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")] if keep_rows else []
    sizes = docs.select("doc_id", "source", words.word_count(F.col("text")).alias("size"), *kept)
    counts = sizes.drop("row").checkpoint()
    targets = source_targets(counts, weights, share, repeats).checkpoint()
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(total // SHARD_WORDS + 1))

    def apportion(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", na_position="last")
        quota = highest_quotients(rows["target"].to_numpy(), round(rows["target"].sum() / block_words)) * block_words
        return rows[["source", "source_size"]].assign(words=np.minimum(quota, repeats * rows["source_size"]))

    same_source = F.col("source").eqNullSafe(F.col("of"))
    of = targets.withColumnRenamed("source", "of")
    held = targets.where("source_size > 0").groupBy().applyInPandas(apportion, "source string, source_size long, words long")
    held = held.withColumnRenamed("source", "of")
    parts = counts.groupBy("source", shard.alias("shard")).agg(F.sum("size").alias("own_size")).where("own_size > 0")
    # Rounded running totals: what the shards get adds up to the source's words.
    up_to = Window.partitionBy("source").orderBy("shard")
    parts = parts.withColumn("total", F.sum("own_size").over(up_to)).join(held, same_source)
    due = lambda total: F.expr(f"(cast(words as decimal(19, 0)) * cast({total} as decimal(19, 0))) div source_size")
    quotas = parts.withColumn("quota", due("total") - due("(total - own_size)"))
    quotas = quotas.select("of", F.col("shard").alias("in"), "own_size", "quota")

    shuffled = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), "doc_id", "size")
    placed = (counts if not keep_rows else sizes).withColumn("shard", shard).withColumn("end", F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(quotas, same_source & (F.col("shard") == F.col("in")), "left").drop("of").join(of, same_source, "left")
    # The quota's last round is the stretch [first, first + rest), which may run over the end.
    blocks = F.ceil(F.col("own_size") / block_words)
    first = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), blocks) * block_words
    rest = F.pmod("quota", "own_size")
    overlap = lambda low, high: F.greatest(F.lit(0), F.least(F.col("end"), high) - F.greatest(F.col("end") - F.col("size"), low))
    last_round = overlap(first, first + rest) + overlap(first - F.col("own_size"), first + rest - F.col("own_size"))
    taken = F.floor(F.col("quota") / F.col("own_size")) * F.col("size") + last_round
    result = ["doc_id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken")]
    if keep_rows:
        begin = F.col("end") - F.col("size")
        stretch = lambda low, high: F.struct(F.greatest(F.lit(0), low - begin).cast("long").alias("first"), F.least(F.col("size"), high - begin).cast("long").alias("end"))
        rounds = F.coalesce(F.floor(F.col("quota") / F.col("own_size")), F.lit(0)).cast("int")
        stretches = F.concat(
            F.array_repeat(stretch(begin, F.col("end")), rounds),
            F.array(stretch(first, first + rest), stretch(first - F.col("own_size"), first + rest - F.col("own_size"))),
        )
        result += ["row", F.filter(stretches, lambda s: (s["first"] < s["end"]) & F.col("quota").isNotNull()).alias("stretches")]
    return placed.select(*result)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts each text to its words from ``first`` to ``end``. White space around
    the text stays with its first and last word."""
    for batch in batches:
        first, end = batch["first"].to_numpy(), batch["end"].to_numpy()
        texts = []
        for part in words.texts(batch["text"]):
            own = slice(part.first_row, part.first_row + part.rows)
            for row, (low, high) in enumerate(zip(first[own], end[own])):
                word, count = part.first_word[row], part.first_word[row + 1] - part.first_word[row]
                begin = part.starts[word + low] if low else part.offsets[row]
                stop = part.ends[word + high - 1] if high < count else part.offsets[row + 1]
                texts.append(part.data[begin:stop].tobytes().decode())
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string()), pa.array(end - first)], ["row", "text", "taken"])


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The texts of the mix: ``docs`` with one row for each time that a text is
    taken, cut to the words taken, and ``taken``, their number.

    Takes the ``options`` of ``mix_sources``. A column called taken is replaced.
    """
    mix = mix_sources(docs.drop("taken"), keep_rows=True, **options)
    taken = mix.select("row", F.explode("stretches").alias("stretch")).select("row", F.col("row.text").alias("text"), "stretch.first", "stretch.end")
    schema = taken.select("row", "text", F.col("end").alias("taken")).schema
    return taken.mapInArrow(_cut, schema).select(F.col("row").withField("text", F.col("text")).alias("row"), "taken").select("row.*", "taken")
