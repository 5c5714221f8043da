"""Score texts by prediction by partial matching over bytes.

Training counts every byte with the bytes before it, up to ``ORDER`` of them.
A byte is coded in its longest known context; if it never followed there, the
model escapes to the next shorter one, where the symbols already ruled out are
excluded. Each new symbol of a context gives half a count to the escape.
Contexts form a trie: what follows a long context also follows its shorter ones,
so exclusions come down to one stored sum for each context.

All counts are kept, in a table that is dealt out by the last bytes of the
context. A byte's probability depends on its gram alone, so each distinct gram
of the texts is scored once, where its contexts are, and joined with the texts.

Beside it stands a plain model of single words, as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm import words
from emporium.session import new_run_folder, shared_root

ORDER = 5
END = 255  # never part of UTF-8
#: Orders up to this one have few entries, whatever the number of texts. Every
#: task holds them; longer contexts are dealt out by their last bytes.
SHORT = 2
#: Grams that a task scores at once, unless one context has more.
GRAMS_AT_ONCE = 1 << 20
#: Most words, and most grams, that every task holds; rarer ones are joined.
MOST_WORDS = 1 << 19
MOST_GRAMS = 1 << 20
#: Numbers of uses, of which the least that keeps to ``MOST_GRAMS`` is taken.
LEAST_USES = [round(2 ** (step / 4)) for step in range(200)]
#: Distinct items that a task counts before it merges them.
MERGE = 4_000_000
#: The end of a text, counted as a word.
END_WORD = 0


def grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, grams, offsets): each byte and the end of each text, with the
    ``ORDER`` bytes before it in the higher bits; zeros stand before the text."""
    for row, data, offsets in words.byte_slices(column):
        data = np.insert(words.LOWER[data], offsets[1:], END).astype(np.uint64)
        offsets = offsets + np.arange(len(offsets))
        packed = data.copy()
        for back in range(1, ORDER + 1):
            before = np.zeros_like(data)
            before[back:] = data[:-back]
            for place in range(back):
                start = offsets[:-1] + place
                before[start[start < offsets[1:]]] = 0
            packed |= before << np.uint64(8 * back)
        yield row, packed, offsets


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    items, counts = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(items)
    items = items[order]
    first = np.flatnonzero(np.append(True, items[1:] != items[:-1])[: len(items)])
    return items[first], np.add.reduceat(counts[order], first)


def _counted(items_of):
    """Counts the items of a task's texts; yields (item, count)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        as_batch = lambda pair: pa.RecordBatch.from_arrays([pa.array(pair[0].view(np.int64)), pa.array(pair[1])], ["item", "count"])
        for batch in batches:
            for items in items_of(batch["text"]):
                held.append(np.unique(items, return_counts=True))
                size += len(held[-1][0])
                if size > MERGE:
                    held = [_merged(held)]
                    size = len(held[0][0])
                    if size > MERGE // 2:
                        yield as_batch(held[0])
                        held, size = [], 0
        if held:
            yield as_batch(_merged(held))

    return run


def _word_items(column: pa.Array) -> Iterator[np.ndarray]:
    for part in words.texts(column):
        yield np.concatenate([part.word_hashes() | np.uint64(1), np.full(part.rows, END_WORD, np.uint64)])


class Index:
    """Finds the places of 64-bit keys, many at once."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.places = np.full(1 << self.bits, -1, np.int32)
        rest, slot = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(rest):
            free = self.places[slot] < 0
            self.places[slot[free]] = rest[free]
            self.keys[slot[free]] = keys[rest[free]]
            left = self.places[slot] != rest
            rest, slot = rest[left], (slot[left] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        slot = self._slot(keys)
        found = self.places[slot]
        rest = np.flatnonzero((self.keys[slot] != keys) & (found >= 0))
        slot = slot[rest]
        while len(rest):
            slot = (slot + 1) & ((1 << self.bits) - 1)
            place = self.places[slot]
            found[rest] = place
            left = (self.keys[slot] != keys[rest]) & (place >= 0)
            rest, slot = rest[left], slot[left]
        return found


class ByteModel:
    """The context trie, from one table of (gram, count) for each order."""

    def __init__(self, tables: list[tuple[np.ndarray, np.ndarray]]):
        self.symbols, self.contexts, self.log_count, self.fresh = [], [], [], []
        self.escape, self.narrowed, self.narrow_escape = [], [], []
        shorter = None
        with np.errstate(divide="ignore"):
            for order, (keys, counts) in enumerate(tables):
                names, context = np.unique(keys >> np.uint64(8), return_inverse=True)
                total = 2 * np.bincount(context, counts, len(names))
                kinds = np.bincount(context, minlength=len(names)).astype(float)
                symbols = Index(keys)
                self.symbols.append(symbols)
                self.contexts.append(Index(names))
                self.log_count.append(np.log10(2 * counts - 1))
                self.fresh.append(np.log10((2 * counts - 1) / total[context]))
                self.escape.append(np.log10(kinds / total))
                if shorter is not None:
                    # What is left of the shorter context without the symbols seen in this one.
                    index, contexts, before, all_, all_kinds = shorter
                    ruled_out = 2 * np.bincount(context, before[index(keys & np.uint64(2 ** (8 * order) - 1))], len(names))
                    place = contexts(names & np.uint64(2 ** (8 * (order - 1)) - 1))
                    new = all_kinds[place] - kinds
                    left = all_[place] - ruled_out
                    self.narrowed.append(np.log10(left))
                    self.narrow_escape.append(np.where(new > 0, np.log10(np.maximum(new, 1) / np.maximum(left, 1)), 0.0))
                shorter = symbols, self.contexts[-1], counts.astype(float), total, kinds
        self.rest = -np.log10(256 - len(tables[0][0])) if len(tables[0][0]) < 256 else 0.0

    def log_probabilities(self, packed: np.ndarray) -> np.ndarray:
        """log10 of each gram's last byte, given the bytes before it."""
        result = np.zeros(len(packed))
        rest, above = np.arange(len(packed)), np.full(len(packed), -1, np.int32)
        for order in reversed(range(len(self.symbols))):
            keys = packed[rest] & np.uint64(2 ** (8 * (order + 1)) - 1)
            place = self.symbols[order](keys)
            seen, narrow = place >= 0, above >= 0
            if order + 1 < len(self.symbols):
                own = seen & narrow
                result[rest[own]] += self.log_count[order][place[own]] - self.narrowed[order][above[own]]
            own = seen & ~narrow
            result[rest[own]] += self.fresh[order][place[own]]
            rest, above, keys = rest[~seen], above[~seen], keys[~seen]
            context = self.contexts[order](keys >> np.uint64(8))
            narrow = above >= 0
            if order + 1 < len(self.symbols):
                result[rest[narrow]] += self.narrow_escape[order][above[narrow]]
            own = ~narrow & (context >= 0)
            result[rest[own]] += self.escape[order][context[own]]
            above = context
        result[rest] += self.rest
        return result


def _suffixes(items: np.ndarray, counts: np.ndarray, orders: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """One table of (gram, count) for each order, from those of longer grams."""
    return [_merged([(items & np.uint64(2 ** (8 * (order + 1)) - 1), counts)]) for order in orders]


class TrainedGrams:
    """All grams of the training texts: a Spark table (item, count)."""

    def __init__(self, counts: DataFrame):
        self.counts = counts
        key = F.col("item").bitwiseAND(F.lit(2 ** (8 * (SHORT + 1)) - 1))
        short = counts.groupBy(key.alias("item")).agg(F.sum("count").alias("count")).toArrow()
        self.short = _suffixes(short["item"].to_numpy().astype(np.uint64), short["count"].to_numpy(), range(SHORT + 1))

    def scores(self, others: DataFrame) -> DataFrame:
        """(item, score, uses) for each gram learned or in ``others`` (item, count).

        score is the log10 probability of the gram's last byte after the others,
        uses how often the gram occurs in both.
        """
        short = self.counts.sparkSession.sparkContext.broadcast(self.short)
        mask = 2 ** (8 * (SHORT + 1)) - 1

        def scored(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            items, count, uses = (np.concatenate([batch[name].to_numpy() for batch in held]) for name in ("item", "count", "uses"))
            items = items.view(np.uint64)
            (distinct, count), (_, uses) = _merged([(items, count)]), _merged([(items, uses)])
            known = count > 0
            model = ByteModel(short.value + _suffixes(distinct[known], count[known], range(SHORT + 1, ORDER + 1)))
            columns = [distinct.view(np.int64), model.log_probabilities(distinct), uses]
            return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["item", "score", "uses"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            size = 0
            for batch in batches:
                # A context is scored as a whole, so what is held grows to its end.
                if size >= GRAMS_AT_ONCE and batch.num_rows:
                    last = held[-1]["item"][-1].as_py() >> 8 & mask
                    cut = int(np.searchsorted(batch["item"].to_numpy() >> 8 & mask, last, "right"))
                    if cut < batch.num_rows:
                        yield scored([*held, batch.slice(0, cut)])
                        held, size, batch = [], 0, batch.slice(cut)
                if batch.num_rows:
                    held.append(batch)
                    size += batch.num_rows
            if held:
                yield scored(held)

        both = self.counts.select("item", "count", F.col("count").alias("uses")).union(others.select("item", F.lit(0).cast("long"), "count"))
        context = F.shiftright("item", 8).bitwiseAND(F.lit(mask))
        return both.repartition(context).sortWithinPartitions(context).mapInArrow(run, "item long, score double, uses long")

    def log_probabilities(self, packed: np.ndarray) -> np.ndarray:
        """log10 of each gram's last byte, given the bytes before it."""
        items, inverse = np.unique(packed, return_inverse=True)
        wanted = self.counts.sparkSession.createDataFrame([(int(item), 1) for item in items], "item long, count long")
        found = self.scores(wanted).join(wanted.select("item"), "item").orderBy("item").toArrow()
        return found["score"].to_numpy()[inverse]


def _gram_counts(docs: DataFrame) -> DataFrame:
    """(item, count) of the grams of all texts, added up by task only."""
    return docs.select("text").mapInArrow(_counted(lambda c: (packed for _, packed, _ in grams(c))), "item long, count long")


def _stored(table: DataFrame) -> DataFrame:
    """``table`` as written to the shared folder, in columns: its numbers take a
    fraction of a checkpoint's room there."""
    folder = new_run_folder(table.sparkSession, "grams")
    table.write.option("compression", "zstd").parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def train_byte_model(docs: DataFrame) -> TrainedGrams | None:
    """Learn from every whole text of ``docs``; None if there is none."""
    shared_root(docs.sparkSession)
    counts = _stored(_gram_counts(docs).groupBy("item").agg(F.sum("count").alias("count")))
    return None if counts.isEmpty() else TrainedGrams(counts)


def _lists(values: list[np.ndarray], counts: list[np.ndarray]) -> pa.ListArray:
    cuts = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))


def score_texts(docs: DataFrame, held_out: tuple[int, int] = (5, 1)) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    Scores each whole text of ``docs`` (doc_id, text); null is an empty text.
    Documents for which crc32 of the doc_id's text leaves the remainder
    ``held_out[1]`` when divided by ``held_out[0]`` are not learned from; those
    without doc_id are. A-Z count as a-z. score is the byte model's log10 probability of the text
    and its end, base_score that of its words and end under smoothed word
    counts; n_known tokens occur in the training texts. With nothing to learn
    from, score is 0 for every text. Repeated rows return repeated rows.
    """
    shared_root(docs.sparkSession)
    parts, rest = held_out
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == rest, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held.alias("held_out"))
    training = docs.where("not held_out")
    model = train_byte_model(training)
    learned = model is not None
    counts = training.select("text").mapInArrow(_counted(_word_items), "item long, count long").groupBy("item").agg(F.sum("count").alias("count")).checkpoint()
    tokens, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("count") * MOST_WORDS >= tokens).toArrow()
    common_index = Index(common["item"].to_numpy().view(np.uint64))
    common_counts = common["count"].to_numpy()
    if learned:
        gram_scores = _stored(model.scores(_gram_counts(docs.where("held_out"))))
        entries = gram_scores.agg(*(F.count_if(F.col("uses") >= uses) for uses in LEAST_USES)).first()
        least = next(uses for uses, size in zip(LEAST_USES, entries) if size <= MOST_GRAMS)
        often = gram_scores.where(F.col("uses") >= least).select("item", "score").toArrow()
        often_index = Index(often["item"].to_numpy().view(np.uint64))
        often_scores = np.append(often["score"].to_numpy(), 0.0)  # place -1: joined below

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for batch in batches:
            score, known = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            base, tokens_of = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            rare, rare_counts, rare_grams, rare_gram_counts = [], [], [], []
            for row, packed, offsets in grams(batch["text"]) if learned else ():
                place = often_index(packed)
                joined = place < 0
                score[row : row + len(offsets) - 1] = np.add.reduceat(often_scores[place], offsets[:-1])
                rare_grams.append(packed[joined].view(np.int64))
                rare_gram_counts.append(np.add.reduceat(joined, offsets[:-1], dtype=np.int64))
            for part in words.texts(batch["text"]):
                own = slice(part.first_row, part.first_row + part.rows)
                hashes, rows = part.word_hashes() | np.uint64(1), part.word_rows()
                place = common_index(hashes)
                there = place >= 0
                tokens_of[own] = part.word_counts() + 1
                known[own] = np.bincount(rows[there], minlength=part.rows)
                base[own] = np.bincount(rows[there], np.log10(common_counts[place[there]] + 0.5), part.rows)
                rare.append(hashes[~there].view(np.int64))
                rare_counts.append(np.bincount(rows[~there], minlength=part.rows))
            lists = _lists(rare, rare_counts)
            gram_lists = _lists(rare_grams, rare_gram_counts) if learned else _lists([], [np.zeros(batch.num_rows, np.int64)])
            ids = pa.array(np.arange(first, first + batch.num_rows))
            first += batch.num_rows
            columns = [ids, batch["doc_id"], batch["held_out"], pa.array(tokens_of), pa.array(known), pa.array(base), pa.array(score), lists, gram_lists]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_out", "n_tokens", "known", "base", "score", "rare", "rare_grams"])

    schema = "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, score double, rare array<long>, rare_grams array<long>"
    scored = docs.mapInArrow(run, schema).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("item")).join(counts, "item", "left")
    count = F.coalesce("count", F.lit(0))
    rare = rare.groupBy("row").agg(F.sum(F.log10(count + F.lit(0.5))).alias("rare_base"), F.count_if(count > 0).alias("rare_known"))
    result = scored.drop("rare", "rare_grams").join(rare, "row", "left").withColumn("rare_score", F.lit(0.0))
    if learned:
        rare_grams = scored.select("row", F.explode("rare_grams").alias("item")).join(gram_scores.select("item", "score"), "item")
        result = result.drop("rare_score").join(rare_grams.groupBy("row").agg(F.sum("score").alias("rare_score")), "row", "left")
    # The end of the text is a word that every training text has.
    ends = counts.where(F.col("item") == END_WORD).select("count").first()
    end_count = ends[0] if ends else 0
    end_known = int(end_count > 0)
    all_ = float(np.log10(tokens + 0.5 * (kinds + 1)))
    return result.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + end_known).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + float(np.log10(end_count + 0.5)) - F.col("n_tokens") * all_).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
