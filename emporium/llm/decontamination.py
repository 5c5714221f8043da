"""Find benchmark passages in documents, reworded ones included.

Passages become TF-IDF vectors over hashed words. A randomised singular value
decomposition, summed over the tasks that hold the benchmark, gives a latent
space that spans its passages. Every stretch of every document is placed in
that space and compared with all passages by cosine. A passage of common words
hardly turns a stretch with rare ones towards it, so stretches that share three
words in a row with a passage count as close too. What comes close is checked
word by word: a long common subsequence, and the passage's answer, the
rarest words that it turns on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm import words
from emporium.session import shared_root

SLOTS = 1 << 16
DIMENSIONS = 128
#: Words in more than this share of the documents weigh no less.
MOST_SHARE = 0.9
#: Longest passage in words; longer items are cut into equal passages.
PASSAGE = 64
#: Documents are read in windows of three segments, one segment apart.
SEGMENT = 16
LEAST_COSINE = 0.25
#: So many words in a row make a stretch a candidate, whatever its cosine.
SHINGLE = 3
LEAST_COMMON = 0.6
ANSWER_WORDS = 5
LEAST_ANSWER = 0.5
#: Passages that are compared in one pass over the documents.
PASSAGES_AT_ONCE = 20_000


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 16)).astype(np.int64)


def _sum_rows(values: np.ndarray) -> pa.RecordBatch:
    there = np.flatnonzero(values)
    return pa.RecordBatch.from_arrays([pa.array(there, pa.int64()), pa.array(values.ravel()[there].astype(float))], ["place", "value"])


def _summed(rows: DataFrame, sums_of, size: int) -> np.ndarray:
    """Adds ``sums_of(batches)``, an array of ``size`` numbers, over all tasks."""
    table = rows.mapInArrow(lambda batches: iter([_sum_rows(sums_of(batches))]), "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[table["place"].to_numpy()] = table["value"].to_numpy()
    return total


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed word, over all documents.

    No word weighs nothing: a passage that stands in many documents makes all
    its words common.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen = np.zeros(SLOTS + 1)
        for batch in batches:
            for part in words.texts(batch["text"]):
                slots = _slots(part.word_hashes())
                for begin, end in zip(part.first_word[:-1].tolist(), part.first_word[1:].tolist()):
                    own = np.zeros(SLOTS, bool) if end - begin > 4096 else None
                    if own is None:
                        seen[np.unique(slots[begin:end])] += 1
                    else:
                        own[slots[begin:end]] = True
                        seen[:-1] += own
            seen[-1] += batch.num_rows
        return seen

    seen = _summed(docs.select("text"), count, SLOTS + 1)
    share = (seen[:-1] + 1) / (seen[-1] + 1)
    return -np.log(np.minimum(share, MOST_SHARE)).astype(np.float32)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the items into passages of up to ``PASSAGE`` words."""
    for batch in batches:
        ids, lists = [], []
        for part in words.texts(batch["text"]):
            hashes = part.word_hashes().view(np.int64)
            for row in range(part.rows):
                own = hashes[part.first_word[row] : part.first_word[row + 1]]
                for piece in np.array_split(own, -(-len(own) // PASSAGE)) if len(own) else ():
                    ids.append(batch["item_id"][part.first_row + row].as_py())
                    lists.append(piece)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lists, pa.list_(pa.int64()))], ["item_id", "words"])


def _weighted(own: np.ndarray, weights: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows of the basis, unit TF-IDF weights) of a passage's words."""
    slots, often = np.unique(_slots(own), return_counts=True)
    value = often * weights[slots]
    there = place[slots] >= 0
    return place[slots][there], value[there] / max(np.sqrt((value**2).sum()), 1e-9)


def _word_lists(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.array(own, np.int64).view(np.uint64) for own in batch["words"].to_pylist()]


def latent_space(passages: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors of the passages' TF-IDF matrix.

    Returns (place, basis): the row of the basis for each hashed word, -1 for
    words that no passage has, and its rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((np.bincount(_slots(own), minlength=SLOTS) for batch in batches for own in _word_lists(batch)), np.zeros(SLOTS))

    used = np.flatnonzero(_summed(passages, count, SLOTS) > 0)
    place = np.full(SLOTS, -1, np.int32)
    place[used] = np.arange(len(used))

    def times(basis: np.ndarray):
        """The matrix, transposed, times itself and ``basis``, summed by task."""

        def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(basis.shape)
            for batch in batches:
                for own in _word_lists(batch):
                    rows, value = _weighted(own, weights, place)
                    total[rows] += np.outer(value, value @ basis[rows])
            return total

        return run

    basis = np.random.default_rng(3).normal(size=(len(used), min(DIMENSIONS, len(used)))).astype(np.float32)
    for _ in range(2 if len(used) else 0):
        basis = np.linalg.qr(_summed(passages, times(basis), basis.size).reshape(basis.shape))[0].astype(np.float32)
    return place, basis


def common_subsequence(first: list[int], second: list[int]) -> int:
    """Length of the longest common subsequence, one machine operation for
    many cells of the usual table."""
    places: dict[int, int] = {}
    for place, word in enumerate(first):
        places[word] = places.get(word, 0) | 1 << place
    every = (1 << len(first)) - 1
    row = every
    for word in second:
        if hit := row & places.get(word, 0):
            row = ((row + hit) | (row - hit)) & every
    return len(first) - row.bit_count()


def _shingles(hashes: np.ndarray) -> np.ndarray:
    """A hash of every ``SHINGLE`` words in a row."""
    result = np.zeros(max(len(hashes) - SHINGLE + 1, 0), np.uint64)
    for place in range(SHINGLE):
        result = result * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + len(result)]
    return result


class PassageSearch:
    """Finds some passages in texts."""

    def __init__(self, ids: list[int], lists: list[np.ndarray], weights: np.ndarray, place: np.ndarray, basis: np.ndarray):
        self.ids, self.weights, self.row = ids, weights, place
        own_weights = np.zeros(len(basis), np.float32)
        own_weights[place[place >= 0]] = weights[place >= 0]
        self.basis = basis * own_weights[:, None]
        images = np.zeros((len(lists), basis.shape[1]))
        for image, own in zip(images, lists):
            rows, value = _weighted(own, weights, place)
            image[:] = value @ basis[rows]
        # A passage that the space holds in part is compared with that part.
        self.images = (images / np.maximum((images**2).sum(1), 1e-9)[:, None]).astype(np.float32).T
        self.images[:, (images**2).sum(1) < 1e-3] = 0
        self.lists = [own.tolist() for own in lists]
        self.answers = [sorted(set(own), key=lambda w: (-weights[w >> 48], w))[:ANSWER_WORDS] for own in self.lists]
        shingles = [_shingles(own) for own in lists]
        keys = np.concatenate([np.zeros(0, np.uint64), *shingles])
        order = np.argsort(keys)
        self.shingles = keys[order]
        self.shingle_passage = np.repeat(np.arange(len(lists)), [len(own) for own in shingles])[order]
        self.shingle_place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(own)) for own in shingles)])[order]
        self.may_be = np.zeros(1 << 22, bool)
        self.may_be[keys >> np.uint64(42)] = True

    def _shared_shingles(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``hashes``, passage, place in the passage) of shared shingles."""
        own = _shingles(hashes)
        at = np.flatnonzero(self.may_be[own >> np.uint64(42)])
        low, high = (np.searchsorted(self.shingles, own[at], side) for side in ("left", "right"))
        often = high - low
        hit = np.repeat(low - np.cumsum(often) + often, often) + np.arange(often.sum())
        return np.repeat(at, often), self.shingle_passage[hit], self.shingle_place[hit]

    def __call__(self, column: pa.Array) -> Iterator[tuple[int, int, float, float]]:
        """(row, item_id, cosine, common share) of each passage found."""
        for part in words.texts(column):
            hashes, counts = part.word_hashes(), part.word_counts()
            segments = -(-counts // SEGMENT)
            first_segment = np.concatenate([[0], np.cumsum(segments)])
            if not first_segment[-1]:
                continue
            row = part.word_rows()
            segment = first_segment[row] + (np.arange(len(hashes)) - part.first_word[row]) // SEGMENT
            slots = _slots(hashes)
            size = np.bincount(segment, self.weights[slots] ** 2, first_segment[-1])
            place = self.row[slots]
            there = np.flatnonzero(place >= 0)
            if not len(there):
                continue
            begins = np.flatnonzero(np.append(True, np.diff(segment[there]) != 0))
            images = np.zeros((first_segment[-1] + 2, self.basis.shape[1]), np.float32)
            for begin in range(0, len(begins), 2048):
                own = begins[begin : begin + 2048]
                end = begins[begin + 2048] if begin + 2048 < len(begins) else len(there)
                images[segment[there[own]]] = np.add.reduceat(self.basis[place[there[own[0] : end]]], own - own[0])
            # Windows reach over two more segments, but not into the next text.
            of = np.repeat(np.arange(part.rows), segments)
            window, size = images[:-2].copy(), size.copy()
            own_size = size.copy()
            for ahead in (1, 2):
                same = np.flatnonzero(of[ahead:] == of[:-ahead])
                window[same] += images[same + ahead]
                size[same] += own_size[same + ahead]
            scale = 1 / np.sqrt(np.maximum(size, 1e-9))
            # Where a passage would begin, given the words in a row that it shares.
            at, passage, place = self._shared_shingles(hashes)
            begin = np.maximum(at - place, part.first_word[row[at]])
            shared = np.unique(np.stack([segment[begin], passage], 1), axis=0)
            for begin in range(0, len(window), 4096):
                cosine = (window[begin : begin + 4096] @ self.images) * scale[begin : begin + 4096, None]
                close = cosine >= LEAST_COSINE
                own = shared[np.searchsorted(shared[:, 0], begin) : np.searchsorted(shared[:, 0], begin + 4096)]
                close[own[:, 0] - begin, own[:, 1]] = True
                for near, passage in zip(*np.nonzero(close)):
                    at = begin + int(near)
                    text = int(of[at])
                    start = part.first_word[text] + (at - first_segment[text]) * SEGMENT
                    low, high = max(part.first_word[text], start - PASSAGE), min(part.first_word[text + 1], start + 3 * SEGMENT + PASSAGE)
                    region, wanted = hashes[low:high].tolist(), self.lists[passage]
                    there_too = set(region)
                    answer = self.answers[passage]
                    if sum(word in there_too for word in answer) >= LEAST_ANSWER * len(answer):
                        share = common_subsequence(wanted, region) / len(wanted)
                        if share >= LEAST_COMMON:
                            yield part.first_row + text, self.ids[passage], float(cosine[near, passage]), share


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``matches``: array<struct<item_id, cosine, common>>.

    Reads text of ``docs``, item_id and text of ``benchmark``. Every document
    is read whole, and stays with all its columns; a column called matches is
    replaced. An item is listed once, with its best passage. Null and empty
    texts match nothing; without benchmark items all lists are empty. Nothing of the documents is shuffled.
    """
    shared_root(docs.sparkSession)
    spark = docs.sparkSession
    docs = docs.drop("matches")
    passages = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(_passages, "item_id long, words array<long>").checkpoint()
    passages = passages.withColumn("turn", F.pmod(F.xxhash64("words"), F.lit(passages.count() // PASSAGES_AT_ONCE + 1)))
    turns = [row.turn for row in passages.select("turn").distinct().orderBy("turn").collect()]
    schema = docs.withColumn("matches", F.lit(None).cast("array<struct<item_id:long,cosine:double,common:double>>")).schema
    if not turns:
        return docs.withColumn("matches", F.array().cast(schema["matches"].dataType))
    weights = word_weights(docs)
    place, basis = latent_space(passages, weights)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64())]))

    def search(found_in: DataFrame, turn: int) -> DataFrame:
        own = passages.where(F.col("turn") == turn).orderBy("item_id", "words").toArrow()
        finder = spark.sparkContext.broadcast(PassageSearch(own["item_id"].to_pylist(), _word_lists(own), weights, place, basis))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = [{m["item_id"]: m for m in old} for old in batch["matches"].to_pylist()]
                for row, item, cosine, common in finder.value(batch["text"]):
                    if item not in matches[row] or (common, cosine) > (matches[row][item]["common"], matches[row][item]["cosine"]):
                        matches[row][item] = {"item_id": item, "cosine": cosine, "common": common}
                listed = pa.array([list(own.values()) for own in matches], kind)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], listed], batch.schema.names)

        return found_in.mapInArrow(run, schema)

    result = docs.withColumn("matches", F.array().cast(schema["matches"].dataType))
    for turn in turns:
        result = search(result, turn)
    return result
