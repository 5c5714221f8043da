"""Pack tokenised documents into as few training sequences as possible.

Only documents longer than a sequence are cut. The rest is best-fit packing, in
rounds that treat the whole corpus at once. The pieces are sorted by length over
all tasks, longest first, which numbers them. In each round the next length meets
all open gaps, sorted as well: every gap from the smallest sufficient one upwards
takes as many pieces as fit, pieces and gaps of equal size going by their number,
and shrinks. What finds no gap opens new sequences.

Pieces of one length are alike, and so are gaps of one size that were filled
alike. A round therefore deals with stretches of numbers instead of rows, and
what the rounds decide is a table of stretches whose size depends on the length
of a sequence, not on the corpus. Every task then looks up its own pieces in it.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.ordering import with_position
from emporium.session import new_run_folder, shared_root

CAPACITY = 1024
#: Ends every document.
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
#: Characters that are tokenised at a time.
STRETCH = 1 << 20
#: Words whose tokens a worker remembers.
KNOWN_WORDS = 1_000_000
#: New words that are tokenised as one text.
WORDS_IN_ROW = 1000

# Byte-level tokenizers split a text before the white space that follows a word,
# so a word with the white space before it always has the same tokens.
_WORDS = re.compile(r"\s*\S+|\s+")
_WORD_END = re.compile(r"\S(?=\s)")
_MARKS = frozenset(".,")


class WordTokens:
    """Tokens of whole texts by a byte-level tokenizer, which sees each word once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        # A token of a byte-level vocabulary has one character for each byte.
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._bytes[token_id] = len(token.content.encode())

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        words = [_WORDS.findall(text) for text in texts]
        new = set(chain.from_iterable(words)).difference(self._known)
        if len(self._known) + len(new) > KNOWN_WORDS:
            self._known.clear()
            new = set(chain.from_iterable(words))
        # A mark after a letter or digit is a token of its own.
        marked = {word for word in new if word[-1] in _MARKS and word[-2:-1].isalnum()}
        self._learn(new.difference(marked).union(_MARKS, [word[:-1] for word in marked]).difference(self._known))
        known = self._known
        known.update([(word, known[word[:-1]] + known[word[-1]]) for word in marked])
        return [np.frombuffer(b"".join(map(self._known.__getitem__, found)), "<u4") for found in words]

    def _learn(self, words: set[str]) -> None:
        # Words after one space have the same tokens in a row, which takes half the time.
        spaced = [word for word in words if word[0] == " " and not (word[-1].isspace() or word[1].isspace())]
        single = list(words.difference(spaced))
        rows = [spaced[start : start + WORDS_IN_ROW] for start in range(0, len(spaced), WORDS_IN_ROW)]
        for row, found in zip(rows, self._encode(["".join(row) for row in rows])):
            ids = np.array(found.ids, "<u4")
            token_ends = np.cumsum(self._bytes[ids])
            word_ends = np.cumsum([len(word.encode()) for word in row])
            cuts = np.searchsorted(token_ends, word_ends, "right")
            if not cuts[0] or cuts[-1] != len(ids) or (token_ends[cuts - 1] != word_ends).any():
                single += row
                continue
            tokens, ends = ids.tobytes(), (cuts * ids.itemsize).tolist()
            self._known.update(zip(row, [tokens[start:end] for start, end in zip([0, *ends], ends)]))
        self._known.update(zip(single, [array("I", found.ids).tobytes() for found in self._encode(single)]))

    def _encode(self, texts: list[str]) -> list:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


@lru_cache(maxsize=1)
def _word_tokens(tokenizer: str) -> WordTokens:
    """Kept between the tasks of a worker. A file name alone lies in TOKENIZER_DIR."""
    return WordTokens(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))


def _stretches(column: pa.Array) -> Iterator[tuple[list[str], bool]]:
    """The texts of a column, some at a time, and whether the last one goes on
    with the next stretch."""
    texts, size = [], 0
    for value in column:
        text, start = value.as_py() or "", 0
        while cut := _WORD_END.search(text, start + STRETCH):
            yield [*texts, text[start : cut.end()]], True
            texts, size, start = [], 0, cut.end()
        texts.append(text[start:])
        size += len(texts[-1])
        if size >= STRETCH:
            yield texts, False
            texts, size = [], 0
    if texts:
        yield texts, False


def document_ids(column: pa.Array, tokenizer: str) -> Iterator[np.ndarray]:
    """The token ids of each text, with ``END_ID`` at the end."""
    parts = []
    for texts, goes_on in _stretches(column):
        found = _word_tokens(tokenizer)(texts)
        for ids in found[: len(found) - goes_on]:
            yield np.concatenate([*parts, ids, np.array([END_ID], "<u4")])
            parts = []
        if goes_on:
            parts.append(found[-1])


def piece_starts(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document start, and its end. All but the first are
    full."""
    return [0, *range((length - 1) % capacity + 1, length + 1, capacity)]


def _pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of all ``docs``, and ids if asked for."""
    docs = docs.select("doc_id", "text")
    names = ["piece", "start", "length", "ids_crc32", "ids"][: 5 if with_ids else 4]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]

    def batch_of(doc_ids: pa.Array, rows: list[int], pieces: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*pieces), types)]
        return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(rows)), *columns], ["doc_id", *names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces, held = [], [], 0
            for row, ids in enumerate(document_ids(batch.column(1), tokenizer)):
                starts = piece_starts(len(ids), capacity)
                for piece, (start, end) in enumerate(zip(starts, starts[1:])):
                    part = ids[start:end]
                    values = (piece, start, end - start, crc32(part))
                    rows.append(row)
                    pieces.append((*values, part.astype(np.int32)) if with_ids else values)
                held += len(ids)
                if held >= STRETCH:
                    yield batch_of(batch.column(0), rows, pieces)
                    rows, pieces, held = [], [], 0
            if rows:
                yield batch_of(batch.column(0), rows, pieces)

    key = docs.schema["doc_id"].dataType.simpleString()
    ids = ", ids array<int>" if with_ids else ""
    return docs.mapInArrow(cut, f"doc_id {key}, piece int, start long, length long, ids_crc32 long{ids}")


def best_fit(lengths: Iterable[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``count`` pieces of each length; ``lengths`` has (length, count),
    longest first. Pieces are numbered in that order.

    Returns stretches of pieces (first piece, length, first sequence, pieces in
    each sequence, offset of the first of them). Each length is one round.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: stretches of sequences (first, count)
    sizes: list[int] = []  # those with a gap, ascending
    stretches, piece, opened = [], 0, 0

    def shrink(size: int, first: int, count: int, length: int, each: int) -> None:
        nonlocal piece
        stretches.append((piece, length, first, each, capacity - size))
        piece += count * each
        left = size - length * each
        if left:
            if left not in gaps:
                insort(sizes, left)
            gaps.setdefault(left, []).append((first, count))

    for length, waiting in lengths:
        while waiting:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, count = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first, count = capacity, opened, -(-waiting // (capacity // length))
                opened += count
            each = min(size // length, waiting)
            filled = min(count, waiting // each)
            if filled < count:
                # The rest of this stretch waits, or takes the last few pieces.
                if size not in gaps:
                    insort(sizes, size)
                gaps.setdefault(size, []).append((first + filled, count - filled))
            shrink(size, first, filled, length, each)
            waiting -= filled * each
    return stretches


def _placed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the sequence and offset of each."""
    counts = sorted(((r["length"], r["count"]) for r in pieces.groupBy("length").count().collect()), reverse=True)
    stretches = np.array(best_fit(counts, capacity), np.int64).reshape(-1, 5)
    numbered = with_position(pieces, F.desc("length"), F.asc("doc_id"), F.asc("piece"))
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            found = stretches[np.searchsorted(stretches[:, 0], position, "right") - 1]
            sequence, turn = np.divmod(position - found[:, 0], found[:, 3])
            columns = [*batch.columns[:-1], pa.array(sequence + found[:, 2]), pa.array(turn * found[:, 1] + found[:, 4])]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def _written_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """The pieces, tokenised once and stored in ``spark.checkpoint.dir``."""
    spark = docs.sparkSession
    shared_root(spark)
    folder = new_run_folder(spark, "pieces")
    _pieces(docs, tokenizer, capacity, with_ids).withColumn("piece_id", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def pack_documents(docs: DataFrame, tokenizer: str = TOKENIZER, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document goes: doc_id, piece (from 0), start (the
    document's ids before it), length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit numbers), sequence_id and offset. The pieces of a sequence
    leave no gap from 0 on and have ``capacity`` ids or fewer.

    ``tokenizer`` is the file of a byte-level tokenizer: a path, or a name in the
    folder that TOKENIZER_DIR names. Only documents with more ids than a sequence
    are cut; all their pieces but the first are full. A null or empty text is the
    end id alone. Rows that share a doc_id are packed one by one. An empty table
    gives no rows. Other columns than doc_id and text are ignored. A very long
    text is tokenised in parts; its ids are held by one task.
    """
    pieces = _written_pieces(docs, tokenizer, capacity)
    return _placed(pieces.drop("piece_id"), capacity)


def packed_sequences(docs: DataFrame, tokenizer: str = TOKENIZER, capacity: int = CAPACITY) -> DataFrame:
    """The sequences themselves: sequence_id, ids, and doc_ids, the documents that
    they hold, in order."""
    pieces = _written_pieces(docs, tokenizer, capacity, with_ids=True)
    places = _placed(pieces.select("doc_id", "piece", "length", "piece_id"), capacity)
    held = places.select("piece_id", "sequence_id", "offset").join(pieces.select("piece_id", "doc_id", "ids"), "piece_id")
    parts = held.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))
