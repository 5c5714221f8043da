"""Packing against a plain best fit, and tokens against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from emporium.llm import packing

SCHEMA = "doc_id long, text string, length string, piece string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


def plain_best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences needed when each piece, longest first, takes the smallest gap."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - length)
    return len(gaps)


def assert_gapless(places: list[tuple[int, int, int]], capacity: int) -> int:
    """``places`` has (sequence, offset, length); returns the sequences."""
    ends = {}
    for sequence, offset, length in sorted(places):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


@pytest.mark.parametrize("seed", range(40))
def test_best_fit_equals_plain_version(seed):
    rng = random.Random(seed)
    capacity = rng.choice([5, 30, 200])
    lengths = [rng.randint(1, rng.choice([capacity, capacity // 3 + 1])) for _ in range(rng.randint(1, 300))]
    counts = sorted(Counter(lengths).items(), reverse=True)
    stretches = packing.best_fit(counts, capacity)
    ends = [s[0] for s in stretches[1:]] + [len(lengths)]
    places = []
    for (first, length, sequence, each, offset), end in zip(stretches, ends):
        for number in range(end - first):
            places.append((sequence + number // each, offset + number % each * length, length))
    assert Counter(p[2] for p in places) == Counter(lengths)
    assert assert_gapless(places, capacity) == plain_best_fit(lengths, capacity)


@pytest.mark.parametrize("stretch", [1 << 20, 5])
def test_ids_equal_the_tokenizer(tokenizer, monkeypatch, stretch):
    monkeypatch.setattr(packing, "STRETCH", stretch)
    texts = ["", None, "  a  b ", "It's 3.5%\t\t　 z\x1c y\x85 é  ", "\n\nx<|endoftext|> y\n z", "多字 " * 9, " ", "x" * 90, "one two\r\n" * 9, "a. b², c). d.. . , 4.5, it's. é. .,"]
    got = list(packing.document_ids(pa.array(texts), packing.TOKENIZER))
    assert [ids.tolist() for ids in got] == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_packed_documents(spark, tokenizer):
    rng = random.Random(3)
    texts = ["word " * rng.choice([3, 10, 40, 63, 64, 130]) + str(i) for i in range(60)]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)] + [(100, None, "x", "y"), (101, "", None, None), (102, "long " * 3000, "x", "y")]
    rows += rows[:2] + [(None, "no id", "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = packing.pack_documents(docs, capacity=64)
    assert got.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    got = got.collect()
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        starts = [0] + [s for s in range(1, len(ids)) if (len(ids) - s) % 64 == 0]
        for piece, start in enumerate(starts):
            part = ids[start : (starts + [len(ids)])[piece + 1]]
            expected[doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == expected
    assert assert_gapless([(r.sequence_id, r.offset, r.length) for r in got], 64) == plain_best_fit([r.length for r in got], 64)

    whole = packing.packed_sequences(docs, capacity=64).collect()
    assert len(whole) == len({r.sequence_id for r in got})
    assert Counter(i for r in whole for i in r.ids) == Counter(i for _, t, *_ in rows for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
    assert all(len(r.ids) <= 64 for r in whole)


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_new_words_are_tokenised_together(tokenizer, monkeypatch):
    words = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    given, encode = [], words._encode
    monkeypatch.setattr(words, "_encode", lambda texts: given.extend(texts) or encode(texts))
    text = " ".join(f"ä{i}x'{i % 7}s," for i in range(5000)) + " <s> </s>  two\n\nlines "
    assert words([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(given) < 30
