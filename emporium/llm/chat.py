"""Format conversations as single training texts with a loss mask.

Headers, texts and closing marks of many turns are assembled at once: segment
lengths and cumulative offsets give each segment's place in one preallocated
buffer, which becomes the Arrow text column without another copy.

Control strings inside a text are disarmed by a backslash after their first
character. A text that already has backslashes there gets one more, so reading
back removes exactly one and restores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: How control strings of this and other common templates go on after "<" or "[".
_CONTROL = r"(?:\||s>|/s>|<SYS>>|</SYS>>|start_of_turn>|end_of_turn>|/?INST\])"
_ARM = rf"([<\[])(\\*{_CONTROL})"
_DISARMED = rf"([<\[])\\(\\*{_CONTROL})"

_SCHEMA = "conv_id long, n_turns long, formatted binary, loss_spans array<struct<start:long,end:long>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _segments(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column whose control strings are disarmed."""
    column = pc.replace_substring_regex(column.cast(pa.large_string()).fill_null(""), _ARM, r"\1\\\2")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, turn offsets, text starts, text ends) of formatted turns."""
    turns = len(roles)
    fixed = [np.frombuffer(mark.encode(), np.uint8) for mark in (TURN, TEXT, END)]
    (role_data, role_at), (text_data, text_at) = _segments(roles), _segments(texts)
    # Five segments for each turn: mark, role, mark, text, mark.
    sizes = np.empty((turns, 5), np.int64)
    sizes[:, 0], sizes[:, 2], sizes[:, 4] = map(len, fixed)
    sizes[:, 1], sizes[:, 3] = np.diff(role_at), np.diff(text_at)
    places = np.zeros(turns * 5 + 1, np.int64)
    np.cumsum(sizes.ravel(), out=places[1:])
    out = np.empty(places[-1], np.uint8)
    begins = places[:-1].reshape(turns, 5)
    for segment, mark in zip((0, 2, 4), fixed):
        out[begins[:, segment, None] + np.arange(len(mark))] = mark
    for segment, data, at in ((1, role_data, role_at), (3, text_data, text_at)):
        used = data[at[0] : at[-1]]
        out[np.arange(len(used)) + np.repeat(begins[:, segment] - (at[:-1] - at[0]), sizes[:, segment])] = used
    return out, np.append(begins[:, 0], places[-1]), begins[:, 3], begins[:, 4]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation come in, conversations go out. The last
    conversation of a batch waits for the next batch, which may continue it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = pc.not_equal(batch["conv"][1:], batch["conv"][:-1]).to_numpy(zero_copy_only=False)
        if waiting and waiting[0]["conv"][0] != batch["conv"][0]:
            yield _conversations(waiting)
            waiting = []
        changes = np.flatnonzero(new)
        if len(changes):
            last = int(changes[-1]) + 1
            yield _conversations([*waiting, batch.slice(0, last)])
            waiting = [batch.slice(last)]
        else:
            waiting.append(batch)
    if waiting:
        yield _conversations(waiting)


def _conversations(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    turns = pa.Table.from_batches(batches).combine_chunks()
    get = lambda name: turns[name].chunk(0)
    out, offsets, starts, ends = assemble(get("role"), get("text"))
    conv = get("conv").to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    cuts = np.append(first, len(conv))
    at = offsets[cuts]
    if at[-1] >= 2**31:
        raise ValueError("conversations of 2 GB or more do not fit into one text")
    loss = pc.equal(get("role"), "assistant").fill_null(False).to_numpy(zero_copy_only=False)
    base = np.repeat(at[:-1], np.diff(cuts))
    spans = pa.StructArray.from_arrays([pa.array((x - base)[loss]) for x in (starts, ends)], ["start", "end"])
    span_cuts = np.concatenate([[0], np.cumsum(loss)])[cuts].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            get("conv_id").take(pa.array(first)).cast(pa.int64()),
            pa.array(np.diff(cuts)),
            pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(out)]),
            pa.ListArray.from_arrays(pa.array(span_cuts), spans).cast(_SPANS),
        ],
        ["conv_id", "n_turns", "formatted", "loss_spans"],
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, formatted, loss_spans) for each conversation.

    Reads conv_id, turn, role and text, one row for each turn. ``formatted`` is
    the conversation as text; ``loss_spans`` are the byte ranges (end exclusive)
    of the assistant's texts in it. Turns follow ``turn``, null first, then role
    and text, so equal turn numbers have one order; repeated rows are repeated
    turns. A null role or text is an empty one. Turns without conv_id form one
    conversation. A conversation must stay under 2 GB.
    """
    turns = turns.select(F.to_json(F.struct("conv_id")).alias("conv"), "conv_id", "turn", "role", "text")
    ordered = turns.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(_format, _SCHEMA).withColumn("formatted", F.col("formatted").cast("string"))


def _restored(text: Column) -> Column:
    return F.regexp_replace(text, _DISARMED, "$1$2")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array<struct<role, text>>."""
    turns = F.slice(F.split(formatted, rf"\Q{TURN}\E", -1), 2, F.size(F.split(formatted, rf"\Q{TURN}\E", -1)))
    text = lambda turn: F.substring_index(F.substring_index(turn, TEXT, -1), END, 1)
    return F.transform(turns, lambda turn: F.struct(_restored(F.substring_index(turn, TEXT, 1)).alias("role"), _restored(text(turn)).alias("text")))


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask: array<string>."""
    data = formatted.cast("binary")
    return F.transform(loss_spans, lambda span: _restored(F.substring(data, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")).cast("string")))


def format_digest(turns: DataFrame) -> DataFrame:
    """What each conversation's formatted text and loss mask hold, read back
    from them: lets a run be compared with its input or another run."""
    parsed = format_conversations(turns).withColumns(
        {"turns": read_turns(F.col("formatted")), "loss": F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), "")}
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
