"""The records of a large CSV file whose quoted fields may hold line breaks, read
by many tasks.

A task that starts inside the file cannot tell whether its first line belongs to
a quoted field. A first pass therefore notes how each split ends in either case,
two flags a split, from which the driver knows how each one starts. The second
pass joins the lines of each record; the task in whose split a record starts
gets the rest of it from the splits that follow.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark import RDD
from pyspark.sql import SparkSession

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# Complete fields, then a quoted one without its end.
_LEFT_OPEN = re.compile(rf'(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{_QUOTED}')


def _open_after(line: str, opened: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was before."""
    if '"' not in line:
        return opened
    return _LEFT_OPEN.fullmatch(f'"{line}' if opened else line) is not None


def _ends(lines: Iterable[str]) -> Iterator[tuple[bool, bool]]:
    outside, inside = False, True
    for line in lines:
        if '"' in line:
            outside, inside = _open_after(line, outside), _open_after(line, inside)
    yield outside, inside


def _rest(lines: Iterable[str]) -> Iterator[tuple[list[str], bool]]:
    """The lines that end the record of an earlier split, and whether they do."""
    taken = []
    for line in lines:
        taken.append(line)
        if not _open_after(line, True):
            yield taken, True
            return
    yield taken, False


def csv_records(spark: SparkSession, path: str, split_bytes: int) -> RDD:
    """Each record of the file, its header first, as one text in export conventions."""
    lines = spark.sparkContext.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf={
            "textinputformat.record.delimiter": "\n",
            "mapreduce.input.fileinputformat.split.maxsize": str(split_bytes),
        },
    ).values()
    opened = [False]
    for ends in lines.mapPartitions(_ends).collect():
        opened.append(ends[opened[-1]])
    inside = [split for split, start in enumerate(opened[:-1]) if start]
    rests = dict(zip(inside, spark.sparkContext.runJob(lines, _rest, inside))) if inside else {}
    tails: dict[int, list[str]] = {}
    for split in reversed(inside):
        taken, ended = rests[split]
        tails[split - 1] = taken if ended else taken + tails.get(split, [])

    def join(split: int, lines: Iterator[str]) -> Iterator[str]:
        if split in rests:
            for line in lines:
                if not _open_after(line, True):
                    break
            else:
                return
        held, is_open = [], False
        for line in lines:
            held.append(line)
            is_open = _open_after(line, is_open)
            if not is_open:
                yield "\n".join(held).removesuffix("\r")
                held = []
        if held:
            yield "\n".join(held + tails.get(split, [])).removesuffix("\r")

    return lines.mapPartitionsWithIndex(join)
