"""Marketplace CSV exports: choosing files, parsing them, naming columns.

Parsing follows the conventions the exports were produced with: a header
row, fields quoted with double quotes where needed, quotes doubled inside a
quoted field, line breaks allowed inside quoted fields, and a fixed set of
null tokens. Every value is read as text; typing is staging's job (or, on
request, inferred from the whole file in one distributed pass).

A CSV file whose quoted fields may hold line breaks cannot be split at any line,
so a large one is read twice, first to find where records start, and then by many
tasks. Say which exports are free of them (``multi_line=False``) to save the first
pass. An export may also come as a folder of part files.
Loads convert each export to Parquet once, and everything downstream reads the
splittable Parquet.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium import schemas
from emporium.sources.csv_records import csv_records
from emporium.sources.fs import HadoopFS

# Cell texts that mean "no value" in the exports (the common CSV null
# spellings, as a pandas-style reader treats them).
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

#: A larger file is read by several tasks, about this much by each.
SPLIT_BYTES = 64 << 20

_BYTE_ORDER_MARK = "﻿"


def normalize_header(name: str) -> str:
    """Drop a byte-order mark, trim surrounding white space, lower-case.
    Inner spaces stay."""
    return name.replace(_BYTE_ORDER_MARK, "").strip().lower()


def table_name_for(path: str) -> str:
    """Table name of an export file: its stem, trimmed and lower-cased."""
    return PurePosixPath(path).stem.strip().lower()


@dataclass
class SourceSelection:
    """Files chosen for one load, in load order, and expected stems that
    were not found."""

    folder: str
    files: list[tuple[str, str]]  # (table_name, path relative to folder)
    missing: list[str] = field(default_factory=list)

    def paths(self) -> list[tuple[str, str]]:
        return [(name, f"{self.folder}/{rel}") for name, rel in self.files]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "position int, table_name string, path string"
        rows = [(i + 1, name, rel) for i, (name, rel) in enumerate(self.files)]
        return spark.createDataFrame(rows, schema)


def select_source_files(
    spark: SparkSession, folder: str, expected: Sequence[str] | Mapping[str, str] = schemas.EXPECTED_EXPORTS
) -> SourceSelection:
    """The expected exports (``<stem>.csv`` directly in ``folder``, a file or a
    folder of part files) that exist, in list order. A mapping gives the table
    for each stem, and several stems may feed one table; otherwise the table is
    named after the file. If none exists, every ``*.csv`` file at any depth
    in sorted path order, a later file replacing an earlier one with the
    same table name. Fails when there is no CSV file at all."""
    fs = HadoopFS(spark)
    root = folder.rstrip("/")
    chosen: list[tuple[str, str]] = []
    missing: list[str] = []
    for stem in expected:
        rel = f"{stem}.csv"
        if fs.exists(f"{root}/{rel}"):
            chosen.append((expected[stem] if isinstance(expected, Mapping) else table_name_for(rel), rel))
        else:
            missing.append(stem)
    if not chosen:
        base = fs.qualify(root).rstrip("/") + "/"
        found = []
        for info in fs.list_files(root, recursive=True):
            rel = info.path[len(base):] if info.path.startswith(base) else PurePosixPath(info.path).name
            if rel.endswith(".csv"):
                found.append(rel)
        found.sort(key=lambda rel: PurePosixPath(rel).parts)
        latest: dict[str, str] = {}
        for rel in found:
            name = table_name_for(rel)
            latest.pop(name, None)
            latest[name] = rel
        chosen = sorted(((n, r) for n, r in latest.items()), key=lambda nr: PurePosixPath(nr[1]).parts)
    if not chosen:
        raise FileNotFoundError(f"no CSV file found in {folder}")
    return SourceSelection(root, chosen, missing)


def _csv_reader(spark: SparkSession, multi_line: bool):
    return spark.read.options(
        header=True,
        multiLine=multi_line,
        quote='"',
        escape='"',
        mode="FAILFAST",
        encoding="UTF-8",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        inferSchema=False,
        enforceSchema=False,
    )


def _header_from_first_line(spark: SparkSession, path: str) -> list[str] | None:
    """Header names parsed from the first line of a file, on the driver (a few
    bytes of metadata, no Spark job); None when the first line is not a complete
    header (e.g. a quoted name spanning lines)."""
    line = HadoopFS(spark).read_first_line(path)
    if line is None or line.count('"') % 2:
        return None
    names = next(csv.reader(io.StringIO(line.removeprefix(_BYTE_ORDER_MARK))))
    return names or None


def _part_files(spark: SparkSession, path: str) -> list[str]:
    """The CSV files that make up an export: itself, or those of its folder."""
    fs = HadoopFS(spark)
    if fs.is_file(path):
        return [path]
    return sorted(f.path for f in fs.list_files(path, recursive=False) if f.size and f.path.endswith(".csv")) or [path]


def export_headers(spark: SparkSession, path: str, multi_line: bool = True) -> list[str]:
    """The header names of one export, or of its first part, as written."""
    first = _part_files(spark, path)[0]
    return _header_from_first_line(spark, first) or _csv_reader(spark, multi_line).csv(first).columns


def _text_table(raw: DataFrame) -> DataFrame:
    names = [normalize_header(c) for c in raw.columns]
    return raw.selectExpr(*[f"{null_tokens_sql(_quoted(src))} AS {_quoted(dst)}" for src, dst in zip(raw.columns, names)])


def _without_header(split: int, records: Iterator[str]) -> Iterator[str]:
    return islice(records, 1, None) if split == 0 else records


def read_export_csv(
    spark: SparkSession, path: str | Sequence[str], multi_line: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """One export as a table of text columns: headers normalised, null
    tokens read as null, every other value exactly as written (a CRLF inside
    a field may come back as LF). A row whose field count differs from the
    header's fails the read.

    An export may come in parts: several paths, or a folder of files. Each part's
    own header says which columns its values belong to, so parts may order and
    spell their columns differently, but all must have the same ones. Parts with
    equal headers are read together, those of more than ``split_bytes`` by several
    tasks each."""
    parts = [part for one in ([path] if isinstance(path, str) else path) for part in _part_files(spark, one)]
    with ThreadPoolExecutor(max_workers=min(16, len(parts))) as pool:
        headers = list(pool.map(lambda part: _header_from_first_line(spark, part), parts))
    alike: dict[tuple[str, ...] | str, list[str]] = {}
    for part, names in zip(parts, headers):
        # Spark itself names the columns of an unusual header.
        usual = names is not None and len(set(names)) == len(names)
        alike.setdefault(tuple(names) if usual else part, []).append(part)
    fs = HadoopFS(spark)
    tables = []
    for names, same in alike.items():
        reader = _csv_reader(spark, multi_line)
        if not isinstance(names, str):
            schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
            reader = reader.schema(schema).option("enforceSchema", True)
            large = [part for part in same if multi_line and fs.size(part) > split_bytes]
            for part in large:
                rows = csv_records(spark, part, split_bytes).mapPartitionsWithIndex(_without_header)
                tables.append(_text_table(_csv_reader(spark, multi_line).schema(schema).option("header", False).csv(rows)))
            same = [part for part in same if part not in large]
        if same:
            tables.append(_text_table(reader.csv(same)))
    return reduce(DataFrame.unionByName, tables)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_TOKEN_LIST = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in NULL_TOKENS)


def null_tokens_sql(column: str) -> str:
    """SQL text reading ``column`` (quoted) with the null tokens as null."""
    return f"CASE WHEN {column} IN ({_TOKEN_LIST}) THEN CAST(NULL AS STRING) ELSE {column} END"


_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Candidate types for inference, narrowest first.
_INFERABLE: tuple[tuple[str, T.DataType], ...] = (
    ("bigint", T.LongType()),
    ("double", T.DoubleType()),
    ("boolean", T.BooleanType()),
)


def infer_column_types(table: DataFrame) -> dict[str, T.DataType]:
    """For each text column, the narrowest of bigint, double and boolean
    that every non-null value converts to, else string. One aggregate pass
    over the whole table; only the counts counts reach the driver."""
    checks = []
    for c in table.columns:
        col = F.col(f"`{c}`")
        for type_name, _ in _INFERABLE:
            if type_name == "boolean":
                ok = F.lower(F.trim(col)).isin("true", "false")
            elif type_name == "double":
                # A cast alone would read 10D and 20F as numbers.
                ok = col.rlike(_NUMBER) & col.try_cast(type_name).isNotNull()
            else:
                ok = col.try_cast(type_name).isNotNull()
            checks.append(F.count_if(col.isNotNull() & ~ok).alias(f"{c}\u0001{type_name}"))
        checks.append(F.count(col).alias(f"{c}\u0001present"))
    counts = table.agg(*checks).first().asDict()
    out: dict[str, T.DataType] = {}
    for c in table.columns:
        chosen: T.DataType = T.StringType()
        if counts[f"{c}\u0001present"] > 0:
            for type_name, data_type in _INFERABLE:
                if counts[f"{c}\u0001{type_name}"] == 0:
                    chosen = data_type
                    break
        out[c] = chosen
    return out


def apply_types(table: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    cols = []
    for c in table.columns:
        col = F.col(f"`{c}`")
        data_type = types.get(c, T.StringType())
        if isinstance(data_type, T.BooleanType):
            cols.append((F.lower(F.trim(col)) == "true").alias(c))
        else:
            cols.append(col.cast(data_type).alias(c))
    return table.select(*cols)


def read_export_typed(spark: SparkSession, path: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """An export with each column's type inferred from the whole file."""
    table = read_export_csv(spark, path, multi_line)
    return apply_types(table, infer_column_types(table))


def write_export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV part files in ``folder`` using the export
    conventions (header, double-quote quoting with doubled quotes, empty cell
    for null, surrounding spaces kept)."""
    (
        df.write.mode("errorifexists")
        .options(
            header=True,
            quote='"',
            escape='"',
            escapeQuotes=True,
            nullValue="",
            emptyValue='""',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            lineSep="\n",
            encoding="UTF-8",
        )
        .csv(folder)
    )


def header_report(spark: SparkSession, selection: SourceSelection, multi_line: bool = True) -> DataFrame:
    """(table_name, position, column_name) for every header of the chosen
    exports, normalised as loads normalise them."""
    rows = []
    for name, path in selection.paths():
        for position, header in enumerate(export_headers(spark, path, multi_line), start=1):
            rows.append((name, position, normalize_header(header)))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string")


def inferred_types_report(spark: SparkSession, selection: SourceSelection, multi_line: bool = True,
                          parallelism: int = 8) -> DataFrame:
    """(table_name, position, column_name, data_type) inferred for each
    column of the chosen exports from their whole contents; files are
    scanned concurrently."""

    def infer(name: str, path: str) -> list[tuple]:
        table = read_export_csv(spark, path, multi_line)
        types = infer_column_types(table)
        return [(name, i, c, types[c].simpleString()) for i, c in enumerate(table.columns, start=1)]

    tasks = [lambda n=name, p=path: infer(n, p) for name, path in selection.paths()]
    if parallelism > 1 and len(tasks) > 1:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            results = list(pool.map(lambda task: task(), tasks))
    else:
        results = [task() for task in tasks]
    rows = [row for result in results for row in result]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
