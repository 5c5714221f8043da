"""Column expressions that type raw values and derive order metrics.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. Casts are strict whatever the session's ANSI setting: a
value that does not convert stops the job instead of turning into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,9)"
"""Exact money: 19 integer digits; a sum widens to decimal(38,9)."""

_WIDE_DECIMAL = "decimal(38,9)"

# A time zone offset behind the time of a timestamp's text.
_OFFSET = r":[0-9.]+ ?(Z|[+-][0-9]{1,2}(:?[0-9]{2})?)$"


def strict_cast(column: Column, data_type: str, label: str) -> Column:
    """Cast ``column`` to ``data_type``; a non-null value that does not
    convert raises an error naming ``label`` and the offending text."""
    converted = column.try_cast(data_type)
    failure = F.raise_error(
        F.concat(
            F.lit(f"cannot convert {label} to {data_type}: '"),
            column.cast("string"),
            F.lit("'"),
        )
    )
    return F.when(column.isNotNull() & converted.isNull(), failure).otherwise(converted)


def to_text(column: Column, label: str = "value") -> Column:
    """Text as stored; numbers keep their own spelling."""
    return column.cast("string")


def to_integer(column: Column, label: str = "value") -> Column:
    """Integer from text or a float, rounding half away from zero
    (2.5 gives 3, -2.5 gives -3)."""
    exact = strict_cast(column, _WIDE_DECIMAL, label)
    return F.round(exact, 0).cast("long")


def to_money(column: Column, label: str = "value") -> Column:
    """Exact decimal(28,9), the stored value rounded to nine places."""
    return strict_cast(column, MONEY, label)


def to_timestamp(column: Column, label: str = "value") -> Column:
    """Wall-clock timestamp without time zone from 'YYYY-MM-DD HH:MM:SS'
    text, independent of the session time zone. Text with an offset (+03:00, Z)
    gives the time in UTC."""
    instant = F.unix_micros(column.cast("string").try_cast("timestamp"))
    in_utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=instant.cast("decimal(24,6)") / 1000000)
    text = column.cast("string")
    zoned = (F.length(text) > 19) & text.rlike(_OFFSET)
    return F.when(zoned & instant.isNotNull(), in_utc).otherwise(strict_cast(column, "timestamp_ntz", label))


def to_double(column: Column, label: str = "value") -> Column:
    return strict_cast(column, "double", label)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward
    zero (23:00 to 01:00 the next day is 0; 36 hours back is -1). Null when
    either side is null. Not the number of midnights crossed.

    Subtracting two wall-clock timestamps gives a day-time interval by pure
    arithmetic, whose day field is exactly this count. (``timestamp_diff``
    would first convert both to instants in the session time zone, where a
    wall-clock time inside a daylight-saving gap moves by an hour.)"""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def line_value(price: Column, freight: Column) -> Column:
    """Price plus freight of one line; null when either is null."""
    return price + freight


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when either is null or the
    denominator is zero."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(den != 0, num / den)


# The same rules as SQL text, for views and for building projections in one
# call (a SQL expression is parsed in the JVM instead of being assembled
# from many Python-side Column calls).


def _sql_strict(column: str, data_type: str, label: str) -> str:
    converted = f"try_cast({column} AS {data_type})"
    quote = "'"
    message = (
        f"concat('cannot convert {label} to {data_type.lower()}: {quote}{quote}', "
        f"CAST({column} AS STRING), '{quote}{quote}')"
    )
    return f"CASE WHEN {column} IS NOT NULL AND {converted} IS NULL THEN raise_error({message}) ELSE {converted} END"


def sql_cast(kind: str, column: str, label: str) -> str:
    """SQL text typing ``column`` (already quoted) as ``kind``, with the
    rules of the Column functions above."""
    if kind == "integer":
        return f"CAST(round({_sql_strict(column, 'DECIMAL(38,9)', label)}, 0) AS BIGINT)"
    if kind == "money":
        return _sql_strict(column, "DECIMAL(28,9)", label)
    if kind == "timestamp":
        # Plain times have 19 characters; only longer text is searched for an offset.
        text = f"CAST({column} AS STRING)"
        instant = f"unix_micros(try_cast({text} AS TIMESTAMP))"
        in_utc = f"TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, CAST({instant} AS DECIMAL(24,6)) / 1000000)"
        zoned = f"length({text}) > 19 AND {text} RLIKE '{_OFFSET}' AND {instant} IS NOT NULL"
        return f"CASE WHEN {zoned} THEN {in_utc} ELSE {_sql_strict(column, 'TIMESTAMP_NTZ', label)} END"
    if kind == "double":
        return _sql_strict(column, "DOUBLE", label)
    return f"CAST({column} AS STRING)"
