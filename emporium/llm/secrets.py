"""Find secrets in texts with Spark's own expressions.

Known shapes (assignments to a password or key, access key ids, long
hexadecimal strings) are matched as patterns. Other strings of letters and
digits are judged by the Shannon entropy of a window that slides over them; a
step changes the counts of one character that enters and one that leaves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.expressions import once

#: Kind: (pattern, the group whose length counts, its least length).
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = [*PATTERNS, "entropy"]

#: Strings that may be a secret of unknown shape.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
#: Least entropy of a window in bits for each character class, first match counts.
CLASSES = {r"^[0-9A-Fa-f]+$": 3.0, r"^[0-9a-z]+$|^[0-9A-Z]+$": 3.5, r"": 3.7}
#: Harmless strings: words and compounds without digits, plain numbers, UUIDs.
ALLOWED = (
    r"^[A-Za-z+/_-]+$",
    r"^[0-9+/_-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
)
#: Paths and names with short numbers are harmless too: parts that each end with
#: a separator, and a last one.
CHAIN_PART = r"\G[A-Za-z]+[0-9]{0,4}[/_-]"
CHAIN_END = r"^[A-Za-z]*[0-9]{0,4}$"

_SPAN = "struct<start:int,kind:int,end:int>"


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Leftmost non-overlapping matches: array<struct<start, end, value, counted>>.

    The text before each match is taken along, so lengths add up to places. \\G
    ends the search at the last match; without it, each later start is tried.
    """
    around = F.lit(rf"(?s)\G(.*?)({pattern})")
    take = lambda index: F.regexp_extract_all(text, around, F.lit(index))
    pieces = F.arrays_zip(take(1).alias("gap"), take(2).alias("value"), take(2 + group).alias("counted"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,counted:int>>")

    def follow(found: Column, piece: Column) -> Column:
        start = F.coalesce(F.get(found, F.size(found) - 1)["end"], F.lit(0)) + F.length(piece["gap"])
        own = F.struct(
            start.alias("start"), (start + F.length(piece["value"])).alias("end"), piece["value"].alias("value"), F.length(piece["counted"]).alias("counted")
        )
        return F.concat(found, F.array(own))

    return F.when(text.rlike(pattern), F.aggregate(pieces, none, follow)).otherwise(none)


def window_entropy(value: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of ``width`` characters in a row.
    The time grows in proportion to the length of ``value``."""
    # A window's entropy is log2(width) less the mean of n log2(n) over its
    # characters, each of which occurs n times: greatest where that sum is least.
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(width + 1)])
    count_in = lambda text, character: F.length(text) - F.length(F.replace(text, character, F.lit("")))

    def slide(characters: Column) -> Column:
        def step(state: Column, place: Column) -> Column:
            # The first windows grow; later ones lose a character for each new one.
            shared = F.array_join(F.slice(characters, F.greatest(place - width + 1, F.lit(1)), F.least(place - 1, F.lit(width - 1))), "")

            def change(shared: Column) -> Column:
                there = count_in(shared, F.get(characters, place - 1))
                gone = F.when(place > width, count_in(shared, F.get(characters, place - width - 1)))
                lost = F.coalesce(F.get(weights, gone + 1) - F.get(weights, gone), F.lit(0.0))
                return F.get(weights, there + 1) - F.get(weights, there) - lost

            full = F.when(place > width, F.least(state["least"], state["sum"])).otherwise(state["least"])
            return F.struct((state["sum"] + once(shared, change)).alias("sum"), full.alias("least"))

        start = F.struct(F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.size(characters)), start, step, lambda state: math.log2(width) - F.least(state["least"], state["sum"]) / width)

    return F.when(F.length(value) >= width, once(F.split(value, ""), slide)).otherwise(F.lit(0.0))


def _looks_random(value: Column) -> Column:
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.items()):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    # A path or date is a chain of parts, taken off one by one.
    chain = F.regexp_replace(value, "^/", "")
    last = F.regexp_replace(chain, CHAIN_PART, "")
    allowed = allowed | ((last != chain) & last.rlike(CHAIN_END))
    return F.when(allowed, F.lit(False)).otherwise(window_entropy(value) >= least)


def _counts(least: int):
    return lambda match: match["counted"] >= least


def _spans(matches: Column, kind: int) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"], F.lit(kind).alias("kind"), m["end"]).cast(_SPAN))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for each row of ``docs``.

    Reads doc_id and text. Both arrays hold {start, kind, end}: code points,
    end exclusive, kind as a place in ``KINDS``, sorted. ``base`` has the known
    shapes; ``spans`` adds strings of high entropy that overlap none of them.
    Null and empty texts have none. Repeated rows return repeated rows. A string
    of any length is judged whole, in time proportional to its length.
    """
    text = F.coalesce("text", F.lit(""))
    found = [_spans(F.filter(_matches(text, pattern, group), _counts(least)), kind) for kind, (pattern, group, least) in enumerate(PATTERNS.values())]
    docs = docs.select("doc_id", F.array_sort(F.concat(*found)).alias("base"), _matches(text, CANDIDATE, 0).alias("strings"))
    free = F.filter("strings", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    random = _spans(F.filter(free, lambda s: _looks_random(s["value"])), KINDS.index("entropy"))
    return docs.select("doc_id", "base", F.array_sort(F.concat("base", random)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of the secrets of each document, as text."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select(
        "doc_id", *map(count, PATTERNS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
