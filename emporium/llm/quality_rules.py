"""Quality rules whose thresholds adapt to each language and source.

Text measures are computed inside Spark's own expressions. Quantile sketches
(KLL) summarise each measure for every language and source, and merge into those
of languages and of all documents. The smaller a group is, the more its language
counts for its thresholds, and likewise all documents for a language.
A document fails when a measure lies far outside the middle half of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.words import WORD
from emporium.session import shared_root

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: What a wider group's quantiles weigh beside those of a group, in documents.
PRIOR_ROWS = 50
#: How many times the width of the middle half a measure may lie outside it.
REACH = 4.0

#: Each rule measures a count for each word of the text; beside it, the least
#: distance from the middle half that counts as far.
RULES = {
    "word_length": ("word_chars", 2.0),
    "symbol_share": ("n_symbols", 0.1),
    "repeated_lines": ("n_dup_lines", 0.05),
    "repeated_words": ("n_repeat_words", 0.35),
}


def _ratio(name: str) -> Column:
    return F.col(RULES[name][0]).cast("double") / F.greatest("n_words", F.lit(1))


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each whole text (null: empty).

    n_words; word_chars, code points in words; n_symbols, characters of
    ``SYMBOLS``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in windows of three that the text has twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    worded = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    found = docs.select(
        "doc_id", "lang", "source",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        worded.alias("lines"),
        _without(text, WHITE_SPACE).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
    )
    # Each window of three is one number: its hash above, its place in the low bits.
    found = found.withColumn("n_words", F.size("words").cast("long")).withColumn("bits", F.length(F.bin("n_words")))
    found = found.withColumn(
        "windows",
        F.expr("sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> shiftleft(xxhash64(w, get(words, i + 1), get(words, i + 2)), bits) | i))"),
    )
    found = found.withColumn(
        "places",
        F.expr(
            "sort_array(transform(filter(windows, (w, i) -> "
            "coalesce(shiftrightunsigned(w, bits) = shiftrightunsigned(get(windows, i - 1), bits), false) or "
            "coalesce(shiftrightunsigned(w, bits) = shiftrightunsigned(get(windows, i + 1), bits), false)), "
            "w -> w & (shiftleft(1L, bits) - 1)))"
        ),
    )
    covered = F.expr("aggregate(transform(places, (p, i) -> least(3L, coalesce(get(places, i + 1) - p, 3L))), 0L, (sum, p) -> sum + p)")
    return found.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )


def _thresholds(measures: DataFrame) -> DataFrame:
    """(of_lang, of_source, limits): for each measure its lowest and highest value."""
    names = list(RULES)
    ratios = measures.where("n_words > 0").select("lang", "source", *(_ratio(n).alias(n) for n in names))
    groups = ratios.groupBy("lang", "source").agg(F.count("*").alias("rows"), *(F.expr(f"kll_sketch_agg_double({n})").alias(n) for n in names))
    merged = [F.sum("rows").alias("rows"), *(F.expr(f"kll_merge_agg_double({n})").alias(n) for n in names)]
    langs = groups.groupBy(F.col("lang").alias("lang_lang")).agg(*merged)
    langs = langs.select("lang_lang", *(F.col(n).alias(f"lang_{n}") for n in ["rows", *names]))
    every = groups.agg(*merged).select(*(F.col(n).alias(f"all_{n}") for n in names))
    groups = groups.join(langs, F.col("lang").eqNullSafe(F.col("lang_lang"))).join(F.broadcast(every))  # one row
    limits = []
    for name in names:
        for level in ("", "lang_", "all_"):
            quartiles = F.call_function("kll_sketch_get_quantile_double", F.col(f"{level}{name}"), F.array(F.lit(0.25), F.lit(0.75)))
            groups = groups.withColumn(f"{level}q_{name}", quartiles)

        def blended(end: int) -> Column:
            mixed = lambda rows, own, wider: (rows * own + PRIOR_ROWS * wider) / (rows + PRIOR_ROWS)
            own, lang, every = (F.col(f"{level}q_{name}")[end] for level in ("", "lang_", "all_"))
            return mixed(F.col("rows"), own, mixed(F.col("lang_rows"), lang, every))

        low, high = blended(0), blended(1)
        reach = F.greatest(REACH * (high - low), F.lit(RULES[name][1]))
        limits.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(name))
    return groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*limits).alias("limits"))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """(doc_id, counts, base_failed, kept, failed_rules) for each row of ``docs``.

    Reads doc_id, text, lang and source; null languages and sources are groups
    of their own. base_failed: fewer than 50 words, or over half of them in
    repeated windows; such documents, empty and null texts among them, are not
    kept. ``failed_rules`` names the adaptive rules that a document breaks.
    """
    shared_root(docs.sparkSession)
    measures = text_measures(docs).checkpoint()
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    judged = measures.join(_thresholds(measures), same_group, "left")
    broken = [F.when(~_ratio(n).between(F.col(f"limits.{n}.low"), F.col(f"limits.{n}.high")), F.lit(n)) for n in RULES]
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = judged.withColumn("base_failed", base_failed).withColumn("failed_rules", F.array_compact(F.array(*broken)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
    )
