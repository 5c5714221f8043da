"""Every corpus operator as ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds documents, labels, benchmark and pages as Parquet tables.
Each function works on its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    decontamination,
    html_text,
    importance,
    language_model,
    mixing,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    secrets,
    surrogates,
)

#: Score from which a document counts as good.
GOOD = 0.7

#: Decides the stand-ins for personal data; set your own for data you publish.
SURROGATE_KEY = "emporium"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    return html_text.extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each document under a byte model and a word model."""
    return language_model.score_texts(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how well it fits."""
    found = decontamination.find_benchmark_passages(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score and whether it counts as good."""
    scores = quality_model.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and the verdict of the quality rules."""
    return quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"))


def secret_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets each document holds, and where."""
    return secrets.secret_report(_table(spark, data_dir, "documents"))


def private_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with stand-ins for personal data."""
    return surrogates.replace_personal_data(_table(spark, data_dir, "documents"), SURROGATE_KEY)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def target_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document looks like the benchmark, and which a draw takes."""
    return importance.target_draw(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
