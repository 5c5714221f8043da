"""Turn raw documents into a training mix.

Bad documents go, one of each group of near duplicates stays, documents with
benchmark passages go, personal data is replaced, and the sources are mixed to
their target weights. Run it with ``run(spark, data_dir)``, or stage by stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import decontamination, mixing, near_duplicates, quality_model, surrogates
from emporium.llm.queries import SURROGATE_KEY
from emporium.session import new_run_folder


def _apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` applied to ids and texts, with the other columns set apart, so that
    their names cannot clash with what the stage adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    row = F.struct(F.lit(True).alias("_"), *[docs[f"`{c}`"] for c in others])
    done = stage(docs.select("doc_id", "text", row.alias("row")))
    return done.select(*[F.col("row")[c].alias(c) if c in others else F.col(c) for c in docs.columns])


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops what the quality classifier rejects."""
    return quality_model.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _apart(docs, lambda texts: decontamination.find_benchmark_passages(texts, items).where("size(matches) = 0"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by stand-ins."""
    return _apart(docs, lambda texts: surrogates.replace_personal_data(texts, SURROGATE_KEY))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The texts of the mix, repeated and cut to its quotas, with ``taken``, their words."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicate),
    ("benchmark", benchmark),
    ("personal_data", personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written to the shared
    scratch folder and read again, so a failure repeats one stage at most."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
