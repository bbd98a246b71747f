"""Turns raw documents into a training mix.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtally.llm import decontaminate, frames, mixing, personal, quality, simhash


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality rules judge as bad."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs, shingle=3, max_bits=3)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages of the benchmark out of the texts."""
    return decontaminate.remove_benchmark_text(docs, frames.table(spark, base_dir, "benchmark", "item_id", "text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return personal.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mixes the sources to their target weights; adds ``slot`` and ``place``."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_text),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``base_dir``."""
    docs = frames.table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = frames.staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
