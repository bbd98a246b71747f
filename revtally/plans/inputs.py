"""Projected reads of the workload tables, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtally.sources.stopwords import stopword_table
from revtally.sources.tables import read_table


def spread_narrow(df: DataFrame) -> DataFrame:
    """Spread rows round-robin when a scan yields fewer tasks than the cluster has cores.

    A small or single-row-group file is read by one task, which would then
    tokenize everything alone.  Large inputs already split into many tasks and
    are left as they are, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def reviews(spark: SparkSession, base_dir: str, *columns: str, spread: bool = False) -> DataFrame:
    """The reviews table projected to ``columns``; ``spread`` for CPU-heavy text work."""
    df = read_table(spark, base_dir, "reviews", list(columns) or None)
    return spread_narrow(df) if spread else df


def metadata(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "product_meta", list(columns) or None)


def corpus(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "corpus_lines", list(columns) or None)


def stop_words(spark: SparkSession, base_dir: str, distinct: bool = False) -> DataFrame:
    """The cleaned stop words ``(word)`` from the raw stop-word file table.

    Repeats are kept unless ``distinct``: removing stop words is an anti join,
    which repeats do not change.
    """
    return stopword_table(read_table(spark, base_dir, "stop_words", ["word"]), distinct=distinct)
