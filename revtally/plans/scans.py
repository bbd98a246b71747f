"""Jobs over the raw sources: SQL views, text files and JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.plans import inputs
from revtally.plans.sql_fragments import STOP
from revtally.plans.corpus import TOP_K, top_corpus_words, write_word_report
from revtally.session import run_dir
from revtally.sources.collections import conform_metadata, conform_reviews, read_collection
from revtally.sources.text_files import read_gzip_lines, read_lines
from revtally.sources.views import register_views, sql

ITEMS_PROJECTION = "SELECT asin, overall, reviewText FROM items"
METADATA_PROJECTION = "SELECT asin, title, categories FROM metadata"


def sql_view_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register ``items`` (reviews) and ``metadata`` as views and project them with SQL.

    Returns the ``items`` projection; the ``metadata`` projection is analysed
    too, so a missing column fails here rather than in a later report.
    """
    register_views(items=inputs.reviews(spark, base_dir), metadata=inputs.metadata(spark, base_dir))
    sql(spark, METADATA_PROJECTION).schema
    return sql(spark, ITEMS_PROJECTION)


def stopword_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw stop-word file as a clean set: distinct entries stripped of outer ASCII white space."""
    return inputs.stop_words(spark, base_dir, distinct=True)


STOPWORD_TABLE_SQL = f"WITH {STOP} SELECT word FROM stop"


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the plain-text files below ``folder`` as ``(file_name, text)``.

    Files are read as raw bytes, so names ending in a codec suffix do not
    trigger decompression.
    """
    return read_lines(spark, folder, raw=True)


def gzip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the gzip files below ``folder``, spread over the cluster."""
    return read_gzip_lines(spark, folder)


def top_words_of_lines(
    spark: SparkSession, lines: DataFrame, base_dir: str, k: int = TOP_K, out_dir: str | None = None
) -> DataFrame:
    """Corpus top words of lines read from files, written as a ranked report."""
    top = top_corpus_words(lines.select(F.col("text").alias("value")), inputs.stop_words(spark, base_dir), k)
    top = top.checkpoint(eager=True)
    write_word_report(top, out_dir or run_dir(spark, "file_top_words"))
    return top


def review_json(spark: SparkSession, folder: str) -> DataFrame:
    """Review documents from JSON lines, schema inferred, fields given fixed types."""
    return conform_reviews(read_collection(spark, folder, "json"))


def metadata_json(spark: SparkSession, folder: str) -> DataFrame:
    """Item metadata from JSON lines, schema inferred, categories flattened."""
    return conform_metadata(read_collection(spark, folder, "json"))
