"""Parquet tables of the workload and their declared schemas.

The jobs read from a folder holding ``reviews``, ``product_meta``,
``corpus_lines`` and ``stop_words`` as ``<name>.parquet``.  Readers project
the columns a job needs right away so that the parquet scan reads only those
(``ReadSchema`` in the plan) and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("reviewText", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("crawled_at", T.TimestampType()),
    ]
)

PRODUCT_META_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("sales_rank", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("im_url", T.StringType()),
    ]
)

CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

STOP_WORDS_SCHEMA = T.StructType(
    [T.StructField("line_no", T.IntegerType()), T.StructField("word", T.StringType())]
)

REVIEW_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("posted_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "product_meta": PRODUCT_META_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "review_posts": REVIEW_POSTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, projected to ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_declared(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table and fail unless its columns have the declared types.

    The check compares the file's schema with :data:`SCHEMAS` before any data
    is read, so a delivery with a changed type is rejected up front rather
    than silently cast.
    """
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(base_dir, name))
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise TypeError(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])
