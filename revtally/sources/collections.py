"""Document-collection scans: review and metadata exports.

Exports arrive as JSON lines (or any other Spark source) whose schema is
inferred.  Inference is unstable across exports: whole ratings infer
``bigint``, missing keys drop a column, and category paths come as nested
lists.  The ``conform_*`` functions turn whatever was inferred into the fixed
types the jobs use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_collection(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "json",
    options: dict[str, str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Load a document collection with any Spark source.

    ``fmt`` and ``options`` pass straight to ``spark.read``; a database
    connector (for example MongoDB) takes its connection options here.  With
    no ``schema`` the source infers one.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def _field(df: DataFrame, name: str, dtype: str) -> Column:
    if name in df.columns:
        return F.col(name).cast(dtype).alias(name)
    return F.lit(None).cast(dtype).alias(name)


def conform_reviews(df: DataFrame) -> DataFrame:
    """The review fields the jobs use, with fixed types.

    ``overall`` becomes a double whatever was inferred (JSON with only whole
    ratings infers ``bigint``); a missing field gives nulls.
    """
    return df.select(
        _field(df, "review_id", "bigint"),
        _field(df, "asin", "string"),
        _field(df, "reviewerID", "string"),
        _field(df, "overall", "double"),
        _field(df, "reviewText", "string"),
        _field(df, "unixReviewTime", "bigint"),
    )


def flat_categories(df: DataFrame, name: str = "categories") -> Column:
    """Categories as a flat ``array<string>``.

    Metadata dumps store category paths as a list of lists; the inner lists are
    concatenated in order, repeats kept.  A flat array passes unchanged.
    """
    if name not in df.columns:
        return F.lit(None).cast("array<string>").alias(name)
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.ArrayType):
        col = F.flatten(col)
    return col.cast("array<string>").alias(name)


def conform_metadata(df: DataFrame) -> DataFrame:
    """Item metadata with flat categories and fixed types."""
    return df.select(
        _field(df, "asin", "string"),
        _field(df, "title", "string"),
        flat_categories(df),
        _field(df, "price", "double"),
    )
