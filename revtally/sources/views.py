"""Named views queried with SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view under its keyword name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL text against the session's views."""
    return spark.sql(text)
