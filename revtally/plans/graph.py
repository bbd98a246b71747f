"""Item graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtally.operators.graph import connected_components
from revtally.plans import inputs


def reviewer_item_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items grouped into components linked by shared reviewers: ``(asin, component, size)``."""
    edges = inputs.reviews(spark, base_dir, "asin", "reviewerID")
    return connected_components(edges, node="asin", via="reviewerID")


REVIEWER_ITEM_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT reviewerID, asin FROM reviews),
links AS (SELECT DISTINCT a.asin AS a, b.asin AS b FROM edges a JOIN edges b USING (reviewerID)),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
comp AS (SELECT a AS asin, min(b) AS component FROM reach GROUP BY a)
SELECT asin, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
