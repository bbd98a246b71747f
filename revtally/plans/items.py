"""Item jobs that weigh reviewers: corrected ratings and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtally.operators.leniency import adjusted_ratings
from revtally.operators.together import reviewed_together
from revtally.plans import inputs


def leniency_adjusted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's mean rating beside the one that allows for how its reviewers rate elsewhere."""
    return adjusted_ratings(inputs.reviews(spark, base_dir, "asin", "reviewerID", "overall"))


def also_reviewed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten items that each item's reviewers most typically review too."""
    return reviewed_together(inputs.reviews(spark, base_dir, "asin", "reviewerID"))
