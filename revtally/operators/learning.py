"""Text models on MLlib: star-rating prediction and topic clusters.

Features are hashed term counts of the cleaned, stop-word-filtered tokens of
the review text and headline (headline words are prefixed, so "great" in a
headline and in a body are different features).  Hashing keeps the feature
space fixed without a vocabulary pass.  The rating model is multinomial Naive
Bayes, trained in one distributed aggregation of per-class term counts; the
topic model is k-means over L2-normalised IDF-weighted counts (cosine
geometry).  Neither the data nor the vocabulary passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally.functions.text import clean_text, token_array

NUM_FEATURES = 1 << 16
SMOOTHING = 0.5


def feature_tokens(text: str, summary: str | None, stop_words: list[str]) -> Column:
    """Kept tokens of the text, plus headline tokens prefixed with ``s_``."""

    def kept(col: str) -> Column:
        arr = F.coalesce(token_array(clean_text(col)), F.array().cast("array<string>"))
        return F.filter(arr, lambda t: (t != "") & ~t.isin(stop_words))

    tokens = kept(text)
    if summary is not None:
        tokens = F.concat(tokens, F.transform(kept(summary), lambda t: F.concat(F.lit("s_"), t)))
    return tokens


def fit_rating_model(train: DataFrame, label: str = "label") -> PipelineModel:
    """Multinomial Naive Bayes from ``tokens`` to a class label."""
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol=label, smoothing=SMOOTHING, modelType="multinomial")
    return Pipeline(stages=[tf, nb]).fit(train)


def median_class(probability: Column, classes: int = 5) -> Column:
    """1-based class at the median of a predicted distribution (an array of probabilities).

    The median minimises the expected absolute error between the predicted
    and the true star.
    """
    pick = F.lit(classes)
    running = []
    total = F.lit(0.0)
    for i in range(classes):
        total = total + probability[i]
        running.append(total)
    for i in reversed(range(classes)):
        pick = F.when(running[i] >= 0.5, F.lit(i + 1)).otherwise(pick)
    return pick


def fit_topics(docs: DataFrame, k: int, seed: int = 7) -> PipelineModel:
    """K-means over L2-normalised IDF-weighted hashed term counts of ``tokens``."""
    stages = [
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed, maxIter=30),
    ]
    return Pipeline(stages=stages).fit(docs)
