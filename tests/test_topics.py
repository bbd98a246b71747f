"""Topics of reviews.  All rows are made up."""

from __future__ import annotations

from revtally.plans.learning import review_topic_clusters


def test_topics_part_word_groups_and_clean_texts_once(spark, scratch):
    texts = ["The sea, a ship; waves!", "A guitar and the drum: songs"]
    rows = [(i, texts[i % 2]) for i in range(20)] + [(3, texts[1]), (20, None)]
    reviews = spark.createDataFrame(rows, "review_id long, reviewText string")
    reviews.selectExpr("review_id", "timestamp'2015-01-01' AS crawled_at", "reviewText").write.parquet(f"{scratch}/reviews.parquet")
    spark.createDataFrame([("the",), ("a",), ("and",)], "word string").write.parquet(f"{scratch}/stop_words.parquet")
    topics = review_topic_clusters(spark, scratch, k=2)
    found = {r.review_id: (r.topic, sorted(r.topic_words)) for r in topics.where("review_id < 20").collect()}
    assert topics.count() == 21 and len(found) == 20
    assert {found[i][0] for i in range(0, 20, 2)} != {found[i][0] for i in range(1, 20, 2)}
    assert all(found[i] == (found[i % 2][0], [["sea", "ship", "waves"], ["drum", "guitar", "songs"]][i % 2]) for i in found)
    assert not any("reviews.parquet" in f for f in topics.inputFiles())
