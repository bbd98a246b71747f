"""Every job with a DuckDB statement returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from revtally.plans import best_rated, corpus, deliveries, graph, posts, quotes, review_words, reviewers, scans, spelling, titles
from tests.helpers import bag

CASES = [
    (corpus.corpus_top_words, corpus.CORPUS_TOP_WORDS_SQL),
    (corpus.per_corpus_top_words, corpus.PER_CORPUS_TOP_WORDS_SQL),
    (corpus.tokenize_corpus, corpus.TOKENIZE_CORPUS_SQL),
    (corpus.corpus_word_count_table, corpus.CORPUS_WORD_COUNTS_SQL),
    (corpus.sorted_vocabulary, corpus.SORTED_VOCABULARY_SQL),
    (corpus.ranked_tsv_sink, corpus.RANKED_TSV_SINK_SQL),
    (corpus.corpus_line_profile, corpus.CORPUS_LINE_PROFILE_SQL),
    (review_words.normalize_text, review_words.NORMALIZE_TEXT_SQL),
    (review_words.review_tokens_without_stopwords, review_words.REMOVE_STOPWORDS_SQL),
    (review_words.rating_buckets, review_words.RATING_BUCKETS_SQL),
    (review_words.word_counts_by_rating, review_words.WORD_COUNTS_BY_RATING_SQL),
    (review_words.top_words_by_rating, review_words.TOP_WORDS_BY_RATING_SQL),
    (review_words.bucket_tsv_sink, review_words.BUCKET_TSV_SINK_SQL),
    (review_words.review_text_top_words, review_words.REVIEW_TEXT_TOP_WORDS_SQL),
    (review_words.summary_top_words, review_words.SUMMARY_TOP_WORDS_SQL),
    (review_words.top_words_per_category, review_words.TOP_WORDS_PER_CATEGORY_SQL),
    (review_words.top_words_per_item, review_words.TOP_WORDS_PER_ITEM_SQL),
    (review_words.document_frequency_by_rating, review_words.DOCUMENT_FREQUENCY_BY_RATING_SQL),
    (review_words.top_bigrams_by_rating, review_words.TOP_BIGRAMS_BY_RATING_SQL),
    (review_words.word_rating_lift, review_words.WORD_RATING_LIFT_SQL),
    (review_words.vocabulary_size_by_rating, review_words.VOCABULARY_SIZE_BY_RATING_SQL),
    (review_words.review_length_by_rating, review_words.REVIEW_LENGTH_BY_RATING_SQL),
    (review_words.stopword_coverage, review_words.STOPWORD_COVERAGE_SQL),
    (review_words.duplicate_review_texts, review_words.DUPLICATE_REVIEW_TEXTS_SQL),
    (best_rated.review_counts_table, best_rated.REVIEW_COUNTS_SQL),
    (best_rated.mean_ratings_table, best_rated.MEAN_RATINGS_SQL),
    (best_rated.item_stats_table, best_rated.ITEM_STATS_SQL),
    (best_rated.min_support_table, best_rated.MIN_SUPPORT_SQL),
    (best_rated.items_with_metadata, best_rated.ITEMS_WITH_METADATA_SQL),
    (best_rated.items_in_categories, best_rated.ITEMS_IN_CATEGORIES_SQL),
    (best_rated.ranked_items, best_rated.RANKED_ITEMS_SQL),
    (best_rated.category_best_score, best_rated.CATEGORY_BEST_SCORE_SQL),
    (best_rated.best_rated_per_category, best_rated.BEST_RATED_PER_CATEGORY_SQL),
    (best_rated.best_rated_global_ties, best_rated.BEST_RATED_GLOBAL_TIES_SQL),
    (best_rated.best_rated_all_categories, best_rated.BEST_RATED_ALL_CATEGORIES_SQL),
    (best_rated.labelled_report, best_rated.LABELLED_REPORT_SQL),
    (best_rated.legacy_report_lines, best_rated.LEGACY_REPORT_LINES_SQL),
    (best_rated.render_report_lines, best_rated.RENDER_REPORT_LINES_SQL),
    (best_rated.category_report_sink, best_rated.CATEGORY_REPORT_SINK_SQL),
    (best_rated.top_items_per_category, best_rated.TOP_ITEMS_PER_CATEGORY_SQL),
    (best_rated.category_rating_summary, best_rated.CATEGORY_RATING_SUMMARY_SQL),
    (best_rated.rating_histogram_per_item, best_rated.RATING_HISTOGRAM_PER_ITEM_SQL),
    (best_rated.monthly_rating_trend_per_category, best_rated.MONTHLY_RATING_TREND_PER_CATEGORY_SQL),
    (best_rated.reviews_without_metadata, best_rated.REVIEWS_WITHOUT_METADATA_SQL),
    (best_rated.metadata_without_reviews, best_rated.METADATA_WITHOUT_REVIEWS_SQL),
    (best_rated.item_running_average, best_rated.ITEM_RUNNING_AVERAGE_SQL),
    (best_rated.item_rating_trend_breaks, best_rated.ITEM_RATING_TREND_BREAKS_SQL),
    (posts.reviewer_bursts, posts.REVIEWER_BURSTS_SQL),
    (posts.rating_seen_before_posting, posts.RATINGS_SEEN_SQL),
    (best_rated.min_support_sweep, best_rated.MIN_SUPPORT_SWEEP_SQL),
    (best_rated.top_reviewers, best_rated.TOP_REVIEWERS_SQL),
    (best_rated.approx_distinct_reviewers_per_item, best_rated.APPROX_DISTINCT_REVIEWERS_PER_ITEM_SQL),
    (best_rated.helpfulness_by_rating, best_rated.HELPFULNESS_BY_RATING_SQL),
    (deliveries.validate_reviews, deliveries.VALIDATE_REVIEWS_SQL),
    (deliveries.dedupe_review_deliveries, deliveries.DEDUPE_REVIEW_DELIVERIES_SQL),
    (deliveries.current_reviews_upsert, deliveries.CURRENT_REVIEWS_UPSERT_SQL),
    (deliveries.late_review_report, deliveries.LATE_REVIEW_REPORT_SQL),
    (deliveries.metadata_conflicts, deliveries.METADATA_CONFLICTS_SQL),
    (graph.reviewer_item_components, graph.REVIEWER_ITEM_COMPONENTS_SQL),
    (quotes.quote_words_by_decade, quotes.QUOTE_WORDS_BY_DECADE_SQL),
    (reviewers.reviewer_retention_by_cohort, reviewers.REVIEWER_RETENTION_SQL),
    (spelling.misspelling_merge, spelling.MISSPELLING_MERGE_SQL),
    (titles.titles_mentioned_in_reviews, titles.TITLES_MENTIONED_SQL),
    (scans.stopword_set, scans.STOPWORD_TABLE_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_statement(spark, sf001, duck001, job, statement):
    df = job(spark, sf001)
    expected = duck001.sql(statement)
    assert df.columns == expected.columns
    assert bag(df.collect()) == bag(expected.fetchall())


@pytest.fixture(scope="module")
def odd_dir(data_root):
    import os

    path = os.path.join(os.path.dirname(data_root.rstrip("/")) if not os.path.isdir(os.path.join(data_root, "odd")) else data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_statement_on_odd_rows(spark, odd_dir, job, statement):
    from tests.conftest import duck_for

    df = job(spark, odd_dir)
    expected = duck_for(odd_dir).sql(statement)
    assert bag(df.collect()) == bag(expected.fetchall())
