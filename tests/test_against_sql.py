"""Each query against SQL that states its result, run by DuckDB over the same tables."""

import pytest

from compare import assert_same
from conftest import duck_for
from postpulse.plans import classifier, filtering, maintenance, reports, store, text, topics, trends
from postpulse.streaming import runs

CASES = [
    (filtering.tracked_posts, filtering.TRACKED_POSTS_SQL, ()),
    (filtering.english_posts, filtering.ENGLISH_POSTS_SQL, ()),
    (filtering.original_posts, filtering.ORIGINAL_POSTS_SQL, ()),
    (filtering.posts_with_few_hashtags, filtering.FEW_HASHTAGS_SQL, ()),
    (filtering.posts_with_long_text, filtering.LONG_TEXT_SQL, ()),
    (filtering.posts_with_followers, filtering.FOLLOWERS_SQL, ()),
    (filtering.quality_posts, filtering.QUALITY_POSTS_SQL, ()),
    (filtering.tracked_hashtag_lists, filtering.TRACKED_HASHTAG_LISTS_SQL, ()),
    (filtering.first_deliveries, filtering.FIRST_DELIVERIES_SQL, ()),
    (filtering.filter_funnel, filtering.FILTER_FUNNEL_SQL, ()),
    (text.cleaned_texts, text.CLEANED_TEXTS_SQL, ()),
    (text.texts_without_stop_words, text.TEXTS_WITHOUT_STOP_WORDS_SQL, ()),
    (text.text_tokens, text.TEXT_TOKENS_SQL, ()),
    (text.texts_without_non_bmp, text.TEXTS_WITHOUT_NON_BMP_SQL, ()),
    (text.text_sentences, text.TEXT_SENTENCES_SQL, ()),
    (text.sentence_classes, text.SENTENCE_CLASS_ROWS_SQL, ()),
    (text.weighted_sentiment, text.WEIGHTED_SENTIMENT_SQL, ()),
    (text.sentence_stats, text.SENTENCE_STATS_SQL, ()),
    (text.sentence_labels, text.SENTENCE_LABELS_SQL, ()),
    (topics.terms_table, topics.TERMS_TABLE_SQL, ()),
    (topics.keywords_table, topics.TERM_KEYWORDS_SQL, ()),
    (topics.text_categories, topics.TEXT_CATEGORIES_SQL, ()),
    (classifier.usable_training_rows, classifier.USABLE_TRAINING_ROWS_SQL, ()),
    (classifier.rejected_training_rows, classifier.REJECTED_TRAINING_ROWS_SQL, ()),
    (classifier.polarity_labels, classifier.POLARITY_LABELS_SQL, ()),
    (classifier.sentence_label_polarity, classifier.SENTENCE_LABEL_POLARITY_SQL, ()),
    (classifier.evaluation_rows, classifier.EVALUATION_ROWS_SQL, ()),
    (trends.hashtag_occurrences, trends.HASHTAG_OCCURRENCES_SQL, ()),
    (trends.hashtag_window_counts, trends.HASHTAG_WINDOW_COUNTS_SQL, ()),
    (trends.top_hashtags, trends.TOP_HASHTAGS_SQL, ()),
    (trends.arrival_time_top_hashtags, trends.ARRIVAL_TIME_TOP_HASHTAGS_SQL, ()),
    (trends.top_hashtags_json, trends.TOP_HASHTAGS_JSON_SQL, ("payload",)),
    (trends.lateness_profile, trends.LATENESS_PROFILE_SQL, ()),
    (trends.trends_outbox, trends.TRENDS_OUTBOX_SQL, ("payload",)),
    (topics.suggested_keywords, topics.SUGGESTED_KEYWORDS_SQL, ()),
    (maintenance.posts_without_authors, maintenance.POSTS_WITHOUT_AUTHORS_SQL, ()),
    (store.users_after_run, store.USERS_AFTER_RUN_SQL, ()),
    (store.post_term_links, store.POST_TERM_LINKS_SQL, ()),
    (store.post_hashtag_links, store.POST_HASHTAG_LINKS_SQL, ()),
    (store.hashtag_spelling_ids, store.HASHTAG_SPELLING_IDS_SQL, ()),
    (store.normalized_hashtags, store.NORMALIZED_HASHTAGS_SQL, ()),
    (store.wire_rejects, store.WIRE_REJECTS_SQL, ()),
    (store.decoded_wire_posts, store.DECODED_WIRE_POSTS_SQL, ()),
    (reports.stored_analyzer_agreement, reports.STORED_ANALYZER_AGREEMENT_SQL, ()),
    (reports.coordinated_authors, reports.COORDINATED_AUTHORS_SQL, ()),
    (runs.landed_posts, runs.LANDED_POSTS_SQL, ()),
    (runs.wire_positions, runs.WIRE_POSITIONS_SQL, ()),
    (runs.trend_stream_job, trends.TOP_HASHTAGS_SQL, ()),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, query, sql, json_cols, sf001, odd):
    folder = sf001 if scale == "sf0.01" else odd
    assert_same(query(spark, folder), duck_for(folder).sql(sql), json_cols)
