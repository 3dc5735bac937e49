"""Every job with an exact answer equals its reference SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from corpuslens.plans import (image_files, images_sql, lexicons, lexicons_sql, novels,
                              novels_sql, pages, pages_sql, report_words, report_words_sql,
                              reports, reports_sql, scores, streams, streams_sql, tensors,
                              topics, topics_sql)
from oracle import assert_same_rows

CASES = [
    (report_words.tokenize_pages, report_words_sql.TOKENIZE_SQL),
    (report_words.word_counts, report_words_sql.WORD_COUNTS_SQL),
    (report_words.remove_stopwords, report_words_sql.REMOVE_STOPWORDS_SQL),
    (report_words.keep_alphabet, report_words_sql.KEEP_ALPHABET_SQL),
    (report_words.drop_digit_tokens, report_words_sql.DROP_DIGIT_TOKENS_SQL),
    (report_words.min_token_length, report_words_sql.MIN_TOKEN_LENGTH_SQL),
    (report_words.top_words, report_words_sql.TOP_WORDS_SQL),
    (report_words.top_words_by_language, report_words_sql.TOP_WORDS_BY_LANGUAGE_SQL),
    (report_words.display_order, report_words_sql.DISPLAY_ORDER_SQL),
    (report_words.word_cloud_weights, report_words_sql.WORD_CLOUD_WEIGHTS_SQL),
    (report_words.categorize, report_words_sql.CATEGORIZE_SQL),
    (report_words.category_counts, report_words_sql.CATEGORY_COUNTS_SQL),
    (report_words.category_word_counts, report_words_sql.CATEGORY_WORD_COUNTS_SQL),
    (report_words.top_words_by_theme, report_words_sql.TOP_WORDS_BY_THEME_SQL),
    (report_words.display_order_within, report_words_sql.DISPLAY_ORDER_WITHIN_SQL),
    (report_words.theme_share_by_document, report_words_sql.THEME_SHARE_BY_DOCUMENT_SQL),
    (report_words.keyword_counts, report_words_sql.KEYWORD_COUNTS_SQL),
    (report_words.keyword_counts_by_document, report_words_sql.KEYWORD_COUNTS_BY_DOCUMENT_SQL),
    (report_words.document_sentiment, report_words_sql.DOCUMENT_SENTIMENT_SQL),
    (report_words.similar_reports, report_words_sql.SIMILAR_REPORTS_SQL),
    (report_words.theme_word_candidates, report_words_sql.THEME_WORD_CANDIDATES_SQL),
    (report_words.search_pages, report_words_sql.SEARCH_PAGES_SQL),
    (reports.theme_report, reports_sql.THEME_REPORT_SQL),
    (reports.strategy_theme_report, reports_sql.STRATEGY_THEME_REPORT_SQL),
    (lexicons.read_word_list, lexicons_sql.READ_WORD_LIST_SQL),
    (lexicons.merge_word_lists, lexicons_sql.MERGE_WORD_LISTS_SQL),
    (lexicons.theme_dictionary, lexicons_sql.THEME_DICTIONARY_SQL),
    (lexicons.score_polarity, lexicons_sql.SCORE_POLARITY_SQL),
    (lexicons.polarity_counts, lexicons_sql.POLARITY_COUNTS_SQL),
    (lexicons.lexicon_polarity_totals, lexicons_sql.LEXICON_POLARITY_TOTALS_SQL),
    (novels.bigrams, novels_sql.BIGRAMS_SQL),
    (novels.split_bigrams, novels_sql.SPLIT_BIGRAMS_SQL),
    (novels.bigram_counts, novels_sql.BIGRAM_COUNTS_SQL),
    (novels.follower_counts, novels_sql.FOLLOWER_COUNTS_SQL),
    (novels.follower_spread, novels_sql.FOLLOWER_SPREAD_SQL),
    (novels.shared_followers, novels_sql.SHARED_FOLLOWERS_SQL),
    (novels.shared_anchor_followers, novels_sql.SHARED_ANCHOR_FOLLOWERS_SQL),
    (novels.anchor_followers, novels_sql.ANCHOR_FOLLOWERS_SQL),
    (novels.exclusive_followers, novels_sql.EXCLUSIVE_FOLLOWERS_SQL),
    (novels.remove_stop_followers, novels_sql.REMOVE_STOP_FOLLOWERS_SQL),
    (novels.frequent_phrases, novels_sql.FREQUENT_PHRASES_SQL),
    (novels.word_graph_edges, novels_sql.WORD_GRAPH_EDGES_SQL),
    (novels.word_graph_vertices, novels_sql.WORD_GRAPH_VERTICES_SQL),
    (pages.find_pages, pages_sql.FIND_PAGES_SQL),
    (pages.first_contents_page, pages_sql.FIRST_CONTENTS_PAGE_SQL),
    (pages.split_lines, pages_sql.SPLIT_LINES_SQL),
    (pages.fill_down_lang, pages_sql.FILL_DOWN_LANG_SQL),
    (pages.number_pages, pages_sql.NUMBER_PAGES_SQL),
    (pages.page_ordinals, pages_sql.PAGE_ORDINALS_SQL),
    (pages.label_sections, pages_sql.LABEL_SECTIONS_SQL),
    (pages.section_top_words, pages_sql.SECTION_TOP_WORDS_SQL),
    (pages.section_anchor_followers, pages_sql.SECTION_ANCHOR_FOLLOWERS_SQL),
    (pages.section_polarity, pages_sql.SECTION_POLARITY_SQL),
    (pages.section_word_contrast, pages_sql.SECTION_WORD_CONTRAST_SQL),
    (pages.section_tf_idf, pages_sql.SECTION_TF_IDF_SQL),
    (pages.extraction_audit, pages_sql.EXTRACTION_AUDIT_SQL),
    (pages.section_bigram_graph, pages_sql.SECTION_BIGRAM_GRAPH_SQL),
    (report_words.report_polarity_by_page, report_words_sql.REPORT_POLARITY_BY_PAGE_SQL),
    (report_words.report_tf_idf, report_words_sql.REPORT_TF_IDF_SQL),
    (report_words.keyword_in_context, report_words_sql.KEYWORD_IN_CONTEXT_SQL),
    (report_words.report_bigram_tf_idf, report_words_sql.REPORT_BIGRAM_TF_IDF_SQL),
    (report_words.theme_trend_by_page, report_words_sql.THEME_TREND_BY_PAGE_SQL),
    (novels.novel_sentiment_by_chapter, novels_sql.NOVEL_SENTIMENT_BY_CHAPTER_SQL),
    (novels.chapter_top_words, novels_sql.CHAPTER_TOP_WORDS_SQL),
    (novels.chapter_anchor_followers, novels_sql.CHAPTER_ANCHOR_FOLLOWERS_SQL),
    (novels.chapter_word_contrast, novels_sql.CHAPTER_WORD_CONTRAST_SQL),
    (pages.ingest_pages, pages_sql.INGEST_PAGES_SQL),
    (pages.merge_page_updates, pages_sql.MERGE_PAGE_UPDATES_SQL),
    (pages.pages_as_of, pages_sql.PAGES_AS_OF_SQL),
    (topics.document_term_counts, topics_sql.DOCUMENT_TERM_COUNTS_SQL),
    (topics.document_term_matrix, topics_sql.DOCUMENT_TERM_MATRIX_SQL),
    (topics.pivot_topics, topics_sql.PIVOT_TOPICS_SQL),
    (topics.top_topic_terms, topics_sql.TOP_TOPIC_TERMS_SQL),
    (topics.topic_contrast, topics_sql.TOPIC_CONTRAST_SQL),
    (scores.argmax_class, images_sql.ARGMAX_CLASS_SQL),
    (scores.class_probabilities, images_sql.CLASS_PROBABILITIES_SQL),
    (scores.confusion_matrix, images_sql.CONFUSION_MATRIX_SQL),
    (scores.evaluate_classifier, images_sql.EVALUATE_CLASSIFIER_SQL),
    (scores.score_curves, images_sql.SCORE_CURVES_SQL),
    (scores.label_catalog, images_sql.LABEL_CATALOG_SQL),
    (tensors.validate_image_tensors, images_sql.VALIDATE_IMAGE_TENSORS_SQL),
    (tensors.resize_images, images_sql.RESIZE_IMAGES_SQL),
    (tensors.scale_pixels, images_sql.SCALE_PIXELS_SQL),
    (tensors.holdout_split, images_sql.HOLDOUT_SPLIT_SQL),
    (image_files.attach_labels, images_sql.ATTACH_LABELS_SQL),
    (streams.stream_page_upsert, streams_sql.STREAM_PAGE_UPSERT_SQL),
    (streams.stream_word_counts, streams_sql.STREAM_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_danish_anchor_followers_at_larger_scale(spark, data_root):
    """Danish anchors are rare in the smaller novels; the larger set has frequent pairs."""
    sf = os.path.join(data_root, "sf0.1")
    assert_same_rows(novels.danish_anchor_followers(spark, sf),
                     novels_sql.DANISH_ANCHOR_FOLLOWERS_SQL, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, data_root, job, sql):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_same_rows(job(spark, odd), sql, odd, min_rows=0)
