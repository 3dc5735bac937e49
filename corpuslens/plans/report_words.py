"""Word, theme, keyword and sentiment reports over report pages.

Each function takes a session and the folder holding the input tables and
returns the result DataFrame; nothing is collected.  All start from the
current version of every report page (see ``sources.pages``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.text import is_danish_word, words
from corpuslens.operators import collocations, frequency, misread, search, sentiment, similarity, themes, tokens
from corpuslens.operators.ordering import position_in_group, top_k_with_ties
from corpuslens.session import materialize, scratch_path
from corpuslens.sources.pages import current_pages
from corpuslens.sources.tables import read_table
from corpuslens.sources.word_lists import (keyword_set, polarity_lexicon, stop_word_set,
                                           theme_dictionary)

THEME_DICTIONARY = "klub"
KEYWORD_LIST = "handling"
INDEX_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)  # later extractions update the search index
WORD_CLOUD_LISTS = ("da", "custom")


def page_tokens(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """``doc, page, pos, word`` (plus ``extra`` page columns) of current pages."""
    cols = ["doc", "page", "text", *(extra or [])]
    pages = current_pages(read_table(spark, base_dir, "report_pages"), cols)
    return tokens.tokenize(pages, ["doc", "page", *(extra or [])])


def page_word_counts(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """``doc, page, word, n`` (plus ``extra`` page columns): occurrences of every word on each current page."""
    keys = ["doc", "page", *(extra or [])]
    pages = current_pages(read_table(spark, base_dir, "report_pages"), [*keys, "text"], spread=True)
    return frequency.counts_within_rows(pages, keys, words(F.col("text")))


def cleaned_tokens(spark: SparkSession, base_dir: str, extra: list[str] | None = None,
                   min_chars: int | None = None) -> DataFrame:
    """Tokens of current pages without stop words, passing the alphabet test."""
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    return tokens.clean_words(page_tokens(spark, base_dir, extra), stop, min_chars)


def themed_counts(spark: SparkSession, base_dir: str, by: list[str] | None = None,
                  dictionary: str = THEME_DICTIONARY, keep_other: bool = False,
                  min_chars: int | None = None) -> DataFrame:
    """Cleaned-word occurrences per (``by`` group, word), tagged with their
    theme of ``dictionary``."""
    themes_df = theme_dictionary(read_table(spark, base_dir, "theme_words"), dictionary)
    return themes.tagged_word_counts(cleaned_tokens(spark, base_dir, min_chars=min_chars),
                                     themes_df, by, keep_other)


# --- tokens and cleaning -------------------------------------------------------

def tokenize_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word occurrence of the current report pages with its position."""
    return page_tokens(spark, base_dir)


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all current pages, before any cleaning."""
    return frequency.word_counts(page_tokens(spark, base_dir))


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word occurrences without stop words; positions count all words of the page."""
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    return tokens.remove_stopwords(page_tokens(spark, base_dir), stop)


def keep_alphabet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every word with the result of the Danish alphabet test."""
    counts = frequency.word_counts(page_tokens(spark, base_dir))
    return counts.withColumn("passes", is_danish_word(F.col("word")))


def drop_digit_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts without stop words and without words containing any digit."""
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    kept = tokens.drop_digit_words(tokens.remove_stopwords(page_tokens(spark, base_dir), stop))
    return frequency.word_counts(kept)


def min_token_length(spark: SparkSession, base_dir: str, min_chars: int = 3) -> DataFrame:
    """Counts of cleaned words of at least ``min_chars`` characters."""
    return frequency.word_counts(cleaned_tokens(spark, base_dir, min_chars=min_chars))


# --- top words -----------------------------------------------------------------

def top_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent cleaned words over all current pages, ties kept."""
    return frequency.top_words(cleaned_tokens(spark, base_dir), k)


def top_words_by_language(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent cleaned words of each page language."""
    toks = cleaned_tokens(spark, base_dir, extra=["lang"]).where(F.col("lang").isNotNull())
    return frequency.top_words(toks, k, by=["lang"])


def display_order(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Chart order of the top-``k`` word list: ascending count, then word."""
    top = top_words(spark, base_dir, k).drop("rank")
    return frequency.display_order(top)


def word_cloud_weights(spark: SparkSession, base_dir: str, min_freq: int = 2,
                       k: int = 100) -> DataFrame:
    """Word-cloud data: top ``k`` words seen at least ``min_freq`` times, with weights."""
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"), WORD_CLOUD_LISTS)
    toks = tokens.remove_stopwords(page_tokens(spark, base_dir), stop)
    return frequency.word_cloud_weights(toks, min_freq, k)


# --- themes --------------------------------------------------------------------

def categorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """The theme of every distinct cleaned word, the catch-all theme included."""
    themes_df = theme_dictionary(read_table(spark, base_dir, "theme_words"), THEME_DICTIONARY)
    distinct_words = cleaned_tokens(spark, base_dir).select("word").distinct()
    return themes.categorize(distinct_words, themes_df)


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned-word occurrences per theme."""
    return themes.category_counts(themed_counts(spark, base_dir))


def category_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each theme word per theme."""
    return themes.category_word_counts(themed_counts(spark, base_dir))


def top_words_by_theme(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """The ``k`` most frequent words in each theme, over all current pages."""
    return themes.top_words_by_theme(themed_counts(spark, base_dir), k)


def display_order_within(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Chart order inside each theme of its top-``k`` words."""
    top = top_words_by_theme(spark, base_dir, k).drop("rank")
    return position_in_group(top, ["category"], [F.col("n").asc(), F.col("word").asc()],
                             "display_order")


def theme_share_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report and theme: occurrences and share of all cleaned words."""
    return themes.theme_share(themed_counts(spark, base_dir, ["doc"], keep_other=True), ["doc"])


# --- keywords ------------------------------------------------------------------

def keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each action keyword over all current pages."""
    kw = keyword_set(read_table(spark, base_dir, "keyword_lists"), KEYWORD_LIST)
    return frequency.keyword_counts(page_tokens(spark, base_dir), kw)


def keyword_counts_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each action keyword per report."""
    kw = keyword_set(read_table(spark, base_dir, "keyword_lists"), KEYWORD_LIST)
    return frequency.keyword_counts(page_tokens(spark, base_dir), kw, by=["doc"])


# --- sentiment -----------------------------------------------------------------

def document_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report: positive and negative word occurrences and the net score."""
    pages = current_pages(read_table(spark, base_dir, "report_pages"), ["doc", "page", "text"])
    lexicon = polarity_lexicon(read_table(spark, base_dir, "polarity_words"))
    return sentiment.document_sentiment(sentiment.page_polarity(pages, lexicon, ["doc", "page"]))


def report_polarity_by_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current page: positive and negative lexicon hits, the net score and
    the running net score through the report in page order (a sentiment curve).

    The per-page totals (one small row per page) are written once to the
    shared checkpoint folder, so the running score reads them twice instead
    of tokenizing the pages twice.
    """
    pages = current_pages(read_table(spark, base_dir, "report_pages"), ["doc", "page", "text"])
    lexicon = polarity_lexicon(read_table(spark, base_dir, "polarity_words"))
    per_page = materialize(sentiment.page_polarity(pages, lexicon, ["doc", "page"]), "page_polarity")
    return sentiment.sentiment_curve(per_page).select(
        "doc", "page", "positive", "negative", "net", "running_net")


def report_tf_idf(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per report, the ``k`` words with the highest tf-idf (ties kept): the words
    that set the report apart from the other reports.

    Cleaned tokens are counted per (doc, word) and that table is written once
    to the shared checkpoint folder; the document count is a scalar read from
    it, and the scoring reads it again rather than tokenizing twice.
    """
    counts = materialize(frequency.word_counts(cleaned_tokens(spark, base_dir), ["doc"]),
                         "report_word_counts")
    n_docs = counts.select("doc").distinct().count()
    scored = frequency.tf_idf(counts, n_docs)
    return top_k_with_ties(scored, k, "tf_idf", ["doc"]).select(
        "doc", "word", "n", "tf", "idf", "tf_idf", "rank")


def keyword_in_context(spark: SparkSession, base_dir: str, width: int = 3) -> DataFrame:
    """Every action keyword occurrence on the current pages with up to
    ``width`` words before and after it, to read how each keyword is used."""
    pages = current_pages(read_table(spark, base_dir, "report_pages"), ["doc", "page", "text"])
    kw = keyword_set(read_table(spark, base_dir, "keyword_lists"), KEYWORD_LIST)
    return collocations.keyword_in_context(pages, kw, ["doc", "page"], width)


def theme_trend_by_page(spark: SparkSession, base_dir: str,
                        dictionary: str = THEME_DICTIONARY) -> DataFrame:
    """Per current page and theme: theme words, cleaned words and their share,
    and the running counts and share through the report in page order, to
    see where in a report each theme is discussed.

    The per-page counts (one small row per page and theme) are written once
    to the shared checkpoint folder before the running sums read them.
    """
    pages = current_pages(read_table(spark, base_dir, "report_pages"), ["doc", "page", "text"])
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    theme_words = read_table(spark, base_dir, "theme_words")
    per_page = themes.page_theme_counts(pages, stop, theme_dictionary(theme_words, dictionary),
                                        themes.theme_categories(theme_words, dictionary),
                                        ["doc", "page"])
    return themes.theme_trend(materialize(per_page, "page_theme_counts"))


def report_bigram_tf_idf(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per report, the ``k`` adjacent word pairs (within a page, stop words
    dropped from both sides) with the highest tf-idf, ties kept: the phrases
    that set each report apart.  Pair counts are written once, as in
    ``report_tf_idf``."""
    pages = current_pages(read_table(spark, base_dir, "report_pages"), ["doc", "page", "text"])
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    pairs = collocations.bigrams(pages, ["doc"])
    kept = tokens.remove_stopwords(tokens.remove_stopwords(pairs, stop, "w1"), stop, "w2")
    phrases = kept.select("doc", F.concat_ws(" ", "w1", "w2").alias("word"))
    counts = materialize(frequency.word_counts(phrases, ["doc"]), "report_bigram_counts")
    n_docs = counts.select("doc").distinct().count()
    scored = frequency.tf_idf(counts, n_docs)
    return top_k_with_ties(scored, k, "tf_idf", ["doc"]).select(
        "doc", F.col("word").alias("bigram"), "n", "tf", "idf", "tf_idf", "rank")


def similar_reports(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For every report, the ``k`` other reports most alike in wording, by the cosine of their tf-idf weights."""
    counts = materialize(frequency.word_counts(cleaned_tokens(spark, base_dir), ["doc"]), "report_word_counts")
    return similarity.most_similar(similarity.tf_idf_vectors(counts), k)


def theme_word_candidates(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Words that a theme dictionary lacks: per theme, those most typical of the pages where that theme leads."""
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    counts = tokens.clean_words(page_word_counts(spark, base_dir), stop)
    dictionary = theme_dictionary(read_table(spark, base_dir, "theme_words"), THEME_DICTIONARY)
    return themes.leading_theme_words(counts, dictionary, ["doc", "page"], k)


def match_misread_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that were probably misread when the reports were extracted, with the common word each stands for."""
    counts = frequency.word_counts(tokens.drop_digit_words(page_tokens(spark, base_dir)))
    return misread.misread_words(materialize(counts, "report_word_counts"))


def search_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 cutoff: dt.datetime = INDEX_CUTOFF) -> DataFrame:
    """The ten best pages for every theme, found through a search index.

    Writes the index to ``out_dir/page_index`` from the extractions before
    ``cutoff``, updates it with the later ones and answers the searches from it.
    """
    index = f"{out_dir or scratch_path(spark, 'search_pages')}/page_index"
    extractions = read_table(spark, base_dir, "report_pages")
    before = F.col("extracted_at") < F.lit(cutoff)
    search.update_index(extractions.where(before), index)
    search.update_index(extractions.where(~before), index)
    themed = (read_table(spark, base_dir, "theme_words").groupBy("dictionary", "word")
              .agg(F.min(F.struct("priority", "category")).alias("_first"))
              .select("dictionary", "_first.category", "word"))
    return search.search(spark, index, themed, ["dictionary", "category"])
