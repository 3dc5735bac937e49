"""Jobs over the word lists, theme dictionaries and the sentiment lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslens.operators import sentiment
from corpuslens.sources import word_lists
from corpuslens.sources.tables import read_table

MERGED_LISTS = ("da", "custom")


def read_word_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean distinct words per stop list (trimmed, lower-cased, blanks dropped)."""
    return word_lists.normalized_stop_words(read_table(spark, base_dir, "stop_words"))


def merge_word_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Danish and custom stop lists combined into one distinct word list."""
    return word_lists.stop_word_set(read_table(spark, base_dir, "stop_words"), MERGED_LISTS)


def theme_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One category per (dictionary, word), the first listed category winning."""
    return word_lists.theme_dictionary(read_table(spark, base_dir, "theme_words"))


def score_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score +1 / -1 for each distinct lexicon entry."""
    lexicon = word_lists.polarity_lexicon(read_table(spark, base_dir, "polarity_words"))
    return sentiment.score_polarity(lexicon)


def polarity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of lexicon rows of each polarity, repeats counted."""
    return sentiment.polarity_counts(read_table(spark, base_dir, "polarity_words"))


def lexicon_polarity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive rows, negative rows and their net over the lexicon as stored."""
    return sentiment.polarity_totals(read_table(spark, base_dir, "polarity_words"))
