"""Word lists, theme dictionaries, sentiment lexicons and keyword lists.

These inputs are small and fixed; each normaliser returns one clean row per
entry so that joins against the (large) token tables never multiply rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.text import normalize_word

# The catch-all theme of words no dictionary lists.
OTHER_CATEGORY = "Andet"


def normalized_stop_words(stop_words: DataFrame,
                          lists: Iterable[str] | None = None) -> DataFrame:
    """Distinct trimmed, lower-cased words per list; null or empty words dropped.

    Columns: ``list_name, word``.
    """
    df = stop_words
    if lists is not None:
        df = df.where(F.col("list_name").isin(list(lists)))
    return (df.select("list_name", normalize_word(F.col("word")).alias("word"))
              .where(F.col("word").isNotNull() & (F.col("word") != ""))
              .distinct())


def stop_word_set(stop_words: DataFrame, lists: Iterable[str] | None = None) -> DataFrame:
    """One row per distinct stop word over the chosen lists (all lists if None)."""
    return normalized_stop_words(stop_words, lists).select("word").distinct()


def theme_dictionary(theme_words: DataFrame, dictionary: str | None = None) -> DataFrame:
    """One row per (dictionary, word): the first listed category wins.

    A word listed by several categories of one dictionary belongs to the one
    with the lowest priority.  Columns: ``dictionary, word, category, priority``.
    """
    df = theme_words
    if dictionary is not None:
        df = df.where(F.col("dictionary") == dictionary)
    return (df.groupBy("dictionary", "word")
              .agg(F.min_by("category", "priority").alias("category"),
                   F.min("priority").alias("priority")))


def polarity_lexicon(polarity_words: DataFrame) -> DataFrame:
    """Distinct (word, sentiment) pairs with a polarity; both polarities may occur."""
    return (polarity_words.where(F.col("sentiment").isNotNull())
                          .select("word", "sentiment").distinct())


def keyword_set(keyword_lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct words of one keyword list."""
    return (keyword_lists.where(F.col("list_name") == list_name)
                         .select("word").distinct())
