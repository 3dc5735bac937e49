"""Tokens: one row per word occurrence, and the usual cleaning steps.

Tokenizing is a generator over a JVM regex (``posexplode`` of
``regexp_extract_all``), so it runs inside the scan's stage with no shuffle;
stop-word removal is an anti join against a size-checked broadcast list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.text import has_digit, is_danish_word, words
from corpuslens.operators.joins import lookup_join


def tokenize(df: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per word of ``text_col``: ``keys``, ``pos`` (1-based) and ``word``.

    Null or word-less text gives no rows.
    """
    return (df.select(*keys, F.posexplode(words(F.col(text_col))).alias("_pos", "word"))
              .select(*keys, (F.col("_pos") + 1).cast("int").alias("pos"), "word"))


def remove_stopwords(tokens: DataFrame, stop: DataFrame, word_col: str = "word") -> DataFrame:
    """Drop tokens found in the one-column ``stop`` table (column ``word``)."""
    stop = stop.select(F.col("word").alias(word_col))
    return lookup_join(tokens, stop, word_col, "left_anti")


def keep_danish_words(tokens: DataFrame) -> DataFrame:
    """Keep words made only of a-z, æ, ø, å and 0-9."""
    return tokens.where(is_danish_word(F.col("word")))


def drop_digit_words(tokens: DataFrame) -> DataFrame:
    """Drop words containing a decimal digit of any script."""
    return tokens.where(~has_digit(F.col("word")))


def min_length(tokens: DataFrame, n: int) -> DataFrame:
    """Keep words of at least ``n`` characters (Unicode code points)."""
    return tokens.where(F.char_length("word") >= n)


def clean_words(tokens: DataFrame, stop: DataFrame, min_chars: int | None = None) -> DataFrame:
    """Stop words removed, Danish alphabet test applied, optional length floor."""
    out = keep_danish_words(remove_stopwords(tokens, stop))
    if min_chars:
        out = min_length(out, min_chars)
    return out
