"""Per-report theme reports with their companion tables.

One pass tokenizes the pages and counts every (doc, word); that aggregated
table, far smaller than the tokens, is written once to the shared checkpoint
folder, so the pages are read and tokenized once per job.  Word cleaning
(stop list, alphabet test, length floor) only looks at the word, so it is
applied to the counts, and the cleaned, theme-tagged counts are written once
more for the reports that share them; the keyword table counts all words,
cleaned or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators import frequency, themes, tokens
from corpuslens.operators.ordering import top_k_with_ties
from corpuslens.plans.report_words import KEYWORD_LIST, page_tokens
from corpuslens.session import materialize, scratch_path
from corpuslens.sources.tables import read_table
from corpuslens.sources.word_lists import OTHER_CATEGORY, keyword_set, stop_word_set, theme_dictionary


def _doc_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(frequency.word_counts(page_tokens(spark, base_dir), ["doc"]), "doc_word_counts")


def _doc_theme_counts(spark: SparkSession, base_dir: str, word_counts: DataFrame, dictionary: str,
                      min_chars: int | None) -> DataFrame:
    """``doc, category, word, n`` for cleaned words, the catch-all theme included."""
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    themes_df = theme_dictionary(read_table(spark, base_dir, "theme_words"), dictionary)
    tagged = themes.categorize(tokens.clean_words(word_counts, stop, min_chars), themes_df)
    return materialize(themes.category_word_counts(tagged, ["doc"]), f"doc_theme_counts_{dictionary}")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _theme_tables(counts: DataFrame, out: str, k_theme: int) -> DataFrame:
    named = counts.where(F.col("category") != OTHER_CATEGORY)
    _write(named.groupBy("doc", "category").agg(F.sum("n").alias("n")), f"{out}/theme_totals")
    top = top_k_with_ties(named, k_theme, "n", ["doc", "category"])
    _write(top, f"{out}/top_words_by_theme")
    return top


def _keyword_table(spark: SparkSession, base_dir: str, word_counts: DataFrame, out: str) -> None:
    kw = keyword_set(read_table(spark, base_dir, "keyword_lists"), KEYWORD_LIST)
    hits = word_counts.join(kw.select("word"), "word", "left_semi")
    _write(hits.select("doc", "word", "n"), f"{out}/keyword_counts")


def theme_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 dictionary: str = "klub", k_words: int = 20, k_theme: int = 8) -> DataFrame:
    """Per report, the top ``k_theme`` words of each theme.

    Also writes, under ``out_dir``: ``top_words`` (top ``k_words`` per
    report), ``theme_totals`` (occurrences per report and theme, catch-all
    theme excluded), ``keyword_counts`` (action keywords per report) and
    ``top_words_by_theme`` (the returned table).
    """
    out = out_dir or scratch_path(spark, "theme_report")
    word_counts = _doc_word_counts(spark, base_dir)
    counts = _doc_theme_counts(spark, base_dir, word_counts, dictionary, None)
    _write(top_k_with_ties(counts.select("doc", "word", "n"), k_words, "n", ["doc"]),
           f"{out}/top_words")
    _keyword_table(spark, base_dir, word_counts, out)
    _theme_tables(counts, out, k_theme)
    return spark.read.parquet(f"{out}/top_words_by_theme").select(
        "doc", "category", "word", "n", "rank")


def strategy_theme_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          dictionary: str = "strategi", k_words: int = 25, k_theme: int = 8,
                          min_chars: int = 3) -> DataFrame:
    """Per report, the top ``k_words`` words of at least ``min_chars`` characters.

    Also writes ``theme_totals`` and ``top_words_by_theme`` for the second
    dictionary and ``keyword_counts`` under ``out_dir``; the returned table is
    written as ``top_words``.
    """
    out = out_dir or scratch_path(spark, "strategy_theme_report")
    word_counts = _doc_word_counts(spark, base_dir)
    counts = _doc_theme_counts(spark, base_dir, word_counts, dictionary, min_chars)
    _theme_tables(counts, out, k_theme)
    _keyword_table(spark, base_dir, word_counts, out)
    _write(top_k_with_ties(counts.select("doc", "word", "n"), k_words, "n", ["doc"]),
           f"{out}/top_words")
    return spark.read.parquet(f"{out}/top_words").select("doc", "word", "n", "rank")
