"""Dictionary themes: tag each word with the first theme that lists it.

The dictionary is reduced to one row per word before the join (a word in two
lists belongs only to the first), so the left join never duplicates a row;
words no theme lists fall into the catch-all category.  Counts are taken
before tagging: the join then sees one row per (group, word) instead of one
per token, so even a dictionary too large to broadcast never shuffles raw
tokens, and a very common word arrives as a single pre-counted row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.text import is_danish_word, words
from corpuslens.operators.frequency import count_by
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.ordering import running_total, top_k_with_close_ties, top_k_with_ties
from corpuslens.session import materialize
from corpuslens.sources.word_lists import OTHER_CATEGORY


def categorize(rows: DataFrame, dictionary: DataFrame, other: str = OTHER_CATEGORY) -> DataFrame:
    """Add ``category`` to every row of ``rows`` (tokens or word counts) by its
    ``word``; ``dictionary`` has one row per word."""
    lookup = dictionary.select("word", "category")
    return (lookup_join(rows, lookup, "word", "left")
            .withColumn("category", F.coalesce(F.col("category"), F.lit(other))))


def drop_other(tagged: DataFrame, other: str = OTHER_CATEGORY) -> DataFrame:
    return tagged.where(F.col("category") != other)


def tagged_word_counts(tokens: DataFrame, dictionary: DataFrame, by: list[str] | None = None,
                       keep_other: bool = False) -> DataFrame:
    """``by, word, n, category``: occurrences per (group, word), counted before
    the dictionary join; the catch-all category only with ``keep_other``."""
    tagged = categorize(count_by(tokens, [*(by or []), "word"]), dictionary)
    return tagged if keep_other else drop_other(tagged)


def category_counts(tagged_counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per category (per ``by`` group), from tagged word counts."""
    return (tagged_counts.groupBy(*(by or []), "category")
                         .agg(F.sum("n").cast("long").alias("n")))


def category_word_counts(tagged_counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per (category, word) (per ``by`` group), from tagged word counts."""
    return tagged_counts.select(*(by or []), "category", "word", "n")


def top_words_by_theme(tagged_counts: DataFrame, k: int = 8, by: list[str] | None = None) -> DataFrame:
    """The ``k`` most frequent words of each category (per ``by`` group), ties kept."""
    counts = category_word_counts(tagged_counts, by)
    return top_k_with_ties(counts, k, "n", [*(by or []), "category"])


def theme_share(tagged_counts: DataFrame, by: list[str]) -> DataFrame:
    """Occurrences per (``by``, category) and their share of the group's words.

    The group totals are a window over the already aggregated per-category
    counts, so each window partition holds one row per category.
    """
    counts = category_counts(tagged_counts, by)
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("n") / total)


def theme_categories(theme_words: DataFrame, dictionary: str, other: str = OTHER_CATEGORY) -> DataFrame:
    """The named themes of one dictionary, one row per ``category``."""
    return (theme_words.where((F.col("dictionary") == dictionary) & F.col("category").isNotNull()
                              & (F.col("category") != other))
                       .select("category").distinct())


def page_theme_counts(pages: DataFrame, stop: DataFrame, dictionary: DataFrame,
                      categories: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys, words, category, n``: per page, its cleaned words and, for every
    theme in ``categories``, how many of them the theme lists (zeros included).

    Words are cleaned as the theme reports clean them (stop words, Danish
    alphabet test).  Pages without words keep one null word
    (``explode_outer``); a page gathers the themes of its words and counts them
    against the list of themes, a scalar subquery, so every page gets its rows
    with no join back to the page list.
    """
    toks = pages.select(*keys, F.explode_outer(words(F.col(text_col))).alias("word"))
    marked = lookup_join(toks, stop.select("word", F.lit(True).alias("_stop")), "word", "left")
    tagged = categorize(marked, dictionary)
    word = F.col("word")
    clean = word.isNotNull() & F.col("_stop").isNull() & is_danish_word(word)
    per_page = tagged.groupBy(*keys).agg(
        F.count_if(clean).alias("words"),
        F.collect_list(F.when(clean, F.col("category"))).alias("_themes"))
    named = categories.agg(F.array_sort(F.collect_set("category"))).scalar()
    return (per_page.select(*keys, "words", "_themes", F.explode(named).alias("category"))
                    .select(*keys, "words", "category",
                            F.size(F.filter("_themes", lambda t: t == F.col("category"))).cast("long").alias("n")))


def theme_trend(per_page: DataFrame, doc: str = "doc", page: str = "page") -> DataFrame:
    """Add each page's theme share and the running counts and share through
    the document in page order; shares are null where no word was counted.

    Running sums work in blocks of pages, so a very long document is spread
    over many tasks.
    """
    group = [doc, "category"]
    run = running_total(running_total(per_page, group, page, "n", "running_n"),
                        group, page, "words", "running_words")
    return run.select(
        doc, page, "category", "n", "words",
        F.when(F.col("words") > 0, F.col("n") / F.col("words")).alias("share"),
        F.col("running_n").cast("long").alias("running_n"),
        F.col("running_words").cast("long").alias("running_words"),
        F.when(F.col("running_words") > 0,
               F.col("running_n") / F.col("running_words")).alias("running_share"))


def words_by_leading_theme(counts: DataFrame, dictionary: DataFrame, page: list[str]) -> DataFrame:
    """``_leading, word, _theme, n``: occurrences of every word, with its theme, on the pages where each theme leads."""
    tagged = categorize(counts, dictionary, other="").withColumn("_theme", F.nullif("category", F.lit("")))
    totals = tagged.where(F.col("_theme").isNotNull()).groupBy(*page, "_theme").agg(F.sum("n").alias("_n"))
    # the smallest of (-n, name) is the leading theme
    leading = totals.groupBy(*page).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("_theme").alias("name")))["name"].alias("_leading"))
    # One row per page is looked up by hash; a merge join would sort the words of all pages.
    return (tagged.join(leading.hint("shuffle_hash"), page, "left")
            .groupBy("_leading", "word", "_theme").agg(F.sum("n").alias("n")))


def leading_theme_words(counts: DataFrame, dictionary: DataFrame, page: list[str], k: int = 20) -> DataFrame:
    """Per theme, the ``k`` words it lacks that are most typical of the pages where it leads.

    ``counts`` has ``page, word, n``.  A page belongs to the theme with most word
    occurrences on it, the first by name of equals; pages without theme words
    belong to none.  A word in no theme scores by the log-likelihood ratio of its
    use on a theme's pages against all others, if it is used more there.
    Columns: ``category, word, n`` (on the theme's pages), ``score, rank``; ties
    are kept.
    """
    used = materialize(words_by_leading_theme(counts, dictionary, page), "theme-page-words")

    whole = used.agg(F.sum("n").alias("_all"))
    theirs = used.where(F.col("_leading").isNotNull()).groupBy("_leading").agg(F.sum("n").alias("_c"))
    candidates = used.where(F.col("_theme").isNull())
    everywhere = candidates.groupBy("word").agg(F.sum("n").alias("_word"))
    a, c, word, all_words = (F.col(name).cast("double") for name in ("n", "_c", "_word", "_all"))
    b, e = word - a, c * word / all_words
    f = word - e
    rest = F.when(b > 0, b * F.log(b / f)).otherwise(0.0)
    scored = (candidates.where(F.col("_leading").isNotNull()).join(everywhere, "word").join(F.broadcast(theirs), "_leading")
              .crossJoin(F.broadcast(whole)).where(a > e)
              .select(F.col("_leading").alias("category"), "word", "n", (2 * (a * F.log(a / e) + rest)).alias("score")))
    return top_k_with_close_ties(scored, k, "score", ["category"]).select("category", "word", "n", "score", "rank")
