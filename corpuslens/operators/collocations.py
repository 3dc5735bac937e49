"""Word pairs: bigrams, the words that follow chosen anchors, and their spread.

Bigrams are built from the word array of each row with array functions, so a
pair never spans rows and no shuffle is needed to form them.  Counts are hash
aggregates with map-side combine; anchor and stop lists are size-checked
broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.text import NON_ALNUM_PATTERN, words
from corpuslens.operators.frequency import count_by
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.ordering import top_k_with_ties


def distinct_lines(book_lines: DataFrame, key: str = "line_uid") -> DataFrame:
    """Rows sharing ``key`` are copies: keep one."""
    return book_lines.dropDuplicates([key])


def bigrams(df: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per adjacent word pair of each row: ``keys, pos, w1, w2``.

    ``pos`` is the 1-based position of ``w1``.  Rows with fewer than two
    words give no pairs.
    """
    w = F.col("_w")  # a column of its own, so that each text is cut into words once
    n = F.size(w)
    pairs = F.when(n >= 2, F.arrays_zip(F.slice(w, 1, n - 1).alias("w1"),
                                        F.slice(w, 2, n - 1).alias("w2")))
    return (df.select(*keys, words(F.col(text_col)).alias("_w"))
              .select(*keys, F.posexplode(pairs).alias("_pos", "_pair"))
              .select(*keys, (F.col("_pos") + 1).cast("int").alias("pos"),
                      F.col("_pair.w1").alias("w1"), F.col("_pair.w2").alias("w2")))


def alnum_split(pairs: DataFrame) -> DataFrame:
    """Re-split each pair: the text 'w1 w2' is cut at every run of characters
    that are neither letters nor digits, and the first two pieces become the
    new (w1, w2): (she's, here) gives (she, s)."""
    parts = F.split(F.concat_ws(" ", "w1", "w2"), NON_ALNUM_PATTERN)
    return (pairs.withColumn("_parts", parts)
                 .withColumn("w1", F.get("_parts", 0))
                 .withColumn("w2", F.get("_parts", 1))
                 .drop("_parts"))


def follower_counts(pairs: DataFrame, anchors: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``w1, w2, n`` for pairs whose first word is an anchor (per ``by`` group)."""
    hits = lookup_join(pairs, anchors.select(F.col("word").alias("w1")), "w1", "left_semi")
    return count_by(hits, [*(by or []), "w1", "w2"])


def follower_spread(counts: DataFrame) -> DataFrame:
    """Per following word: the number of distinct anchors it follows."""
    return counts.groupBy("w2").agg(F.count_distinct("w1").alias("n_anchors"))


def with_anchor_spread(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add ``_spread`` = distinct anchors followed by ``w2`` (per ``by`` group).

    ``counts`` has one row per (w1, w2), so the window partition of a word
    holds at most one row per anchor.
    """
    return counts.withColumn("_spread", F.count(F.lit(1)).over(
        Window.partitionBy(*(by or []), "w2")))


def shared_followers(counts: DataFrame, a: str, b: str) -> DataFrame:
    """Words following both anchors ``a`` and ``b``, with both pair counts.

    One grouped pass with conditional aggregates instead of a self join.
    """
    both = counts.where(F.col("w1").isin(a, b))
    out = both.groupBy("w2").agg(
        F.max(F.when(F.col("w1") == a, F.col("n"))).alias(f"n_{a}"),
        F.max(F.when(F.col("w1") == b, F.col("n"))).alias(f"n_{b}"))
    return out.where(F.col(f"n_{a}").isNotNull() & F.col(f"n_{b}").isNotNull())


def followers_of_every_anchor(counts: DataFrame, n_anchors: int) -> DataFrame:
    """Rows whose ``w2`` follows all ``n_anchors`` anchors."""
    return (with_anchor_spread(counts).where(F.col("_spread") == n_anchors).drop("_spread"))


def exclusive_followers(counts: DataFrame, k: int, exclude: tuple[str, ...] = ("s",)) -> DataFrame:
    """Per anchor, the top ``k`` following words that follow no other anchor.

    Words in ``exclude`` are dropped; ties are kept.
    """
    exclusive = (with_anchor_spread(counts).where(F.col("_spread") == 1).drop("_spread")
                 .where(~F.col("w2").isin(list(exclude))))
    return top_k_with_ties(exclusive, k, "n", ["w1"])


def keyword_in_context(pages: DataFrame, keywords: DataFrame, keys: list[str],
                       width: int = 3, text_col: str = "text") -> DataFrame:
    """Every occurrence of a keyword with up to ``width`` words on each side.

    ``keys, pos, keyword, before, after``: ``pos`` is the 1-based word
    position on the row; context stays inside the row and is joined with
    spaces.  Each word travels with its few neighbours to a semi join with the
    keywords, so a list of any size works and rows are never joined back.
    """
    w = F.col("_w")

    def with_context(word, i):  # i counts from 0
        start = F.greatest(i - width, F.lit(0))
        return F.struct((i + 1).alias("pos"), word.alias("word"), F.slice(w, start + 1, i - start).alias("before"),
                        F.slice(w, i + 2, F.lit(width)).alias("after"))

    found = (pages.select(*keys, words(F.col(text_col)).alias("_w"))
                  .select(*keys, F.inline(F.transform(w, with_context))))
    hits = lookup_join(found, keywords.select("word"), "word", "left_semi")
    return hits.select(*keys, "pos", F.col("word").alias("keyword"),
                       F.concat_ws(" ", "before").alias("before"), F.concat_ws(" ", "after").alias("after"))
