"""Word frequencies, top-k lists with ties and chart orders.

Counting is a hash aggregate with map-side partial counts, so a very common
word (or a very large document) collapses to one row per partition before the
shuffle.  Top-k lists keep ties: rank = 1 + rows of the group with a larger
count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.operators.joins import lookup_join
from corpuslens.operators.ordering import position_in_group, top_k_with_ties


def count_by(tokens: DataFrame, keys: list[str], out: str = "n") -> DataFrame:
    """Occurrences per distinct ``keys``."""
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def word_counts(tokens: DataFrame, by: list[str] | None = None, out: str = "n") -> DataFrame:
    """Occurrences of every word (per ``by`` keys when given)."""
    return count_by(tokens, [*(by or []), "word"], out)


def counts_within_rows(df: DataFrame, keys: list[str], words: Column) -> DataFrame:
    """``keys, word, n``: occurrences of every word in the array ``words`` of each row.

    The array is sorted and cut where the word changes, so a task holds the words
    of one row at a time, however many rows it reads.
    """
    ordered = df.select(*keys, F.sort_array(words).alias("_words"))
    ends = F.filter(F.sequence(F.lit(1), F.size("_words")),
                    lambda i: ~F.get("_words", i - 1).eqNullSafe(F.get("_words", i)))
    cut = ordered.withColumn("_ends", F.when(F.size("_words") > 0, ends))
    counted = F.transform("_ends", lambda end, i: F.struct(
        F.get("_words", end - 1).alias("word"), (end - F.coalesce(F.get("_ends", i - 1), F.lit(0))).cast("long").alias("n")))
    # The outer form, as Spark would test the arrays of the other before they are made, sorting them for every word.
    return cut.select(*keys, F.inline_outer(counted)).where("n is not null")


def top_words(tokens: DataFrame, k: int = 20, by: list[str] | None = None) -> DataFrame:
    """The ``k`` most frequent words (per ``by`` group), ties kept."""
    counts = word_counts(tokens, by)
    return top_k_with_ties(counts, k, "n", by or None)


def display_order(top: DataFrame, by: list[str] | None = None, value: str = "n",
                  label: str = "word", out: str = "display_order") -> DataFrame:
    """Chart order of a top-k list: ascending by value, then label (binary)."""
    return position_in_group(top, by or [], [F.col(value).asc(), F.col(label).asc()], out)


def word_cloud_weights(tokens: DataFrame, min_freq: int = 2, k: int = 100) -> DataFrame:
    """Words seen at least ``min_freq`` times, top ``k`` by frequency with ties,
    and ``weight`` = frequency over the largest frequency kept."""
    counts = word_counts(tokens, out="freq").where(F.col("freq") >= min_freq)
    top = top_k_with_ties(counts, k, "freq")
    # The kept list is at most k rows plus ties, so a whole-list window is small.
    return top.withColumn("weight", F.col("freq") / F.max("freq").over(Window.partitionBy()))


def keyword_counts(tokens: DataFrame, keywords: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences of each keyword (per ``by`` group); unseen keywords give no row."""
    hits = lookup_join(tokens, keywords.select("word"), "word", "left_semi")
    return word_counts(hits, by)


def tf_idf(counts: DataFrame, n_docs: int, doc: str = "doc") -> DataFrame:
    """Term frequency-inverse document frequency of every (document, word).

    ``counts`` holds ``doc, word, n`` with n > 0; ``n_docs`` is the number of
    documents in it.  ``tf`` = n over the document's word total, ``idf`` =
    ln(n_docs / documents containing the word), ``tf_idf`` = tf x idf (zero for
    words found in every document).  Both totals are aggregates with partial
    combine joined back: per-document totals are one row per document, and a
    word's document count has at most one input row per document.
    """
    totals = counts.groupBy(doc).agg(F.sum("n").alias("_total"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_docs"))
    return (counts.join(totals, doc).join(spread, "word")
                  .select(doc, "word", "n",
                          (F.col("n") / F.col("_total")).alias("tf"),
                          F.log(F.lit(float(n_docs)) / F.col("_docs")).alias("idf"))
                  .withColumn("tf_idf", F.col("tf") * F.col("idf")))


def group_contrast(counts: DataFrame, outer: list[str], inner: str | list[str]) -> DataFrame:
    """How much more often each word is used in an ``inner`` group than in the
    rest of its ``outer`` group.

    ``counts`` holds ``outer, inner, word, n`` (``inner`` one column or
    several that together name the inner group).  With n_in / N_in the word's
    count / all words of the inner group, n_rest / N_rest the same over the
    rest of the outer group and V the distinct words of the outer group:
    log_ratio = log2((n_in + 1) / (N_in + V)) - log2((n_rest + 1) / (N_rest + V)),
    add-one smoothing so words absent from the rest stay finite.  Within one
    inner group every term but the counts is constant, so log_ratio orders
    the words as ``ratio`` = (n_in + 1) / (n_rest + 1) does; ranking on that
    single division keeps mathematically equal ratios exactly tied.  All
    totals are aggregates with partial combine joined back on their keys.
    Columns: ``outer, inner, word, n, n_rest, ratio, log_ratio``.
    """
    group = [*outer, *([inner] if isinstance(inner, str) else inner)]
    word_totals = counts.groupBy(*outer, "word").agg(F.sum("n").alias("_n_outer"))
    inner_totals = counts.groupBy(*group).agg(F.sum("n").alias("_total_in"))
    outer_totals = word_totals.groupBy(*outer).agg(F.sum("_n_outer").alias("_total_outer"),
                                                   F.count(F.lit(1)).alias("_v"))
    joined = (counts.join(word_totals, [*outer, "word"])
                    .join(inner_totals, group)
                    .join(outer_totals, outer))
    v = F.col("_v")
    share_in = (F.col("n") + 1) / (F.col("_total_in") + v)
    share_rest = ((F.col("_n_outer") - F.col("n") + 1)
                  / (F.col("_total_outer") - F.col("_total_in") + v))
    n_rest = F.col("_n_outer") - F.col("n")
    return joined.select(*group, "word", "n", n_rest.alias("n_rest"),
                         ((F.col("n") + 1) / (n_rest + 1)).alias("ratio"),
                         (F.log2(share_in) - F.log2(share_rest)).alias("log_ratio"))
