"""Sentiment: polarity scores of a lexicon and polarity totals of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.text import words
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.ordering import running_total

POSITIVE = "positive"
NEGATIVE = "negative"


def polarity_score(sentiment) -> F.Column:
    """+1 for positive, -1 for any other non-null polarity, null for null."""
    s = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    return F.when(s == POSITIVE, F.lit(1)).when(s.isNotNull(), F.lit(-1))


def score_polarity(lexicon: DataFrame) -> DataFrame:
    """``word, sentiment, score`` for each distinct lexicon entry."""
    return lexicon.withColumn("score", polarity_score("sentiment").cast("int"))


def polarity_totals(tagged: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Positive rows, negative rows and their net (positive minus negative).

    Works on any table with a ``sentiment`` column: the lexicon itself, or
    tokens joined to it.  Null polarity is skipped.
    """
    s = F.col("sentiment")
    aggs = [F.count_if(s == POSITIVE).alias("positive"),
            F.count_if(s == NEGATIVE).alias("negative")]
    out = tagged.groupBy(*by).agg(*aggs) if by else tagged.agg(*aggs)
    return out.withColumn("net", F.col("positive") - F.col("negative"))


def polarity_counts(tagged: DataFrame) -> DataFrame:
    """Rows per non-null polarity value."""
    return (tagged.where(F.col("sentiment").isNotNull())
                  .groupBy("sentiment").agg(F.count(F.lit(1)).alias("n")))


def document_sentiment(per_page: DataFrame, keys: str | list[str] = "doc") -> DataFrame:
    """Per document (or per ``keys`` group of pages): positive and negative word
    occurrences and the net score, summed from the per-page totals of
    :func:`page_polarity` (every page has a row there, so groups without any
    lexicon word get zeros)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return (per_page.groupBy(*keys)
                    .agg(F.sum("positive").cast("long").alias("positive"),
                         F.sum("negative").cast("long").alias("negative"))
                    .withColumn("net", F.col("positive") - F.col("negative")))


def page_polarity(pages: DataFrame, lexicon: DataFrame, keys: list[str],
                  text_col: str = "text") -> DataFrame:
    """Per row of ``pages`` (one per ``keys``): polarity totals of its words.

    Rows without words keep one null word (``explode_outer``), so they get
    zeros without a join back to the page list; the lexicon join is a
    size-checked broadcast, and the aggregation groups on the page key the
    current-page pick is already partitioned by, so no further shuffle runs.
    """
    toks = pages.select(*keys, F.explode_outer(words(F.col(text_col))).alias("word"))
    tagged = lookup_join(toks, lexicon.select("word", "sentiment"), "word", "left")
    return polarity_totals(tagged, keys)


def sentiment_curve(per_page: DataFrame, doc: str = "doc", page: str = "page") -> DataFrame:
    """Add ``running_net``: the net score of the document's pages up to and
    including this one in page order.

    ``per_page`` holds one row per page with its ``net`` score.  The running
    score is summed in blocks of pages, so one very long document does not
    land in one task.
    """
    return (running_total(per_page, [doc], page, "net", "running_net")
            .withColumn("running_net", F.col("running_net").cast("long")))
