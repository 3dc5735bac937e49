"""Rare words that are a slip away from a common one.

Two words within a few edits of each other become equal if each loses as many
characters.  So words meet in a join on what is left of them, and nobody
compares all words with all others.  This also holds for the words' beginnings,
which keeps the number of such remainders small for words of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGINNING = 12  # characters that the remainders are made of


def _without_one(text: Column) -> Column:
    """``text`` with each of its characters left out in turn."""
    return F.transform(F.sequence(F.lit(1), F.char_length(text)),
                       lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(BEGINNING))))


def _remainders(word: Column, edits: Column) -> Column:
    """What is left of the beginning of ``word`` without up to ``edits`` (1 or 2) characters."""
    start = F.substring(word, 1, BEGINNING)
    one = F.array_distinct(_without_one(start))
    two = F.flatten(F.transform(F.filter(one, lambda x: F.char_length(x) > 0), _without_one))
    return F.array_distinct(F.concat(F.array(start), one, F.when(edits > 1, two).otherwise(F.array().cast("array<string>"))))


def misread_words(counts: DataFrame, times: int = 10, min_chars: int = 4, two_edits_from: int = 8) -> DataFrame:
    """``word, meant, edits, n, n_meant``: each misread word with the common word it stands for.

    ``counts`` has ``word, n``, one row per word.  A word of at least
    ``min_chars`` characters counts as misread if another one occurs at least
    ``times`` as often and is one edit away, or two if the misread word has
    ``two_edits_from`` characters or more.  An edit inserts, drops or replaces a
    character.  Of several such words the one with the fewest edits is meant,
    then the most frequent, then the first in binary order.
    """
    length = F.char_length("word")
    allowed = F.when(length >= two_edits_from, 2).otherwise(1)
    reach = F.when(length >= two_edits_from - 2, 2).otherwise(1)
    rare = counts.where(length >= min_chars).select("word", "n", allowed.alias("allowed"), F.explode(_remainders(F.col("word"), allowed)).alias("rest"))
    common = counts.where(F.col("n") >= times).select(
        F.col("word").alias("meant"), F.col("n").alias("n_meant"), F.explode(_remainders(F.col("word"), reach)).alias("rest"))
    pairs = (rare.join(common, "rest")
             .where((F.col("n_meant") >= times * F.col("n"))
                    & (F.abs(F.char_length("word") - F.char_length("meant")) <= F.col("allowed")))
             .withColumn("edits", F.levenshtein("word", "meant", 2))
             .where(F.col("edits").between(1, F.col("allowed"))))
    best = pairs.groupBy("word", "n").agg(F.min(F.struct("edits", (-F.col("n_meant")).alias("less"), "meant")).alias("best"))
    return best.select("word", "best.meant", "best.edits", "n", (-F.col("best.less")).alias("n_meant"))
