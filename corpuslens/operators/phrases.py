"""Recurring phrases of any length, found one length at a time.

A phrase can only be frequent if the phrases that it begins and ends with are,
so each length looks only at places where two frequent phrases of the length
before overlap.  These places soon become few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.session import materialize, release


def frequent_phrases(words: DataFrame, row: str, more_than: int) -> DataFrame:
    """``phrase, words, n``: phrases of two or more neighbouring words that occur more than ``more_than`` times.

    ``words`` has ``row, pos, word`` with positions that follow each other; a
    phrase never spans rows, and its overlapping occurrences all count.  A phrase
    is left out if a longer one holds it and occurs as often.
    """
    places = words.select(row, "pos", F.col("word").alias("phrase"), F.col("word").alias("last"))
    found, length, written = [], 1, None
    while True:
        counts = materialize(places.groupBy("phrase").agg(F.count("*").alias("n")).where(F.col("n") > more_than), "phrase-counts")
        if counts.isEmpty():
            break
        if length > 1:
            found.append(counts.select("phrase", F.lit(length).alias("words"), "n"))
        kept = materialize(places.join(counts, "phrase", "left_semi"), "phrase-places")
        if written:
            release(written)
        written = kept
        order = Window.partitionBy(row).orderBy("pos")
        places = (kept.withColumn("_next", F.lead(F.struct("pos", "last")).over(order))
                  .where(F.col("_next.pos") == F.col("pos") + 1)
                  .select(row, "pos", F.concat_ws(" ", "phrase", "_next.last").alias("phrase"), F.col("_next.last").alias("last")))
        length += 1
    if written:
        release(written)
    if not found:
        return counts.select("phrase", F.lit(length).alias("words"), "n")

    phrases = reduce(DataFrame.union, found)
    # A longer phrase that occurs as often as a part of it also holds one that is longer by one word.
    parts = F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")
    covered = phrases.select(F.explode(parts).alias("phrase"), "n")
    return phrases.join(covered, ["phrase", "n"], "left_anti").select("phrase", "words", "n")
