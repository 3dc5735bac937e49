"""Versions of report pages with their periods of validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page_history(pages: DataFrame) -> DataFrame:
    """Every version of every page: ``doc, page, page_uid, text, lang, valid_from, valid_to``.

    A version holds from its extraction until the next one of the same page;
    ``valid_to`` of the latest is null.  Of extractions at the same time the one
    with the largest ``page_uid`` counts, copies of a row count once, and rows
    without a page number are left out.
    """
    following = F.lead("extracted_at").over(Window.partitionBy("doc", "page").orderBy("extracted_at", "page_uid"))
    versions = pages.where(F.col("page").isNotNull()).withColumn("valid_to", following)
    # the last of several rows of one time is followed by a later time
    return versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("extracted_at"))).select(
        "doc", "page", "page_uid", "text", "lang", F.col("extracted_at").alias("valid_from"), "valid_to")


def as_of(history: DataFrame, time: Column) -> DataFrame:
    """The version of every page that held at ``time``; pages extracted later are missing."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
