"""Reports as they stood at a time equal the current pages of the extractions up to it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from corpuslens.operators.history import as_of, page_history
from corpuslens.sources.pages import current_pages
from corpuslens.sources.tables import read_table


def test_pages_at_any_time_are_the_current_ones_of_earlier_extractions(spark, sf0001):
    pages = read_table(spark, sf0001, "report_pages")
    history = page_history(pages).cache()
    columns = ["doc", "page", "page_uid", "text", "lang"]
    first, last = pages.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    for time in (first, first + (last - first) / 2, last):
        expected = current_pages(pages.where(F.col("extracted_at") <= time), columns)
        assert sorted(as_of(history, F.lit(time)).select(columns).collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_pages_are_shuffled_before_their_text_is_sorted(spark):
    rows = [("d", page, page * 10 + version, f"text {version}", "da", dt.datetime(2024, 1, 1 + version)) for page in (1, 2) for version in (0, 1, 2)]
    extracts = spark.createDataFrame(rows, "doc string, page int, page_uid long, text string, lang string, extracted_at timestamp")
    current = current_pages(extracts, ["doc", "page", "text"])
    before_shuffle = current._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle
    assert sorted(map(tuple, current.collect())) == [("d", 1, "text 2"), ("d", 2, "text 2")]
