"""Section borders against all possible borders, contrast intervals against a plain bootstrap."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corpuslens.operators.resampling import contrast_intervals
from corpuslens.operators.segmentation import segment_pages, window_words

COUNTS = "doc string, page int, word string, n long"


def word_counts(pages):
    return [(doc, page, word, n) for (doc, page), words in pages.items() for word, n in Counter(words).items()]


def cost(sections, everything):
    """The total cost of sections given as lists of words."""
    distinct = len(set(everything))
    return sum(math.log(len(everything)) + sum(n * math.log((len(words) + distinct) / (n + 1)) for n in Counter(words).values())
               for words in sections)


def test_sections_cost_least_of_all_divisions(spark):
    make = random.Random(3)
    pages = {}
    for doc in range(8):
        at = 0
        for part in range(make.randint(1, 3)):
            for _ in range(make.randint(1, 4)):
                at += make.randint(1, 3)  # page numbers may have gaps, and pages may be blank
                pages[f"d{doc}", at] = [f"w{make.randrange(6)}-{part}" for _ in range(make.choice([0, 20, 60]))]
        pages[f"d{doc}", at + 1] = ["last"]
    found = segment_pages(spark.createDataFrame(list(pages), "doc string, page int"),
                          spark.createDataFrame(word_counts(pages), COUNTS)).collect()
    for doc in {d for d, _ in pages}:
        numbers = sorted(p for d, p in pages if d == doc)
        rows = sorted((r.section, r.first_page, r.last_page) for r in found if r.doc == doc)
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [p for _, first, last in rows for p in numbers if first <= p <= last] == numbers

        def join(spans):
            return [[w for p in numbers if first <= p <= last for w in pages[doc, p]] for first, last in spans]

        everything = [w for p in numbers for w in pages[doc, p]]
        least = min(cost(join(zip((numbers[0], *cuts), (*(c - 1 for c in cuts), numbers[-1]))), everything)
                    for k in range(len(numbers)) for cuts in itertools.combinations(numbers[1:], k))
        assert math.isclose(cost(join([r[1:] for r in rows]), everything), least, rel_tol=1e-9)


def test_documents_longer_than_a_window_get_the_same_sections(spark):
    make = random.Random(5)
    lengths, pages, page, borders = [3, 40, 4, 9, 25, 2, 17], {}, 0, []
    for part, length in enumerate(lengths):
        borders.append(page)
        for _ in range(length):
            pages["long", page] = [f"{part}-{make.randrange(12)}" for _ in range(60)]
            page += 1
    tables = (spark.createDataFrame(list(pages), "doc string, page int"), spark.createDataFrame(word_counts(pages), COUNTS))
    for window in (1024, 16):
        found = segment_pages(*tables, window=window).orderBy("section").collect()
        assert [r.first_page for r in found] == borders


def test_no_words_give_no_sections(spark):
    none = spark.createDataFrame([], COUNTS)
    assert segment_pages(spark.createDataFrame([("blank", 1)], "doc string, page int"), none).count() == 0


def test_intervals_equal_a_plain_bootstrap(spark):
    make = random.Random(8)
    rows = [(f"d{p % 7}", p, 1 + p % 2, w, make.randint(1, 9)) for p in range(60)
            for w in make.sample("abcdefgh", 5) + ["common"] + (["rare"] if p == 4 else [])]
    table = spark.createDataFrame(rows, "doc string, page int, topic int, word string, n long")
    found = {r.term: r for r in contrast_intervals(table).collect()}
    assert found == {r.term: r for r in contrast_intervals(table.repartition(5)).collect()}

    words = sorted({r[3] for r in rows})
    assert found.keys() == set(words)
    n = np.zeros((2, 60, len(words)))
    for _, page, topic, word, times in rows:
        n[topic - 1, page, words.index(word)] += times

    def ratios(drawn):
        shares = [(drawn @ n[t] + 1) / ((drawn @ n[t]).sum(axis=-1, keepdims=True) + len(words)) for t in (0, 1)]
        return np.log2(shares[1] / shares[0])

    exact = ratios(np.ones((1, 60)))[0]
    low, high = np.percentile(ratios(np.random.default_rng(1).poisson(1, (40000, 60))), [2.5, 97.5], axis=0)
    for i, word in enumerate(words):
        assert math.isclose(found[word].log_ratio, exact[i], abs_tol=1e-9)
        assert abs(found[word].low - low[i]) < (high[i] - low[i]) / 5
        assert abs(found[word].high - high[i]) < (high[i] - low[i]) / 5


def test_no_pages_give_no_intervals(spark):
    assert contrast_intervals(spark.createDataFrame([], "doc string, page int, topic int, word string, n long")).count() == 0


def test_windows_of_a_document_are_dealt_to_several_tasks(spark):
    units = spark.createDataFrame([("d", page, "a", 1) for page in range(1, 41)], "doc string, start int, word string, n long")
    placed = units.select("doc", "start", F.col("start").cast("long").alias("position"))
    lengths = spark.createDataFrame([("d", 40)], "doc string, units long")
    sizes = spark.createDataFrame([("d", 40, 1)], "doc string, total long, distinct long")
    rows = window_words(units, placed, lengths, sizes, 2)
    assert rows.groupBy("window").count().count() == 19
    assert re.search(r"Exchange hashpartitioning\(doc#\d+, window#\d+L?, ", rows._jdf.queryExecution().executedPlan().toString())
