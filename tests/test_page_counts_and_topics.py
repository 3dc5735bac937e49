"""Words counted page by page, and topics of pages with two vocabularies."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corpuslens.operators import topics
from corpuslens.operators.frequency import counts_within_rows
from corpuslens.operators.themes import words_by_leading_theme
from corpuslens.sources.pages import current_pages


def test_pages_of_two_vocabularies_get_two_topics(spark):
    rows = [("d", page, f"{'ab'[page % 2]}{(page + 3 * i) % 40}", 5) for page in range(60) for i in range(20)]
    counts = spark.createDataFrame(rows, "doc string, page int, word string, n long")
    vocab = topics.vocabulary(counts)
    pages = topics.page_terms(counts, vocab)
    beta = topics.fit_lda(pages, vocab.count())
    assert beta.shape == (2, vocab.count()) and np.allclose(beta.sum(axis=1), 1) and (beta > 0).all()
    found = {r["page"]: r["topic"] for r in topics.dominant_topic(topics.topic_shares(pages, beta)).collect()}
    assert len(found) == 60 and len({(page % 2, topic) for page, topic in found.items()}) == 2


def test_pages_are_read_once_for_all_iterations_of_the_fit(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    pages = spark.createDataFrame([([0, 1], [3, page]) for page in range(1, 251)], "terms array<int>, counts array<long>")
    topics.fit_lda(pages.mapInArrow(count, pages.schema), 2, max_iter=4)
    assert seen.value == 250


def test_words_are_counted_without_gathering_them_from_many_rows(spark):
    rows = [(1, ["b", "a", "b", "ab"]), (2, []), (3, None), (4, ["a"]), (4, ["c", "c", "c"])]
    counts = counts_within_rows(spark.createDataFrame(rows, "page int, words array<string>"), ["page"], F.col("words"))
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 1), (1, "ab", 1), (1, "b", 2), (4, "a", 1), (4, "c", 3)]
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()


def test_words_meet_the_leading_theme_of_their_page_without_being_sorted(spark):
    counts = spark.createDataFrame([("d", 1, "goal", 3), ("d", 1, "money", 1), ("d", 1, "x", 2), ("d", 2, "x", 5)],
                                   "doc string, page int, word string, n long")
    dictionary = spark.createDataFrame([("goal", "sport"), ("money", "trade")], "word string, category string")
    found = words_by_leading_theme(counts, dictionary, ["doc", "page"])
    assert {tuple(r) for r in found.collect()} == {("sport", "goal", "sport", 3), ("sport", "money", "trade", 1),
                                                   ("sport", "x", None, 2), (None, "x", None, 5)}
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()


def test_pages_with_long_work_are_spread_over_all_shuffle_partitions(spark):
    rows = spark.range(100).selectExpr("id page_uid", "concat('d', id % 7) doc", "int(id) page", "'a' text", "timestamp'2024-01-01' extracted_at")
    assert current_pages(rows, ["doc", "page", "text"], spread=True).rdd.getNumPartitions() == 8


def test_numbers_are_packed_in_the_fewest_bytes(spark):
    for numbers, width in [([], 1), ([0, 255], 1), ([256, 3], 2), ([65536], 4), ([2**32], 8)]:
        packed = topics.to_bytes(np.array(numbers, np.int64))
        assert len(packed) == width * len(numbers) + 1 and topics.from_bytes(packed).tolist() == numbers
