"""Misread words, phrases, search and score curves against plain versions on small inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from corpuslens.operators.curves import separation_curves
from corpuslens.operators.misread import misread_words
from corpuslens.operators.phrases import frequent_phrases
from corpuslens.operators.search import search, update_index


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def slip(word: str, make: random.Random) -> str:
    at, letter = make.randrange(len(word) + 1), make.choice("aeøn")
    return make.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]])


def test_misread_words_equal_a_comparison_of_all_words(spark):
    make = random.Random(3)
    common = ["".join(make.choice("aeøn") for _ in range(size)) for size in [3, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14, 25, 60] * 4]
    counts = {word: make.choice([20, 40, 400]) for word in common}
    for word in common * 6:
        wrong = slip(word, make)
        counts.setdefault(slip(wrong, make) if wrong and make.random() < 0.5 else wrong, make.choice([1, 2, 4, 5]))
    expected = {}
    for word, n in counts.items():
        near = [(edits, -m, other) for other, m in counts.items() if len(word) >= 4 and m >= 10 * n
                and 1 <= (edits := edit_distance(word, other)) <= (2 if len(word) >= 8 else 1)]
        if near:
            edits, less, meant = min(near, key=lambda x: (x[0], x[1], x[2].encode()))
            expected[word] = (meant, edits, n, -less)
    found = misread_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(expected) > 100 and {r[0]: tuple(r[1:]) for r in found} == expected
    assert len(found) == len(expected)


def test_phrases_of_any_length_equal_a_count_of_all(spark):
    make = random.Random(5)
    long = [f"w{i}" for i in range(12)]
    rows = [["a"] * 9, ["solo"], long, ["x", *long], [*long, "y"]] + [make.choices("abcd", k=make.randint(0, 12)) for _ in range(30)]
    counts = Counter(tuple(row[i:j]) for row in rows for i in range(len(row)) for j in range(i + 2, len(row) + 1))
    often = {phrase: n for phrase, n in counts.items() if n > 2}

    def within(part, whole):
        return len(part) < len(whole) and any(whole[i:i + len(part)] == part for i in range(len(whole)))

    expected = {(" ".join(p), len(p), n) for p, n in often.items() if not any(n == m and within(p, q) for q, m in often.items())}
    words = [(i, pos, word) for i, row in enumerate(rows) for pos, word in enumerate(row)]
    table = spark.createDataFrame(words, "line long, pos int, word string")
    assert {tuple(r) for r in frequent_phrases(table, "line", 2).collect()} == expected
    assert (" ".join(long), 12, 3) in expected
    assert frequent_phrases(table.limit(0), "line", 2).count() == 0
    assert frequent_phrases(table, "line", 10_000).count() == 0


def test_curves_rank_ties_by_half_and_have_no_area_without_both_sides(spark):
    make = random.Random(8)
    rows = [("m", make.randrange(20) / 20, make.random() < 0.3) for _ in range(300)] + [("one side", 0.5, True), ("one side", 0.1, True)]
    found = separation_curves(spark.createDataFrame(rows, "model string, score double, inside boolean"), ["model"]).collect()
    inside, outside = ([s for m, s, i in rows if m == "m" and i is side] for side in (True, False))
    area = sum((a > b) + (a == b) / 2 for a in inside for b in outside) / len(inside) / len(outside)
    curve = {r["threshold"]: r for r in found if r["model"] == "m"}
    assert curve.keys() == {*inside, *outside} and len(found) == len(curve) + 2
    for threshold, r in curve.items():
        assert r["true_positives"] == sum(s >= threshold for s in inside)
        assert r["false_positives"] == sum(s >= threshold for s in outside)
        assert math.isclose(r["area"], area)
    assert [r["area"] for r in found if r["model"] == "one side"] == [None, None]


def test_search_follows_updates_in_any_order(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame([(doc, page, f"{doc}{page}{day}", dt.datetime(2024, 1, day), text) for doc, page, day, text in rows],
                                     "doc string, page int, page_uid string, extracted_at timestamp, text string")

    index = str(tmp_path / "index")
    searches = spark.createDataFrame([("sport", "ball"), ("sport", "goal"), ("none", "missing")], "name string, word string")
    update_index(batch(), index)
    assert search(spark, index, searches, ["name"]).count() == 0
    update_index(batch(("a", 1, 2, "Ball ball rain"), ("a", 2, 2, "ball and rain"), ("b", 1, 2, "ball"), ("b", 2, 2, None)), index)
    # One page loses its word, one gets an older text that must not count, and one comes twice.
    update_index(batch(("a", 2, 3, "only rain now"), ("b", 1, 1, "goal goal goal"), ("a", 1, 2, "Ball ball rain")), index)
    found = {(r["doc"], r["page"]): r for r in search(spark, index, searches, ["name"]).collect()}
    assert found.keys() == {("a", 1), ("b", 1)}
    mean, rarity = 7 / 3, math.log(1 + 1.5 / 2.5)
    for (doc, _), n, length in ((("a", 1), 2, 3), (("b", 1), 1, 1)):
        score = rarity * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * length / mean))
        assert math.isclose(found[doc, 1]["score"], score)
