"""Word rank against a dense solution, similar documents and theme candidates against all pairs and small exact cases."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from corpuslens.operators.similarity import most_similar, tf_idf_vectors
from corpuslens.operators.themes import leading_theme_words
from corpuslens.operators.word_rank import word_rank


def dense_rank(edges, follow=0.85):
    words = sorted({w for src, dst, _ in edges for w in (src, dst)})
    at = {w: i for i, w in enumerate(words)}
    step = np.zeros((len(words), len(words)))
    for src, dst, n in edges:
        step[at[dst], at[src]] += n
    out = step.sum(axis=0)
    walk = np.where(out > 0, follow * step / np.where(out > 0, out, 1) + (1 - follow) / len(words), 1 / len(words))
    exact = np.linalg.solve(np.vstack([(np.eye(len(words)) - walk)[1:], np.ones(len(words))]), np.eye(len(words))[-1])
    return dict(zip(words, exact))


def graphs():
    make = random.Random(4)
    yield "dense", [(f"w{make.randrange(40)}", f"w{int(40 * make.random() ** 3)}", make.randint(11, 500)) for _ in range(200)]
    yield "loops, pairs and dead ends", [("a", "a", 600), ("a", "b", 11), ("c", "d", 20), ("d", "c", 20), ("e", "f", 12), ("g", "g", 50)]
    yield "ring", [(f"w{i}", f"w{(i + 1) % 15}", 20) for i in range(15)] + [("w3", "x", 11)]


@pytest.mark.parametrize("edges", [e for _, e in graphs()], ids=[name for name, _ in graphs()])
def test_word_rank_is_within_its_tolerance_of_the_exact_one(spark, edges):
    edges = [(*pair, n) for pair, n in {e[:2]: e[2] for e in edges}.items()]
    found = {r["word"]: r["score"] for r in word_rank(spark.createDataFrame(edges, "src string, dst string, n long")).collect()}
    exact = dense_rank(edges)
    assert found.keys() == exact.keys() and math.isclose(sum(found.values()), 1)
    assert all(math.isclose(found[w], exact[w], rel_tol=1e-4) for w in exact)


def test_word_rank_of_an_empty_graph(spark):
    assert word_rank(spark.createDataFrame([], "src string, dst string, n long")).count() == 0


def test_similar_documents_equal_a_comparison_of_all_pairs(spark):
    make = random.Random(6)
    docs = {f"d{i}": Counter(int(300 * make.random() ** 3) for _ in range(make.randint(1, 80))) for i in range(60)}
    docs |= {"copy": docs["d5"], "copy2": docs["d5"], "alone": Counter(["only here"])}
    spread = Counter(w for words in docs.values() for w in words)
    vectors = {}
    for doc, words in docs.items():
        vector = {w: n * math.log(len(docs) / spread[w]) for w, n in words.items()}
        length = math.sqrt(sum(x * x for x in vector.values()))
        vectors[doc] = {w: x / length for w, x in vector.items()}
    expected = {}
    for a, one in vectors.items():
        alike = {b: s for b, two in vectors.items() if b != a and (s := sum(x * two.get(w, 0) for w, x in one.items())) > 0}
        for b, s in alike.items():
            rank = 1 + sum(other * (1 - 1e-9) > s for other in alike.values())
            if rank <= 5:
                expected[a, b] = (rank, s)
    rows = [(doc, str(word), n) for doc, words in docs.items() for word, n in words.items()]
    found = most_similar(tf_idf_vectors(spark.createDataFrame(rows, "doc string, word string, n long"))).collect()
    assert {(r["doc"], r["other"]): r["rank"] for r in found} == {pair: rank for pair, (rank, _) in expected.items()}
    assert all(math.isclose(r["similarity"], expected[r["doc"], r["other"]][1], rel_tol=1e-9) for r in found)


def test_similar_documents_do_not_depend_on_the_blocks_compared(spark):
    make = random.Random(9)
    rows = [(f"d{i}", f"w{w}", n) for i in range(50) for w, n in Counter(int(90 * make.random() ** 2) for _ in range(30)).items()]
    vectors = tf_idf_vectors(spark.createDataFrame(rows, "doc string, word string, n long"))
    one, many = ({(r["doc"], r["other"]): (r["rank"], round(r["similarity"], 9)) for r in most_similar(vectors, 3, block).collect()}
                 for block in (50, 9))
    assert len(one) >= 150 and one == many


def test_a_tied_page_goes_to_the_first_theme_and_a_page_without_theme_to_none(spark):
    counts = [("d", 1, "ball", 2), ("d", 1, "law", 2), ("d", 1, "grass", 3), ("d", 2, "law", 1), ("d", 2, "court", 2),
              ("d", 3, "court", 1), ("d", 3, "rain", 4)]
    themes = [("ball", "sport"), ("law", "justice")]
    found = leading_theme_words(spark.createDataFrame(counts, "doc string, page int, word string, n long"),
                                spark.createDataFrame(themes, "word string, category string"), ["doc", "page"]).collect()
    # Both themed pages belong to "justice" and hold 10 of all 15 words; "court" is as frequent there as elsewhere.
    assert [(r["category"], r["word"], r["n"]) for r in found] == [("justice", "grass", 3)]
    assert math.isclose(found[0]["score"], 2 * 3 * math.log(3 / 2))
