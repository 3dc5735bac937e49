"""Small exact cases built in the test: tokens, themes and ties, followers,
sections, topic contrast, metrics and image resizing."""

from __future__ import annotations

import math

import numpy as np

import pytest
from pyspark.sql import functions as F

from corpuslens.functions import convolution
from corpuslens.operators import (collocations, frequency, images, metrics, sections, sentiment,
                                  themes, tokens, topics)
from corpuslens.operators.ordering import fill_down, global_ordinal, group_ordinal, running_total
from corpuslens.sources import documents
from corpuslens.sources.pages import current_pages
from corpuslens.sources.tables import read_csv_table, read_word_file
from corpuslens.sources.word_lists import polarity_lexicon, stop_word_set, theme_dictionary


def words_of(spark, text):
    df = spark.createDataFrame([("d", 1, text)], "doc string, page int, text string")
    return [r.word for r in tokens.tokenize(df, ["doc", "page"]).orderBy("pos").collect()]


def test_tokens_keep_letters_marks_numbers_and_dotted_names(spark):
    assert words_of(spark, "Strandby SÆSON café") == ["strandby", "sæson", "café"]
    assert words_of(spark, "edu.example.dk s23a 3.14 1,000 a_b x-ray") == [
        "edu.example.dk", "s23a", "3.14", "1,000", "a_b", "x", "ray"]
    assert words_of(spark, "") == []
    assert words_of(spark, None) == []


def test_tokenizer_survives_very_long_letter_digit_runs(spark):
    run = "ab1" * 40_000
    assert words_of(spark, run) == [run]


def test_alphabet_and_digit_tests(spark):
    df = spark.createDataFrame([(w,) for w in ["café", "3.14", "a_b", "sæson", "x٣"]], "word string")
    kept = {r.word for r in tokens.keep_danish_words(df).collect()}
    assert kept == {"sæson"}
    no_digits = {r.word for r in tokens.drop_digit_words(df).collect()}
    assert no_digits == {"café", "a_b", "sæson"}


def test_first_theme_wins_and_ties_are_kept(spark):
    pages = spark.createDataFrame([
        ("d", 1, "Data og DATA, mål og ansvar."),
        ("d", 2, "Mål: xG model; café 3.14 ansvar lov"),
        ("d", 3, ""),
        ("d", 4, None),
    ], "doc string, page int, text string")
    stop = stop_word_set(spark.createDataFrame([("og", "x"), (" OG ", "x")], "word string, list_name string"))
    dictionary = theme_dictionary(spark.createDataFrame([
        ("t", "sport", 1, "mål"), ("t", "stats", 2, "data"), ("t", "stats", 2, "xg"),
        ("t", "stats", 2, "model"), ("t", "ethics", 3, "ansvar"), ("t", "law", 4, "ansvar"),
        ("t", "law", 4, "lov")], "dictionary string, category string, priority int, word string"))
    toks = tokens.clean_words(tokens.tokenize(pages, ["doc", "page"]), stop)
    top = themes.top_words_by_theme(themes.tagged_word_counts(toks, dictionary), k=2)
    got = {(r.category, r.word, r.n, r.rank) for r in top.collect()}
    assert got == {("sport", "mål", 2, 1), ("stats", "data", 2, 1), ("stats", "model", 1, 2),
                   ("stats", "xg", 1, 2), ("ethics", "ansvar", 2, 1), ("law", "lov", 1, 1)}


def test_current_pages_pick_newest_and_collapse_copies(spark):
    rows = [
        (1, "a", 1, "old", "da", "2024-01-01 00:00:00"),
        (2, "a", 1, "new", "da", "2024-02-01 00:00:00"),
        (2, "a", 1, "new", "da", "2024-02-01 00:00:00"),
        (3, "a", 1, "tie", "da", "2024-02-01 00:00:00"),
        (4, "a", None, "lost", "da", "2024-03-01 00:00:00"),
    ]
    df = (spark.createDataFrame(rows, "page_uid long, doc string, page int, text string, "
                                      "lang string, ts string")
               .withColumn("extracted_at", F.to_timestamp("ts")).drop("ts"))
    cur = current_pages(df).collect()
    assert [(r.page_uid, r.text) for r in cur] == [(3, "tie")]


def as_set(df):
    return {(r.w1, r.w2, r.n) for r in df.collect()}


def test_followers_split_modes(spark):
    lines = spark.createDataFrame([
        (1, "b", "He ran. She ran; he sat"), (2, "b", "She's here"), (3, "b", "he"),
        (4, "b", "left, she didn't")], "line_uid long, book string, text string")
    anchors = spark.createDataFrame([("he",), ("she",)], "word string")
    pairs = collocations.bigrams(lines, ["book"])
    token_mode = collocations.follower_counts(pairs, anchors)
    alnum_mode = collocations.follower_counts(collocations.alnum_split(pairs), anchors)
    assert as_set(token_mode) == {("he", "ran", 1), ("he", "sat", 1), ("she", "ran", 1),
                                  ("she", "didn't", 1)}
    assert as_set(alnum_mode) == {("he", "ran", 1), ("he", "sat", 1), ("she", "ran", 1),
                                  ("she", "s", 1), ("she", "didn", 1)}
    assert ("he", "left") not in {(w1, w2) for w1, w2, _ in as_set(token_mode)}


def test_sections_follow_contents_titles(spark):
    pages = spark.createDataFrame([
        ("r", 1, "cover"),
        ("r", 2, "INDHOLD\n  North\t\n\n South \n"),
        ("r", 3, "INDHOLD\n KAPITEL 1 dawn"),
        ("r", 4, "body"),
        ("r", 5, "INDHOLD  KAPITEL 2 dusk"),
        ("r", 6, "end"),
        ("r", 7, "INDHOLD\nKAPITEL 3"),
        ("plain", 1, "no contents here"),
    ], "doc string, page int, text string")
    got = {(r.doc, r.page): r.section for r in sections.label_sections(pages).collect()}
    assert got == {("r", 1): None, ("r", 2): None, ("r", 3): "North", ("r", 4): "North",
                   ("r", 5): "South", ("r", 6): "South", ("r", 7): None}


def test_split_lines_trims_tabs_cr_and_no_break_space(spark):
    pages = spark.createDataFrame([("d", 1, " a\t\r\n\n b \x0c\n  ")], "doc string, page int, text string")
    got = [(r.line_no, r.line) for r in sections.split_lines(pages, ["doc", "page"]).orderBy("line_no").collect()]
    assert got == [(1, "a"), (3, "b")]


def test_block_ordinals_and_fill_down_cross_blocks(spark):
    rows = [("big", p, "x" if p in (2, 9) else None) for p in range(1, 21)] + [("small", 5, None)]
    df = spark.createDataFrame(rows, "doc string, page int, v string")
    ords = {(r.doc, r.page): r.ordinal for r in group_ordinal(df, ["doc"], "page", block=3).collect()}
    assert ords[("big", 20)] == 20 and ords[("small", 5)] == 1
    filled = {(r.doc, r.page): r.f for r in fill_down(df, ["doc"], "page", "v", "f", block=3).collect()}
    assert filled[("big", 1)] is None and filled[("big", 8)] == "x" and filled[("big", 20)] == "x"
    assert filled[("small", 5)] is None


def test_running_total_crosses_blocks_and_skips_nulls(spark):
    rows = [("big", p, None if p % 5 == 0 else (p % 3) - 1) for p in range(-4, 23)]
    rows += [("small", 7, 4), ("lone", 1, None)]
    df = spark.createDataFrame(rows, "doc string, page int, v long")
    got = {(r.doc, r.page): r.t for r in running_total(df, ["doc"], "page", "v", "t", block=4).collect()}
    expected, acc = {}, {}
    for doc, page, v in sorted(rows):
        acc[doc] = acc.get(doc, 0) + (v or 0)
        expected[(doc, page)] = acc[doc]
    assert got == expected


def test_sentiment_curve_zero_fills_and_carries_the_score(spark):
    pages = spark.createDataFrame([("a", 1, "Good bad"), ("a", 2, None), ("a", 3, "good, both!"),
                                   ("b", 2, "bad other"), ("c", 9, "")],
                                  "doc string, page int, text string")
    lexicon = spark.createDataFrame([("good", "positive"), ("bad", "negative"),
                                     ("both", "positive"), ("both", "negative")],
                                    "word string, sentiment string")
    per_page = sentiment.page_polarity(pages, lexicon, ["doc", "page"])
    got = {(r.doc, r.page): (r.positive, r.negative, r.net, r.running_net)
           for r in sentiment.sentiment_curve(per_page).collect()}
    assert got == {("a", 1): (1, 1, 0, 0), ("a", 2): (0, 0, 0, 0), ("a", 3): (2, 1, 1, 1),
                   ("b", 2): (0, 1, -1, -1), ("c", 9): (0, 0, 0, 0)}


def test_global_ordinal_is_a_total_order(spark):
    df = spark.range(0, 500).select(F.col("id").alias("k"), (F.col("id") % 7).alias("g")).repartition(5)
    got = {r.k: r.ordinal for r in global_ordinal(df, ["g", "k"], partitions=4).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(range(500), key=lambda k: (k % 7, k)))}
    assert got == expected


def test_topic_contrast_strict_bound(spark):
    wide = spark.createDataFrame([("a", 0.5, 0.125), ("b", 0.125, 0.5), ("c", 0.374, 0.374),
                                  ("d", 0.001, 0.001)], "term string, topic1 double, topic2 double")
    got = {r.term: r.log_ratio for r in topics.topic_contrast(wide).collect()}
    assert got == {"a": -2.0, "b": 2.0, "c": 0.0}


def test_metrics_first_maximum_and_clipped_loss(spark):
    scored = spark.createDataFrame([
        ("m", 0, [0.7, 0.2, 0.1]), ("m", 1, [0.4, 0.4, 0.2]), ("m", 1, [0.1, 0.8, 0.1]),
        ("m", 2, [0.2, 0.5, 0.3])], "model string, label int, probability array<double>")
    ev = metrics.evaluate(scored, ["model"]).first()
    assert ev.accuracy == 0.5 and math.isclose(ev.loss, 0.675021, abs_tol=1e-6)
    grid = metrics.confusion_matrix(metrics.with_prediction(scored), spark.range(3).select(F.col("id").cast("int").alias("label")),
                                    ["model"]).collect()
    assert len(grid) == 9 and sum(r.n for r in grid) == 4
    assert {(r.label, r.prediction) for r in grid if r.n} == {(0, 0), (1, 0), (1, 1), (2, 1)}


def test_resize_reads_centre_of_source_cells(spark):
    df = spark.createDataFrame([(1, 4, 4, 1, [float(x) for x in range(16)])],
                               "image_id long, height int, width int, channels int, pixels array<float>")
    assert images.resize_nearest(df, 2, 2).first().pixels == [5.0, 7.0, 13.0, 15.0]


def test_holdout_is_a_position_cut(spark):
    train = spark.createDataFrame([(i,) for i in [9, 3, 7, 1, 5]], "image_id long")
    roles = {r.image_id: r.role for r in images.holdout_roles(train).collect()}
    assert roles == {1: "fit", 3: "fit", 5: "fit", 7: "fit", 9: "validation"}


def test_word_cloud_weight_is_relative_to_largest(spark):
    toks = spark.createDataFrame([(w,) for w in "a a a a b b c".split()], "word string")
    got = {r.word: (r.freq, r.weight) for r in frequency.word_cloud_weights(toks).collect()}
    assert got == {"a": (4, 1.0), "b": (2, 0.5)}


@pytest.mark.parametrize("k,expected", [(1, {"a"}), (2, {"a", "b", "c"})])
def test_top_k_keeps_ties(spark, k, expected):
    toks = spark.createDataFrame([(w,) for w in "a a a b b c c".split()], "word string")
    assert {r.word for r in frequency.top_words(toks, k).collect()} == expected


def test_pages_are_cut_at_form_feeds(spark):
    docs = spark.createDataFrame([("a", "one\ftwo\f"), ("b", "x\f\f"), ("c", "no break"),
                                  ("d", None), ("e", "\fafter blank")], "doc string, text string")
    got = sorted(tuple(r) for r in documents.split_pages(docs).collect())
    assert got == [("a", 1, "one"), ("a", 2, "two"), ("b", 1, "x"), ("b", 2, ""),
                   ("c", 1, "no break"), ("e", 1, ""), ("e", 2, "after blank")]


def test_text_and_binary_documents_read_into_pages(spark, tmp_path):
    # Made-up documents for the test: plain text files with form feeds.
    (tmp_path / "alpha.txt").write_text("first page\nline two\fsecond page\f", encoding="utf-8")
    (tmp_path / "beta.txt").write_text("only page", encoding="utf-8")
    (tmp_path / "skip.dat").write_text("not a document", encoding="utf-8")
    text_pages = sorted(tuple(r) for r in documents.read_text_pages(spark, str(tmp_path)).collect())
    assert text_pages == [("alpha.txt", 1, "first page\nline two"), ("alpha.txt", 2, "second page"),
                          ("beta.txt", 1, "only page")]

    def extractor(content: bytes) -> list[str]:
        return content.decode("utf-8").split("\f")

    binary_pages = documents.read_binary_pages(spark, str(tmp_path), extractor, glob="*.txt")
    assert sorted(tuple(r) for r in binary_pages.collect()) == [
        ("alpha.txt", 1, "first page\nline two"), ("alpha.txt", 2, "second page"),
        ("alpha.txt", 3, ""), ("beta.txt", 1, "only page")]


def test_tf_idf_scores_against_a_direct_computation(spark):
    counts_rows = [("a", "x", 3), ("a", "y", 1), ("b", "x", 1), ("b", "z", 4), ("c", "x", 2)]
    counts = spark.createDataFrame(counts_rows, "doc string, word string, n long")
    got = {(r.doc, r.word): (r.tf, r.idf, r.tf_idf) for r in frequency.tf_idf(counts, 3).collect()}
    totals = {"a": 4, "b": 5, "c": 2}
    docs_with = {"x": 3, "y": 1, "z": 1}
    for doc, word, n in counts_rows:
        tf, idf = n / totals[doc], math.log(3 / docs_with[word])
        assert got[(doc, word)] == pytest.approx((tf, idf, tf * idf))
    assert got[("a", "x")][2] == 0.0


def test_word_files_and_csv_lexicons_feed_the_normalisers(spark, tmp_path):
    # Made-up word list and lexicon for the test.
    (tmp_path / "stop.txt").write_text("og\n  I \n\nog\nDet \n", encoding="utf-8")
    (tmp_path / "lexicon.csv").write_text("word,sentiment\ngod,positive\nond,negative\nond,negative\n",
                                         encoding="utf-8")
    stop = stop_word_set(read_word_file(spark, str(tmp_path / "stop.txt"), "mine"))
    assert sorted(r.word for r in stop.collect()) == ["det", "i", "og"]
    lexicon = polarity_lexicon(read_csv_table(spark, str(tmp_path / "lexicon.csv"), "polarity_words"))
    assert sorted(tuple(r) for r in lexicon.collect()) == [("god", "positive"), ("ond", "negative")]


def test_group_contrast_against_a_direct_computation(spark):
    rows = [("d", "s1", "a", 3), ("d", "s1", "b", 1), ("d", "s2", "a", 1), ("d", "s2", "c", 2),
            ("e", "s1", "a", 5)]
    counts = spark.createDataFrame(rows, "doc string, section string, word string, n long")
    got = {(r.doc, r.section, r.word): r for r in
           frequency.group_contrast(counts, ["doc"], "section").collect()}
    for doc, section, word, n in rows:
        in_doc = [r for r in rows if r[0] == doc]
        n_doc = sum(r[3] for r in in_doc if r[2] == word)
        total_in = sum(r[3] for r in in_doc if r[1] == section)
        total_doc = sum(r[3] for r in in_doc)
        v = len({r[2] for r in in_doc})
        expected = (math.log2((n + 1) / (total_in + v))
                    - math.log2((n_doc - n + 1) / (total_doc - total_in + v)))
        r = got[(doc, section, word)]
        assert r.n_rest == n_doc - n and r.ratio == (n + 1) / (n_doc - n + 1)
        assert r.log_ratio == pytest.approx(expected)


def test_keyword_in_context_edges(spark):
    pages = spark.createDataFrame([("d", 1, "Mål a b c d mål"), ("d", 2, ""), ("d", 3, None),
                                   ("d", 4, "x y mål")], "doc string, page int, text string")
    keywords = spark.createDataFrame([("mål",), ("mål",), (None,)], "word string")
    got = sorted(tuple(r) for r in
                 collocations.keyword_in_context(pages, keywords, ["doc", "page"], width=3).collect())
    assert got == [("d", 1, 1, "mål", "", "a b c"), ("d", 1, 6, "mål", "b c d", ""),
                   ("d", 4, 3, "mål", "x y", "")]
    no_keywords = spark.createDataFrame([], "word string")
    assert collocations.keyword_in_context(pages, no_keywords, ["doc", "page"]).count() == 0


def test_theme_trend_counts_every_page_and_carries_shares(spark):
    pages = spark.createDataFrame([("d", 1, "Mål og data"), ("d", 2, ""), ("d", 3, None),
                                   ("d", 4, "og og"), ("d", 5, "data data lov")],
                                  "doc string, page int, text string")
    stop = stop_word_set(spark.createDataFrame([("og", "x")], "word string, list_name string"))
    theme_words = spark.createDataFrame([("t", "sport", 1, "mål"), ("t", "stats", 2, "data"),
                                         ("t", "empty", 3, "aldrig")],
                                        "dictionary string, category string, priority int, word string")
    cats = themes.theme_categories(theme_words, "t")
    per_page = themes.page_theme_counts(pages, stop, theme_dictionary(theme_words, "t"), cats,
                                        ["doc", "page"])
    got = {(r.page, r.category): (r.n, r.words, r.share, r.running_n, r.running_words, r.running_share)
           for r in themes.theme_trend(per_page).collect()}
    assert sorted(r.category for r in cats.collect()) == ["empty", "sport", "stats"] and len(got) == 15
    assert got[(1, "sport")] == (1, 2, 0.5, 1, 2, 0.5)
    assert got[(2, "stats")] == (0, 0, None, 1, 2, 0.5)
    assert got[(4, "sport")] == (0, 0, None, 1, 2, 0.5)
    assert got[(5, "stats")] == (2, 3, 2 / 3, 3, 5, 0.6)
    assert got[(5, "empty")] == (0, 3, 0.0, 0, 5, 0.0)
    only_other = theme_words.where("category = 'sport'").withColumn("category", F.lit("Andet"))
    no_themes = themes.theme_categories(only_other, "t")
    assert no_themes.count() == 0
    none = themes.page_theme_counts(pages, stop, theme_dictionary(only_other, "t"), no_themes, ["doc", "page"])
    assert themes.theme_trend(none).count() == 0


def test_chapters_start_at_heading_lines(spark):
    rows = [("b", 1, "Title page"), ("b", 2, "  CHAPTER 1 "), ("b", 3, "text"), ("b", 4, None),
            ("b", 5, "CHAPTER 2"), ("b", 6, "more CHAPTER 3 text"), ("b", 7, "CHAPTER 2"),
            ("c", 1, "no headings here")]
    lines = spark.createDataFrame(rows, "book string, line long, text string")
    got = {(r.book, r.line): (r.chapter, r.heading)
           for r in sections.label_chapters(lines).collect()}
    assert got == {("b", 2): (1, "CHAPTER 1"), ("b", 3): (1, "CHAPTER 1"), ("b", 4): (1, "CHAPTER 1"),
                   ("b", 5): (2, "CHAPTER 2"), ("b", 6): (2, "CHAPTER 2"), ("b", 7): (3, "CHAPTER 2")}


def test_a_shape_too_large_to_multiply_is_a_problem_row(spark):
    rows = [(1, 2**31 - 1, 2**31 - 1, 2**31 - 1, 0, [1.0]), (2, 1, 1, 1, 0, [1.0])]
    tensors = spark.createDataFrame(rows, "image_id long, height int, width int, channels int, label int, pixels array<float>")
    names = spark.createDataFrame([(0, "a")], "label int, class_name string")
    assert [tuple(r) for r in images.image_problems(tensors, names).collect()] == [(1, "shape")]


@pytest.mark.parametrize("side", [1, 5, 8, 9])
def test_features_of_tiny_images_are_finite(side):
    found = convolution.conv_pool_features(np.random.default_rng(1).random((2, side, side, 3)))
    assert found.shape == (2, convolution.feature_count(3)) and np.isfinite(found).all()


def test_long_keyword_lists_are_found_too(spark):
    pages = spark.createDataFrame([("d", 1, "w7 og w11999")], "doc string, page int, text string")
    keywords = spark.range(12_000).select(F.concat(F.lit("w"), "id").alias("word"))
    got = collocations.keyword_in_context(pages, keywords, ["doc", "page"]).collect()
    assert sorted((r.pos, r.keyword) for r in got) == [(1, "w7"), (3, "w11999")]


def test_lines_that_share_a_number_get_one_chapter(spark):
    lines = spark.createDataFrame([("b", 1, "CHAPTER 1"), ("b", 2, "x"), ("b", 2, "y")], "book string, line long, text string")
    labelled = lines.join(sections.label_chapters(lines), ["book", "line"])
    assert sorted(r.text for r in labelled.collect()) == ["CHAPTER 1", "x", "y"]


def test_equal_ratios_of_different_counts_tie(spark):
    rows = [("a", 2 / 30, 1 / 30), ("b", 6 / 30, 3 / 30), ("c", 3 / 30, 2 / 30)]
    wide = spark.createDataFrame(rows, "term string, topic1 double, topic2 double")
    assert sorted(r.term for r in topics.topic_contrast(wide, k=1).collect()) == ["a", "b"]
