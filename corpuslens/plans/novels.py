"""Bigram, follower and word-graph jobs over the lines of novels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators import collocations, frequency, graph, phrases, sections, sentiment, tokens, word_rank
from corpuslens.operators.frequency import count_by
from corpuslens.operators.ordering import top_k_with_ties
from corpuslens.session import materialize
from corpuslens.sources.tables import read_table
from corpuslens.sources.word_lists import keyword_set, polarity_lexicon, stop_word_set

ANCHOR_LIST = "anchors_en"
DANISH_ANCHOR_LIST = "anchors_da"
FOCUS_BOOK = "Den lange vinter"
MIN_COUNT_EXCLUSIVE = 10


def line_pairs(spark: SparkSession, base_dir: str, keys: list[str], split: bool = False,
               book: str | None = None) -> DataFrame:
    """Adjacent word pairs of the distinct novel lines (of one ``book``); ``split`` re-splits them."""
    rows = read_table(spark, base_dir, "book_lines")
    lines = collocations.distinct_lines(rows if book is None else rows.where(F.col("book") == book))
    pairs = collocations.bigrams(lines.select("line_uid", "book", "text"), keys)
    return collocations.alnum_split(pairs) if split else pairs


def anchor_counts(spark: SparkSession, base_dir: str, by: list[str] | None = None,
                  book: str | None = None, anchor_list: str = ANCHOR_LIST) -> DataFrame:
    """Pair counts for anchor first words after the alphanumeric re-split."""
    pairs = line_pairs(spark, base_dir, ["book"], split=True, book=book)
    anchors = keyword_set(read_table(spark, base_dir, "keyword_lists"), anchor_list)
    return collocations.follower_counts(pairs, anchors, by)


def bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every adjacent word pair of each distinct line with its position."""
    return line_pairs(spark, base_dir, ["line_uid"])


def split_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacent word pairs re-split at characters that are not letters or digits."""
    return line_pairs(spark, base_dir, ["line_uid"], split=True)


def bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every adjacent word pair per book."""
    return count_by(line_pairs(spark, base_dir, ["book"]), ["book", "w1", "w2"])


def follower_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each word follows each anchor, over all books."""
    return anchor_counts(spark, base_dir)


def follower_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct anchors each following word follows."""
    return collocations.follower_spread(anchor_counts(spark, base_dir))


def shared_followers(spark: SparkSession, base_dir: str, a: str = "he", b: str = "she") -> DataFrame:
    """Words following both ``a`` and ``b``, with both counts."""
    pairs = line_pairs(spark, base_dir, ["book"], split=True).where(F.col("w1").isin(a, b))
    counts = count_by(pairs, ["w1", "w2"])
    return collocations.shared_followers(counts, a, b)


def shared_anchor_followers(spark: SparkSession, base_dir: str,
                            min_count_exclusive: int = MIN_COUNT_EXCLUSIVE) -> DataFrame:
    """Anchor followers that follow every anchor, then seen more than the bound."""
    anchors = keyword_set(read_table(spark, base_dir, "keyword_lists"), ANCHOR_LIST)
    n_anchors = anchors.count()
    counts = anchor_counts(spark, base_dir)
    shared = collocations.followers_of_every_anchor(counts, n_anchors)
    return shared.where(F.col("n") > min_count_exclusive)


def anchor_followers(spark: SparkSession, base_dir: str,
                     min_count_exclusive: int = MIN_COUNT_EXCLUSIVE) -> DataFrame:
    """Anchor followers seen more than the bound over all books."""
    return anchor_counts(spark, base_dir).where(F.col("n") > min_count_exclusive)


def danish_anchor_followers(spark: SparkSession, base_dir: str,
                            min_count_exclusive: int = MIN_COUNT_EXCLUSIVE) -> DataFrame:
    """The same frequent-follower table for the Danish anchor list."""
    counts = anchor_counts(spark, base_dir, anchor_list=DANISH_ANCHOR_LIST)
    return counts.where(F.col("n") > min_count_exclusive)


def exclusive_followers(spark: SparkSession, base_dir: str, book: str = FOCUS_BOOK,
                        k: int = 10) -> DataFrame:
    """In one book, the top ``k`` words per anchor that follow only that anchor."""
    return collocations.exclusive_followers(anchor_counts(spark, base_dir, book=book), k)


def remove_stop_followers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anchor follower counts without pairs whose following word is a stop word."""
    pairs = line_pairs(spark, base_dir, ["book"], split=True)
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    kept = tokens.remove_stopwords(pairs, stop, word_col="w2")
    anchors = keyword_set(read_table(spark, base_dir, "keyword_lists"), ANCHOR_LIST)
    return collocations.follower_counts(kept, anchors)


def word_graph_edges(spark: SparkSession, base_dir: str,
                     min_count_exclusive: int = MIN_COUNT_EXCLUSIVE) -> DataFrame:
    """Directed edges between adjacent words seen more than the bound."""
    counts = count_by(line_pairs(spark, base_dir, ["book"]), ["w1", "w2"])
    return graph.word_graph_edges(counts, min_count_exclusive)


def word_graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that start or end an edge of the frequent-pair graph."""
    return graph.word_graph_vertices(word_graph_edges(spark, base_dir))


def word_graph_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """The central words of the frequent-pair graph: where a walk along its edges most often comes by."""
    return word_rank.word_rank(word_graph_edges(spark, base_dir))


def novel_sentiment_by_chapter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per novel and chapter: positive, negative and net lexicon occurrences
    over the chapter's lines (chapters start at ``CHAPTER n`` heading lines)."""
    lines = collocations.distinct_lines(read_table(spark, base_dir, "book_lines")).select(
        "book", "line", "text")
    chapters = sections.label_chapters(lines)
    lexicon = polarity_lexicon(read_table(spark, base_dir, "polarity_words"))
    per_line = sentiment.page_polarity(lines.join(chapters, ["book", "line"]), lexicon,
                                       ["book", "line", "chapter", "heading"])
    return sentiment.document_sentiment(per_line, ["book", "chapter", "heading"])


def chapter_top_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per novel and chapter, the ``k`` most frequent words without stop words
    (ties kept); lines before a book's first chapter heading are left out."""
    lines = collocations.distinct_lines(read_table(spark, base_dir, "book_lines")).select(
        "book", "line", "text")
    chapters = sections.label_chapters(lines)
    toks = tokens.tokenize(lines.join(chapters, ["book", "line"]), ["book", "chapter", "heading"])
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    return frequency.top_words(tokens.remove_stopwords(toks.drop("pos"), stop), k,
                               by=["book", "chapter", "heading"])


def chapter_anchor_followers(spark: SparkSession, base_dir: str,
                             anchor_list: str = ANCHOR_LIST) -> DataFrame:
    """Per novel and chapter, how often each word follows each anchor word
    (pairs inside a line, re-split at non-alphanumeric characters as the other
    follower jobs do), to follow how the anchors' company changes through a
    book."""
    lines = collocations.distinct_lines(read_table(spark, base_dir, "book_lines")).select(
        "book", "line", "text")
    chapters = sections.label_chapters(lines)
    pairs = collocations.alnum_split(collocations.bigrams(
        lines.join(chapters, ["book", "line"]), ["book", "chapter", "heading"]))
    anchors = keyword_set(read_table(spark, base_dir, "keyword_lists"), anchor_list)
    return collocations.follower_counts(pairs, anchors, by=["book", "chapter", "heading"])


def chapter_word_contrast(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per novel and chapter, the ``k`` words (stop words removed) most
    over-represented in the chapter compared with the rest of the book, ties
    kept; the (book, chapter, word) counts are written once and every total is
    derived from them."""
    lines = collocations.distinct_lines(read_table(spark, base_dir, "book_lines")).select(
        "book", "line", "text")
    chapters = sections.label_chapters(lines)
    toks = tokens.tokenize(lines.join(chapters, ["book", "line"]), ["book", "chapter", "heading"])
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    counts = materialize(frequency.word_counts(tokens.remove_stopwords(toks.drop("pos"), stop),
                                               ["book", "chapter", "heading"]),
                         "chapter_word_counts")
    scored = frequency.group_contrast(counts, ["book"], ["chapter", "heading"])
    return top_k_with_ties(scored, k, "ratio", ["book", "chapter", "heading"]).select(
        "book", "chapter", "heading", "word", "n", "n_rest", "log_ratio", "rank")


def frequent_phrases(spark: SparkSession, base_dir: str,
                     min_count_exclusive: int = MIN_COUNT_EXCLUSIVE) -> DataFrame:
    """Phrases of any length seen more than the bound, without those that only occur inside one longer phrase."""
    lines = collocations.distinct_lines(read_table(spark, base_dir, "book_lines").select("line_uid", "text"))
    return phrases.frequent_phrases(tokens.tokenize(lines, ["line_uid"]), "line_uid", min_count_exclusive)
