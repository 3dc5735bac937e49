"""Topic-model jobs over report pages (a document is one current page)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators import resampling, tokens, topics
from corpuslens.plans.report_words import page_tokens, page_word_counts
from corpuslens.session import materialize, scratch_path
from corpuslens.sources.tables import read_table
from corpuslens.sources.word_lists import stop_word_set

TOPIC_STOP_LIST = ("en",)
N_TOPICS = 2
SEED = 1234


def topic_tokens(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Tokens without English stop words and without words containing a digit."""
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"), TOPIC_STOP_LIST)
    return tokens.drop_digit_words(tokens.remove_stopwords(page_tokens(spark, base_dir, extra), stop))


def document_term_counts(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Occurrences of each cleaned word on each page."""
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"), TOPIC_STOP_LIST)
    return tokens.drop_digit_words(tokens.remove_stopwords(page_word_counts(spark, base_dir, extra), stop))


def document_term_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse page-by-term counts with the vocabulary numbered by frequency.

    The page-word counts are written once to the shared checkpoint folder;
    the vocabulary numbering and the matrix both read them, so the pages are
    tokenized once.
    """
    counts = materialize(document_term_counts(spark, base_dir), "document_term_counts")
    return topics.document_term_matrix(counts, topics.vocabulary(counts))


def _language_topic():
    return F.when(F.col("lang") == "da", F.lit(1)).when(F.col("lang") == "en", F.lit(2))


def language_beta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed topic-term table with topic 1 = Danish pages, topic 2 = English."""
    return topics.smoothed_beta(topic_tokens(spark, base_dir, ["lang"]), _language_topic(), N_TOPICS)


def pivot_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per term with its probability in each topic."""
    return topics.pivot_topics(topics.beta_long(language_beta(spark, base_dir)))


def top_topic_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-probability terms of each topic."""
    return topics.top_topic_terms(topics.beta_long(language_beta(spark, base_dir)), k)


def topic_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms separating topic 2 from topic 1 by log ratio, top 30 per direction."""
    return topics.topic_contrast(language_beta(spark, base_dir))


def topic_contrast_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log ratio of every frequent term between English and Danish pages, with a 95% interval over resampled pages."""
    labelled = document_term_counts(spark, base_dir, ["lang"]).withColumn("topic", _language_topic()).where("topic is not null")
    return resampling.contrast_intervals(labelled.drop("lang"))


def _fit(counts: DataFrame, out: str) -> DataFrame:
    spark = counts.sparkSession
    vocab = materialize(topics.vocabulary(counts), "vocabulary")
    pages = materialize(topics.page_terms(counts, vocab), "page-terms")
    shares = topics.fit_lda(pages, vocab.count(), k=N_TOPICS, seed=SEED)
    topics.topic_shares(pages, shares).write.mode("errorifexists").parquet(f"{out}/page_topic_shares")
    topics.lda_beta(shares, vocab).write.mode("errorifexists").parquet(f"{out}/topic_terms")
    return spark.read.parquet(f"{out}/topic_terms")


def fit_topics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two-topic LDA over all pages: every term's probability per topic.

    Writes ``page_topic_shares`` and ``topic_terms`` under ``out_dir``.
    """
    out = out_dir or scratch_path(spark, "fit_topics")
    return _fit(materialize(document_term_counts(spark, base_dir), "document_term_counts"), out)


def topic_model_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole topic job: document-term table, LDA fit, top terms and contrast.

    Writes ``document_terms``, ``page_topic_shares``, ``topic_terms`` and
    ``topic_contrast`` under ``out_dir``; returns the top 10 terms per topic.
    """
    out = out_dir or scratch_path(spark, "topic_model_report")
    document_term_counts(spark, base_dir).write.mode("errorifexists").parquet(f"{out}/document_terms")
    beta = _fit(spark.read.parquet(f"{out}/document_terms"), out)
    topics.topic_contrast(topics.pivot_topics(beta, N_TOPICS)) \
          .write.mode("errorifexists").parquet(f"{out}/topic_contrast")
    return topics.top_topic_terms(beta, 10)


def document_topic_shares(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per page, each fitted topic's share and whether it is the page's dominant topic.

    Fits the two-topic LDA as ``fit_topics`` does (writing its tables under
    ``out_dir``) and returns the page-topic table in long form; pages without
    a surviving word have no row.
    """
    out = out_dir or scratch_path(spark, "document_topic_shares")
    _fit(materialize(document_term_counts(spark, base_dir), "document_term_counts"), out)
    return topics.topic_shares_long(spark.read.parquet(f"{out}/page_topic_shares"))


def report_topic_mix(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per report, the mean share of each fitted topic over its pages (pages
    without a surviving word are not averaged), to compare reports by the
    language or subject their pages lean to.

    Fits the two-topic LDA as ``fit_topics`` does, writing its tables under
    ``out_dir``.
    """
    out = out_dir or scratch_path(spark, "report_topic_mix")
    _fit(materialize(document_term_counts(spark, base_dir), "document_term_counts"), out)
    shares = topics.topic_shares_long(spark.read.parquet(f"{out}/page_topic_shares"))
    return topics.topic_mix(shares, ["doc"])
