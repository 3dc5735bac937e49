"""Topic models: document-term counts, vocabularies, topic-term tables.

A document is one page.  The vocabulary is numbered by frequency with a
distributed global ordinal; the LDA fit is an expectation-maximisation over
arrays of term numbers, one row per document.  The topic-term matrix (topics x
vocabulary) goes through the driver to every task in each iteration, so the
vocabulary size is the one quantity of this module that reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.operators.frequency import count_by
from corpuslens.operators.ordering import global_ordinal, top_k_with_ties
from corpuslens.session import materialize

DOC_KEY = ["doc", "page"]
DOC_PRIOR, TERM_PRIOR = 50.0, 0.1  # occurrences that a document has in all topics, and a topic of each term, beforehand
SHARE_STEPS = 5  # times that a document's topic shares are refined in an iteration
DOCS_AT_ONCE = 100
PACKED = ["terms", "counts", "starts"]


def document_term_counts(tokens: DataFrame, doc_key: list[str] | None = None) -> DataFrame:
    """Occurrences of each word in each document: ``doc_key, word, n``."""
    return count_by(tokens, [*(doc_key or DOC_KEY), "word"])


def vocabulary(counts: DataFrame) -> DataFrame:
    """``term_id, word, total``: all words, ordered by total occurrences
    descending, then word (binary); ``term_id`` is the 0-based position."""
    totals = counts.groupBy("word").agg(F.sum("n").alias("total"))
    ordered = totals.withColumn("_neg_total", -F.col("total"))
    numbered = global_ordinal(ordered, ["_neg_total", "word"], out="_ord")
    return numbered.select((F.col("_ord") - 1).cast("int").alias("term_id"), "word", "total")


def document_term_matrix(counts: DataFrame, vocab: DataFrame,
                         doc_key: list[str] | None = None) -> DataFrame:
    """Sparse matrix in long form: ``doc_key, term_id, word, n`` with n > 0."""
    key = doc_key or DOC_KEY
    return (counts.join(vocab.select("term_id", "word"), "word")
                  .select(*key, "term_id", "word", "n"))


def smoothed_beta(tokens: DataFrame, topic_of, n_topics: int = 2) -> DataFrame:
    """Topic-term table from labelled documents, in wide form.

    ``topic_of`` maps a token row to a topic number 1..n_topics (null drops the
    row).  beta(t, w) = (n(t, w) + 1) / (n(t) + V), with V the distinct words
    of all labelled tokens, for every topic and every word.  One grouped pass
    gives every word's count per topic (zeros included), so the full grid needs
    no join.  Columns: ``term, topic1 .. topicN``.
    """
    labelled = tokens.withColumn("_topic", topic_of).where(F.col("_topic").isNotNull())
    # Written once: the totals below and the returned table both read it, so
    # the pages are tokenized once.
    per_word = materialize(labelled.groupBy(F.col("word").alias("term")).agg(
        *[F.count_if(F.col("_topic") == t).alias(f"_n{t}") for t in range(1, n_topics + 1)]),
        "topic_word_counts")
    sums = per_word.agg(F.count(F.lit(1)).alias("v"),
                        *[F.sum(f"_n{t}").alias(f"s{t}") for t in range(1, n_topics + 1)]).first()
    v = sums["v"]
    cols = [((F.col(f"_n{t}") + 1) / F.lit(float((sums[f"s{t}"] or 0) + v))).alias(f"topic{t}")
            for t in range(1, n_topics + 1)]
    return per_word.select("term", *cols)


def beta_long(wide: DataFrame, n_topics: int = 2) -> DataFrame:
    """Wide topic columns to ``topic, term, beta`` rows."""
    pairs = F.array(*[F.struct(F.lit(t).alias("topic"), F.col(f"topic{t}").alias("beta"))
                      for t in range(1, n_topics + 1)])
    return (wide.select("term", F.inline(pairs))
                .select(F.col("topic").cast("int"), "term", "beta"))


def pivot_topics(beta: DataFrame, n_topics: int = 2) -> DataFrame:
    """``topic, term, beta`` rows to one row per term with a column per topic."""
    wide = beta.groupBy("term").pivot("topic", list(range(1, n_topics + 1))).agg(F.first("beta"))
    return wide.select("term", *[F.col(str(t)).alias(f"topic{t}") for t in range(1, n_topics + 1)])


def top_topic_terms(beta: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-probability terms of each topic, ties kept."""
    return top_k_with_ties(beta, k, "beta", ["topic"])


def topic_contrast(wide: DataFrame, a: int = 1, b: int = 2, min_beta: float = 0.001,
                   k: int = 30) -> DataFrame:
    """Terms that most separate topic ``b`` from topic ``a``.

    Terms with beta above ``min_beta`` in either topic; log_ratio =
    log2(beta_b / beta_a) (null when a beta is zero, and such terms are
    dropped); direction = log_ratio > 0; the top ``k`` by |log_ratio| per
    direction, ties kept (equal ratios of different counts may differ in the last bits).
    """
    ta, tb = F.col(f"topic{a}"), F.col(f"topic{b}")
    kept = wide.where((ta > min_beta) | (tb > min_beta))
    ratio = F.when((ta > 0) & (tb > 0), F.log2(tb / ta))
    scored = (kept.withColumn("log_ratio", ratio).where(F.col("log_ratio").isNotNull())
                  .withColumn("direction", F.col("log_ratio") > 0)
                  .withColumn("_abs", F.round(F.abs("log_ratio"), 9)))
    top = top_k_with_ties(scored, k, "_abs", ["direction"], rank_col="_rank")
    return top.select("term", f"topic{a}", f"topic{b}", "log_ratio", "direction")


def page_terms(counts: DataFrame, vocab: DataFrame, doc_key: list[str] | None = None) -> DataFrame:
    """``doc_key, terms, counts``: the term numbers of each document and how often it has them."""
    key = doc_key or DOC_KEY
    return (document_term_matrix(counts, vocab, key).groupBy(*key).agg(F.collect_list(F.struct("term_id", "n")).alias("_terms"))
            .select(*key, F.col("_terms.term_id").alias("terms"), F.col("_terms.n").alias("counts")))


def _topic_counts(terms: np.ndarray, counts: np.ndarray, starts: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's topic shares under the term shares ``beta``, and per topic and entry
    the expected occurrences divided by the term's share.

    The entries of document i begin at ``starts[i]``.
    """
    lengths, counts = np.diff(starts, append=len(terms)), counts.astype(np.float64)
    likely = [topic.take(terms) for topic in beta]
    shares, product = np.full((len(beta), len(starts)), 1 / len(beta)), np.empty(len(terms))
    for _ in range(SHARE_STEPS):
        spread = [np.repeat(topic, lengths) for topic in shares]
        weight = spread[0] * likely[0]
        for share, chance in zip(spread[1:], likely[1:]):
            weight += np.multiply(share, chance, out=product)
        np.divide(counts, weight, out=weight)
        shares *= [np.add.reduceat(np.multiply(weight, chance, out=product), starts) for chance in likely]
        shares += DOC_PRIOR / len(beta)
        shares /= shares.sum(axis=0)
    return shares, np.multiply(spread, weight)


def _flat(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of a batch with their terms, counts and the first entry of each document."""
    for first in range(0, len(batch), DOCS_AT_ONCE):
        part = batch.slice(first, DOCS_AT_ONCE)
        terms, counts = part["terms"], part["counts"]
        starts = terms.value_lengths().to_numpy().cumsum()
        yield part, terms.flatten().to_numpy(), counts.flatten().to_numpy(), np.concatenate([[0], starts[:-1]])


def to_bytes(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 in the narrowest type that holds them all, then the bytes that each takes."""
    narrow = numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
    return narrow.tobytes() + bytes([narrow.itemsize])


def from_bytes(data: bytes | pa.Buffer) -> np.ndarray:
    """The numbers of :func:`to_bytes`."""
    width = memoryview(data)[-1]
    return np.frombuffer(data, f"u{width}", (len(data) - 1) // width).astype(np.int64)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part of a batch, its terms, counts and starts as bytes, which Spark hands on without looking at each number."""
    for batch in batches:
        for _, *arrays in _flat(batch):
            yield pa.RecordBatch.from_arrays([pa.array([to_bytes(a)]) for a in arrays], PACKED)


def fit_lda(docs: DataFrame, n_terms: int, k: int = 2, seed: int = 1234, max_iter: int = 50) -> np.ndarray:
    """Share of each term in each topic (``k`` x ``n_terms``), fitted by expectation-maximisation.

    ``docs`` is the table of :func:`page_terms`.  Every document takes part in every
    iteration: tasks work out the topics of its words, and Spark adds them up per
    term.  The topics part slowly at first, so all iterations are run.  The documents
    are dealt out evenly and kept on the executors' disks for all iterations.
    """
    spark = docs.sparkSession
    beta = np.random.default_rng(seed).gamma(100, 0.01, (k, n_terms))
    beta /= beta.sum(axis=1, keepdims=True)
    parts = (docs.select("terms", "counts").mapInArrow(_packed, ", ".join(f"{c} binary" for c in PACKED))
             .repartition(3 * spark.sparkContext.defaultParallelism).persist(StorageLevel.DISK_ONLY))
    topics = [f"n{t}" for t in range(k)]
    for _ in range(max_iter if n_terms else 0):
        shared = spark.sparkContext.broadcast(beta)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(shared.value)
            for batch in batches:
                for part in zip(*batch.columns):
                    terms, counts, starts = (from_bytes(a.as_buffer()) for a in part)
                    for topic, values in enumerate(_topic_counts(terms, counts, starts, shared.value)[1]):
                        sums[topic] += np.bincount(terms, values, n_terms)
            sums *= shared.value
            used = np.flatnonzero(sums.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[:, used])], ["term_id", *topics])

        # Dealt out by term first: a task has each term once, so it has nothing to add up before.
        found = (parts.mapInArrow(expect, ", ".join(["term_id long", *(f"{t} double" for t in topics)]))
                 .repartition(spark.sparkContext.defaultParallelism, "term_id")
                 .groupBy("term_id").agg(*[F.sum(t).alias(t) for t in topics]).toArrow())
        beta = np.full_like(beta, TERM_PRIOR)
        beta[:, found["term_id"].to_numpy()] += [found[t].to_numpy() for t in topics]
        beta /= beta.sum(axis=1, keepdims=True)
        shared.destroy()
    parts.unpersist()
    return beta


def topic_shares(docs: DataFrame, beta: np.ndarray, doc_key: list[str] | None = None) -> DataFrame:
    """``doc_key, topic_shares``: the share of each topic in every document, as a vector."""
    key = doc_key or DOC_KEY
    shared = docs.sparkSession.sparkContext.broadcast(beta)

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, terms, counts, starts in _flat(batch):
                shares = _topic_counts(terms, counts, starts, shared.value)[0]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in key), pa.array(list(shares.T))], [*key, "topic_shares"])

    schema = T.StructType([*docs.select(*key).schema, T.StructField("topic_shares", T.ArrayType(T.DoubleType()))])
    return docs.mapInArrow(share, schema).withColumn("topic_shares", array_to_vector("topic_shares"))


def lda_beta(beta: np.ndarray, vocab: DataFrame) -> DataFrame:
    """``topic, term, beta`` for every topic (1-based) and vocabulary word."""
    k, n_terms = beta.shape
    shares = vocab.sparkSession.createDataFrame(
        pd.DataFrame({"term_id": np.arange(n_terms, dtype=np.int32), **{f"topic{t + 1}": beta[t] for t in range(k)}}),
        ", ".join(["term_id int", *(f"topic{t + 1} double" for t in range(k))]))
    return beta_long(vocab.select("term_id", F.col("word").alias("term")).join(shares, "term_id"), k)


def dominant_topic(shares: DataFrame, doc_key: list[str] | None = None) -> DataFrame:
    """Per document, the 1-based topic with the largest share."""
    key = doc_key or DOC_KEY
    arr = F.col("_arr")
    return (shares.withColumn("_arr", vector_to_array("topic_shares"))
                  .select(*key, (F.array_position(arr, F.array_max(arr))).cast("int").alias("topic")))


def topic_shares_long(shares: DataFrame, doc_key: list[str] | None = None) -> DataFrame:
    """``doc_key, topic, share, dominant``: one row per document and topic.

    Topics are 1-based; ``dominant`` marks the topic with the largest share
    (the first such topic on a tie), so every document has exactly one.
    """
    key = doc_key or DOC_KEY
    arr = F.col("_arr")
    return (shares.select(*key, vector_to_array("topic_shares").alias("_arr"))
                  .select(*key, F.array_position(arr, F.array_max(arr)).cast("int").alias("_top"),
                          F.posexplode(arr).alias("_pos", "share"))
                  .select(*key, (F.col("_pos") + 1).cast("int").alias("topic"), "share",
                          ((F.col("_pos") + 1) == F.col("_top")).alias("dominant")))


def topic_mix(shares_long: DataFrame, group: list[str]) -> DataFrame:
    """``group, topic, share, pages``: the mean share of each topic over the
    documents (pages) of every group, and how many documents were averaged.

    Takes the long page-topic table of :func:`topic_shares_long`; a partial
    aggregate, so a group with very many pages still shuffles one row per
    topic and partition.
    """
    return (shares_long.groupBy(*group, "topic")
                       .agg(F.avg("share").alias("share"), F.count(F.lit(1)).alias("pages")))
