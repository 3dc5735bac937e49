"""Intervals around word contrasts: the pages are drawn again many times in one pass.

In every resample each page counts as often as a Poisson draw with mean 1 says.
The draws come from a hash of the page, so reruns agree and no page needs to know
of any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.session import materialize


def _resampled_counts(resamples: int):
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, str | None], np.ndarray] = {}
        for batch in batches:
            for seed, topic, total, terms in zip(batch["seed"], batch["topic"], batch["total"], batch["terms"]):
                drawn = np.random.default_rng(seed % 2**64).poisson(1.0, resamples)
                for term, n in [(None, total), *((t["term"], t["n"]) for t in terms)]:
                    if (topic, term) in sums:
                        sums[topic, term] += n * drawn
                    else:
                        sums[topic, term] = n * drawn
        if sums:
            topics, terms = zip(*sums)
            yield pd.DataFrame({"topic": topics, "term": terms, "counts": list(sums.values())})
    return add_up


def contrast_intervals(counts: DataFrame, min_beta: float = 0.001, resamples: int = 1000,
                       level: float = 0.95) -> DataFrame:
    """``term, log_ratio, low, high``: how much more topic 2 uses a term than topic 1.

    ``counts`` has ``doc, page, topic, word, n`` with topic 1 or 2.  Shares are
    smoothed by one occurrence per distinct word, as in the topic contrast; the
    ratio is a binary logarithm, and ``low`` and ``high`` hold the middle ``level`` of
    its values over all resamples.  Terms with a share over ``min_beta`` in either
    topic are returned.  Shares sum to 1, so these are fewer than 2 / ``min_beta``
    however large the corpus, which bounds what a task adds up.  An empty table
    gives no rows.
    """
    counts = materialize(counts, "page-topic-words")

    def per_topic(n: str) -> list:
        return [F.coalesce(F.sum(F.when(F.col("topic") == t, F.col(n))), F.lit(0)).alias(f"n{t}") for t in (1, 2)]

    words = materialize(counts.groupBy(F.col("word").alias("term")).agg(*per_topic("n")), "topic-words")
    sums = words.agg(F.count("*").alias("distinct"), F.sum("n1").alias("all1"), F.sum("n2").alias("all2"))
    distinct = sums.first()["distinct"]

    def share(t: int):
        return (F.col(f"n{t}") + 1) / (F.col(f"all{t}") + distinct)

    ratio = F.log2(share(2) / share(1))
    kept = materialize(words.crossJoin(F.broadcast(sums.drop("distinct")))  # one row
                       .where((share(1) > min_beta) | (share(2) > min_beta))
                       .select("term", ratio.alias("log_ratio")), "contrast-terms")

    term = F.when(F.col("log_ratio").isNotNull(), F.struct("term", "n"))
    pages = (counts.withColumnRenamed("word", "term").join(F.broadcast(kept), "term", "left")
             .groupBy("doc", "page", "topic").agg(F.sum("n").alias("total"), F.collect_list(term).alias("terms"))
             .select(F.xxhash64("doc", "page").alias("seed"), "topic", "total", "terms"))
    drawn = (pages.mapInPandas(_resampled_counts(resamples), "topic int, term string, counts array<bigint>")
             .select("topic", "term", F.posexplode("counts").alias("resample", "n"))
             .groupBy("term", "resample").agg(*per_topic("n")))
    drawn = materialize(drawn, "resampled-counts")
    totals = drawn.where("term is null").select("resample", F.col("n1").alias("all1"), F.col("n2").alias("all2"))
    tail = (1 - level) / 2
    intervals = (drawn.where("term is not null").join(F.broadcast(totals), "resample")  # one row per resample
                 .groupBy("term").agg(F.percentile(ratio, F.array(F.lit(tail), F.lit(1 - tail))).alias("ends")))
    return kept.join(intervals, "term").select("term", "log_ratio", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
