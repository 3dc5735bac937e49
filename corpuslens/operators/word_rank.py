"""Central words of a directed word graph: PageRank over weighted edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.session import materialize, release

ROUNDS_PER_TABLE = 4  # rounds planned together; their result is written before the next ones


def word_rank(edges: DataFrame, follow: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``word, score`` of every word on an edge ``src, dst, n``; scores sum to 1.

    With chance ``follow`` a walk leaves a word by an edge, chosen in proportion
    to ``n``; otherwise, and always where no edge leaves, it jumps to any word.
    Every score is within the relative ``tolerance`` of the exact one.  An empty
    graph gives no rows.

    As jumps favour no word, scores are proportional to the visits ``v = own + T v``:
    a word's own ones and those that edges bring, a join and a sum.  If a round
    changes no word by more than a part ``e`` of its own visits, no word is further
    than a part ``e`` of its exact visits from these, since the exact visits are
    what ``own`` alone adds up to; that ends the rounds.  Between tables each word
    is moved on as if its changes kept shrinking at their present rate.
    """
    edges = materialize(edges, "word-edges")
    totals = edges.groupBy("src").agg(F.sum("n").alias("total"))
    links = edges.join(totals, "src").select("src", "dst", (follow * F.col("n") / F.col("total")).alias("share"))
    # What a word brings itself is solved for beforehand.
    itself = F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("share"))), F.lit(0.0))
    words = materialize(links.select("src", "dst", "share", F.explode(F.array_distinct(F.array("src", "dst"))).alias("word")).groupBy("word")
                        .agg((1 / (1 - itself)).alias("own")), "graph-words")
    steps = materialize(links.where("src <> dst").join(words.withColumnRenamed("word", "dst"), "dst")
                        .select("src", "dst", (F.col("share") * F.col("own")).alias("share")), "word-steps")

    def bring(visits: DataFrame) -> DataFrame:
        brought = steps.join(visits, steps["src"] == visits["word"]).select("dst", F.col("share") * F.col("visits"))
        return words.union(brought).groupBy("word").agg(F.sum("own").alias("visits"))

    start, error = words.select("word", F.col("own").alias("visits")), 1.0
    tables = [edges, words, steps]
    while error > tolerance / 2:  # the other half is for the sum that scales the scores
        rounds = [start]
        for _ in range(ROUNDS_PER_TABLE):
            rounds.append(bring(rounds[-1]))
        change, earlier = F.col("visits") - F.col("before"), F.col("before") - F.col("first")
        rate = F.try_divide(change, earlier)
        further = F.when((rate > 0) & (rate < follow), change * rate / (1 - rate)).otherwise(0.0)
        table = materialize(rounds[-1].join(rounds[-2].withColumnRenamed("visits", "before"), "word")
                            .join(rounds[-3].withColumnRenamed("visits", "first"), "word").join(words, "word")
                            .select("word", "visits", further.alias("further"), (F.abs(change) / F.col("own")).alias("error")), "word-visits")
        tables.append(table)
        error = table.agg(F.coalesce(F.max("error"), F.lit(0.0))).first()[0]
        start = table.select("word", (F.col("visits") + F.col("further")).alias("visits"))
    for done in tables[:-1]:
        release(done)
    total = table.agg(F.sum("visits").alias("total"))
    return table.crossJoin(F.broadcast(total)).select("word", (F.col("visits") / F.col("total")).alias("score"))
