"""Mixing sources to target weights by pivotal dependent rounding.

A source that must shrink or grow to its target gives each of its documents the
same fractional number of copies.  The whole part is certain; the fractions are
rounded in pairs: words move at random between two documents, keeping their sum,
until one of them is in or out entirely.  The other goes on to the next pair.
So every document has its fair chance, and the words taken from a source differ
from its target by at most half of the one document that is left in the end.

Pairs are formed inside small groups, whose remainders meet in groups again: a
reduction tree with a few levels at any number of documents.  Everything is
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 64  # documents that one array of the tree holds on average


def cycled_weights(sizes: DataFrame, source: str = "source") -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last."""
    order = Window.orderBy(F.col(source).asc_nulls_last())  # one row per source
    return sizes.select(source).distinct().withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def source_targets(sources: DataFrame, most_copies: int = 3) -> DataFrame:
    """Add ``target``: each source's share of all words by ``weight``.

    ``sources`` has one row per source, with ``source_size`` and ``weight``.  No
    target exceeds ``most_copies`` times its source; the excess goes to the
    others by weight.  All uncapped sources then get one number of words per unit
    of weight: the highest that any set of capped sources leaves to the rest.
    """
    cap = F.col("source_size") * most_copies
    everything = Window.partitionBy()
    order = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.sum(cap).over(everything) + F.sum(cap).over(order))
             / F.sum("weight").over(order))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(cap.cast("double"), F.col("level") * F.col("weight"))).drop("level"))


def _pair(state: Column, item: Column) -> Column:
    """Move words between the held document and the next until one is in or out."""
    held = state["held"]
    room, next_room = held["size"] - held["words"], item["size"] - item["words"]
    gain, loss = F.least(room, item["words"]), F.least(held["words"], next_room)
    chance = F.shiftrightunsigned(F.xxhash64(held["draw"], item["draw"]), 11) / F.lit(float(1 << 53))
    gains = chance * (gain + loss) < loss
    held_settles = F.when(gains, room <= item["words"]).otherwise(held["words"] <= next_room)
    both = held["words"] + item["words"]
    settled = F.when(held_settles, held.withField("words", F.when(gains, held["size"]).otherwise(0.0))).otherwise(
        item.withField("words", F.when(gains, F.lit(0.0)).otherwise(item["size"])))
    rest = F.when(held_settles, item.withField("words", F.when(gains, both - held["size"]).otherwise(both))).otherwise(
        held.withField("words", F.when(gains, both).otherwise(both - item["size"])))
    return F.struct(rest.alias("held"), F.concat(state["settled"], F.array(settled)).alias("settled"))


def _round_fractions(items: DataFrame) -> DataFrame:
    """Rows ``source, item`` with all fractions rounded: ``item.words`` is 0 or ``item.size``."""
    settled = None
    while True:
        groups = items.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / GROUP).alias("groups"))
        # the largest documents of a group settle first, so that the one left over is small
        lists = (items.join(groups, F.col("source").eqNullSafe(F.col("of")))
                 .groupBy("source", F.pmod(F.xxhash64("item.draw", "groups"), "groups").alias("group"))
                 .agg(F.sort_array(F.collect_list("item"), asc=False).alias("items")))
        first = F.struct(F.col("items")[0].alias("held"), F.slice("items", 1, 0).alias("settled"))
        level = materialize(lists.select("source", F.aggregate(F.expr("slice(items, 2, size(items))"), first, _pair).alias("state")),
                            "mixing-level")
        done = level.select("source", F.explode("state.settled").alias("item"))
        settled = done if settled is None else settled.unionByName(done)
        items = level.select("source", F.col("state.held").alias("item"))
        if not (items.groupBy("source").count().agg(F.max("count")).first()[0] or 0) > 1:
            break
    # one document is left per source: the nearer end
    kept = F.when(F.col("item.words") * 2 >= F.col("item.size"), F.col("item.size")).otherwise(0.0)
    return settled.unionByName(items.select("source", F.col("item").withField("words", kept).alias("item")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, key: str = "doc_id", text: str = "text",
                source: str = "source", most_copies: int = 3) -> DataFrame:
    """Choose how often each document enters a mix of the same total size.

    ``weights`` has one row per source: the source and its ``weight`` (default:
    ``cycled_weights``).  Sizes are words.  Returns one row per document: ``key``,
    ``size``, ``source``, ``source_size``, ``target`` (of its source), ``copies``
    and ``taken`` (words, repeats counted).  Choices follow from hashes of the
    keys, so that reruns agree.  A null source is a source like any other.
    Documents without words take no part: 0 copies, unless certain copies of
    their source include them.  Repeated rows are drawn one by one, other columns
    are ignored, and an empty table gives no rows.
    """
    sizes = materialize(
        docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                    F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .groupBy("key", "source", "size").agg(F.count("*").alias("copy"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copy")))), "mixing-sizes")
    weights = (cycled_weights(sizes) if weights is None else weights.withColumnRenamed(source, "source")).select(
        F.col("source").alias("of"), "weight")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(weights, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = materialize(source_targets(weighted, most_copies), "mixing-targets").withColumnRenamed("source", "of")

    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("certain", F.floor(rate)).withColumn("words", F.col("size") * (rate - F.floor(rate))))
    # what the result needs travels with a document through the tree
    item = F.struct(F.col("size").cast("double").alias("size"), "words", F.xxhash64("key", "copy").alias("draw"), "key",
                    "source_size", "target", "certain")
    open_rows = rows.where("words > 0").select("source", item.alias("item"))
    settled = _round_fractions(open_rows).select("source", "item.*")
    closed = rows.where("words = 0").select("source", item.alias("item")).select("source", "item.*")
    copies = F.col("certain") + F.when(F.col("words") > 0, 1).otherwise(0)
    return settled.unionByName(closed).select(
        F.col("key").alias(key), F.col("size").cast("long").alias("size"), F.col("source").alias(source), "source_size",
        "target", copies.cast("int").alias("copies"), (copies * F.col("size")).cast("long").alias("taken"))
