"""Extendible hashing: shards that all fit a byte limit.

A row belongs to the shard named by the leading bits of its key's hash.  Only a
shard over the limit is split on another bit, so the directory is deep where the
data is dense and shallow elsewhere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.session import materialize

SPARE_BITS = 3  # read at once beyond those that an even spread would need


def _bits(count: int, *hashed: str) -> Column:
    """The leading ``count`` (at most 64) bits of a hash as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin(F.xxhash64(*hashed)), 64, "0"), 1, count)


def extendible_shards(sizes: DataFrame, key: str, size: str, limit: int) -> DataFrame:
    """Assign every row to a shard of at most ``limit`` bytes.

    ``size`` is a column with each row's bytes (null counts as 0).  Returns one
    row per input row: ``key``, ``n_bytes``, ``shard`` (its hash prefix; the empty
    string while one shard holds everything), ``depth`` (bits of the prefix) and
    ``shard_bytes``.  Rows of one key share a shard unless the prefix that they
    share is over the limit on its own; then further bits come from a hash of
    key, size and copy number, so a hot key spreads over shards.  Only a single
    row over the limit has a shard over the limit, of its own.  Rows that agree
    in key and size are interchangeable.  Null keys are a key like any other,
    other columns are ignored, and an empty table gives no rows.
    """
    weight = F.sum(F.col("n_bytes") * F.col("copies"))
    left = materialize(
        sizes.groupBy(F.col(key).alias("key"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("n_bytes"))
        .agg(F.count("*").alias("copies")), "shard-sizes")
    total = left.agg(weight).first()[0] or 0
    step = SPARE_BITS + max(0, math.ceil(math.log2(max(total, 1) / limit)))
    left = left.withColumn("slot", F.lit(0).cast("long")).withColumn("bits", _bits(step, "key"))

    found, known = None, 0
    while found is None or not left.isEmpty():
        first, known = known, known + step
        # Sums of all prefixes from one pass over the rows; the shortest that fits is the shard.
        prefixes = (left.groupBy("bits").agg(weight.alias("sum"), F.sum("copies").alias("n"))
                    .withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(known))))
                    .withColumn("shard", F.expr("substring(bits, 1, depth)")))
        fitting = (prefixes.groupBy("shard", "depth").agg(F.sum("sum").alias("shard_bytes"), F.sum("n").alias("n"))
                   .where((F.col("shard_bytes") <= limit) | (F.col("n") == 1)).drop("n"))
        leaves = (prefixes.join(fitting, ["shard", "depth"]).groupBy("bits")
                  .agg(F.min_by(F.struct("shard", "depth", "shard_bytes"), "depth").alias("leaf")))
        placed = materialize(left.join(leaves, "bits", "left"), "shard-round")
        done = placed.where("leaf is not null").select("key", "n_bytes", "copies", "leaf.*")
        found = done if found is None else found.unionByName(done)

        # What is left lies under prefixes over the limit: copies part, and new bits follow.
        step = SPARE_BITS + 5
        fits = F.greatest(F.lit(1), F.floor(F.lit(limit / 8) / F.greatest("n_bytes", F.lit(1))))
        left = placed.where("leaf is null").select("key", "n_bytes", "copies", "slot", "bits").withColumn("fits", fits)
        if first == 0:
            left = (left.withColumn("slot", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / F.col("fits")))))
                    .withColumn("copies", F.least("fits", F.col("copies") - F.col("slot") * F.col("fits"))))
        left = left.drop("fits").withColumn(
            "bits", F.concat("bits", F.substring(F.lpad(F.bin(F.xxhash64("key", "n_bytes", "slot", F.lit(known))), 64, "0"), 1, step)))
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("key").alias(key), "n_bytes", "shard", "depth", "shard_bytes"))
