"""Ranks, ordinals and forward fills that stay distributed.

A window partitioned by document puts a whole document into one task; with
one report holding a large share of all pages that task would hold a large
share of the data.  The helpers here therefore split every group into blocks
of at most ``block`` order values, work inside the blocks in parallel and
combine per-block summaries (one row per block) to carry offsets and values
across block borders.  Global ordinals use a range shuffle and per-partition
counts instead of an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.session import materialize

DEFAULT_BLOCK = 4096


def top_k_with_ties(df: DataFrame, k: int, by: str, partition_by: list[str] | None = None,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``by`` (descending) is at most ``k``; ties are kept.

    rank = 1 + rows of the same group with a larger value, so more than ``k``
    rows can come back.  Spark turns ``rank() <= k`` into a per-partition group
    limit ahead of the shuffle, so only the leading rows of each partition move
    even when there is no partition key.
    """
    w = Window.orderBy(F.col(by).desc())
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(by).desc())
    return (df.withColumn(rank_col, F.rank().over(w))
              .where(F.col(rank_col) <= k))


def top_k_with_close_ties(df: DataFrame, k: int, by: str, partition_by: list[str], tolerance: float = 1e-9) -> DataFrame:
    """``top_k_with_ties`` for computed values: those that differ by rounding only share a rank.

    Rows below the k-th value of their group are dropped first, so the rank is
    taken over a short list.
    """
    least = top_k_with_ties(df.select(*partition_by, by), k, by, partition_by).groupBy(*partition_by).agg(F.min(by).alias("_least"))
    near = df.join(least, partition_by).where(F.col(by) >= F.col("_least") - 10 * tolerance * F.abs("_least")).drop("_least")
    order = Window.partitionBy(*partition_by).orderBy(F.col(by).desc())
    above = F.lag(by).over(order)
    new = above.isNull() | (F.col(by) < above - tolerance * F.abs(above))
    ranked = near.withColumn("_place", F.when(new, F.row_number().over(order)))
    return ranked.withColumn("rank", F.max("_place").over(order.rowsBetween(Window.unboundedPreceding, 0))).where(
        F.col("rank") <= k).drop("_place")


def position_in_group(df: DataFrame, partition_by: list[str], order: list[Column],
                      out: str) -> DataFrame:
    """1-based position by ``order`` inside each group of an already small table.

    For results that are small by construction (top-k lists): the groups are
    bounded by k plus ties.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


def _block(order_col: str, block: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block)).cast("long")


def group_ordinal(df: DataFrame, group_cols: list[str], order_col: str, out: str = "ordinal",
                  block: int = DEFAULT_BLOCK) -> DataFrame:
    """ordinal = 1 + rows of the same group with a smaller ``order_col``.

    ``order_col`` is an integer column whose values are unique within a group
    (page numbers of current pages).  Rows are numbered inside blocks of
    ``block`` consecutive values, and each block adds the row count of the
    earlier blocks of its group, so no task ever holds more than one block.
    """
    keyed = df.withColumn("_blk", _block(order_col, block))
    counts = keyed.groupBy(*group_cols, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_blk",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*group_cols, "_blk").orderBy(order_col)
    return (keyed.join(offsets, [*group_cols, "_blk"])
                 .withColumn(out, (F.row_number().over(inner) + F.col("_offset")).cast("int"))
                 .drop("_blk", "_offset"))


def global_ordinal(df: DataFrame, order_cols: list[str], out: str = "ordinal",
                   partitions: int | None = None) -> DataFrame:
    """1-based position of each row in the total order ``order_cols``.

    The order columns must identify a row.  Rows are range-partitioned on the
    order, sorted inside each partition and given their local position; the
    positions are written once to the shared checkpoint folder so the counts
    and the final numbering see identical rows.  Per-partition counts (one row
    per partition, a bound fixed by the partition count) become offsets that
    are broadcast back.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            .bitwiseAND(F.lit((1 << 33) - 1))))
    fixed = materialize(ranged, "ordinal")
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (fixed.join(F.broadcast(offsets), "_part")
                 .withColumn(out, F.col("_offset") + F.col("_local") + 1)
                 .drop("_part", "_local", "_offset"))


def fill_down(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
              out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``out`` = the value of the nearest row at or before this one (by ``order_col``)
    in the same group whose ``value_col`` is not null; null when there is none.

    Values never cross groups.  Each block of order values is filled on its
    own, and the last non-null value of every block is carried to the blocks
    after it through a per-block summary table.
    """
    keyed = df.withColumn("_blk", _block(order_col, block))
    value = F.col(value_col)
    summary = keyed.groupBy(*group_cols, "_blk").agg(
        F.max_by(value, F.when(value.isNotNull(), F.col(order_col))).alias("_last"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select(*group_cols, "_blk",
                           F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    inner = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (keyed.join(carry, [*group_cols, "_blk"])
                 .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(inner),
                                             F.col("_carry")))
                 .drop("_blk", "_carry"))


def running_total(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                  out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``out`` = sum of ``value_col`` over the rows of the same group at or before
    this one by ``order_col`` (an integer column unique within a group).

    Sums run inside blocks of ``block`` order values; each block adds the total
    of the earlier blocks of its group, taken from a per-block summary, so a
    very long group is spread over many tasks.  Null values add nothing.
    """
    keyed = df.withColumn("_blk", _block(order_col, block))
    sums = keyed.groupBy(*group_cols, "_blk").agg(
        F.coalesce(F.sum(value_col), F.lit(0)).alias("_s"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sums.select(*group_cols, "_blk",
                          F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = F.coalesce(F.sum(value_col).over(inner), F.lit(0)) + F.col("_offset")
    return (keyed.join(offsets, [*group_cols, "_blk"])
                 .withColumn(out, running)
                 .drop("_blk", "_offset"))
