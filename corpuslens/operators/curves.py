"""How well scores separate the rows of a class from all others, at every threshold.

A model has few classes and may have very many scores, so the running totals of
one class are not left to one task: the thresholds are dealt out in ranges, and
each range adds the totals of the ranges above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.session import materialize


def separation_curves(scores: DataFrame, by: list[str]) -> DataFrame:
    """``by, threshold, true_positives, false_positives, area``: one row per distinct score of each group.

    ``scores`` has ``by, score, inside``, where ``inside`` tells whether the row
    belongs to the class.  The positives are the rows that score at least the
    threshold.  ``area`` is the chance that a row inside scores higher than one
    outside, equal scores counting half; null if all rows are on one side.
    """
    spark = scores.sparkSession
    points = scores.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.count_if("inside").alias("_in"), F.count_if(~F.col("inside")).alias("_out"))
    order = [*by, F.col("threshold").desc()]
    ranges = materialize(points.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
                         .withColumn("_range", F.spark_partition_id()), "score-ranges")

    down = Window.partitionBy("_range", *by).orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.withColumn("_in_above", F.sum("_in").over(down)).withColumn("_out_above", F.sum("_out").over(down))

    # Twice the pairs that a range wins: ties count half.  Products may pass 64 bits.
    def exact(column):
        return column.cast("decimal(19,0)")

    sums = running.groupBy("_range", *by).agg(
        F.sum("_in").alias("_n_in"), F.sum("_out").alias("_n_out"),
        F.sum(exact(F.col("_out")) * exact(2 * F.col("_in_above") - F.col("_in"))).alias("_won"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_in_before", F.coalesce(F.sum("_n_in").over(earlier), F.lit(0))).withColumn(
        "_out_before", F.coalesce(F.sum("_n_out").over(earlier), F.lit(0)))
    won = F.sum(F.col("_won") + 2 * exact(F.col("_n_out")) * exact(F.col("_in_before"))).over(group).cast("double")
    pairs = F.sum("_n_in").over(group).cast("double") * F.sum("_n_out").over(group)
    sums = sums.select("_range", *by, "_in_before", "_out_before", F.when(pairs > 0, won / pairs / 2).alias("area"))

    return running.join(sums, ["_range", *by]).select(
        *by, "threshold", (F.col("_in_above") + F.col("_in_before")).alias("true_positives"),
        (F.col("_out_above") + F.col("_out_before")).alias("false_positives"), "area")
