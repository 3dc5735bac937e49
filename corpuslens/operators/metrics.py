"""Classifier metrics over stored class probabilities.

Probabilities are arrays indexed by class code.  The predicted class is the
first position of the maximum; losses clip the true class's probability to
[1e-7, 1 - 1e-7] before the log, as common deep-learning toolkits do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.joins import lookup_join

EPSILON = 1e-7


def argmax_first(prob: Column) -> Column:
    """0-based position of the first maximum of ``prob``."""
    return (F.array_position(prob, F.array_max(prob)) - 1).cast("int")


def true_class_probability(prob: Column, label: Column) -> Column:
    """Probability of the true class, clipped away from 0 and 1."""
    p = F.get(prob, label)
    return F.least(F.greatest(p, F.lit(EPSILON)), F.lit(1 - EPSILON))


def cross_entropy(prob: Column, label: Column) -> Column:
    return -F.ln(true_class_probability(prob, label))


def with_prediction(scores: DataFrame, prob_col: str = "probability") -> DataFrame:
    return scores.withColumn("prediction", argmax_first(F.col(prob_col)))


def usable_scores(scores: DataFrame, class_names: DataFrame, n_classes: int = 10) -> DataFrame:
    """Scores with a full probability vector and a known true class."""
    known = class_names.select("label").distinct()
    full = scores.where(F.col("probability").isNotNull()
                        & (F.size("probability") == n_classes))
    return lookup_join(full, known, "label", "left_semi")


def class_probabilities(scores: DataFrame, class_names: DataFrame) -> DataFrame:
    """One row per (image, class position) with the class name and probability."""
    exploded = (scores.where(F.col("probability").isNotNull())
                      .select("image_id", F.posexplode("probability").alias("label", "probability"))
                      .withColumn("label", F.col("label").cast("int")))
    named = lookup_join(exploded, class_names.select("label", "class_name"), "label", "left")
    return named.select("image_id", "label", "class_name", "probability")


def evaluate(scored: DataFrame, by: list[str], label_col: str = "label",
             prob_col: str = "probability") -> DataFrame:
    """Per group: rows, accuracy (first-maximum class equals label) and mean loss."""
    prob, label = F.col(prob_col), F.col(label_col)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((argmax_first(prob) == label).cast("double")).alias("accuracy"),
        F.avg(cross_entropy(prob, label)).alias("loss"))


def confusion_matrix(scored: DataFrame, class_names: DataFrame, by: list[str],
                     label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """Counts per (``by``, label, prediction) over the full grid of class codes, zeros included.

    The codes are a scalar subquery exploded per group, so they never pass
    through the driver; observed counts are a hash aggregate joined on.
    """
    codes = class_names.agg(F.array_sort(F.collect_set("label"))).scalar()
    counts = scored.groupBy(*by, label_col, pred_col).agg(F.count(F.lit(1)).alias("n"))
    groups = scored.select(*by).distinct() if by else scored.sparkSession.range(1).select()
    grid = (groups.select(*by, F.explode(codes).alias(label_col))
                  .select(*by, label_col, F.explode(codes).alias(pred_col)))
    return (grid.join(counts, [*by, label_col, pred_col], "left")
                .select(*by, F.col(label_col).cast("int"), F.col(pred_col).cast("int"),
                        F.coalesce("n", F.lit(0)).cast("long").alias("n")))
