"""Jobs over stored model scores and the image catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators import curves, metrics
from corpuslens.operators.images import distinct_images
from corpuslens.operators.joins import lookup_join
from corpuslens.sources.tables import read_table


def argmax_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted class of each scored image: first position of the maximum."""
    scores = read_table(spark, base_dir, "model_scores").where(F.col("probability").isNotNull())
    return scores.select("image_id", metrics.argmax_first(F.col("probability")).alias("prediction"))


def class_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scored image's probability per class, with the class name."""
    return metrics.class_probabilities(read_table(spark, base_dir, "model_scores"),
                                       read_table(spark, base_dir, "class_names"))


def _usable(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.usable_scores(read_table(spark, base_dir, "model_scores"),
                                 read_table(spark, base_dir, "class_names"))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, true class against predicted class over the full class grid."""
    scored = metrics.with_prediction(_usable(spark, base_dir))
    return metrics.confusion_matrix(scored, read_table(spark, base_dir, "class_names"), ["model"])


def evaluate_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, accuracy and cross-entropy loss of the stored probabilities."""
    return metrics.evaluate(_usable(spark, base_dir), ["model"])


def label_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The test images with their stored label and class name."""
    test = distinct_images(read_table(spark, base_dir, "image_tensors")
                           .where(F.col("split") == "test")).select("image_id", "label")
    names = read_table(spark, base_dir, "class_names").select("label", "class_name")
    return lookup_join(test, names, "label", "left")


def score_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and class, the true and false positives at every score, and the area under their curve.

    Scores with a missing probability are left out.
    """
    complete = _usable(spark, base_dir).where(F.forall("probability", lambda p: p.isNotNull()))
    scores = (complete.select("model", F.col("label").alias("_true"), F.posexplode("probability").alias("label", "score"))
              .withColumn("inside", F.col("_true") == F.col("label")))
    return curves.separation_curves(scores, ["model", "label"])
