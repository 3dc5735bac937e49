"""Image classification jobs over the 10-class image tensor table.

Features are computed once per job and written to the shared checkpoint
folder, so the training iterations reread files instead of re-running the
feature extraction, and a lost executor recovers from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators import classify, images, metrics
from corpuslens.session import materialize, scratch_path
from corpuslens.sources.tables import read_table

CHANNELS = 3
ROUNDS = 10


def _n_classes(spark: SparkSession, base_dir: str) -> int:
    """Outputs that a network needs: one per class code from 0."""
    return (read_table(spark, base_dir, "class_names").agg(F.max("label")).first()[0] or 0) + 1


def _valid_features(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = images.valid_images(read_table(spark, base_dir, "image_tensors"),
                                read_table(spark, base_dir, "class_names"))
    scaled = images.scale_pixels(images.to_rgb(valid))
    return materialize(classify.image_features(scaled, ["image_id", "split", "label"]),
                       "image_features")


def image_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convolution and pooling features of every well-formed image tensor."""
    formed = images.well_formed(read_table(spark, base_dir, "image_tensors"))
    return classify.image_features(images.scale_pixels(formed), ["image_id"])


def train_classifier(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on the valid training images; accuracy and loss per split.

    Writes the fitted model to ``out_dir/model``.
    """
    out = out_dir or scratch_path(spark, "train_classifier")
    feats = _valid_features(spark, base_dir)
    model = classify.train(feats.where(F.col("split") == "train"), _n_classes(spark, base_dir), CHANNELS)
    model.write().save(f"{out}/model")
    scored = classify.predict(model, feats.where(F.col("split").isin("train", "test")),
                              ["split", "label"])
    return metrics.evaluate(scored, ["split"])


def predict_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class probabilities and predicted class of every valid test image."""
    feats = _valid_features(spark, base_dir)
    model = classify.train(feats.where(F.col("split") == "train"), _n_classes(spark, base_dir), CHANNELS)
    return classify.predict(model, feats.where(F.col("split") == "test"), ["image_id"])


def _rounds(spark: SparkSession, base_dir: str):
    feats = _valid_features(spark, base_dir)
    roles = images.holdout_roles(feats.where(F.col("split") == "train").select("image_id"))
    train = feats.join(roles, "image_id")
    fit_part = train.where(F.col("role") == "fit")
    val_part = train.where(F.col("role") == "validation")
    result = classify.train_in_rounds(fit_part, {"fit": fit_part, "validation": val_part},
                                      _n_classes(spark, base_dir), CHANNELS, rounds=ROUNDS)
    return feats, result


def training_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss and accuracy after each of ten rounds on the fit and validation parts."""
    _, result = _rounds(spark, base_dir)
    return result.history


def image_classifier_training(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Whole 10-class job: validate, train with a held-out fifth, evaluate on the
    test split and return its confusion matrix over every pair of class codes.

    Writes ``quarantine``, ``model``, ``history``, ``test_predictions`` and
    ``test_metrics`` under ``out_dir``.
    """
    out = out_dir or scratch_path(spark, "image_classifier_training")
    images.image_problems(read_table(spark, base_dir, "image_tensors"),
                          read_table(spark, base_dir, "class_names")) \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")
    feats, result = _rounds(spark, base_dir)
    result.model.write().save(f"{out}/model")
    result.history.write.mode("errorifexists").parquet(f"{out}/history")
    test = feats.where(F.col("split") == "test")
    scored = classify.predict(result.model, test, ["image_id", "label"])
    scored.write.mode("errorifexists").parquet(f"{out}/test_predictions")
    predicted = spark.read.parquet(f"{out}/test_predictions")
    metrics.evaluate(predicted.withColumn("split", F.lit("test")), ["split"]) \
        .write.mode("errorifexists").parquet(f"{out}/test_metrics")
    return metrics.confusion_matrix(predicted, read_table(spark, base_dir, "class_names"), [])
