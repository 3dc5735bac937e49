"""Jobs over image files: labelling, decoding into tensors, the two-class
watch classifier and scoring files with a network trained elsewhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.network import Layer, class_probabilities
from corpuslens.operators import classify
from corpuslens.operators.metrics import argmax_first
from corpuslens.session import materialize, scratch_path
from corpuslens.sources.images import attach_labels as attach
from corpuslens.sources.images import decode_files, label_status, png_pixels, read_photos
from corpuslens.sources.tables import read_table

TARGET_HEIGHT, TARGET_WIDTH = 75, 100
WATCH_CLASS = 1


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each image file with its single label from the manifest."""
    return attach(read_table(spark, base_dir, "image_files"),
                  read_table(spark, base_dir, "image_labels"))


def _decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    files = read_table(spark, base_dir, "image_files")
    status = label_status(files.select("path", "content"), read_table(spark, base_dir, "image_labels"))
    return decode_files(status, TARGET_HEIGHT, TARGET_WIDTH, ["path", "label", "label_problem"])


def _quarantine(decoded: DataFrame) -> DataFrame:
    reason = F.coalesce(F.col("problem"), F.col("label_problem"))
    return decoded.where(reason.isNotNull()).select("path", reason.alias("problem"))


def ingest_image_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode labelled PNG files into a 75 x 100 RGB tensor table.

    Writes ``quarantine`` (undecodable, unlabelled or conflicting files, with
    the reason) and ``image_tensors`` under ``out_dir``; returns the tensors.
    """
    out = out_dir or scratch_path(spark, "ingest_image_files")
    decoded = materialize(_decoded(spark, base_dir), "decoded_images")
    _quarantine(decoded).write.mode("errorifexists").parquet(f"{out}/quarantine")
    kept = decoded.where(F.col("problem").isNull() & F.col("label").isNotNull())
    kept.select("path", "label", "height", "width", "channels", "pixels") \
        .write.mode("errorifexists").parquet(f"{out}/image_tensors")
    return spark.read.parquet(f"{out}/image_tensors")


def _watch_model(spark: SparkSession, base_dir: str, out: str):
    decoded = materialize(_decoded(spark, base_dir), "decoded_images")
    _quarantine(decoded).write.mode("errorifexists").parquet(f"{out}/quarantine")
    usable = decoded.where(F.col("problem").isNull())
    usable.select("path", "label", "height", "width", "channels", "pixels") \
          .write.mode("errorifexists").parquet(f"{out}/image_tensors")
    tensors = spark.read.parquet(f"{out}/image_tensors")
    feats = materialize(classify.image_features(tensors, ["path", "label"]), "watch_features")
    model = classify.train(feats.where(F.col("label").isNotNull()), 2, 3)
    model.write().save(f"{out}/model")
    return feats, model


def watch_classifier(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two-class job: decode and label the files, train, score every decodable file.

    ``p_ur`` is the probability of the watch class; prediction is 1 when it
    exceeds one half.  Writes ``quarantine``, ``image_tensors`` and ``model``.
    """
    out = out_dir or scratch_path(spark, "watch_classifier")
    feats, model = _watch_model(spark, base_dir, out)
    scored = classify.predict(model, feats, ["path"])
    p = F.get("probability", WATCH_CLASS)
    return scored.select("path", p.alias("p_ur"),
                         (p > 0.5).cast("int").alias("prediction"))


def _network(layers: DataFrame) -> list[Layer]:
    """The layers of a trained network in order; like any model it is small and goes whole to every task."""
    rows = layers.orderBy("position").select("kind", "shape", "weights", "bias").toPandas()
    return [Layer(row.kind, np.asarray(row.weights, np.float32).reshape(row.shape), np.asarray(row.bias, np.float32))
            for row in rows.itertuples()]


def score_files(files: DataFrame, layers: DataFrame) -> DataFrame:
    """Score PNG files with a network trained elsewhere: ``path, probability, prediction``.

    ``layers`` has one row per layer: ``position``, ``kind`` (``conv`` or
    ``dense``), ``shape``, ``weights`` (row-major) and ``bias``.  Undecodable
    files give no row.  A file is decoded and scored in one go, so that a task
    needs one Python process and holds the pixels of one image.
    """
    network = files.sparkSession.sparkContext.broadcast(_network(layers))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path, data in zip(batch["path"], batch["content"]):
                pixels = png_pixels(data, TARGET_HEIGHT, TARGET_WIDTH)
                if pixels is not None:
                    found.append((path, class_probabilities(pixels.reshape(TARGET_HEIGHT, TARGET_WIDTH, 3), network.value)))
            yield pd.DataFrame(found, columns=["path", "probability"])

    return (files.select("path", "content").mapInPandas(score, "path string, probability array<double>")
            .withColumn("prediction", argmax_first(F.col("probability"))))


def score_image_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class probabilities of every decodable image file by the stored network."""
    return score_files(read_table(spark, base_dir, "image_files"), read_table(spark, base_dir, "network_layers"))


def ingest_photos(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read the photos in a folder and the folders below it into a 75 x 100 RGB tensor table.

    Writes the tensors to ``photos/decoded=true`` and the names of undecodable
    files to ``quarantine`` under ``out_dir``; returns the tensors.
    """
    out = out_dir or scratch_path(spark, "ingest_photos")
    photos = read_photos(spark, folder, TARGET_HEIGHT, TARGET_WIDTH)
    photos.write.mode("errorifexists").partitionBy("decoded").parquet(f"{out}/photos")
    photos = spark.read.schema(photos.schema).parquet(f"{out}/photos")
    (photos.where("not decoded").select("path", F.lit("undecodable").alias("problem"))
     .write.mode("errorifexists").parquet(f"{out}/quarantine"))
    return photos.where("decoded").drop("decoded")


def score_with_saved_model(tensors: DataFrame, model_dir: str, keep: list[str]) -> DataFrame:
    """``keep, probability, prediction`` of 75 x 100 RGB tensors by a classifier saved earlier; nothing is trained."""
    return classify.predict(PipelineModel.load(model_dir), classify.image_features(tensors, keep), keep)


def score_new_photos(spark: SparkSession, base_dir: str, folder: str, out_dir: str | None = None) -> DataFrame:
    """Train the watch classifier on the labelled image files, save it, and score a folder of photos with the saved one.

    Returns ``role, path, probability, prediction``: a row per decodable photo
    (``photo``) and, to check the model, per training image (``check``).  Writes
    ``model``, ``image_tensors``, ``quarantine`` and the photos' own tables, with
    their quarantine, in ``new_photos`` under ``out_dir``.
    """
    out = out_dir or scratch_path(spark, "score_new_photos")
    _watch_model(spark, base_dir, out)
    columns = ["role", "path", "height", "width", "channels", "pixels"]
    photos = ingest_photos(spark, folder, f"{out}/new_photos").withColumn("role", F.lit("photo"))
    trained = spark.read.parquet(f"{out}/image_tensors").where("label is not null").withColumn("role", F.lit("check"))
    return score_with_saved_model(photos.select(columns).union(trained.select(columns)), f"{out}/model", ["role", "path"])
