"""Image classifiers: fixed convolution features and a dense head trained on Spark.

Feature extraction is an Arrow-batched pandas UDF (NumPy per batch of
images); the classifier head is MLlib's multilayer perceptron, trained with
distributed gradient aggregation.  Training can run in rounds, each round
continuing from the previous weights, with an evaluation after each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.functions.convolution import conv_pool_features, feature_count
from corpuslens.functions.slices import slices
from corpuslens.operators.metrics import argmax_first, cross_entropy

HIDDEN_UNITS = 64
SEED = 1234


@F.pandas_udf(T.ArrayType(T.FloatType()))
def _features_udf(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pixels, height, width, channels in slices(batches):
        out = [None] * len(pixels)
        shapes = pd.DataFrame({"h": height, "w": width, "c": channels})
        for (h, w, c), pos in shapes.groupby(["h", "w", "c"]).indices.items():
            batch = np.stack([np.asarray(pixels.iloc[p], dtype=np.float32) for p in pos])
            feats = conv_pool_features(batch.reshape(len(pos), int(h), int(w), int(c)))
            for p, f in zip(pos, feats):
                out[p] = f
        yield pd.Series(out, dtype=object)


def image_features(images: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``features`` (array<float>) of each image.

    ``images`` has ``height, width, channels, pixels`` (pixels already scaled).
    """
    feats = _features_udf(F.col("pixels"), F.col("height"), F.col("width"), F.col("channels"))
    return images.select(*(keep or ["image_id"]), feats.alias("features"))


def _as_vectors(df: DataFrame, label_col: str = "label") -> DataFrame:
    out = df.withColumn("features", array_to_vector("features"))
    if label_col in df.columns:
        out = out.withColumn("label_d", F.col(label_col).cast("double"))
    return out


def _mlp(n_in: int, n_classes: int, max_iter: int, initial_weights=None):
    mlp = MultilayerPerceptronClassifier(
        layers=[n_in, HIDDEN_UNITS, n_classes], maxIter=max_iter, seed=SEED,
        featuresCol="scaled", labelCol="label_d", probabilityCol="probability_v",
        predictionCol="prediction_d", rawPredictionCol="raw_v")
    if initial_weights is not None:
        mlp.setInitialWeights(initial_weights)
    return mlp


def n_features(channels: int) -> int:
    return feature_count(channels)


def train(features: DataFrame, n_classes: int, channels: int, max_iter: int = 40) -> PipelineModel:
    """Fit scaler + perceptron on ``features`` with integer ``label``."""
    pipe = Pipeline(stages=[
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
        _mlp(n_features(channels), n_classes, max_iter)])
    return pipe.fit(_as_vectors(features))


def predict(model: PipelineModel, features: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``probability`` array<double> and first-maximum ``prediction``."""
    scored = model.transform(_as_vectors(features))
    prob = vector_to_array("probability_v")
    return (scored.select(*keep, prob.alias("probability"))
                  .withColumn("prediction", argmax_first(F.col("probability"))))


@dataclass
class RoundResult:
    model: PipelineModel
    history: DataFrame


def train_in_rounds(fit_part: DataFrame, eval_parts: dict[str, DataFrame], n_classes: int,
                    channels: int, rounds: int = 10, iters_per_round: int = 3) -> RoundResult:
    """Train in ``rounds``, each continuing from the previous weights, and
    evaluate loss and accuracy of every part in ``eval_parts`` after each.

    History columns: ``round, split, loss, accuracy``.
    """
    scaler = StandardScaler(inputCol="features", outputCol="scaled",
                            withMean=True, withStd=True).fit(_as_vectors(fit_part))
    fit_scaled = scaler.transform(_as_vectors(fit_part))
    tagged = [v.select("features", "label").withColumn("split", F.lit(k))
              for k, v in eval_parts.items()]
    evaluation = tagged[0]
    for t in tagged[1:]:
        evaluation = evaluation.unionByName(t)
    evaluation = scaler.transform(_as_vectors(evaluation))
    spark = fit_part.sparkSession
    weights = None
    rows = []
    mlp_model = None
    for r in range(1, rounds + 1):
        mlp_model = _mlp(n_features(channels), n_classes, iters_per_round, weights).fit(fit_scaled)
        weights = mlp_model.weights
        # One aggregate per round scores every part; only the metrics reach the driver.
        scored = mlp_model.transform(evaluation).select(
            "split", "label", vector_to_array("probability_v").alias("p"))
        for m in scored.groupBy("split").agg(
                F.avg(cross_entropy(F.col("p"), F.col("label"))).alias("loss"),
                F.avg((argmax_first(F.col("p")) == F.col("label")).cast("double"))
                .alias("accuracy")).collect():
            rows.append((r, m["split"], float(m["loss"]), float(m["accuracy"])))
    history = spark.createDataFrame(rows, "round int, split string, loss double, accuracy double")
    return RoundResult(PipelineModel(stages=[scaler, mlp_model]), history)
