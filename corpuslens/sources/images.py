"""Image files: label manifests and decoding PNG bytes into tensor rows.

Decoding runs in an Arrow-batched pandas UDF on the executors; each file's
bytes are decoded, resized by nearest neighbour and scaled there, so only
fixed-size float arrays leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.functions.png import PngError, decode_png_rgb, resize_nearest_hwc
from corpuslens.functions.slices import slices

DECODED = T.StructType([
    T.StructField("pixels", T.ArrayType(T.FloatType())),
    T.StructField("problem", T.StringType()),
])


def attach_labels(files: DataFrame, labels: DataFrame) -> DataFrame:
    """``path, label`` for files with exactly one distinct label in the manifest.

    Paths match exactly; repeated manifest rows count once; files without a
    label or with conflicting labels, and manifest rows for absent files,
    give no row.
    """
    single = (labels.select("path", "label").distinct()
                    .groupBy("path")
                    .agg(F.count(F.lit(1)).alias("_labels"), F.min("label").alias("label"))
                    .where(F.col("_labels") == 1)
                    .drop("_labels"))
    return files.select("path").join(single, "path")


def label_status(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Every file path with its label (null when missing or conflicting) and a
    ``label_problem`` of ``no_label`` or ``conflicting_labels``."""
    per_path = (labels.select("path", "label").distinct().groupBy("path")
                      .agg(F.count(F.lit(1)).alias("_labels"), F.min("label").alias("_label")))
    joined = files.join(per_path, "path", "left")
    problem = (F.when(F.col("_labels").isNull(), F.lit("no_label"))
                .when(F.col("_labels") > 1, F.lit("conflicting_labels")))
    return (joined.withColumn("label", F.when(F.col("_labels") == 1, F.col("_label")))
                  .withColumn("label_problem", problem)
                  .drop("_labels", "_label"))


def png_pixels(data: bytes, height: int, width: int) -> np.ndarray | None:
    """The image in ``data`` at ``height`` x ``width``, flattened, with values in 0..1; undecodable bytes give none."""
    try:
        small = resize_nearest_hwc(decode_png_rgb(data), height, width)
    except (PngError, ValueError):
        return None
    return (small.astype(np.float32) / np.float32(255.0)).reshape(-1)


def _decoder(height: int, width: int):
    @F.pandas_udf(DECODED)
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for content, in slices((content,) for content in batches):
            pixels = [png_pixels(data, height, width) for data in content]
            yield pd.DataFrame({"pixels": pixels, "problem": ["undecodable" if p is None else None for p in pixels]})
    return decode


def decode_files(files: DataFrame, height: int, width: int, keep: list[str]) -> DataFrame:
    """Decode PNG ``content`` to RGB, resize to ``height`` x ``width``, scale to [0, 1].

    Columns: ``keep``, ``height, width, channels, pixels, problem``; rows whose
    bytes cannot be decoded have null pixels and ``problem = 'undecodable'``.
    """
    decoded = files.select(*keep, _decoder(height, width)(F.col("content")).alias("_d"))
    return decoded.select(*keep, F.lit(height).alias("height"), F.lit(width).alias("width"),
                          F.lit(3).alias("channels"), F.col("_d.pixels").alias("pixels"),
                          F.col("_d.problem").alias("problem"))


def read_photos(spark: SparkSession, folder: str, height: int, width: int) -> DataFrame:
    """Photos of any format that Spark's image source reads, JPEG among them, as RGB tensors.

    Reads all files of ``folder`` and the folders in it.  Columns: ``path`` (below
    ``folder``), ``height, width, channels, pixels, decoded``; undecodable files
    have null pixels.
    """
    @F.pandas_udf("array<float>")
    def shrink(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for data, rows, columns, channels in slices(batches):
            out = []
            for content, h, w, c in zip(data, rows, columns, channels):
                if h < 1 or w < 1:
                    out.append(None)
                    continue
                small = resize_nearest_hwc(np.frombuffer(content, np.uint8).reshape(h, w, c), height, width)
                # colours are stored as blue, green, red and perhaps alpha
                rgb = small[..., 2::-1] if c > 1 else np.repeat(small, 3, axis=2)
                out.append((rgb / np.float32(255)).astype(np.float32).reshape(-1))
            yield pd.Series(out, dtype=object)

    image = spark.read.format("image").option("recursiveFileLookup", True).load(folder)
    root = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath()
    # the source gives each file's address, with special characters encoded
    origin = F.url_decode(F.replace(F.regexp_extract("image.origin", "^[^:/]+:(?://[^/]*)?(/.*)$", 1), F.lit("+"), F.lit("%2B")))
    path = F.substring_index(origin, f"{root.rstrip('/')}/", -1)
    pixels = shrink("image.data", "image.height", "image.width", "image.nChannels")
    return image.select(path.alias("path"), F.lit(height).alias("height"), F.lit(width).alias("width"), F.lit(3).alias("channels"),
                        pixels.alias("pixels"), (F.col("image.height") > 0).alias("decoded"))
