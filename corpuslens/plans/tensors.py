"""Preparation jobs over the image tensor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators import images
from corpuslens.session import scratch_path
from corpuslens.sources.tables import read_table

RESIZE_TO = (16, 16)


def validate_image_tensors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the images that cannot be used, with the first problem found, to ``quarantine`` under ``out_dir``."""
    path = f"{out_dir or scratch_path(spark, 'validate_image_tensors')}/quarantine"
    problems = images.image_problems(read_table(spark, base_dir, "image_tensors"),
                                     read_table(spark, base_dir, "class_names"))
    problems.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def resize_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every well-formed image resized to 16 x 16 by nearest neighbour."""
    formed = images.well_formed(read_table(spark, base_dir, "image_tensors"))
    cols = ["image_id", "height", "width", "channels", "pixels"]
    return images.resize_nearest(formed.select(*cols), *RESIZE_TO)


def scale_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pixels of well-formed images scaled from 0-255 to the unit interval."""
    formed = images.well_formed(read_table(spark, base_dir, "image_tensors"))
    return images.scale_pixels(formed.select("image_id", "height", "width", "channels", "pixels"))


def valid_train_images(spark: SparkSession, base_dir: str) -> DataFrame:
    train = read_table(spark, base_dir, "image_tensors").where(F.col("split") == "train")
    return images.valid_images(train, read_table(spark, base_dir, "class_names"))


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last fifth of the valid training images, in id order, is ``validation``."""
    train = valid_train_images(spark, base_dir).select("image_id")
    return images.holdout_roles(train).select("image_id", "role")
