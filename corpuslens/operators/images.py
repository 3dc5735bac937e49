"""Image tensor tables: validation, nearest-neighbour resize, scaling, hold-out.

Images are rows ``image_id, height, width, channels, pixels`` with the pixels
flattened row-major (row, column, channel).  Resizing and scaling are array
expressions evaluated on the executors; no image passes through the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.joins import lookup_join
from corpuslens.operators.ordering import global_ordinal


def distinct_images(tensors: DataFrame, key: str = "image_id") -> DataFrame:
    """Rows sharing ``key`` are copies: keep one."""
    return tensors.dropDuplicates([key])


def shape_ok() -> Column:
    """Whether the pixel count matches the declared shape; one too large to multiply never does."""
    height, width, channels = (F.col(c).cast("long") for c in ("height", "width", "channels"))
    declared = F.try_multiply(F.try_multiply(height, width), channels)
    return F.coalesce(F.size("pixels") == declared, F.lit(False))


def well_formed(tensors: DataFrame) -> DataFrame:
    """Distinct images whose pixel count matches the declared shape."""
    return distinct_images(tensors.where(shape_ok()))  # in this order, pixels are only shuffled if used


def image_problems(tensors: DataFrame, class_names: DataFrame) -> DataFrame:
    """One row per unusable image with the first problem that applies:
    ``shape``, then ``no_label``, then ``unknown_label``."""
    known = class_names.select("label", F.lit(True).alias("_known")).distinct()
    checked = distinct_images(tensors.select("image_id", "label", shape_ok().alias("_formed")))
    tagged = lookup_join(checked, known, "label", "left")
    problem = (F.when(~F.col("_formed"), F.lit("shape"))
                .when(F.col("label").isNull(), F.lit("no_label"))
                .when(F.col("_known").isNull(), F.lit("unknown_label")))
    return (tagged.select("image_id", problem.alias("problem"))
                  .where(F.col("problem").isNotNull()))


def valid_images(tensors: DataFrame, class_names: DataFrame) -> DataFrame:
    """Distinct, well-formed images whose label is a known class."""
    known = class_names.select("label").distinct()
    return lookup_join(well_formed(tensors), known, "label", "left_semi")


def to_rgb(images: DataFrame) -> DataFrame:
    """Images of any number of channels with three: grey is copied to all of them, alpha is dropped."""
    colours, count = F.col("channels") >= 3, F.col("height") * F.col("width") * 3

    def pick(k):
        return F.get("pixels", F.floor(k / 3).cast("int") * F.col("channels") + F.when(colours, k % 3).otherwise(0))

    pixels = F.when((F.col("channels") == 3) | (F.size("pixels") == 0), F.col("pixels")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), pick))
    return images.withColumn("pixels", pixels).withColumn("channels", F.lit(3))  # in this order, as pixels need the old number


def _src_index(i: Column, n_in: Column, n_out: int) -> Column:
    # floor((i + 0.5) * n_in / n_out) in exact integer arithmetic.
    return F.floor(((i * 2 + 1) * n_in) / F.lit(2 * n_out)).cast("int")


def resize_nearest(images: DataFrame, out_h: int, out_w: int) -> DataFrame:
    """Nearest-neighbour resize to ``out_h`` x ``out_w``, channels unchanged.

    Output row i reads source row floor((i + 0.5) * H / out_h), column j reads
    floor((j + 0.5) * W / out_w); values are copied.
    """
    c = F.col("channels")
    h, w = F.col("height"), F.col("width")

    def gather(k):
        i = F.floor(k / (c * out_w))
        j = F.floor(k / c) % out_w
        ch = k % c
        src = (_src_index(i, h, out_h) * w + _src_index(j, w, out_w)) * c + ch
        return F.get(F.col("pixels"), src)

    n_out = c * (out_h * out_w)
    resized = F.transform(F.sequence(F.lit(0), n_out - 1), gather)
    # Gather first: in the renaming select, height and width would resolve to
    # the new (lateral) aliases instead of the source shape.
    gathered = images.withColumn("_resized", resized.cast("array<float>"))
    return gathered.select(
        "image_id", F.lit(out_h).alias("height"), F.lit(out_w).alias("width"), "channels",
        F.col("_resized").alias("pixels"),
        *[x for x in images.columns
          if x not in ("image_id", "height", "width", "channels", "pixels")])


def scale_pixels(images: DataFrame, divisor: float = 255.0) -> DataFrame:
    """Pixels divided by ``divisor`` (0-255 values to the unit interval)."""
    return images.withColumn(
        "pixels", F.transform("pixels", lambda x: (x / F.lit(divisor)).cast("float")))


def holdout_roles(train: DataFrame, order_col: str = "image_id",
                  fit_share: float = 0.8) -> DataFrame:
    """Mark the first floor(fit_share x N) rows by ``order_col`` as ``fit`` and the
    rest as ``validation`` - a position cut, not a random sample."""
    n = train.count()
    cut = math.floor(Fraction(str(fit_share)) * n)
    numbered = global_ordinal(train, [order_col], out="_pos")
    return numbered.withColumn(
        "role", F.when(F.col("_pos") <= cut, F.lit("fit")).otherwise(F.lit("validation"))
    ).drop("_pos")
