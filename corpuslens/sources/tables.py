"""Declared schemas of the input tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so the column types are
fixed by this module rather than inferred from whatever files are present, and
only the columns a job selects are read from Parquet (column pruning and
filter pushdown happen in the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_PAGES = T.StructType([
    T.StructField("page_uid", T.LongType()),
    T.StructField("doc", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
])

BOOK_LINES = T.StructType([
    T.StructField("line_uid", T.LongType()),
    T.StructField("book", T.StringType()),
    T.StructField("line", T.LongType()),
    T.StructField("text", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

THEME_WORDS = T.StructType([
    T.StructField("dictionary", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("word", T.StringType()),
])

POLARITY_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

KEYWORD_LISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("word", T.StringType()),
])

CLASS_NAMES = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("class_name", T.StringType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

IMAGE_LABELS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

IMAGE_TENSORS = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.FloatType())),
])

MODEL_SCORES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

NETWORK_LAYERS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("weights", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "report_pages": REPORT_PAGES,
    "book_lines": BOOK_LINES,
    "stop_words": STOP_WORDS,
    "theme_words": THEME_WORDS,
    "polarity_words": POLARITY_WORDS,
    "keyword_lists": KEYWORD_LISTS,
    "class_names": CLASS_NAMES,
    "image_files": IMAGE_FILES,
    "photo_files": IMAGE_FILES,
    "image_labels": IMAGE_LABELS,
    "image_tensors": IMAGE_TENSORS,
    "model_scores": MODEL_SCORES,
    "network_layers": NETWORK_LAYERS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str, header: bool = True) -> DataFrame:
    """One of the declared tables stored as CSV (for example a sentiment
    lexicon or theme lists kept as spreadsheets), read with its declared
    schema so it can stand in for the Parquet table."""
    return spark.read.schema(SCHEMAS[name]).option("header", header).csv(path)


def read_word_file(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """A plain word list, one entry per line (a downloaded stop list), as rows
    of the ``stop_words`` table under ``list_name``; entries are normalised
    later, like those of the table."""
    return spark.read.text(path).select(F.col("value").alias("word"),
                                        F.lit(list_name).alias("list_name"))
