"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and is written as
Parquet to the cluster's shared folder before the next one reads it, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.llm.mixing import mix_sources
from corpuslens.llm.packing import pack_sequences
from corpuslens.llm.quality_rules import apply_quality_rules, fit_quality_rules
from corpuslens.llm.simhash import near_duplicates
from corpuslens.session import scratch_path, temporary_tables


def row_key() -> Column:
    """A row is known by its id and text together, as raw tables may repeat an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base test or a rule learned from the labelled ones.

    Null and empty texts fail the base test.  Repeated rows are judged alike and all stay.
    """
    rules = fit_quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = apply_quality_rules(docs.select(F.struct(*docs.columns).alias("row"), F.col("text")), rules)
    return rows.where("quality.kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the lowest id.

    Of repeated rows one stays.  Texts without words, null ones included, are alike.
    """
    rows = docs.select(row_key().alias("key"), F.struct(*docs.columns).alias("row"))
    groups = near_duplicates(docs.select(row_key().alias("key"), "text"), "key")
    kept = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    # exact copies of a row share its key
    copy = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    return rows.join(kept, "key", "left_semi").withColumn("copy", copy).where("copy = 1").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    Documents without a source form one of their own; those without words take no part.
    """
    rows = docs.select(row_key().alias("key"), F.struct(*docs.columns).alias("row"))
    drawn = mix_sources(docs.select(row_key().alias("key"), "text", "source"), key="key")
    # copies of one row are drawn one by one but are the same text: their numbers add up
    copies = drawn.groupBy("key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    once = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    return (rows.join(copies, "key").withColumn("once", once).where("once = 1")
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the mix into sequences of 1024 tokens.

    Each repeat of a document is packed; an empty or null text is its end token alone.
    """
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [("quality rules", keep_good_documents), ("near-duplicate removal", drop_near_duplicates),
          ("source mixing", mix), ("sequence packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces (none for an empty table)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with temporary_tables():  # what a stage wrote on its way goes once its result is stored
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
