"""Jobs over the corpus tables: each reads a folder of tables and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm.alignment import align_tokens
from corpuslens.llm.class_model import class_model_scores
from corpuslens.llm.collocations import collocations
from corpuslens.llm.mixing import mix_sources
from corpuslens.llm.neighbours import nearest_neighbours
from corpuslens.llm.packing import pack_sequences
from corpuslens.llm.page_text import main_text
from corpuslens.llm.prefix_counts import prefix_token_counts
from corpuslens.llm.quality_rules import COUNTS, apply_quality_rules, fit_quality_rules
from corpuslens.llm.secrets import FORMS, RANDOM, as_text, find_secrets, fit_secret_model, labelled_samples
from corpuslens.llm.sharding import extendible_shards
from corpuslens.llm.simhash import near_duplicates
from corpuslens.llm.token_archive import read_token_archive, write_token_archive
from corpuslens.session import scratch_path


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    pieces = pack_sequences(_documents(spark, base_dir), _tokenizer("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def archived_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to a token archive and list what its files hold."""
    path = scratch_path(spark, "token-archive")
    write_token_archive(_documents(spark, base_dir), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return read_token_archive(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact token counts of all documents and whether they exceed a window of 4096 tokens."""
    counts = prefix_token_counts(_documents(spark, base_dir), _tokenizer("piece_bpe_32k.model"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in shards of at most 64 MiB of text."""
    sizes = _documents(spark, base_dir).select("doc_id", F.octet_length("text").alias("text_bytes"))
    return extendible_shards(sizes, "doc_id", "text_bytes", limit=64 << 20)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 1, 2, 3 takes."""
    return mix_sources(_documents(spark, base_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, at most 3 bits apart."""
    return near_duplicates(_documents(spark, base_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of all documents and whether learned quality rules keep them."""
    docs = _documents(spark, base_dir)
    rules = fit_quality_rules(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return apply_quality_rules(docs.select("doc_id", "text"), rules).select(
        "doc_id", *(f"quality.{name}" for name in (*COUNTS, "base_failed", "kept", "rule")))


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page, without what its site repeats around it."""
    texts = main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_class_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-model scores of all documents; a fifth of them, by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return class_model_scores(_documents(spark, base_dir), held_out)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding, among all embeddings.

    The embeddings hardly form groups, so a query scans most lists.
    """
    return nearest_neighbours(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "vec_id % 100 = 0", probed_share=0.75)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where secrets lie in all documents; the models learn from runs of the same documents."""
    docs = _documents(spark, base_dir)
    spans = find_secrets(docs, fit_secret_model(labelled_samples(docs)))
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in FORMS]
    known = as_text(F.filter("spans", lambda s: s["kind"] != RANDOM))
    return spans.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))


def language_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of up to 5 words of each language, over all documents."""
    return collocations(_documents(spark, base_dir))


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in all documents."""
    aligned = align_tokens(_documents(spark, base_dir), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
