"""Audit of page extractions: pages that are missing, unreadable or were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READABLE = r"[\p{L}\p{Nd}]"  # a letter or a decimal digit of any script
BLOCK = 4096  # page numbers listed at a time


def page_audit(extracts: DataFrame) -> DataFrame:
    """``doc, page, extractions, readable, revised``: one row per page, and one per doc for rows without a page.

    Rows with the same ``page_uid`` count once.  Texts are reduced to a digest
    before rows are compared, so no text is shuffled.
    """
    rows = extracts.select("doc", "page", "page_uid", "extracted_at",
                           F.coalesce(F.col("text").rlike(READABLE), F.lit(False)).alias("readable"),
                           F.coalesce(F.sha2("text", 256), F.lit("")).alias("digest"))
    return rows.dropDuplicates(["page_uid"]).groupBy("doc", "page").agg(
        F.count(F.lit(1)).alias("extractions"),
        F.max_by("readable", F.struct("extracted_at", "page_uid")).alias("readable"),
        (F.min("digest") != F.max("digest")).alias("revised"))


def document_audit(per_page: DataFrame) -> DataFrame:
    """Counts per doc from :func:`page_audit`."""
    placed = F.col("page").isNotNull()
    last = F.max("page")
    return per_page.groupBy("doc").agg(
        F.sum("extractions").alias("extractions"),
        F.coalesce(F.sum(F.when(~placed, F.col("extractions"))), F.lit(0)).alias("unplaced"),
        F.count("page").alias("pages"), last.alias("last_page"),
        (F.greatest(last, F.lit(0)) - F.count_if(F.col("page") >= 1)).cast("long").alias("missing"),
        F.count_if(placed & ~F.col("readable")).alias("unreadable"),
        F.count_if(placed & F.col("revised")).alias("revised"))


def pages_to_extract(per_page: DataFrame) -> DataFrame:
    """``doc, page, problem`` of every ``missing`` or ``unreadable`` page."""
    last = per_page.groupBy("doc").agg(F.max("page").alias("last")).where("last >= 1")
    blocks = last.select("doc", "last", F.explode(F.sequence(F.lit(1), "last", F.lit(BLOCK))).alias("start"))
    expected = blocks.select("doc", F.explode(F.sequence("start", F.least("last", F.col("start") + (BLOCK - 1)))).alias("page"))
    found = per_page.select(F.col("doc").alias("found_doc"), F.col("page").alias("found_page"))
    missing = expected.join(found, F.col("doc").eqNullSafe(F.col("found_doc")) & (F.col("page") == F.col("found_page")),
                            "left_anti")
    unreadable = per_page.where("page is not null and not readable").select("doc", "page", F.lit("unreadable").alias("problem"))
    return missing.withColumn("problem", F.lit("missing")).unionByName(unreadable)
