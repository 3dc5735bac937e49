"""Page extracts: picking the current version of every document page.

A PDF page can be extracted several times; the newest extraction (latest
``extracted_at``, ties to the larger ``page_uid``) is the current one.  Exact
copies of a row share their ``page_uid`` and collapse.  Rows without a page
number cannot be placed and are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_COLUMNS = ["doc", "page", "page_uid", "text", "lang", "extracted_at"]
PAGE_KEY = ["doc", "page"]


def latest_per_key(df: DataFrame, key: list[str], parts: int | None = None) -> DataFrame:
    """Keep one row per ``key``: the latest extraction, ties to the larger uid.

    An aggregate ``max_by(row, (extracted_at, page_uid))``.  It sorts whole rows by
    key, so they are shuffled first: a task then sorts one shuffle partition, not
    all the text of the file part that it reads.  Rows equal in both ordering
    fields are copies, so the pick is deterministic.  ``parts`` sets how many
    partitions the rows are dealt to; without it Spark joins small ones.
    """
    values = [c for c in df.columns if c not in key]
    order = F.struct("extracted_at", "page_uid")
    picked = df.repartition(*([parts] if parts else []), *key).groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])


def current_pages(pages: DataFrame, columns: list[str] | None = None, spread: bool = False) -> DataFrame:
    """Current version of every (doc, page) with a page number.

    ``columns`` names the columns the caller needs; the rest are pruned before
    the shuffle (the ordering columns are always read).  ``spread`` keeps all
    ``spark.sql.shuffle.partitions``, for callers that work long on each page: Spark
    would join them into slightly more than there are cores, and most cores would
    wait for the last few.
    """
    keep = columns or PAGE_COLUMNS
    needed = list(dict.fromkeys(PAGE_KEY + ["extracted_at", "page_uid"] + keep))
    latest = latest_per_key(pages.select(*needed).where(F.col("page").isNotNull()), PAGE_KEY,
                            int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")) if spread else None)
    return latest.select(*keep)


def pages_without_number(pages: DataFrame) -> DataFrame:
    """Extracts that have no page number: the quarantine side table."""
    return (pages.where(F.col("page").isNull())
                 .withColumn("problem", F.lit("null_page")))
