"""A search index over pages, kept as two tables that updates only add to.

``postings`` holds how often each word is on each page, dealt into folders by
word, so that a search opens only the folders of its words.  ``pages`` holds one
row per indexed extraction of a page.  An update writes its postings first and
its page rows last: until then searches do not see it, and an update that was
broken off leaves nothing that a search would find.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.text import words
from corpuslens.operators.ordering import top_k_with_close_ties
from corpuslens.session import materialize
from corpuslens.sources.pages import current_pages

WORD_FOLDERS = 32
POSTINGS = "doc string, page int, word string, n long, batch string, folder int"
PAGES = "doc string, page int, extracted_at timestamp, page_uid string, length long, batch string"


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_FOLDERS)).cast("int")


def update_index(pages: DataFrame, index_dir: str) -> None:
    """Add extracted pages to the index in ``index_dir``, or start it there.

    ``pages`` has ``doc, page, page_uid, extracted_at, text``.  The newest
    extraction of a page counts, in whichever order they arrive.
    """
    batch = F.lit(uuid.uuid4().hex)
    current = current_pages(pages, ["doc", "page", "page_uid", "extracted_at", "text"]).withColumn("_words", words(F.col("text")))
    postings = (current.select("doc", "page", F.explode("_words").alias("word")).groupBy("doc", "page", "word")
                .agg(F.count("*").alias("n")).withColumn("batch", batch).withColumn("folder", _folder(F.col("word"))))
    # Ranges, so that a word on very many pages is spread over several files.
    order = ["folder", "word", "doc", "page"]
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (postings.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .write.mode("append").partitionBy("folder").parquet(f"{index_dir}/postings"))
    length = F.when(F.col("_words").isNull(), 0).otherwise(F.size("_words")).cast("long")
    (current.select("doc", "page", "extracted_at", F.col("page_uid").cast("string").alias("page_uid"), length.alias("length"), batch.alias("batch"))
     .write.mode("append").parquet(f"{index_dir}/pages"))


def search(spark: SparkSession, index_dir: str, searches: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """``by, doc, page, score, rank``: the ``k`` best pages of each search by BM25, ties kept.

    ``searches`` has ``by, word``, one row per word of a search.
    """
    newest = F.max(F.struct("extracted_at", "page_uid", "batch", "length")).alias("_newest")
    live = (spark.read.schema(PAGES).parquet(f"{index_dir}/pages").groupBy("doc", "page").agg(newest)
            .select("doc", "page", "_newest.batch", "_newest.length").where(F.col("length") > 0))
    n_pages, mean = live.agg(F.count("*"), F.avg("length")).first()

    folders = [r[0] for r in searches.select(_folder(F.col("word"))).distinct().collect()]  # at most WORD_FOLDERS
    postings = spark.read.schema(POSTINGS).parquet(f"{index_dir}/postings").where(F.col("folder").isin(folders))
    hits = materialize(postings.join(searches.select("word").distinct(), "word", "left_semi")
                       .join(live, ["doc", "page", "batch"]).select("doc", "page", "word", "n", "length"), "search-hits")

    spread = hits.groupBy("word").agg(F.count("*").alias("_pages"))
    rarity = F.log1p((F.lit(n_pages) - F.col("_pages") + 0.5) / (F.col("_pages") + 0.5))
    weighed = searches.join(spread, "word").select(*by, "word", rarity.alias("_rarity"))
    n, relative = F.col("n"), F.col("length") / F.lit(mean or 1.0)
    scores = hits.join(weighed, "word").groupBy(*by, "doc", "page").agg(
        F.sum(F.col("_rarity") * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * relative))).alias("score"))
    return top_k_with_close_ties(scores, k, "score", by).select(*by, "doc", "page", "score", "rank")
