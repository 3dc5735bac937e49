"""Documents into page rows: extracted text files, or binary files with a supplied extractor.

A document is one file.  Text extractors write a form feed after every page,
so the text of a document is cut into pages at form feeds and pages are
numbered from 1 in file order.  Binary documents (PDFs) are turned into page
strings by a caller-supplied function run inside Arrow batches on the
executors; no parser is bundled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Form feed: the page separator written by text extractors.
PAGE_BREAK = "\f"

PAGE_SCHEMA = "doc string, page int, text string"


def split_pages(docs: DataFrame, doc_col: str = "doc", text_col: str = "text") -> DataFrame:
    """``doc, page, text``: one row per page of each document's text.

    The text is cut at every form feed; a form feed at the very end closes the
    last page instead of opening an empty one.  Null text gives no pages.
    """
    pieces = F.split(F.col(text_col), PAGE_BREAK, -1)
    n = F.size(pieces)
    closed = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, n - 1)).otherwise(pieces)
    return (docs.select(F.col(doc_col).alias("doc"), F.posexplode(closed).alias("_i", "text"))
                .select("doc", (F.col("_i") + 1).cast("int").alias("page"), "text"))


def read_text_documents(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """``doc, text``: the whole text of every file under ``path`` matching ``glob``.

    A document is named by the ``doc=<name>`` folder it sits in when the
    folder is partitioned that way (one file per folder), else by its file
    name.  Each file is read whole by one task, so a document is bounded by
    its file.
    """
    reader = spark.read.option("pathGlobFilter", glob)
    if "doc" in reader.text(path, wholetext=True).columns:
        # Partition values stay strings ("007" is not the number 7).
        raw = reader.schema("value string, doc string").text(path, wholetext=True)
        doc = F.col("doc")
    else:
        raw = reader.text(path, wholetext=True)
        doc = F.col("_metadata.file_name")
    return raw.select(doc.alias("doc"), F.col("value").alias("text"))


def read_text_pages(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """``doc, page, text`` for every extracted-text document under ``path``."""
    return split_pages(read_text_documents(spark, path, glob))


def _extract_pages(extractor: Callable[[bytes], list[str]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, pages, texts = [], [], []
            for doc, content in zip(batch["doc"], batch["content"]):
                for i, text in enumerate(extractor(bytes(content)), start=1):
                    docs.append(doc)
                    pages.append(i)
                    texts.append(text)
            yield pd.DataFrame({"doc": pd.Series(docs, dtype=object),
                                "page": pd.Series(pages, dtype="int32"),
                                "text": pd.Series(texts, dtype=object)})
    return run


def read_binary_pages(spark: SparkSession, path: str, extractor: Callable[[bytes], list[str]],
                      glob: str = "*.pdf") -> DataFrame:
    """``doc, page, text`` for every binary document under ``path``.

    ``extractor`` maps a file's bytes to its page strings (for PDFs, a text
    extraction library); it runs per file inside Arrow-batched
    ``mapInPandas`` tasks.  Documents are named by file name.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
                  .select(F.col("_metadata.file_name").alias("doc"), "content"))
    return files.mapInPandas(_extract_pages(extractor), PAGE_SCHEMA)


def read_image_folder(spark: SparkSession, path: str, glob: str = "*.png") -> DataFrame:
    """``path, content``: the bytes of every image file under ``path``, ready for
    :func:`corpuslens.sources.images.decode_files`."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
                 .option("recursiveFileLookup", True).load(path)
                 .select("path", "content"))
