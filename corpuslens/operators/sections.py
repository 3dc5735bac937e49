"""Page structure: contents pages, lines, section titles and page numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.text import trim_space
from corpuslens.operators.ordering import fill_down, group_ordinal
from corpuslens.session import materialize

CONTENTS_HEADING = "INDHOLD"
SECTION_MARKER = r"INDHOLD\s+KAPITEL"


def find_pages(pages: DataFrame, heading: str = CONTENTS_HEADING) -> DataFrame:
    """Pages whose text contains ``heading`` (case-sensitive, anywhere)."""
    return pages.where(F.col("text").contains(heading))


def first_matching_page(pages: DataFrame, heading: str = CONTENTS_HEADING) -> DataFrame:
    """Per doc, the lowest-numbered page containing ``heading``: ``doc, page, text``.

    An aggregate with partial combine: a document with many matching pages
    still sends one row per map partition.
    """
    first = (find_pages(pages, heading).groupBy("doc")
             .agg(F.min_by(F.struct("page", "text"), "page").alias("_first")))
    return first.select("doc", F.col("_first.page").alias("page"),
                        F.col("_first.text").alias("text"))


def split_lines(pages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per non-blank line: ``keys, line_no, line``.

    Text is split at line feeds and each piece trimmed of surrounding white
    space; ``line_no`` counts every piece, blank ones included.
    """
    return (pages.select(*keys, F.posexplode(F.split("text", "\n")).alias("_i", "_piece"))
                 .select(*keys, (F.col("_i") + 1).cast("int").alias("line_no"),
                         trim_space(F.col("_piece")).alias("line"))
                 .where(F.col("line") != ""))


def contents_titles(text, heading: str = CONTENTS_HEADING):
    """Titles listed on a contents page, in order: its lines, trimmed, without
    blank lines and the heading itself."""
    lines = F.transform(F.split(text, "\n"), lambda x: trim_space(x))
    return F.filter(lines, lambda x: (x != "") & (x != heading))


def page_structure(pages: DataFrame, heading: str = CONTENTS_HEADING,
                   marker: str = SECTION_MARKER) -> DataFrame:
    """One narrow row per page: ``doc, page, is_contents, is_marker, titles``.

    ``titles`` (the contents titles) is filled on contents pages only, so the
    table is a small fraction of the page text.  It is written once to the
    shared checkpoint folder: section labelling reads it several times, and
    rereading it is far cheaper than scanning and de-duplicating the page
    text once per use.
    """
    text = F.col("text")
    is_contents = text.contains(heading)
    narrow = pages.select("doc", "page",
                          F.coalesce(is_contents, F.lit(False)).alias("is_contents"),
                          F.coalesce(text.rlike(marker), F.lit(False)).alias("is_marker"),
                          F.when(is_contents, contents_titles(text, heading)).alias("titles"))
    return materialize(narrow, "page_structure")


def label_sections(pages: DataFrame, heading: str = CONTENTS_HEADING,
                   marker: str = SECTION_MARKER) -> DataFrame:
    """Section title of every page of documents that have a contents page.

    The k-th marker page (by page number) starts section k, titled by the k-th
    title of the first contents page (null when there are fewer titles).  A
    page belongs to the last marker at or before it; pages before the first
    marker get null.  The page text is read once into a narrow per-page table
    (:func:`page_structure`); marker positions and the forward fill run per
    block of pages on that table, so a very long document is spread over many
    tasks.
    """
    structure = page_structure(pages, heading, marker)
    contents = (structure.where("is_contents").groupBy("doc")
                         .agg(F.min_by("titles", "page").alias("titles")))
    docs = structure.join(contents.select("doc"), "doc", "left_semi")
    markers = group_ordinal(docs.where("is_marker").select("doc", "page"), ["doc"], "page", out="k")
    titles = contents.select("doc", F.posexplode("titles").alias("_i", "title"))
    titled = (markers.join(titles.select("doc", (F.col("_i") + 1).alias("k"), "title"), ["doc", "k"], "left")
                     .select("doc", "page", F.struct("k", "title").alias("_section")))
    with_markers = docs.select("doc", "page").join(titled, ["doc", "page"], "left")
    filled = fill_down(with_markers, ["doc"], "page", "_section", "_filled")
    return filled.select("doc", "page", F.col("_filled.title").alias("section"))


def fill_down_column(pages: DataFrame, column: str, group: str = "doc",
                     order: str = "page") -> DataFrame:
    """Replace nulls of ``column`` by the nearest earlier non-null value of the group."""
    filled = fill_down(pages.select(group, order, column), [group], order, column, "_filled")
    return filled.select(group, order, F.col("_filled").alias(column))


def number_pages(pages: DataFrame) -> DataFrame:
    """``ordinal`` = 1 + pages of the same doc with a lower page number."""
    return group_ordinal(pages.select("doc", "page"), ["doc"], "page")


# A chapter heading line of a novel: "CHAPTER" and a number, alone on the line.
CHAPTER_HEADING = r"^[ \t]*CHAPTER [0-9]+[ \t]*$"


def label_chapters(lines: DataFrame, group: str = "book", order: str = "line",
                   heading: str = CHAPTER_HEADING) -> DataFrame:
    """``group, order, chapter, heading`` for every line number inside a chapter.

    The k-th heading line of a book (by line number) starts chapter k; a line
    belongs to the last heading at or before it, and lines before the first
    heading are left out.  The text is read once into a narrow per-line
    table; headings are numbered and carried forward per block of lines on
    it, so a very long book is spread over many tasks.
    """
    # One narrow row per line, written once: the numbering and the forward
    # fill below read it several times instead of rescanning the text.
    # Lines that share a number share their chapter.
    narrow = materialize(lines.groupBy(group, order).agg(
        F.max(F.when(F.col("text").rlike(heading),
                     F.regexp_extract("text", "CHAPTER [0-9]+", 0))).alias("heading")), "line_headings")
    marks = narrow.where(F.col("heading").isNotNull())
    numbered = group_ordinal(marks, [group], order, out="chapter")
    keyed = narrow.select(group, order).join(
        numbered.select(group, order, F.struct("chapter", "heading").alias("_ch")),
        [group, order], "left")
    filled = fill_down(keyed, [group], order, "_ch", "_filled")
    return (filled.where(F.col("_filled").isNotNull())
                  .select(group, order, F.col("_filled.chapter").alias("chapter"),
                          F.col("_filled.heading").alias("heading")))
