"""Page-level jobs over report pages: contents, lines, sections, numbering and
the ingest of page extracts into a current-pages table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.text import words
from corpuslens.operators import (audit, collocations, frequency, graph, history, sections, segmentation, sentiment,
                                  tokens)
from corpuslens.operators.ordering import global_ordinal, top_k_with_ties
from corpuslens.operators.upsert import upsert_latest
from corpuslens.session import materialize, scratch_path
from corpuslens.sources.pages import PAGE_COLUMNS, current_pages, pages_without_number
from corpuslens.sources.tables import read_table
from corpuslens.sources.word_lists import keyword_set, polarity_lexicon, stop_word_set

# Extractions before this instant form the base table of the merge job.
MERGE_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

# Keyword list whose words anchor the section follower counts (Danish he / she).
SECTION_ANCHOR_LIST = "anchors_da"


def _current(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return current_pages(read_table(spark, base_dir, "report_pages"), columns)


def find_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current pages whose text contains the contents heading."""
    return sections.find_pages(_current(spark, base_dir, ["doc", "page", "text"])).select("doc", "page")


def first_contents_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report, the first page with the contents heading and its text."""
    return sections.first_matching_page(_current(spark, base_dir, ["doc", "page", "text"]))


def split_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed, non-blank lines of every current page."""
    return sections.split_lines(_current(spark, base_dir, ["doc", "page", "text"]), ["doc", "page"])


def fill_down_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page language, missing values filled from the nearest earlier page."""
    return sections.fill_down_column(_current(spark, base_dir, ["doc", "page", "lang"]), "lang")


def number_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive page ordinals from 1 within every report."""
    return sections.number_pages(_current(spark, base_dir, ["doc", "page"]))


def page_ordinals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All current pages numbered straight through, reports in name order."""
    return global_ordinal(_current(spark, base_dir, ["doc", "page"]), ["doc", "page"])


def label_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Section title of every page of reports with a contents page."""
    return sections.label_sections(_current(spark, base_dir, ["doc", "page", "text"]))


def section_top_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every anthology section, ties kept.

    Pages are labelled with their section first; pages before the first
    section marker, or in sections without a title, are left out.
    """
    cur = _current(spark, base_dir, ["doc", "page", "text"])
    labelled = sections.label_sections(cur).where(F.col("section").isNotNull())
    toks = tokens.tokenize(cur.join(labelled, ["doc", "page"]), ["doc", "section"])
    return frequency.top_words(toks.drop("pos"), k, by=["doc", "section"])


def section_anchor_followers(spark: SparkSession, base_dir: str,
                             anchor_list: str = SECTION_ANCHOR_LIST) -> DataFrame:
    """How often each word follows each anchor word within every titled section.

    Pages are labelled with their section, adjacent word pairs are formed on
    every page of a titled section and re-split at non-alphanumeric
    characters (as the novel follower jobs do), and pairs whose first word is
    an anchor are counted per (doc, section).
    """
    cur = _current(spark, base_dir, ["doc", "page", "text"])
    labelled = sections.label_sections(cur).where(F.col("section").isNotNull())
    pairs = collocations.alnum_split(
        collocations.bigrams(cur.join(labelled, ["doc", "page"]), ["doc", "section"]))
    anchors = keyword_set(read_table(spark, base_dir, "keyword_lists"), anchor_list)
    return collocations.follower_counts(pairs, anchors, by=["doc", "section"])


def section_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per titled section: positive, negative and net lexicon occurrences over
    its pages (a sentiment profile of the anthology's sections)."""
    cur = _current(spark, base_dir, ["doc", "page", "text"])
    labelled = sections.label_sections(cur).where(F.col("section").isNotNull())
    lexicon = polarity_lexicon(read_table(spark, base_dir, "polarity_words"))
    per_page = sentiment.page_polarity(cur.join(labelled, ["doc", "page"]), lexicon,
                                       ["doc", "page", "section"])
    return sentiment.document_sentiment(per_page, ["doc", "section"])


def section_word_contrast(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per titled section, the ``k`` cleaned words most over-represented in the
    section compared with the rest of its report (ties kept).

    Words are cleaned as for the theme reports (stop words removed, Danish
    alphabet test); only pages of titled sections count.  The (doc, section,
    word) counts are written once and every total is derived from them.
    """
    cur = _current(spark, base_dir, ["doc", "page", "text"])
    labelled = sections.label_sections(cur).where(F.col("section").isNotNull())
    toks = tokens.tokenize(cur.join(labelled, ["doc", "page"]), ["doc", "section"])
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    counts = materialize(frequency.word_counts(tokens.clean_words(toks, stop), ["doc", "section"]),
                         "section_word_counts")
    scored = frequency.group_contrast(counts, ["doc"], "section")
    return top_k_with_ties(scored, k, "ratio", ["doc", "section"]).select(
        "doc", "section", "word", "n", "n_rest", "log_ratio", "rank")


def section_tf_idf(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per titled section, the ``k`` cleaned words (ties kept) with the highest
    tf-idf above 0 among the titled sections of its report."""
    cur = _current(spark, base_dir, ["doc", "page", "text"])
    labelled = sections.label_sections(cur).where(F.col("section").isNotNull())
    toks = tokens.tokenize(cur.join(labelled, ["doc", "page"]), ["doc", "section"])
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    counts = materialize(frequency.word_counts(tokens.clean_words(toks, stop), ["doc", "section"]),
                         "section_word_counts")
    totals = counts.groupBy("doc", "section").agg(F.sum("n").alias("total"))
    n_sections = totals.groupBy("doc").agg(F.count("section").alias("n_sections"))
    spread = counts.groupBy("doc", "word").agg(F.count("section").alias("n_with_word"))
    weight = F.col("n") * F.log(F.col("n_sections") / F.col("n_with_word"))
    scored = (counts.join(totals, ["doc", "section"]).join(n_sections, "doc").join(spread, ["doc", "word"])
              .where("n_with_word < n_sections")
              .withColumn("tf_idf", weight / F.col("total"))
              .withColumn("weight", F.round(weight, 9)))  # equal for equal scores, whatever their last bits
    return top_k_with_ties(scored, k, "weight", ["doc", "section"]).select(
        "doc", "section", "word", "n", "tf_idf", "rank")


def extraction_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing, unreadable and revised pages of every report.

    Writes the pages to extract again (``doc, page, problem``) to
    ``extract_again`` under ``out_dir``.
    """
    out = out_dir or scratch_path(spark, "extraction_audit")
    per_page = materialize(audit.page_audit(read_table(spark, base_dir, "report_pages")), "page_audit")
    audit.pages_to_extract(per_page).write.mode("errorifexists").parquet(f"{out}/extract_again")
    return audit.document_audit(per_page)


def section_bigram_graph(spark: SparkSession, base_dir: str,
                         min_count_exclusive: int = 1) -> DataFrame:
    """Per titled section, the directed word graph of adjacent word pairs seen
    more than ``min_count_exclusive`` times on its pages (pairs stay inside a
    page), to compare the sections' recurring phrases."""
    cur = _current(spark, base_dir, ["doc", "page", "text"])
    labelled = sections.label_sections(cur).where(F.col("section").isNotNull())
    pairs = collocations.bigrams(cur.join(labelled, ["doc", "page"]), ["doc", "section"])
    counts = frequency.count_by(pairs, ["doc", "section", "w1", "w2"])
    return graph.word_graph_edges(counts, min_count_exclusive, by=["doc", "section"])


def _write_current(df: DataFrame, path: str) -> None:
    # The key shuffle of the version pick already groups rows by (doc, page);
    # sorting inside each file keeps row-group statistics selective on doc.
    df.sortWithinPartitions("doc", "page").write.mode("errorifexists").parquet(path)


def ingest_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate page extracts and write the current version of every page.

    Writes ``quarantine`` (rows without a page number, with a reason) and
    ``current_pages`` under ``out_dir`` (a fresh folder of the shared
    checkpoint area by default) and returns the written current pages.
    """
    out = out_dir or scratch_path(spark, "ingest_pages")
    raw = read_table(spark, base_dir, "report_pages")
    pages_without_number(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    _write_current(current_pages(raw), f"{out}/current_pages")
    return spark.read.parquet(f"{out}/current_pages").select(*PAGE_COLUMNS)


def merge_page_updates(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Build a base table from the extractions before ``cutoff``, then upsert the
    later ones into it; older extractions never overwrite newer ones.

    Writes ``base``, ``quarantine`` (update rows without a page number) and
    ``merged`` under ``out_dir``; returns the merged table.
    """
    out = out_dir or scratch_path(spark, "merge_page_updates")
    raw = read_table(spark, base_dir, "report_pages")
    before = F.col("extracted_at") < F.lit(cutoff)
    _write_current(current_pages(raw.where(before)), f"{out}/base")
    updates = raw.where(~before)
    pages_without_number(updates).write.mode("errorifexists").parquet(f"{out}/quarantine")
    base = spark.read.parquet(f"{out}/base")
    _write_current(upsert_latest(base, updates), f"{out}/merged")
    return spark.read.parquet(f"{out}/merged").select(*PAGE_COLUMNS)


def pages_as_of(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every report page with its period of validity.

    Writes the history to ``out_dir/page_history`` and returns it; ``history.as_of``
    gives the reports as they stood at any time.
    """
    out = out_dir or scratch_path(spark, "pages_as_of")
    history.page_history(read_table(spark, base_dir, "report_pages")).write.mode("errorifexists").parquet(f"{out}/page_history")
    return spark.read.parquet(f"{out}/page_history")


def segment_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sections of the reports without a contents page, with borders where their vocabulary changes."""
    current = _current(spark, base_dir, ["doc", "page", "text"])
    read = materialize(current.select("doc", "page", words(F.col("text")).alias("words"),
                                      F.col("text").contains(sections.CONTENTS_HEADING).alias("contents")), "report-page-words")
    plain = read.join(read.where("contents").select("doc").distinct(), "doc", "left_anti")
    stop = stop_word_set(read_table(spark, base_dir, "stop_words"))
    counts = tokens.clean_words(frequency.counts_within_rows(plain, ["doc", "page"], F.col("words")), stop)
    return segmentation.segment_pages(plain.select("doc", "page"), counts)
