"""Stream jobs over the report page extracts of a table folder.

The extracts file is read as a file stream; progress, state and the change
logs live in fresh folders of the shared checkpoint area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslens.session import scratch_path
from corpuslens.sources.pages import PAGE_COLUMNS
from corpuslens.sources.tables import table_path
from corpuslens.streaming import page_upsert, word_counts


def single_file_source(path: str) -> str:
    """A glob that matches exactly the file ``path``.

    The file stream source reads folders or glob patterns; a single extracts
    file is streamed through a pattern whose last character is a one-letter
    class.
    """
    return f"{path[:-1]}[{path[-1]}]"


def stream_page_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current pages kept up to date from the page extracts read as a stream."""
    out = out_dir or scratch_path(spark, "stream_page_upsert")
    page_upsert.run_page_upserts(spark, single_file_source(table_path(base_dir, "report_pages")),
                                 f"{out}/table", f"{out}/checkpoint")
    return page_upsert.compact(spark, f"{out}/table", f"{out}/current_pages").select(*PAGE_COLUMNS)


def stream_word_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running word counts over the page extracts read as a stream."""
    out = out_dir or scratch_path(spark, "stream_word_counts")
    word_counts.run_word_counts(spark, single_file_source(table_path(base_dir, "report_pages")),
                                f"{out}/table", f"{out}/checkpoint")
    return word_counts.current_counts(spark, f"{out}/table")


def resume_page_ingest(spark: SparkSession, arrivals_dir: str, out_dir: str | None = None,
                       stop_after: int | None = None) -> DataFrame:
    """Ingest a folder of arrival files one file per micro-batch.

    With ``stop_after`` the first run ends, as a crash would, after that
    many batches and a second run resumes from the checkpoint; the result
    equals one uninterrupted run.
    """
    out = out_dir or scratch_path(spark, "resume_page_ingest")
    table, checkpoint = f"{out}/table", f"{out}/checkpoint"
    if stop_after is not None:
        page_upsert.run_page_upserts(spark, arrivals_dir, table, checkpoint,
                                     max_files_per_trigger=1, stop_after=stop_after)
    page_upsert.run_page_upserts(spark, arrivals_dir, table, checkpoint, max_files_per_trigger=1)
    return page_upsert.compact(spark, table, f"{out}/current_pages").select(*PAGE_COLUMNS)
