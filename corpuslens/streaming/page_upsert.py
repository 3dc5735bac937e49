"""Keep a current-pages table up to date from page extracts arriving as a stream.

Each micro-batch is reduced to its newest row per (doc, page) and written to
its own folder of a change log (``changes/batch_id=N``), overwriting that
folder if the batch is replayed after a failure; rows without a page number
go to ``quarantine/batch_id=N``.  The merge rule is idempotent and order-free,
so the current table is the newest row per key over the whole log, and late
rows never replace newer versions.  Stream progress is recorded in the
checkpoint location, so a stopped run resumes after the last committed batch.
:func:`compact` folds the log into a snapshot table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from corpuslens.sources.pages import PAGE_COLUMNS, PAGE_KEY, latest_per_key, pages_without_number
from corpuslens.sources.tables import REPORT_PAGES


# Message of the failure that ends a run after a set number of batches.
STOP_MESSAGE = "page upsert run stopped after the requested number of batches"


def _apply_batch(table_dir: str, stop_after: int | None = None):
    handled = [0]

    def apply(batch: DataFrame, batch_id: int) -> None:
        if stop_after is not None and handled[0] >= stop_after:
            raise RuntimeError(STOP_MESSAGE)
        handled[0] += 1
        batch = batch.persist()
        pages_without_number(batch).write.mode("overwrite").parquet(
            f"{table_dir}/quarantine/batch_id={batch_id}")
        latest = latest_per_key(batch.where(F.col("page").isNotNull()).select(*PAGE_COLUMNS),
                                PAGE_KEY)
        latest.write.mode("overwrite").parquet(f"{table_dir}/changes/batch_id={batch_id}")
        batch.unpersist()
    return apply


def run_page_upserts(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     stop_after: int | None = None) -> None:
    """Upsert every available extract file under ``source`` into ``table_dir``.

    Runs until the available input is processed.  With ``stop_after`` the run
    ends the way a crash would once that many micro-batches have committed:
    the next batch fails before writing anything, so it is neither written
    nor committed; running again with the same ``checkpoint`` replays it and
    goes on from there.
    """
    reader = spark.readStream.schema(REPORT_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
                   .foreachBatch(_apply_batch(table_dir, stop_after))
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    try:
        query.awaitTermination()
    except StreamingQueryException as err:
        if stop_after is None or STOP_MESSAGE not in str(err):
            raise


def current_from_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current pages: newest row per (doc, page) over the change log."""
    log = spark.read.parquet(f"{table_dir}/changes").select(*PAGE_COLUMNS)
    return latest_per_key(log, PAGE_KEY)


def compact(spark: SparkSession, table_dir: str, snapshot_dir: str,
            previous_snapshot: str | None = None) -> DataFrame:
    """Fold the change log into a snapshot table at ``snapshot_dir`` and read it.

    Snapshot rows keep the ``batch_id`` they came from.  With
    ``previous_snapshot`` (a folder an earlier call wrote) only that snapshot
    and the log batches after its newest batch are read, the older batch
    folders being pruned by the filter, so a long-running stream never
    rescans its whole history; the newest-wins rule is idempotent and
    order-free, so refolding a batch the snapshot already holds changes
    nothing.
    """
    log = spark.read.parquet(f"{table_dir}/changes").select(*PAGE_COLUMNS, "batch_id")
    if previous_snapshot is not None:
        prior = spark.read.parquet(previous_snapshot).select(*PAGE_COLUMNS, "batch_id")
        through = prior.agg(F.max("batch_id")).first()[0]
        if through is not None:
            log = log.where(F.col("batch_id") > through)
        log = log.unionByName(prior)
    latest_per_key(log, PAGE_KEY).sortWithinPartitions(*PAGE_KEY) \
        .write.mode("errorifexists").parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)
