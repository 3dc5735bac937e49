"""Running word counts over page extracts arriving as a stream.

Repeated copies of an extraction (same ``page_uid``) are dropped with
streaming deduplication, whose seen-id state lives in the checkpoint.  Exact
deduplication has to remember every id, so unless the session names a state
store the job uses Spark's RocksDB state store, which keeps that state on
local disk off the JVM heap and checkpoints it incrementally; the
counts are a streaming aggregation in update mode, so each micro-batch emits
only the words whose totals changed.  Those rows go to ``changes/batch_id=N``
(overwritten if the batch is replayed); the current count of a word is its
row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.text import words
from corpuslens.sources.tables import REPORT_PAGES


def _write_changes(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/changes/batch_id={batch_id}")
    return write


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_word_counts(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Count the words of every available extract under ``source``."""
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    reader = spark.readStream.schema(REPORT_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(source).select("page_uid", "text").dropDuplicates(["page_uid"])
    counts = (pages.select(F.explode(words(F.col("text"))).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    query = (counts.writeStream.outputMode("update")
                   .foreachBatch(_write_changes(table_dir))
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()


def current_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``word, n``: each word's total from the latest batch that changed it."""
    log = spark.read.parquet(f"{table_dir}/changes")
    return log.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))


def compact_counts(spark: SparkSession, table_dir: str, snapshot_dir: str,
                   previous_snapshot: str | None = None) -> DataFrame:
    """Write the current counts (``word, n, batch_id``) to ``snapshot_dir``.

    With ``previous_snapshot`` only that snapshot and the batches after its
    newest batch are read (older batch folders are pruned): a word's current
    count is its row from the latest batch that changed it, wherever it is.
    """
    log = spark.read.parquet(f"{table_dir}/changes").select("word", "n", "batch_id")
    if previous_snapshot is not None:
        prior = spark.read.parquet(previous_snapshot).select("word", "n", "batch_id")
        through = prior.agg(F.max("batch_id")).first()[0]
        if through is not None:
            log = log.where(F.col("batch_id") > through)
        log = log.unionByName(prior)
    latest = log.groupBy("word").agg(F.max_by(F.struct("n", "batch_id"), "batch_id").alias("_r"))
    latest.select("word", "_r.n", "_r.batch_id").write.mode("errorifexists").parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)
