"""Session helpers: building a session and locating shared scratch storage.

Intermediate tables that cut lineage, side outputs of the end-to-end jobs and
streaming checkpoints all live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never in a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_scopes: list[list[DataFrame]] = []  # intermediate tables of each open ``temporary_tables`` block


def build_session(master: str = "local[*]", app_name: str = "corpuslens",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; the web UI stays off.  ``checkpoint_dir`` is only applied when the
    cluster does not already name one.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_base(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_base(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; intermediate tables and stream "
            "checkpoints need a shared folder")
    return base


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the shared checkpoint folder."""
    return f"{checkpoint_base(spark).rstrip('/')}/corpuslens/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint area and read it back.

    Used where a later step must see exactly the same rows as an earlier one
    (values from non-deterministic expressions, positions after a range
    shuffle) and to cut long lineages; a lost executor then rereads files
    instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    table = spark.read.parquet(path)
    table.scratch_folder = path
    if _scopes:
        _scopes[-1].append(table)
    return table


def release(table: DataFrame) -> None:
    """Delete the files of a ``materialize``d table that no plan reads any more."""
    spark, path = table.sparkSession, table.scratch_folder
    if path:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        table.scratch_folder = None


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the intermediate tables that jobs write inside the block when it ends.

    The jobs' results are lazy and read these tables, so write the results inside
    the block.
    """
    _scopes.append([])
    try:
        yield
    finally:
        for table in _scopes.pop():
            release(table)
