"""Session helpers: the shared checkpoint folder and per-run work folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.tillflow.workDir"
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
PART_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Compressed size up to which Spark merges the parts of a shuffle: some 700,000 till lines.
PART_SIZE = "8m"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only where none is configured.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``.
    Only a local-mode session without that setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables one run writes, under shared storage.

    ``spark.tillflow.workDir`` names the parent when set; otherwise the checkpoint folder is used.
    """
    parent = spark.conf.get(WORK_DIR_CONF, None) or checkpoint_dir(spark)
    return f"{parent.rstrip('/')}/tillflow-{name}-{uuid.uuid4().hex[:12]}"


def stage_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one intermediate table, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tillflow-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage", reader: SparkSession | None = None, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back, in the session ``reader`` if given.

    Cuts the lineage like a reliable checkpoint and survives the loss of any executor, but
    stores columns compressed instead of serialised row objects, so it writes and reads faster.
    """
    spark = df.sparkSession
    path = folder or stage_folder(spark, name)
    with small_parts(spark):
        df.write.parquet(path)
    return (reader or spark).read.parquet(path)


@contextmanager
def small_parts(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark merges small parts of a shuffle only up to ``PART_SIZE``, unless it is set to less.

    By default it makes about as many parts as there are cores, up to 64 MB each. With large tables, those are too large to be sorted
    in memory, and a few cores work on the last ones while all others wait.
    """
    before, size = spark.conf.get(PART_SIZE_CONF), spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    spark.conf.set(PART_SIZE_CONF, min(before, PART_SIZE, key=size))
    try:
        yield
    finally:
        spark.conf.set(PART_SIZE_CONF, before)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 2_000) -> Iterator[None]:
    """Within this block, Python functions receive at most ``rows`` rows at once.

    For texts of some kilobytes each: a task holds a batch several times, as columns in both processes and as strings.
    """
    before = spark.conf.get(BATCH_ROWS_CONF)
    spark.conf.set(BATCH_ROWS_CONF, str(rows if int(before) <= 0 else min(rows, int(before))))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS_CONF, before)


def large_row_session(spark: SparkSession, rows: int = 8) -> SparkSession:
    """A session of the same application whose Python functions receive at most ``rows`` rows at once.

    For rows of some megabytes each: by default Spark hands over 10,000 at once, so a task would hold its whole input.
    """
    session = spark.newSession()
    session.conf.set(BATCH_ROWS_CONF, str(rows))
    return session
