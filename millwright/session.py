"""Spark session setup, checkpointing and the library's tuning settings."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let Python workers reuse freed memory instead of requesting it from the OS for every temporary NumPy array.
    "spark.executorEnv.MALLOC_TOP_PAD_": str(64 * 2**20),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings under the "spark.millwright." prefix. They control how work is partitioned and never affect exact results.
TUNING_DEFAULTS = {
    # Number of windows that start in each block of a series.
    "blockRows": 4096,
    # A time slice of a series, or a batch of messages, is only range-partitioned above this row count.
    "minSplitRows": 400_000,
    # Rows per salt value for a skewed machine in a salted join.
    "laneRows": 50_000,
    # Maximum distinct values per channel that a task may hold while computing a robust baseline.
    "histogramValues": 100_000,
    # Number of partial aggregates per machine that a task merges during model fitting.
    "mergeFanIn": 256,
    # Bucket count for new tables with one row per machine. Updating a machine rewrites its whole bucket, so aim for
    # a few thousand machines per bucket.
    "machineBuckets": 8,
    # Number of micro-batches between compactions of the partial sums and other small files that a stream appends.
    "foldEvery": 100,
}


def build_session(
    app_name: str = "millwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    conf = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_tuning_value(spark: SparkSession, name: str) -> int:
    """Return the session's value for a tuning setting, falling back to `TUNING_DEFAULTS`."""
    return int(spark.conf.get(f"spark.millwright.{name}", str(TUNING_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`) and set it on the SparkContext if needed.

    Only local sessions may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="millwright-")
    if urlparse(checkpoint_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently, so short Spark jobs don't leave executors idle, and return their results.

    The actions inherit the caller's job group. If any fail, the first one's error is raised after all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def configured(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of a `with` block, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
