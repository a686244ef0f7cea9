"""Runs streaming queries that update output tables through `foreachBatch` handlers."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwright.config import CYCLE_INTERVAL
from millwright.session import get_tuning_value
from millwright.sources.files import HadoopFileSystem
from millwright.sources.outputs import OutputTable, empty_frame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch. After a restart, Spark reruns the uncommitted batch with the same number (`replayed`).

    An idle cycle, which has no new data, has no batch number.
    """

    number: int | None = None
    replayed: bool = False

    def append_once(
        self, table: OutputTable, df: DataFrame, key: Sequence[str]
    ) -> None:
        """Append the batch's rows idempotently. Only a replayed batch has to check for existing keys."""
        if self.replayed:
            table.insert_new(df, key)
        elif self.number is not None or not table.exists():
            table.append(df)

    def folds(self, spark: SparkSession) -> bool:
        """Return whether this batch should run compaction, which happens every `foldEvery` batches except on replay."""
        return (
            bool(self.number)
            and self.number % get_tuning_value(spark, "foldEvery") == 0
            and not self.replayed
        )


BatchHandler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings. By default the stream processes all available data and stops, which suits a scheduler.

    With `follow` it runs until stopped, triggering one cycle every `interval`.
    """

    follow: bool = False
    interval: timedelta = CYCLE_INTERVAL
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


class _CycleRunner:
    """Calls a handler for Spark's micro-batches and for the idle cycles between them, never concurrently."""

    def __init__(
        self, stream: DataFrame, handle: BatchHandler, checkpoint: str
    ) -> None:
        self._stream = stream
        self._handle = handle
        self._checkpoint = checkpoint
        offset_files = HadoopFileSystem(stream.sparkSession, checkpoint).names(
            f"{checkpoint}/offsets"
        )
        self._last_begun = max(map(int, offset_files), default=-1)
        self._turn = Lock()
        self._ended_at = float("-inf")
        self._closed = False

    @contextmanager
    def started(self, cadence: TriggerConfig) -> Iterator[StreamingQuery]:
        processing_time = (
            f"{cadence.interval // timedelta(milliseconds=1)} milliseconds"
        )
        trigger = (
            {"processingTime": processing_time}
            if cadence.follow
            else {"availableNow": True}
        )
        writer = self._stream.writeStream.foreachBatch(self._on_batch).trigger(
            **trigger
        )
        query = writer.option("checkpointLocation", self._checkpoint).start()
        logger.info("stream %s keeps its progress in %s", query.id, self._checkpoint)
        try:
            yield query
        finally:
            # Stopping the query does not interrupt a running handler, so wait for it to finish first.
            self._closed = True
            with self._turn:
                logger.info("stream %s ends", query.id)
            query.stop()

    def run_unless_one_ended_after(self, cutoff: float) -> None:
        with self._turn:
            if self._ended_at <= cutoff:
                self._handle(
                    empty_frame(self._stream.sparkSession, self._stream.schema), Batch()
                )

    def _on_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with self._turn:
            if self._closed:
                raise InterruptedError(
                    "the stream is ending; this batch is left to the next run"
                )
            # If this batch fails, block idle cycles until Spark has replayed it.
            self._ended_at = float("inf")
            self._handle(batch_df, Batch(batch_no, batch_no <= self._last_begun))
            self._ended_at = time.monotonic()


def run_stream(
    stream: DataFrame,
    handle: BatchHandler,
    checkpoint: str,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call `handle` for each micro-batch until the stream has caught up or, in follow mode, until it is stopped.

    When no data arrives, `handle` gets an empty DataFrame so that it can react to a new model or to elapsed time.
    """
    runner = _CycleRunner(stream, handle, checkpoint)
    start_time = time.monotonic()
    with runner.started(cadence) as query:
        while not query.awaitTermination(cadence.interval.total_seconds()):
            if (
                cadence.follow
                and not query.status["isDataAvailable"]
                and query.lastProgress
            ):
                runner.run_unless_one_ended_after(
                    time.monotonic() - cadence.interval.total_seconds()
                )
    if not cadence.follow:
        runner.run_unless_one_ended_after(start_time)


@contextmanager
def stream_alongside(
    stream: DataFrame, handle: BatchHandler, checkpoint: str, interval: timedelta
) -> Iterator[None]:
    """Run a stream in the background during a `with` block, then run it once more to pick up the block's changes."""
    with _CycleRunner(stream, handle, checkpoint).started(
        TriggerConfig(follow=True, interval=interval)
    ) as query:
        yield
        if query.exception():
            raise query.exception()
    run_stream(stream, handle, checkpoint)
