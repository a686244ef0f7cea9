"""Streaming ingestion of raw messages and readings into the reading store."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.config import DEFAULT_DECODING_CONFIG, DecodingConfig
from millwright.operators.messages import (
    MESSAGE_KEY,
    get_accepted_readings,
    decode_messages,
    get_rejected_messages,
)
from millwright.schemas import READING_KEY
from millwright.session import cached, get_tuning_value
from millwright.sources.layouts import add_date_column
from millwright.sources.outputs import OutputTable
from millwright.sources.readings import ReadingStore
from millwright.streaming.runner import Batch, BatchHandler

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestHandler:
    """Stores the valid messages of each batch as readings and quarantines the invalid ones.

    `then` is an optional downstream handler, called with the accepted readings while they are still cached.
    """

    readings: ReadingStore
    quarantine: OutputTable
    decoding: DecodingConfig = DEFAULT_DECODING_CONFIG
    then: BatchHandler | None = None

    def __call__(self, payloads: DataFrame, batch: Batch) -> None:
        with cached(decode_messages(payloads)) as decoded:
            message_count, rejected_count = decoded.agg(
                F.count("*"), F.count("reason")
            ).first()
            accepted = get_accepted_readings(decoded, self.decoding)
            if message_count > rejected_count or not self.readings.table.exists():
                is_backlog = message_count > get_tuning_value(
                    payloads.sparkSession, "minSplitRows"
                )
                self.readings.add(accepted, may_repeat=batch.replayed, bulk=is_backlog)
            if rejected_count or not self.quarantine.exists():
                batch.append_once(
                    self.quarantine,
                    add_date_column(get_rejected_messages(decoded), "ingest_ts"),
                    MESSAGE_KEY,
                )
            logger.info(
                "accepted %d messages and quarantined %d",
                message_count - rejected_count,
                rejected_count,
            )
            if self.then:
                self.then(accepted, batch)


def deduplicate_stream(
    readings: DataFrame, table: OutputTable, watermark_delay: timedelta | None = None
) -> tuple[DataFrame, BatchHandler]:
    """Return a stream and a batch handler that together write deduplicated readings to `table`.

    By default each batch is checked against the stored keys in its time range; files are sorted by time, so the scan
    skips the rest. This is stateless and exact no matter how late a duplicate arrives. With a `watermark_delay`,
    duplicates are detected using Spark's state store and the table is not read. This is cheaper, but duplicates and
    out-of-order files must then arrive within the delay.
    """
    key = list(READING_KEY)
    if watermark_delay is None:
        return readings, lambda df, _: table.insert_new(
            add_date_column(df.dropDuplicates(key), "ts"), key
        )
    watermarked = readings.withWatermark(
        "ingest_ts", f"{watermark_delay // timedelta(seconds=1)} seconds"
    )
    deduplicated = watermarked.dropDuplicatesWithinWatermark(key)
    return deduplicated, lambda df, batch: batch.append_once(
        table, add_date_column(df, "ts"), key
    )
