"""The readings table and its append-only feed for streaming consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.joins import null_safe_join
from millwright.schemas import CHANNELS, DELIVERY_COLUMNS, READING_KEY
from millwright.session import checkpoint_frame, run_concurrently
from millwright.sources.layouts import (
    COMPRESSION_OPTIONS,
    DATE_COLUMN,
    READING_LAYOUT,
    add_date_column,
)
from millwright.sources.outputs import OutputTable
from millwright.sources.tables import feed_path

_DELIVERY_KEY = ("message_id", *DELIVERY_COLUMNS)


class ReadingStore:
    """Stores readings partitioned by event date in `table` and by arrival date in `feed`.

    A backfill rewrites partitions of the table, so a file stream reading it would process those rows twice. Every new
    reading is therefore also appended to the feed, whose files are immutable. Old feed partitions can be archived once
    all streams have consumed them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = OutputTable(spark, path, **READING_LAYOUT)
        self.feed = OutputTable(
            spark,
            feed_path(path),
            "arrival_date",
            options=COMPRESSION_OPTIONS,
            gather=False,
        )
        self.table.claim()

    def add(
        self, readings: DataFrame, may_repeat: bool = False, bulk: bool = False
    ) -> None:
        """Append deliveries to the table and the feed. Set `may_repeat` on retries to skip those already written."""
        rows = _to_store_rows(readings)
        if may_repeat:
            run_concurrently(
                rows.sparkSession,
                lambda: self.feed.insert_new(_to_feed_rows(rows), _DELIVERY_KEY),
                lambda: self.table.insert_new(rows, _DELIVERY_KEY, bulk),
            )
        else:
            run_concurrently(
                rows.sparkSession,
                lambda: self.feed.append(_to_feed_rows(rows)),
                lambda: self.table.append(rows, bulk),
            )

    def take_over(self, readings: DataFrame) -> None:
        """Import readings from another table, skipping those already stored or superseded by an ingested message."""
        if self.table.exists():
            ingested_keys = (
                self.table.read()
                .filter(F.col("message_id").isNotNull())
                .select(*READING_KEY)
            )
            readings = null_safe_join(readings, ingested_keys, READING_KEY, "left_anti")
        self.add(readings, may_repeat=True)

    def upsert(self, readings: DataFrame) -> None:
        """Upsert readings, replacing all deliveries with the same `READING_KEY`. Only new keys are added to the feed.

        Existing keys are looked up once. `readings` is evaluated several times, so pass a materialized DataFrame.
        """
        rows = _to_store_rows(readings)
        existing_keys = checkpoint_frame(
            self.table.stored_keys(rows, READING_KEY, DATE_COLUMN)
        )
        self.feed.insert_new(
            _to_feed_rows(
                null_safe_join(
                    rows, existing_keys.drop(DATE_COLUMN), READING_KEY, "left_anti"
                )
            ),
            _DELIVERY_KEY,
        )
        self.table.merge(rows, READING_KEY, self.table.partitions_of(existing_keys))

    def matching(self, readings: DataFrame) -> DataFrame:
        """Return stored rows that match `readings` on `READING_KEY` and `message_id`. Other time ranges are not read."""
        key_cols = (*READING_KEY, "message_id")
        rows = _to_store_rows(readings)
        return null_safe_join(
            self.table.near(rows, key_cols),
            rows.select(*key_cols),
            key_cols,
            "left_semi",
        )


def _to_store_rows(readings: DataFrame) -> DataFrame:
    """Project readings onto the store's schema. `message_id` is null for readings that did not come from a message."""
    message_id = (
        F.col("message_id")
        if "message_id" in readings.columns
        else F.lit(None).cast("bigint")
    )
    return add_date_column(
        readings.select(
            message_id.alias("message_id"), *READING_KEY, "ingest_ts", *CHANNELS
        ),
        "ts",
    )


def _to_feed_rows(rows: DataFrame) -> DataFrame:
    return add_date_column(rows, "ingest_ts").withColumnRenamed(
        DATE_COLUMN, "arrival_date"
    )
