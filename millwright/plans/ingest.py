"""Batch jobs that parse messages into readings and maintain the reading store."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.config import (
    DEFAULT_AS_OF,
    SERVING_LOOKBACK,
    DEFAULT_DECODING_CONFIG,
    DecodingConfig,
)
from millwright.operators.joins import null_safe_join
from millwright.operators.messages import (
    MESSAGE_KEY,
    get_accepted_readings,
    decode_messages,
    get_rejected_messages,
)
from millwright.operators.series import get_latest_rows
from millwright.schemas import CHANNELS, DELIVERY_COLUMNS, READING_KEY, TABLE_SCHEMAS
from millwright.session import cached, checkpoint_frame, run_concurrently
from millwright.sources.layouts import DATE_LAYOUT, add_date_column
from millwright.sources.outputs import OutputTable
from millwright.sources.readings import ReadingStore
from millwright.sources.tables import (
    OutputFolder,
    filter_by_workspaces,
    read_lookback,
    read_matching_dates,
    read_table,
    table_path,
)


def parse_payloads(
    spark: SparkSession,
    data_dir: str,
    *,
    decoding: DecodingConfig = DEFAULT_DECODING_CONFIG,
) -> DataFrame:
    """Parse the raw messages into readings without writing any output."""
    return get_accepted_readings(
        decode_messages(read_table(spark, data_dir, "payloads")), decoding
    )


def rejected_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the messages that ingestion rejects, with the reason, to help identify faulty senders.

    Messages not already in the `quarantine` table are appended to it.
    """
    decoded_df = decode_messages(read_table(spark, data_dir, "payloads"))
    return get_rejected_messages(
        _quarantine_rejected(OutputFolder(spark, output_dir), decoded_df).read()
    )


def backfill_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    backlog: str | None = None,
    backlog_format: str = "parquet",
    decoding: DecodingConfig = DEFAULT_DECODING_CONFIG,
) -> DataFrame:
    """Upsert a backlog of message files into the reading store, so that resent readings replace stored ones.

    Reads the `backlog` folder, defaulting to the `payloads` table. Messages are deduplicated by series and event
    time, keeping the latest arrival; rejected messages go to `quarantine`. Only date partitions with a resent reading
    are rewritten. Returns the upserted rows as stored, with an `action` of `updated` or `inserted`.
    """
    out = OutputFolder(spark, output_dir)
    reader = spark.read.schema(TABLE_SCHEMAS["payloads"]).format(backlog_format)
    payloads_df = reader.load(backlog or table_path(data_dir, "payloads"))

    def prepare_backlog() -> tuple[DataFrame, DataFrame]:
        with cached(decode_messages(payloads_df)) as decoded_df:
            accepted_df = get_accepted_readings(decoded_df, decoding)
            latest_df = checkpoint_frame(
                get_latest_rows(
                    accepted_df, 1, ["ingest_ts", "message_id"], READING_KEY
                )
            )
            _quarantine_rejected(out, decoded_df)
        existing_keys_df = read_matching_dates(
            spark, data_dir, "readings", latest_df, "ts"
        ).select(*READING_KEY)
        return latest_df, checkpoint_frame(
            null_safe_join(
                existing_keys_df,
                latest_df.select(*READING_KEY),
                READING_KEY,
                "left_semi",
            ).distinct()
        )

    if out.is_folder(data_dir):
        # Opening the store completes any interrupted rewrite, which must happen before the table is read.
        store, (upserts_df, matched_keys_df) = (
            _sync_reading_store(out, data_dir),
            prepare_backlog(),
        )
    else:
        store, (upserts_df, matched_keys_df) = run_concurrently(
            spark, lambda: _sync_reading_store(out, data_dir), prepare_backlog
        )
    store.upsert(upserts_df)

    updates_df = matched_keys_df.withColumn("action", F.lit("updated"))
    return null_safe_join(
        store.matching(upserts_df), updates_df, READING_KEY, "left"
    ).select(
        *READING_KEY,
        "ingest_ts",
        *CHANNELS,
        F.coalesce("action", F.lit("inserted")).alias("action"),
    )


def scan_lookback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = SERVING_LOOKBACK,
    workspaces: Sequence[str] | None = None,
) -> DataFrame:
    """Store the readings partitioned by event date, then read the lookback window using partition pruning."""
    out = OutputFolder(spark, output_dir)
    _sync_reading_store(out, data_dir)
    recent_df = read_lookback(spark, out.path, "readings", as_of, lookback)
    return filter_by_workspaces(recent_df, workspaces).select(
        *DELIVERY_COLUMNS, *CHANNELS
    )


def _sync_reading_store(out: OutputFolder, data_dir: str) -> ReadingStore:
    """Sync the output folder's reading store with the input table and return the store."""
    store = ReadingStore(out.spark, table_path(out.path, "readings"))
    if not out.is_folder(data_dir):
        store.take_over(read_table(out.spark, data_dir, "readings"))
    return store


def _quarantine_rejected(out: OutputFolder, decoded_df: DataFrame) -> OutputTable:
    quarantine = out.table("quarantine", **DATE_LAYOUT)
    quarantine.insert_new(
        add_date_column(get_rejected_messages(decoded_df), "ingest_ts"), MESSAGE_KEY
    )
    return quarantine
