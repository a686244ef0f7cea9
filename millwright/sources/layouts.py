"""Partitioning, sort order and write options for persistent tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import utc_date
from millwright.schemas import KEY

DATE_COLUMN = "event_date"
# Tables with one row per machine are partitioned by a column named with this prefix followed by the bucket count.
BUCKET_PREFIX = "bucket_of_"

# Write options for large Parquet tables.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# Keyword arguments for `OutputTable`.
DATE_LAYOUT = {"split_by": DATE_COLUMN}
READING_LAYOUT = {
    "split_by": DATE_COLUMN,
    "sort_by": ("ts", KEY, "ingest_ts"),
    "options": COMPRESSION_OPTIONS,
}
ANOMALY_LAYOUT = {"split_by": DATE_COLUMN, "sort_by": ("origin_ts", KEY, "logged_at")}
FORECAST_LAYOUT = {"split_by": DATE_COLUMN, "sort_by": (KEY, "made_at")}
# Consecutive windows mostly overlap, which Zstandard compresses faster and better than dictionary encoding.
# Statistics are only written for the workspace ID, since every other column spans its full range in each row group.
WINDOW_LAYOUT = {
    "options": {
        **COMPRESSION_OPTIONS,
        "parquet.compression.codec.zstd.level": "1",
        "parquet.enable.dictionary": "false",
        "parquet.size.statistics.enabled": "false",
        "parquet.column.statistics.enabled": "false",
        f"parquet.column.statistics.enabled#{KEY}": "true",
    },
}
CSV_LAYOUT = {
    "file_format": "csv",
    "options": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
JSON_LAYOUT = {
    "file_format": "json",
    "options": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    },
}


def add_date_column(df: DataFrame, time_col: str) -> DataFrame:
    """Add the date partition column, computed as the UTC date of `time_col`."""
    return df.withColumn(DATE_COLUMN, utc_date(time_col))


def add_bucket_column(df: DataFrame, bucket_col: str) -> DataFrame:
    """Add `bucket_col` with the hash bucket of each row's workspace ID. The bucket count is parsed from its name."""
    return df.withColumn(
        bucket_col,
        F.pmod(F.hash(KEY), F.lit(int(bucket_col.removeprefix(BUCKET_PREFIX)))),
    )
