"""Parse raw JSON messages into typed readings, recording a reason for every rejected message."""

from collections.abc import Mapping
from datetime import timedelta
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.config import DEFAULT_DECODING_CONFIG, DecodingConfig
from millwright.functions.channels import build_channel_columns
from millwright.functions.clock import parse_iso, period_no
from millwright.functions.columns import with_optimizer_barrier
from millwright.functions.text import is_json
from millwright.operators.measures import Measure, Measures, count_of
from millwright.operators.series import add_running_total
from millwright.schemas import FEATURES, KEY

UNKNOWN_TAG = "unknown"
MESSAGE_KEY = ("message_id", "ingest_ts")

_TAGS = (KEY, "sensor_type")
_FIELD_TYPES = dict.fromkeys((*_TAGS, "timestamp"), "string") | dict.fromkeys(
    FEATURES, "double"
)
# Only JSON strings can be cast to binary, so these types identify the channels that were sent as strings.
_STRING_TYPES = dict.fromkeys(FEATURES, "binary")
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def decode_messages(payloads: DataFrame) -> DataFrame:
    """Parse each message's fields without applying defaults, and add a rejection `reason` (null if valid).

    The reason is 'json_error' for malformed JSON. It is 'processing_error' for undecodable bytes, JSON that is not
    an object, or a channel that is not a number, a boolean or a decimal string. Only rejected messages keep
    their `payload`.
    """
    validated = (
        payloads.withColumn(
            "message", with_optimizer_barrier(F.try_parse_json("payload"))
        )
        .withColumns(
            {
                "fields": _parse_fields(_FIELD_TYPES),
                "strings": _parse_fields(_STRING_TYPES),
            }
        )
        .withColumn("reason", with_optimizer_barrier(_rejection_reason()))
    )
    return validated.select(
        "message_id",
        "ingest_ts",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
        *(_tag_text(tag).alias(tag) for tag in _TAGS),
        *(_is_absent(tag).alias(f"lacks_{tag}") for tag in _TAGS),
        parse_iso(F.col("fields.timestamp")).alias("ts"),
        *build_channel_columns(lambda index, _: F.col("fields")[FEATURES[index]]),
    )


def get_accepted_readings(
    decoded: DataFrame, config: DecodingConfig = DEFAULT_DECODING_CONFIG
) -> DataFrame:
    """Convert valid messages to readings.

    Absent tags default to 'unknown'. A missing or invalid timestamp falls back to the ingestion time.
    """
    return decoded.filter(F.col("reason").isNull()).select(
        "message_id",
        *(
            F.when(F.col(f"lacks_{tag}"), UNKNOWN_TAG).otherwise(F.col(tag)).alias(tag)
            for tag in _TAGS
        ),
        (
            F.coalesce("ts", "ingest_ts")
            if config.trust_device_clock
            else F.col("ingest_ts")
        ).alias("ts"),
        "ingest_ts",
        *build_channel_columns(
            lambda _, name: F.coalesce(
                name, F.lit(0.0 if config.absent_is_zero else None)
            )
        ),
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their original payload and rejection reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "message_id", "ingest_ts", "reason", "payload"
    )


def progress_measures() -> Measures:
    """Return measures for decoded messages: accepted and rejected counts, and the latest accepted message as sent."""
    is_accepted = F.col("reason").isNull()
    return {
        "accepted": count_of(is_accepted),
        "rejected": count_of(~is_accepted),
        "latest": Measure(
            F.max,
            F.when(
                is_accepted, F.struct("ingest_ts", "message_id", KEY, "motor_current")
            ),
        ),
    }


def build_progress_report(intervals: DataFrame) -> DataFrame:
    """Report `progress_measures` per `interval_start`, with a running total of accepted messages."""
    day = period_no("interval_start", timedelta(days=1))
    return add_running_total(
        intervals, "accepted_total", F.col("accepted"), ["interval_start"], day
    ).select(
        "interval_start",
        "accepted",
        "rejected",
        "accepted_total",
        F.col(f"latest.{KEY}").alias("latest_workspace_id"),
        F.col("latest.motor_current").alias("latest_current"),
    )


@cache
def _rejection_reason() -> Column:
    payload = F.col("payload")
    is_object = F.col("message").isNotNull() & payload.rlike(r"^\s*\{")
    channels_valid = reduce(and_, map(_is_valid_channel, FEATURES))
    return (
        F.when(is_object, F.when(~channels_valid, "processing_error"))
        .when(payload.isNull() | is_json(payload), "processing_error")
        .otherwise("json_error")
    )


def _parse_fields(field_types: Mapping[str, str]) -> Column:
    """Extract top-level message fields as a struct. A field is null if it is absent, null or cannot be cast."""
    # Extracting each field by path would be ten times slower whenever the field is absent.
    return F.try_variant_get(
        "message",
        "$",
        f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in field_types.items())}>",
    )


def _tag_text(name: str) -> Column:
    # A variant stores integers of more than 38 digits as doubles, so re-read the exact digits from the payload.
    text = F.col("fields")[name]
    is_rounded = text.contains(".") & text.rlike(r"^-?\d\.\d+E\d+\z")
    return F.when(is_rounded, F.get_json_object("payload", f"$.{name}")).otherwise(text)


def _is_absent(name: str) -> Column:
    # Only a variant distinguishes an absent key from a JSON null. It is extracted only when the typed field is null.
    return (
        F.col("fields")[name].isNull() & _parse_fields({name: "variant"})[name].isNull()
    )


def _is_valid_channel(feature: str) -> Column:
    # Validate JSON strings explicitly because Spark also parses '1f' and '0x1p3' as numbers.
    has_valid_format = F.coalesce(
        F.col("strings")[feature].cast("string").rlike(_DECIMAL_PATTERN), F.lit(True)
    )
    return (F.col("fields")[feature].isNotNull() & has_valid_format) | _is_absent(
        feature
    )
