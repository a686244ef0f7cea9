"""Time arithmetic in UTC, independent of the session time zone."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.numeric import floor_div

VERSION_PATTERN = r"\d{8}_\d{6}"

# An ISO 8601 timestamp with a time zone, in extended or basic format.
_ISO_TIMESTAMP_PATTERN = r"^(\d{4})-?(\d{2})-?(\d{2})T(\d{2}):?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?(Z|[+-]\d{2}(?::?\d{2})?)\z"
# The date and time parts must use the same format.
_CONSISTENT_ISO_FORMAT_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}(:\d{2})+|\d{8}T\d+)[.,Z+-]"

Clock = Callable[[], datetime]


def make_clock(fixed_time: datetime | None) -> Clock:
    """Return a clock frozen at `fixed_time`, or the system clock if it is None."""
    return lambda: (
        datetime.now(timezone.utc) if fixed_time is None else as_utc(fixed_time)
    )


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return (
        dt.replace(tzinfo=timezone.utc)
        if dt.tzinfo is None
        else dt.astimezone(timezone.utc)
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a datetime as a UTC timestamp literal."""
    return F.lit(as_utc(dt))


def in_lookback(time: str, as_of: datetime, lookback: timedelta) -> Column:
    """Check whether a timestamp is in `[as_of - lookback, as_of)`. Supports Parquet predicate pushdown."""
    return (F.col(time) >= timestamp_literal(as_utc(as_of) - lookback)) & (
        F.col(time) < timestamp_literal(as_of)
    )


def build_time_range_filter(
    time: str, ranges: Sequence[tuple[int, int]], max_ranges: int = 16
) -> Column:
    """Build a Parquet pushdown filter that matches at least the given ranges of epoch microseconds.

    The latest `max_ranges` ranges are tested individually, and all older ones are merged into a single range.
    """
    ranges = sorted(ranges)
    if len(ranges) > max_ranges:
        ranges = [
            (ranges[0][0], max(end for _, end in ranges[:-max_ranges])),
            *ranges[-max_ranges:],
        ]
    condition = F.lit(False)
    for time_range in ranges:
        condition |= F.col(time).between(
            *(F.timestamp_micros(F.lit(bound)) for bound in time_range)
        )
    return condition


def period_no(time: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return floor_div(F.unix_micros(time), to_micros(width))


def period_start(time: Column | str, width: timedelta) -> Column:
    """Return the start of the fixed-width time bucket containing a timestamp."""
    return F.timestamp_micros(period_no(time, width) * to_micros(width))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_no(time, timedelta(days=1)).cast("int"))


def utc_week_start(time: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    day = utc_date(time)
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds elapsed from `start` to `end`."""
    return micros_between(start, end) / 1e6


def iso_text(time: Column | str) -> Column:
    """A time as UTC text with six decimals, such as 2025-06-30T23:59:58.120000Z."""
    utc_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * F.unix_micros(time)
    return F.to_csv(
        F.struct(utc_ntz), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp that ends in Z or an offset. Return null for any other input."""
    extended = F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8")
    with_seconds = F.replace(extended, F.lit(":."), F.lit(":00."))
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN) & text.rlike(_CONSISTENT_ISO_FORMAT_PATTERN),
        with_seconds.try_cast("timestamp"),
    )


def format_model_version(trained_at: datetime) -> str:
    """Format a training time as a model version name. Names sort chronologically."""
    return as_utc(trained_at).strftime("%Y%m%d_%H%M%S")


def version_time(version: Column) -> Column:
    """Parse the timestamp in a model version name. Return null if it is not a valid date and time."""
    basic_iso = F.concat(F.translate(version, "_", "T"), F.lit("Z"))
    return F.when(version.rlike(rf"^{VERSION_PATTERN}\z"), parse_iso(basic_iso))
