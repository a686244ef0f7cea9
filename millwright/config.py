"""Defaults shared by the jobs: the as-of time, lookback periods and forecast window shape."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

# Jobs never read the system clock, so runs are reproducible. Schedulers pass their own as-of time.
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)

TRAINING_LOOKBACK = timedelta(hours=720)
SERVING_LOOKBACK = timedelta(minutes=60)
VALIDATION_LOOKBACK = timedelta(minutes=30)
ANOMALY_RETENTION = timedelta(days=90)
CYCLE_INTERVAL = timedelta(seconds=10)

# A machine that sends no data for longer than this is considered switched off.
MAX_RUNNING_GAP = timedelta(seconds=120)


@dataclass(frozen=True)
class WindowShape:
    """Context length and forecast horizon, both in number of readings."""

    context_length: int = 50
    horizon: int = 10

    def __post_init__(self) -> None:
        if self.context_length < 2 or self.horizon < 1:
            raise ValueError(
                "a forecast needs a context of at least 2 readings and a horizon of at least 1"
            )

    @property
    def span(self) -> int:
        """Number of readings in one window: the context followed by the targets."""
        return self.context_length + self.horizon


@dataclass(frozen=True)
class PatchConfig:
    """Settings for splitting a context into overlapping patches."""

    patch_length: int = 5
    patch_stride: int = 2

    def starts(self, context_length: int) -> range:
        """Return the zero-based start index of every patch. The last patch ends on the latest value."""
        if self.patch_stride < 1 or not 1 <= self.patch_length <= context_length:
            raise ValueError(
                "patches need a positive stride and must fit inside the context"
            )
        last_start = context_length - self.patch_length
        return range(last_start % self.patch_stride, last_start + 1, self.patch_stride)


@dataclass(frozen=True)
class DecodingConfig:
    """Settings for decoding messages into readings.

    If `trust_device_clock` is false, every reading is timestamped with its arrival time. If `absent_is_zero` is false,
    a channel missing from a message stays null, so that training imputes it instead of learning from a false zero.
    """

    trust_device_clock: bool = True
    absent_is_zero: bool = True


DEFAULT_DECODING_CONFIG = DecodingConfig()
DEFAULT_WINDOW_SHAPE = WindowShape()
LONG_WINDOW_SHAPE = WindowShape(context_length=1200, horizon=240)
DEFAULT_PATCH_CONFIG = PatchConfig()
