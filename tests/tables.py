"""Test helpers for building small input tables and reading job outputs."""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from millwright.config import DEFAULT_AS_OF
from millwright.schemas import CHANNELS, TABLE_SCHEMAS
from millwright.sources.outputs import OutputTable

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}

# Exercise large-table code paths on small inputs: split series, no broadcast joins, many tasks, a non-UTC time zone.
CLUSTER_LIKE_CONF = {
    "spark.millwright.blockRows": 64,
    "spark.millwright.minSplitRows": 1,
    "spark.millwright.laneRows": 20,
    "spark.millwright.histogramValues": 200,
    "spark.millwright.mergeFanIn": 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.session.timeZone": "America/St_Johns",
}

REPEAT_LAST_WEIGHTS = [[0.0] * 49 + [1.0]] * 10


def ago(**duration: float) -> datetime:
    """Return the default as-of time minus the given duration."""
    return DEFAULT_AS_OF - timedelta(**duration)


def reading(
    machine: str | None,
    ts: datetime,
    values: float | Sequence[float | None] = 1.0,
    **other: object,
) -> dict:
    """Build a reading with no ingestion delay. A scalar value is used for all channels."""
    channels = dict(
        zip(CHANNELS, [values] * 6 if isinstance(values, float | int) else values)
    )
    return {
        "workspace_id": machine,
        "sensor_type": "unknown",
        "ts": ts,
        "ingest_ts": ts,
        **channels,
        **other,
    }


def make_readings(
    machine: str | None,
    values: Sequence,
    end: datetime = ago(seconds=1),
    step: float = 2,
) -> list[dict]:
    """Build readings spaced `step` seconds apart, with the last one at `end`."""
    timestamps = (
        end - timedelta(seconds=step * offset)
        for offset in reversed(range(len(values)))
    )
    return [reading(machine, ts, value) for ts, value in zip(timestamps, values)]


def make_raw_message(
    message_id: int, payload: str | None, ingest_ts: datetime = DEFAULT_AS_OF
) -> dict:
    """Build a raw message row for the payloads table."""
    return {"message_id": message_id, "payload": payload, "ingest_ts": ingest_ts}


def model(
    machine: str,
    version: str = "20250501_000000",
    low: float = 0,
    high: float = 100,
    **other: object,
) -> dict:
    """Build a model registry row whose forecast repeats the latest value."""
    return {
        "workspace_id": machine,
        "model_version": version,
        "trained_at": datetime.strptime(version, "%Y%m%d_%H%M%S").replace(
            tzinfo=timezone.utc
        ),
        "data_min": [low] * 6,
        "data_max": [high] * 6,
        "weights": REPEAT_LAST_WEIGHTS,
        **other,
    }


def to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema of the named input table."""
    fields = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def append_input_tables(
    data_dir: str | Path, **tables: Iterable[Mapping] | pa.Table
) -> str:
    """Append one Parquet file to each named table in `data_dir` and return the directory path."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(
            rows if isinstance(rows, pa.Table) else to_arrow_table(table_name, rows),
            table_dir / file_name,
        )
    return str(data_dir)


def read_output_table(
    spark: SparkSession, output_dir: str | Path, table_name: str
) -> DataFrame:
    """Read a job's output table as plain Parquet, as an external reader would."""
    return spark.read.parquet(f"{output_dir}/{table_name}.parquet")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with timestamps in UTC."""
    table = df.select(*columns).sort(*columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session config for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_after_writing(table: str = "") -> Iterator[None]:
    """Inject and expect a failure after a job's first write (to `table`, if given), before the write is recorded."""
    original_write = OutputTable._write

    def write_then_fail(self: OutputTable, *args: object, **options: str) -> None:
        original_write(self, *args, **options)
        if self.path.endswith(f"{table}.parquet"):
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(OutputTable, "_write", write_then_fail)
        yield


def wait_for_column_values(
    read_fn: Callable[[], DataFrame], column: str, expected: list[tuple]
) -> None:
    """Poll a table that a running stream creates or rewrites, until a column has the expected values."""
    deadline = time.monotonic() + 120
    while time.monotonic() < deadline:
        with suppress(PySparkException, Py4JJavaError):
            if collect_sorted_rows(read_fn(), column) == expected:
                return
        time.sleep(0.5)
    raise AssertionError(f"{column} never became {expected}")
