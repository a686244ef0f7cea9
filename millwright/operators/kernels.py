"""Apply NumPy functions to rows with array columns, using Arrow."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from types import SimpleNamespace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A row passed to a kernel: arrays are NumPy arrays with NaN for null, and timestamps are epoch microseconds.
Record = SimpleNamespace
Batches = Iterator[pa.RecordBatch]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Stream each partition's Arrow batches through `kernel`, keeping memory use independent of partition size.

    A worker holds several batches at once, and Spark lets each grow to 64 MiB. This sets the session's limit to 4 MiB
    unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def apply_kernel(batches: Batches) -> Batches:
        yield from kernel(batches)
        # Workers are reused across tasks, so release buffers to stop idle workers from holding on to memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_kernel, schema)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[Record]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 8192,
) -> DataFrame:
    """Stream each partition's rows through `kernel`, which yields tuples that match `schema`."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def apply_kernel(batches: Batches) -> Batches:
        results = iter(kernel(chain.from_iterable(map(_iter_records, batches))))
        while rows := list(islice(results, batch_rows)):
            columns = [
                pa.array(values, data_type)
                for values, data_type in zip(zip(*rows), arrow_schema.types)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return map_batches(df, apply_kernel, result_type)


def map_rows(
    df: DataFrame,
    kernel: Callable[[Record], Iterable[tuple]],
    schema: str,
    batch_rows: int = 8192,
) -> DataFrame:
    """Apply `kernel` to every row. The kernel yields zero or more tuples that match `schema`."""
    return map_partitions(
        df,
        lambda records: chain.from_iterable(map(kernel, records)),
        schema,
        batch_rows,
    )


def _iter_records(batch: pa.RecordBatch) -> Iterator[Record]:
    names = batch.schema.names
    return (
        Record(**dict(zip(names, values)))
        for values in zip(*map(_column_values, batch.columns))
    )


def _column_values(column: pa.Array) -> Iterable:
    # Nested values use ten times more memory as Python objects than in Arrow, so convert them one row at a time.
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_struct(column.type):
        return (_structs_to_tuples(scalar.as_py()) for scalar in column)
    if not pa.types.is_list(column.type):
        return (scalar.as_py() for scalar in column)
    offsets, items = column.offsets.to_numpy(), column.values
    if pa.types.is_list(items.type):
        row_counts, offsets = (
            offsets[1:] - offsets[:-1],
            items.offsets.to_numpy()[offsets],
        )
        flat = items.values.to_numpy(zero_copy_only=False)
        return [
            flat[start:end].reshape(num_rows, -1)
            for start, end, num_rows in zip(offsets, offsets[1:], row_counts)
        ]
    flat = (
        items.cast(pa.int64()) if pa.types.is_timestamp(items.type) else items
    ).to_numpy(zero_copy_only=False)
    return [flat[start:end] for start, end in zip(offsets, offsets[1:])]


def _structs_to_tuples(value: Any) -> Any:
    """Recursively convert structs to tuples, matching the format that kernels return."""
    if isinstance(value, dict):
        return tuple(map(_structs_to_tuples, value.values()))
    if isinstance(value, list) and value and not isinstance(value[0], float):
        return list(map(_structs_to_tuples, value))
    return value
