"""Utilities for running vectorised Python over a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_SIZE = 2**20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchKernel = Callable[..., Sequence]


def add_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    added_ddl: str,
    make_kernel: Callable[[], BatchKernel],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns declared in `added_ddl`, computed from the string or list columns `input_cols`.

    Each task calls `make_kernel` once. The kernel receives one Arrow array per input column, with about `chunk_size`
    bytes or elements in the first (larger values are never split), and returns one array or list per added column.
    """
    added_schema = StructType.fromDDL(added_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    column_names = [name.lower() for name in df.columns]
    input_indices = [column_names.index(name.lower()) for name in input_cols]
    passthrough_indices = [
        i for i, name in enumerate(column_names) if name not in added_schema.names
    ]
    positional_df = df.toDF(*(f"_{i}" for i in range(len(column_names))))
    schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *added_schema]
    )
    schema_names = schema.names

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = None
        for chunk in split_batches(batches, input_indices[0], chunk_size):
            kernel = kernel or make_kernel()
            added_arrays = map(
                _to_arrow_array,
                kernel(*(chunk.column(i) for i in input_indices)),
                arrow_types,
            )
            yield pa.RecordBatch.from_arrays(
                [*(chunk.column(i) for i in passthrough_indices), *added_arrays],
                schema_names,
            )

    return map_arrow_batches(positional_df, apply_kernel, schema).toDF(
        *(df.columns[i] for i in passthrough_indices), *added_schema.names
    )


def map_arrow_batches(
    df: DataFrame, func: Callable[[Iterable], Iterator], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with low off-heap memory usage.

    Spark sends text in batches of up to 64 MiB, buffered by both the executor and its Python worker. This sets the
    limit to 4 MiB unless the session already configures it. Workers are reused, so each releases unused buffers after
    a task.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_SETTING, 4 * CHUNK_SIZE)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def broadcast_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a size-bounded value, using cloudpickle to include its classes, and return a function that loads it."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(broadcast.value)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_size` bytes or elements in `column`."""
    for batch in batches:
        for row_slice in slice_by_weight(
            value_lengths(batch.column(column)), chunk_size
        ):
            yield batch[row_slice]


def slice_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Return consecutive slices, each with a total weight below `target_weight` when its last item is excluded."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(weights) - weights) // target_weight)
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(weights)])
    ]


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list. Nulls have length zero."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return sizes.fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Extract the given ranges of a byte array as an Arrow binary array."""
    buffer = data.tobytes()
    return pa.array(
        [
            buffer[start:stop]
            for start, stop in zip(starts.tolist(), (starts + sizes).tolist())
        ],
        pa.binary(),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words in order, with the source row index of each."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    row_indices = np.repeat(np.arange(len(texts)), value_lengths(word_lists))
    non_empty = value_lengths(words) > 0
    return words.filter(pa.array(non_empty)), row_indices[non_empty]


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
