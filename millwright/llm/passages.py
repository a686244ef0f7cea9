"""Suffix-array deduplication: remove every long passage that already occurs earlier in the corpus.

A *window* is the first `min_bytes` bytes of a suffix. Shuffling every suffix would cost many times the corpus size, so
suffixes are partitioned by their window's *anchor* (its minimizer), the minimum hash of the n-grams inside it. Equal
windows have equal anchors, and adjacent windows usually share one, so they are shuffled together as one text *segment*.

1. Only anchors are shuffled, to find those that occur more than once. A window with a unique anchor cannot be a repeat.
2. The segments of those anchors are shuffled, and each task sorts their suffixes block by block
   (`DifferenceCoverSorter`). Equal windows are then adjacent, and all but the earliest are repeats.
3. A skewed (`crowded`) anchor, one with more text than fits in a block, is spread across all tasks. Its windows that
   are the first occurrence in their block are repartitioned by content and sorted again.

Hashes are only used for partitioning. Window equality is always determined by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.batches import (
    CHUNK_SIZE,
    slice_bytes,
    split_batches,
    slice_by_weight,
    expand_ranges,
    flatten_bytes,
    value_lengths,
    map_arrow_batches,
    sizes_to_offsets,
    run_start_mask,
)
from millwright.llm.frames import (
    apply_preserving_columns,
    index_range,
    bind_once,
    lookup_join,
    broadcast_if_small,
    merge_overlapping_spans,
    row_key,
)
from millwright.llm.suffixes import DifferenceCoverSorter
from millwright.session import checkpoint_frame

# Each row is `n_windows` consecutive windows from byte `start` of a document. A null `segment` marks confirmed repeats.
_SEGMENT_SCHEMA = (
    "doc long, key long, start int, n_windows int, anchor long, segment binary"
)
_ANCHOR_SCHEMA = "key long, start int, n_windows int, anchor long, sighting tinyint"
_ONLY, _FIRST, _LATER = range(3)

_MAX_DOC_ID = 2**63 - 1
_WINDOWS_PER_CHUNK = 2**16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Add `repeats`: the maximal `[start, stop)` spans of UTF-8 bytes covered by windows that also occur earlier.

    Earlier means in a document with a smaller integer id, or at a smaller offset in the same text. Windows never cross
    documents, and all are compared against the original input. `block_bytes` bounds a task's memory and does not affect
    the result.

    Null, empty and short texts have no repeats, and long texts are scanned in chunks. Null ids sort last. Rows with the
    same id and text are treated as one document and get the same result; different texts that share an id are ordered
    by a hash.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    doc_keys = [
        F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_DOC_ID)),
        row_key(id_column, text_column),
    ]
    texts_df = docs.select(*doc_keys, F.col(text_column).cast("binary")).toDF(
        "doc", "key", "text"
    )

    candidate_runs_df = checkpoint_frame(_find_candidate_runs(texts_df, min_bytes))
    anchor_sizes_df = candidate_runs_df.groupBy("anchor").agg(
        F.sum(F.col("n_windows") + (min_bytes - 1)).alias("bytes")
    )
    skewed_anchors_df = checkpoint_frame(
        anchor_sizes_df.filter(F.col("bytes") > block_bytes).select(
            "anchor", F.lit(True).alias("crowded")
        )
    )
    candidate_spans_df = broadcast_if_small(
        merge_overlapping_spans(
            candidate_runs_df.withColumn("stop", F.col("start") + F.col("n_windows")),
            ["key"],
        )
    )

    segments_df = map_arrow_batches(
        texts_df.join(candidate_spans_df, "key"),
        partial(_extract_segments, width=min_bytes),
        _SEGMENT_SCHEMA,
    )
    if skewed_anchors_df.isEmpty():
        repeats_df = _find_repeats_in_blocks(
            segments_df.withColumn("crowded", F.lit(False)), min_bytes, block_bytes
        )
    else:
        repeats_df = _find_repeats_in_blocks(
            segments_df.join(broadcast_if_small(skewed_anchors_df), "anchor", "left"),
            min_bytes,
            block_bytes,
        )
        rehashed_df = repeats_df.withColumns(
            {"anchor": F.xxhash64("segment"), "crowded": F.lit(False)}
        )
        repeats_df = _find_repeats_in_blocks(rehashed_df, min_bytes, block_bytes)

    repeat_spans_df = repeats_df.withColumn(
        "stop", F.col("start") + F.col("n_windows") + (min_bytes - 1)
    )
    joined_df = lookup_join(
        docs,
        doc_keys,
        broadcast_if_small(merge_overlapping_spans(repeat_spans_df, ["doc", "key"])),
        "repeats",
    )
    return joined_df.withColumn("repeats", F.coalesce("repeats", F.array()))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each text, and drop documents that become empty.

    A partially covered character is removed entirely, so texts stay valid UTF-8. Null and empty input texts are kept.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        remaining_text = remove_byte_spans(
            F.col("text"), F.col("repeats"), whole_characters=True
        ).cast("string")
        # Use explode rather than a filter, which would make Spark compute the remaining text twice.
        output_texts = F.when(F.size("repeats") == 0, F.array("text")).otherwise(
            F.array_remove(F.array(remaining_text), "")
        )
        return find_repeats(df, min_bytes).withColumn("text", F.explode(output_texts))

    return apply_preserving_columns(
        docs, {"doc_id": id_column, "text": text_column}, deduplicate
    )


def remove_byte_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of a text outside the sorted, disjoint `spans`. A null text is treated as empty."""

    def extract_gap(data: Column, index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["stop"], F.lit(0))
        stop = F.coalesce(F.get(spans, index)["start"], F.length(data))
        if whole_characters:
            start = _snap_to_character_boundary(data, start, 1)
            stop = _snap_to_character_boundary(data, stop, -1)
        return F.substring(data, start + 1, F.greatest(stop - start, F.lit(0))).cast(
            "string"
        )

    def concat_gaps(data: Column) -> Column:
        return F.array_join(
            F.transform(
                index_range(F.size(spans) + 1), lambda index: extract_gap(data, index)
            ),
            "",
        )

    return bind_once(F.coalesce(text, F.lit("")).cast("binary"), concat_gaps).cast(
        "binary"
    )


def _snap_to_character_boundary(data: Column, offset: Column, direction: int) -> Column:
    def boundary_or_null(position: Column) -> Column:
        return F.when(
            ~F.substring(data, position + 1, F.lit(1)).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            ),
            position,
        )

    return F.coalesce(
        *(boundary_or_null(offset + step * direction) for step in range(4)), offset
    )


def _find_candidate_runs(texts_df: DataFrame, width: int) -> DataFrame:
    """Return the runs of windows whose anchor may occur more than once.

    Only an anchor's first occurrence in each chunk is partitioned by anchor, which limits skew.
    """
    anchors_df = map_arrow_batches(
        texts_df.select("key", "text"),
        partial(_extract_anchors, width=width),
        _ANCHOR_SCHEMA,
    )
    partition_key = F.when(
        F.col("sighting") == _LATER, F.xxhash64("key", "start")
    ).otherwise(F.col("anchor"))
    keyed_df = anchors_df.withColumns(
        {"route": partition_key, "anchor": F.nullif("anchor", partition_key)}
    )
    counted_df = keyed_df.withColumn(
        "met", F.count("*").over(Window.partitionBy("route"))
    )
    candidates_df = counted_df.filter((F.col("met") > 1) | (F.col("sighting") != _ONLY))
    return candidates_df.select(
        "key", "start", "n_windows", F.coalesce("anchor", "route").alias("anchor")
    )


def _find_repeats_in_blocks(
    segments_df: DataFrame, width: int, block_bytes: int
) -> DataFrame:
    """Return the repeated windows, plus the unresolved windows of skewed anchors as single-window segments."""
    partition_key = (
        F.when(F.col("segment").isNull(), F.xxhash64("key", "start"))
        .when(F.col("crowded"), F.xxhash64("segment"))
        .otherwise(F.col("anchor"))
    )
    columns = ["doc", "key", "start", "n_windows", "anchor", "segment", "crowded"]
    partitioned_df = (
        segments_df.fillna({"crowded": False})
        .select(columns)
        .repartition(partition_key)
        .sortWithinPartitions("anchor")
    )
    return map_arrow_batches(
        partitioned_df,
        partial(
            _find_partition_repeats, width=width, fill=min(block_bytes, CHUNK_SIZE)
        ),
        _SEGMENT_SCHEMA,
    )


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", 4 * CHUNK_SIZE):
        data, offsets = flatten_bytes(chunk["text"])
        starts, sizes, anchors, may_repeat = _split_runs_by_anchor(
            data, offsets[:-1], np.diff(offsets) - (width - 1), width
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        _, first_indices, counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        occurrence_type = np.full(len(anchors), _LATER, np.int8)
        occurrence_type[first_indices] = np.where(
            (counts > 1) | may_repeat[first_indices], _FIRST, _ONLY
        )
        yield pa.record_batch(
            {
                "key": chunk["key"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "n_windows": sizes.astype(np.int32),
                "anchor": anchors,
                "sighting": occurrence_type,
            }
        )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", 4 * CHUNK_SIZE):
        data, offsets = flatten_bytes(chunk["text"])
        span_rows = np.repeat(np.arange(len(chunk)), value_lengths(chunk["spans"]))
        span_starts, span_stops = (
            offsets[span_rows] + bound.to_numpy()
            for bound in chunk["spans"].flatten().flatten()
        )
        span_stops = np.minimum(span_stops, offsets[span_rows + 1] - (width - 1))
        starts, sizes, anchors, _ = _split_runs_by_anchor(
            data, span_starts, span_stops - span_starts, width
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        segments = {
            "doc": chunk["doc"].take(rows),
            "key": chunk["key"].take(rows),
            "start": (starts - offsets[rows]).astype(np.int32),
            "n_windows": sizes.astype(np.int32),
            "anchor": anchors,
            "segment": slice_bytes(data, starts, sizes + (width - 1)),
        }
        yield from _deduplicate_segments(pa.record_batch(segments))


def _split_runs_by_anchor(
    data: np.ndarray, range_starts: np.ndarray, window_counts: np.ndarray, width: int
) -> list[np.ndarray]:
    """Split ranges of windows into runs wherever the anchor changes.

    Returns each run's start, size and anchor, and whether the anchor may occur more than once within the run.
    """
    n_chunks = -(-np.maximum(window_counts, 0) // _WINDOWS_PER_CHUNK)
    chunk_offsets = (
        expand_ranges(np.zeros_like(range_starts), n_chunks) * _WINDOWS_PER_CHUNK
    )
    range_starts = np.repeat(range_starts, n_chunks) + chunk_offsets
    window_counts = np.minimum(
        np.repeat(window_counts, n_chunks) - chunk_offsets, _WINDOWS_PER_CHUNK
    )
    runs = [(*np.zeros((3, 0), np.int64), np.zeros(0, bool))]
    for part in slice_by_weight(window_counts + width, _WINDOWS_PER_CHUNK):
        byte_lengths = window_counts[part] + (width - 1)
        positions = expand_ranges(range_starts[part], byte_lengths)
        hashes, minimizers = _compute_minimizers(data[positions], width)
        windows = expand_ranges(
            sizes_to_offsets(byte_lengths)[:-1], window_counts[part]
        )
        is_run_start = run_start_mask(minimizers[windows])
        is_run_start[sizes_to_offsets(window_counts[part])[:-1]] = True
        starts = windows[is_run_start]
        sizes = np.diff(np.flatnonzero(is_run_start), append=len(windows))
        anchors = minimizers[starts]
        hashes.sort()
        may_repeat = (
            hashes.take(np.searchsorted(hashes, anchors) + 1, mode="clip") == anchors
        )
        runs.append((positions[starts], sizes, anchors, may_repeat))
    return [np.concatenate(column) for column in zip(*runs)]


def _compute_minimizers(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram, with n up to a third of the window width, and the minimum hash in each window."""
    hashes = (data + np.uint64(1)) * np.uint64(_HASH_MULTIPLIER)
    ngram_length = 1
    while 2 * ngram_length <= width // 3:
        hashes = (
            (hashes[:-ngram_length] ^ hashes[:-ngram_length] >> 29)
            * np.uint64(_HASH_MULTIPLIER)
        ) + hashes[ngram_length:]
        ngram_length *= 2
    hashes = hashes.view(np.int64)
    minimizers = hashes.copy()
    n_covered = 1
    ngrams_per_window = width - ngram_length + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    return hashes, minimizers


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first occurrence of each distinct segment in corpus order, and its duplicates marked as repeats."""
    sort_keys = ["doc", "key", "start"]
    sorted_segments = segments.sort_by([(name, "ascending") for name in sort_keys])
    sorted_segments = sorted_segments.filter(
        pa.array(
            run_start_mask(*(sorted_segments[name].to_numpy() for name in sort_keys))
        )
    )
    is_first = np.zeros(len(sorted_segments), bool)
    is_first[
        np.unique(
            sorted_segments["segment"].dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
    ] = True
    duplicates = sorted_segments.filter(pa.array(~is_first))
    return sorted_segments.filter(pa.array(is_first)), _replace_columns(
        duplicates, segment=pa.nulls(len(duplicates), pa.binary())
    )


def _find_partition_repeats(
    batches: Iterable[pa.RecordBatch], width: int, fill: int
) -> Iterator[pa.RecordBatch]:
    """Buffer segments into blocks of about `fill` bytes and find the repeats in each block.

    The input must be sorted by anchor. Only skewed anchors are split across blocks.
    """
    buffer = None
    for chunk in map(_replace_columns, split_batches(batches, "segment", fill)):
        yield chunk.filter(chunk["segment"].is_null()).drop_columns("crowded")
        new_segments = chunk.filter(chunk["segment"].is_valid())
        buffer, duplicates = _deduplicate_segments(
            new_segments
            if buffer is None
            else pa.concat_batches([buffer, new_segments])
        )
        yield duplicates.drop_columns("crowded")
        if value_lengths(buffer["segment"]).sum() >= fill:
            can_flush = pc.or_(
                buffer["crowded"], pc.not_equal(buffer["anchor"], chunk["anchor"][-1])
            )
            yield from _find_block_repeats(buffer.filter(can_flush), width)
            buffer = buffer.filter(pc.invert(can_flush))
    if buffer is not None:
        yield from _find_block_repeats(buffer, width)


def _find_block_repeats(
    segments: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    """Sort a block's suffixes, and yield its repeated windows and the unresolved windows of skewed anchors.

    Segments must be distinct and in corpus order, so that the earliest of equal windows has the smallest offset.
    """
    if not len(segments):
        return
    data, offsets = flatten_bytes(segments["segment"])
    sizes = segments["n_windows"].to_numpy()
    windows = expand_ranges(offsets[:-1], sizes)
    sorter = DifferenceCoverSorter(data)
    is_repeat = np.zeros(len(data), bool)
    for suffixes in sorter.sorted_buckets(windows):
        is_repeat[suffixes] = True
        is_repeat[
            np.minimum.reduceat(
                suffixes, np.flatnonzero(~sorter.continues(suffixes, width))
            )
        ] = False

    def build_batch(
        starts: np.ndarray, counts: np.ndarray, texts: pa.Array
    ) -> pa.RecordBatch:
        rows = np.searchsorted(offsets, starts, "right") - 1
        doc_offsets = segments["start"].to_numpy()[rows] + starts - offsets[rows]
        batch = (
            segments.drop_columns(["segment", "crowded"])
            .take(rows)
            .append_column("segment", texts)
        )
        return _replace_columns(
            batch, start=doc_offsets.astype(np.int32), n_windows=counts.astype(np.int32)
        )

    window_rows = np.repeat(np.arange(len(segments)), sizes)
    is_repeat_window = is_repeat[windows]
    run_starts = np.flatnonzero(run_start_mask(window_rows, is_repeat_window))
    counts = np.diff(run_starts, append=len(windows))[is_repeat_window[run_starts]]
    yield build_batch(
        windows[run_starts[is_repeat_window[run_starts]]],
        counts,
        pa.nulls(len(counts), pa.binary()),
    )
    unresolved = windows[
        ~is_repeat_window
        & segments["crowded"].to_numpy(zero_copy_only=False)[window_rows]
    ]
    widths = np.full(len(unresolved), width)
    for part in slice_by_weight(widths, 4 * CHUNK_SIZE):
        yield build_batch(
            unresolved[part],
            np.ones_like(widths[part]),
            slice_bytes(data, unresolved[part], widths[part]),
        )


def _replace_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Replace the given columns, and make all fields nullable so that a task's batches share a schema."""
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)
