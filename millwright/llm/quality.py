"""Quality filters that reject repetitive documents, using a word-level suffix array to detect repeats."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.batches import (
    add_columns,
    flatten_bytes,
    value_lengths,
    sizes_to_offsets,
    run_start_mask,
    split_words,
)
from millwright.llm.frames import apply_preserving_columns
from millwright.llm.suffixes import common_prefix_lengths, suffix_array

# Characters that are rare in prose but common in markup and spam.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, repeat_chars long, longest_repeat long, repeats array<struct<start: int, stop: int>>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A repeat is a sequence of at least `min_repeat_words` words that occurs more than once in a text. Every occurrence
    counts, including the first.

    A text must have at least `min_words` words. Repeats may cover at most `max_word_percent` of its words and
    `max_char_percent` of the characters in its words, and no repeat may be longer than `max_repeat_words`.
    """

    min_words: int = 10
    min_repeat_words: int = 5
    max_word_percent: int = 20
    max_char_percent: int = 20
    max_repeat_words: int = 200


DEFAULT_QUALITY_RULES = QualityRules()


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_QUALITY_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics, the first failed rule as `reason`, and a `kept` flag. Requires no shuffle.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line), `repeats` (merged word spans `[start, stop)`),
    `n_repeat_words` and `repeat_chars` (words and characters in those spans) and `longest_repeat` (in words, 0 if none).

    A null or empty text has all-zero metrics and is rejected as `too_short`. Long texts are never truncated, a value
    exactly at a threshold passes, and duplicate rows are preserved.
    """
    metrics_df = add_columns(
        docs,
        [text_column],
        _METRICS_SCHEMA,
        lambda: partial(_compute_metrics, rules.min_repeat_words),
    )
    reason = (
        F.when(F.col("n_words") < rules.min_words, "too_short")
        .when(
            100 * F.col("n_repeat_words") > rules.max_word_percent * F.col("n_words"),
            "repeated_words",
        )
        .when(
            100 * F.col("repeat_chars") > rules.max_char_percent * F.col("word_chars"),
            "repeated_characters",
        )
        .when(F.col("longest_repeat") > rules.max_repeat_words, "long_repeat")
    )
    return metrics_df.withColumns({"reason": reason, "kept": reason.isNull()})


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_QUALITY_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    return apply_preserving_columns(
        docs,
        {"text": text_column},
        lambda df: evaluate_quality(df, rules).filter("kept"),
    )


def _compute_metrics(min_repeat_words: int, texts: pa.Array) -> list:
    def sum_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    words, row_indices = split_words(texts)
    word_lengths = pc.utf8_length(words).to_numpy()
    n_words = sum_per_text(row_indices)
    repeat_lengths = _maximal_repeat_lengths(_assign_per_text_ids(words, row_indices))
    repeat_lengths[repeat_lengths < min_repeat_words] = 0
    positions = np.arange(len(words))
    in_repeat = np.maximum.accumulate(positions + repeat_lengths) > positions
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, row_indices[in_repeat], repeat_lengths[in_repeat])
    return [
        n_words,
        sum_per_text(row_indices, word_lengths),
        sum_per_text(_symbol_row_indices(texts)),
        sum_per_text(_duplicate_line_row_indices(texts)),
        sum_per_text(row_indices[in_repeat]),
        sum_per_text(row_indices[in_repeat], word_lengths[in_repeat]),
        longest_repeat,
        _mask_to_spans(in_repeat, row_indices, sizes_to_offsets(n_words)),
    ]


def _assign_per_text_ids(values: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Assign a unique integer id to each (text, value) pair, so that a batch of texts can share one suffix array."""
    return row_indices << 32 | values.dictionary_encode().indices.to_numpy()


def _maximal_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest maximal repeat starting at each position, based on adjacent sorted suffixes.

    An LCP interval is a maximal repeat if and only if it has two adjacent suffixes preceded by different symbols.
    Pairs preceded by the same symbol are contained in the repeat starting one position earlier, so their LCP is skipped.
    """
    sorted_suffixes = suffix_array(symbols)
    terminated = np.append(symbols, -1)
    left = sorted_suffixes[:-1]
    right = sorted_suffixes[1:]
    is_maximal = (terminated[left] == terminated[right]) & (
        terminated[left - 1] != terminated[right - 1]
    )
    left, right = left[is_maximal], right[is_maximal]
    lcp_lengths = common_prefix_lengths(terminated, left, right)
    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[left] = lcp_lengths
    repeat_lengths[right] = np.maximum(repeat_lengths[right], lcp_lengths)
    return repeat_lengths


def _mask_to_spans(
    mask: np.ndarray, row_indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    boundaries = np.append(np.flatnonzero(run_start_mask(row_indices, mask)), len(mask))
    starts = boundaries[:-1][mask[boundaries[:-1]]]
    stops = boundaries[1:][mask[boundaries[:-1]]]
    row_offsets = offsets[row_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - row_offsets, stops - row_offsets], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )


def _symbol_row_indices(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.searchsorted(offsets, np.flatnonzero(is_symbol[data]), "right") - 1


def _duplicate_line_row_indices(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    row_indices = np.repeat(np.arange(len(texts)), value_lengths(line_lists))
    line_ids = np.sort(
        _assign_per_text_ids(lines, row_indices)[
            value_lengths(pc.ascii_trim_whitespace(lines)) > 0
        ]
    )
    return line_ids[~run_start_mask(line_ids)] >> 32
