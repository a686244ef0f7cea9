"""Tests for suffix sorting, using Python's built-in sort as the reference."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.suffixes import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    DifferenceCoverSorter,
    common_prefix_lengths,
    suffix_array,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"\0", b"ab", b"abc\xff", b"x" * 30 + b"y"]),
        st.integers(1, 40),
    ),
    min_size=1,
    max_size=6,
).map(lambda parts: b"".join(fragment * count for fragment, count in parts))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY)
def test_prefix_doubling_sorts_all_suffixes(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(1, 3), st.integers(1, 500))
def test_buckets_concatenate_to_suffix_array_with_long_common_prefixes(
    text, step, bucket_size
):
    starts = np.arange(0, len(text), step)
    buckets = DifferenceCoverSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        starts, bucket_size
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        starts.tolist(), key=lambda start: text[start:]
    )


def test_buckets_stay_close_to_target_size():
    text = np.random.default_rng(0).integers(0, 256, 20_000, np.uint8)
    assert (
        max(
            map(
                len,
                DifferenceCoverSorter(text).sorted_buckets(np.arange(len(text)), 1000),
            )
        )
        < 1020
    )


def test_computes_common_prefix_lengths():
    symbols = np.array([*b"banana", -1])
    assert common_prefix_lengths(
        symbols, np.array([1, 2, 0, 5]), np.array([3, 4, 1, 3])
    ).tolist() == [3, 2, 0, 1]
