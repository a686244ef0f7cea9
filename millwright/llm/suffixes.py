"""Suffix sorting on NumPy arrays, for a block of text held in memory by a single task.

Prefix doubling follows Manber and Myers (1993). The blockwise sort with a difference-cover sample follows
Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
"""

from collections.abc import Iterator

import numpy as np

from millwright.llm.batches import slice_by_weight, run_start_mask

# A perfect difference cover: every residue modulo COVER_PERIOD is the difference of two of its members.
COVER_PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_LOAD = 8
_COMPARISONS_PER_BATCH = 2**20


class PartialOrder:
    """Items sorted incrementally, one key at a time. `tied` holds the positions in `order` that are still tied."""

    def __init__(self, items: np.ndarray, keys: np.ndarray) -> None:
        key_order = np.argsort(keys)
        self.order = items[key_order]
        self.opens = np.append(run_start_mask(keys[key_order]), True)
        self.tied = np.flatnonzero(~(self.opens[:-1] & self.opens[1:]))

    def tied_items(self) -> np.ndarray:
        """Return the items at the `tied` positions."""
        return self.order[self.tied]

    def pivots(self) -> np.ndarray:
        """For each item in `tied_items()`, return the middle item of its tie group."""
        group_starts = np.flatnonzero(self.opens[self.tied])
        sizes = np.diff(group_starts, append=len(self.tied))
        return np.repeat(self.order[self.tied[group_starts + sizes // 2]], sizes)

    def ranks(self) -> np.ndarray:
        """Return the 1-based dense rank of each position. Tied items share a rank."""
        return np.cumsum(self.opens[:-1])

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by an additional key. `keys` must be aligned with `tied_items()`."""
        is_group_start = self.opens[self.tied]
        group_ids = np.cumsum(is_group_start)
        has_mixed_keys = np.zeros(len(group_ids) + 1, bool)
        has_mixed_keys[group_ids[run_start_mask(keys) & ~is_group_start]] = True
        indices_to_sort = np.flatnonzero(has_mixed_keys[group_ids])
        key_order = indices_to_sort[np.argsort(keys[indices_to_sort])]
        group_key_order = key_order[
            np.sort(group_ids[key_order] << 32 | np.arange(len(key_order))) & 0xFFFFFFFF
        ]
        positions = self.tied[indices_to_sort]
        self.order[positions] = self.order[self.tied[group_key_order]]
        self.opens[positions] |= run_start_mask(keys[group_key_order])
        self.tied = self.tied[~(self.opens[self.tied] & self.opens[self.tied + 1])]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of an integer sequence, in lexicographic order of the suffixes."""
    suffixes = PartialOrder(np.arange(len(symbols)), symbols)
    _rank_by_prefix_doubling(suffixes, len(symbols), 1)
    return suffixes.order


def common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of distinct suffixes.

    `symbols` must end with a sentinel that occurs nowhere else.
    """
    lcp_lengths, active_pairs, width = (
        np.zeros(len(left), np.int64),
        np.arange(len(left)),
        1,
    )
    while len(active_pairs):
        offsets = lcp_lengths[active_pairs, None] + np.arange(width)
        left_window, right_window = (
            symbols.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        mismatches = left_window != right_window
        has_mismatch = mismatches.any(axis=1)
        lcp_lengths[active_pairs] += np.where(
            has_mismatch, mismatches.argmax(axis=1), width
        )
        active_pairs = active_pairs[~has_mismatch]
        width = min(2 * width, 1 + _COMPARISONS_PER_BATCH // (1 + len(active_pairs)))
    return lcp_lengths


class DifferenceCoverSorter:
    """Sorts suffixes of a byte string one bucket at a time.

    Only suffixes that start on the difference cover, about a fifth of the total, are ranked up front. For any two
    suffixes, a common shift of less than `COVER_PERIOD` bytes moves both onto the cover, so breaking a tie takes one
    rank lookup regardless of the common prefix length.
    """

    def __init__(self, text: np.ndarray) -> None:
        self._size = len(text)
        padded = np.concatenate((text, np.zeros(COVER_PERIOD + _LOAD, np.uint8)))
        self._loads = np.ndarray(self._size + COVER_PERIOD, ">u8", padded, strides=(1,))
        on_cover = np.isin(np.arange(2 * COVER_PERIOD) % COVER_PERIOD, DIFFERENCE_COVER)
        on_cover_after_shift = np.lib.stride_tricks.sliding_window_view(
            on_cover, COVER_PERIOD
        )[:COVER_PERIOD]
        self._shift = (
            on_cover_after_shift[:, None] & on_cover_after_shift[None, :]
        ).argmax(axis=2)
        sample = (
            np.arange(0, self._size, COVER_PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        self._sample_ranks = _rank_by_prefix_doubling(
            self._by_first_period(sample[sample < self._size]), self._size, COVER_PERIOD
        )

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int = 2**16
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `starts` in consecutive buckets. Suffixes with the same 2-byte prefix share a bucket."""
        prefixes = (self._load(starts) >> 48).astype(np.uint16)
        for prefix_range in slice_by_weight(np.bincount(prefixes), bucket_size):
            bucket = self._by_first_period(
                starts[
                    (prefixes >= prefix_range.start)
                    & (prefixes <= prefix_range.stop - 1)
                ]
            )
            while len(bucket.tied):
                bucket.refine(self._compare_tied(bucket.tied_items(), bucket.pivots()))
            yield bucket.order

    def continues(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the suffixes whose first `length` bytes match those of the previous entry.

        Every suffix must be at least `length` bytes long.
        """
        candidates = np.arange(1, len(suffixes))
        for depth in range(0, length, _LOAD):
            diff_bits = self._load(suffixes[candidates] + depth) ^ self._load(
                suffixes[candidates - 1] + depth
            )
            candidates = candidates[
                diff_bits >> 8 * max(0, depth + _LOAD - length) == 0
            ]
        matches_previous = np.zeros(len(suffixes), bool)
        matches_previous[candidates] = True
        return matches_previous

    def _load(self, starts: np.ndarray) -> np.ndarray:
        return self._loads[starts].astype(np.uint64)

    def _by_first_period(self, starts: np.ndarray) -> PartialOrder:
        suffixes = PartialOrder(starts, self._load(starts))
        for depth in range(_LOAD, COVER_PERIOD, _LOAD):
            suffixes.refine(self._load(suffixes.tied_items() + depth))
        return suffixes

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shift = self._shift[left % COVER_PERIOD, right % COVER_PERIOD]
        return np.sign(
            _rank_at(self._sample_ranks, left + shift)
            - _rank_at(self._sample_ranks, right + shift)
        )


def _rank_by_prefix_doubling(
    suffixes: PartialOrder, size: int, depth: int
) -> np.ndarray:
    """Finish sorting suffixes already ordered by their first `depth` symbols. Return ranks indexed by start position."""
    ranks = np.zeros(size, np.int32)
    ranks[suffixes.order] = suffixes.ranks()
    while len(suffixes.tied):
        suffixes.refine(_rank_at(ranks, suffixes.tied_items() + depth))
        ranks[suffixes.order] = suffixes.ranks()
        depth *= 2
    return ranks


def _rank_at(ranks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Look up ranks. Positions past the end rank lowest, so the shorter of two otherwise equal suffixes sorts first."""
    return np.where(
        starts < len(ranks), ranks.take(starts, mode="clip"), len(ranks) - starts
    )
