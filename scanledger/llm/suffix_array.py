"""Blockwise suffix sorting with a difference-cover sample.

Based on Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). Suffixes whose
start position modulo `PERIOD` is in `DIFFERENCE_COVER` are ranked first. Any two suffixes reach
sampled positions at a common offset within `PERIOD` bytes, so a comparison needs only that many
bytes and one pair of ranks, however long their common prefix is. Splitters then partition the
suffixes into buckets, which are sorted one at a time, so only the sample and one bucket need
working memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from scanledger.llm.arrays import sliding_view

# A minimum-size difference cover modulo 64: every residue is the difference of two of these.
PERIOD = 64
DIFFERENCE_COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])

_RESIDUES = np.arange(PERIOD)
_SLOT = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)
_REACHES_SAMPLE = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER)
# For each pair of residues, the smallest offset that shifts both into the cover.
_STEP = (_REACHES_SAMPLE[:, None] & _REACHES_SAMPLE).argmax(axis=2)


class SuffixSorter:
    """Sorts any subset of the suffixes of `data`, in buckets of about `bucket_size`."""

    def __init__(self, data: np.ndarray, bucket_size: int = 1 << 15):
        self.data, self.bucket_size = data, bucket_size
        self.heads = sliding_view(data, f"S{PERIOD}")
        self._rank_sample()

    def buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield consecutive buckets of the suffix array for the suffixes at `starts`."""
        oversampling = 16
        n_samples = min(oversampling * (len(starts) // self.bucket_size), len(starts))
        sampled_starts = np.random.default_rng(0).choice(
            starts, n_samples, replace=False
        )
        splitters = self._sort(sampled_starts)[oversampling::oversampling]
        chunks = np.array_split(starts, len(splitters) + 1)
        bucket_ids = np.concatenate(
            [self._count_less(splitters, chunk) for chunk in chunks]
        )
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(starts[bucket_ids == bucket_id])

    def repeated(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a per-byte mask of the `starts` whose `length` bytes also occur at another start."""
        substrings = sliding_view(self.data, f"S{length}")
        short_prefixes = sliding_view(self.data, f"S{min(length, 8)}")
        is_duplicate = np.zeros(len(self.data), bool)
        previous = starts[:0]
        for bucket in self.buckets(starts):
            sorted_starts = np.concatenate([previous, bucket])
            left = sorted_starts[:-1]
            right = sorted_starts[1:]
            previous = sorted_starts[-1:]
            for prefixes in (short_prefixes, substrings):
                is_equal = prefixes[left] == prefixes[right]
                left, right = left[is_equal], right[is_equal]
            is_duplicate[left] = is_duplicate[right] = True
        return is_duplicate

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by their first `PERIOD` bytes, then by prefix doubling.

        Doubling works because a sampled position plus a multiple of `PERIOD` is also sampled.
        """
        size = len(self.data)
        positions = (
            np.arange(0, size + 2 * PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        # Ranks past the end of the data are negative and decreasing, so shorter suffixes sort first.
        self.ranks = size - 1 - positions
        order, is_group_start = self._sort_by_head(positions[positions < size])
        self.ranks[_sample_index(order)] = _group_starts(
            is_group_start, np.arange(len(order))
        )
        prefix_length = PERIOD
        tied = _find_ties(is_group_start, np.arange(len(order)))
        while len(tied):
            shifted = order[tied] + prefix_length
            ranks = self.ranks.take(_sample_index(shifted), mode="clip")
            _refine_tied_groups(
                order,
                is_group_start,
                tied,
                np.where(shifted < size, ranks, size - 1 - shifted),
            )
            self.ranks[_sample_index(order[tied])] = _group_starts(is_group_start, tied)
            prefix_length = 2 * prefix_length
            tied = _find_ties(is_group_start, tied)

    def _sort_by_head(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return `starts` sorted by `PERIOD`-byte prefix, and a mask of where the prefix changes."""
        prefixes = self.heads[starts]
        # Presort on the first 8 bytes as integers, so the string sort gets nearly sorted input.
        order = np.argsort(prefixes.view(">u8")[:: PERIOD // 8].astype(np.uint64))
        order = order[np.argsort(prefixes.take(order), kind="stable")]
        prefixes = prefixes.take(order)
        is_group_start = np.ones(len(starts) + 1, bool)
        is_group_start[1:-1] = prefixes[1:] != prefixes[:-1]
        return starts[order], is_group_start

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix, then quicksort all tied groups at once by sample rank."""
        order, is_group_start = self._sort_by_head(starts)
        tied = _find_ties(is_group_start, np.arange(len(order)))
        while len(tied):
            group_starts = np.flatnonzero(is_group_start[tied])
            group_sizes = np.diff(group_starts, append=len(tied))
            pivots = np.repeat(
                order[tied[group_starts + group_sizes // 2]], group_sizes
            )
            _refine_tied_groups(
                order, is_group_start, tied, self._compare_tails(order[tied], pivots)
            )
            tied = _find_ties(is_group_start, tied)
        return order

    def _compare_tails(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes with equal `PERIOD`-byte prefixes, returning -1, 0 or 1."""
        offset = _STEP[left % PERIOD, right % PERIOD]
        ranks = self.ranks
        return np.sign(
            ranks[_sample_index(left + offset)] - ranks[_sample_index(right + offset)]
        )

    def _count_less(self, splitters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Count the sorted `splitters` that precede each suffix, using binary search."""
        splitter_prefixes = self.heads[splitters]
        prefixes = self.heads[starts]
        low = np.searchsorted(splitter_prefixes, prefixes)
        high = np.searchsorted(splitter_prefixes, prefixes, "right")
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_greater = self._compare_tails(starts[active], splitters[middle]) > 0
            low[active[is_greater]], high[active[~is_greater]] = (
                middle[is_greater] + 1,
                middle[~is_greater],
            )
        return low.astype(np.min_scalar_type(len(splitters)))


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(DIFFERENCE_COVER) + _SLOT[positions % PERIOD]


def _find_ties(is_group_start: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the `indices` that belong to groups with more than one member."""
    return indices[~(is_group_start[indices] & is_group_start[indices + 1])]


def _group_starts(is_group_start: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(indices * is_group_start[indices])


def _refine_tied_groups(
    order: np.ndarray, is_group_start: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each tied group in place by 32-bit `keys`, and split it where the keys differ."""
    keys = (_group_starts(is_group_start, tied) << 33) + keys
    key_order = np.argsort(keys, kind="stable")
    order[tied] = order[tied[key_order]]
    is_group_start[tied[1:]] = np.diff(keys[key_order]) != 0
