"""Build one shard of an enhanced suffix array and traverse its longest common prefix (LCP) intervals with a stack.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterable, Iterator
from functools import cmp_to_key
from itertools import accumulate, pairwise

import numpy as np

from tickerlake.llm.arrays import expand_ranges, find_run_starts, rolling_hash

_PRESORT_BYTES = 2**24

# A suffix is a (start, end) range in the data, ending where its source string ends.
Suffix = tuple[int, int]


def branching_classes(
    data: np.ndarray,
    range_starts: np.ndarray,
    counts: np.ndarray,
    prev_symbols: np.ndarray,
    min_length: int,
) -> Iterator[np.ndarray]:
    """Bucket suffixes by the hash of their first ``min_length`` symbols and yield each bucket's start offsets.

    This is the first pass of the sort. Suffixes begin in the ranges given by ``range_starts`` and ``counts``, and
    ``prev_symbols`` holds the symbol before each one. A bucket whose suffixes all have the same preceding symbol
    cannot contain a maximal repeat, so it is skipped.
    """
    lengths = counts + min_length - 1
    segments = [
        data[start : start + length]
        for start, length in zip(range_starts.tolist(), lengths.tolist())
    ]
    hashes = rolling_hash(np.concatenate(segments), min_length)
    hashes = hashes[expand_ranges(np.cumsum(lengths) - lengths, counts)]
    order = np.argsort(hashes)
    starts = expand_ranges(range_starts, counts)[order]
    bounds = find_run_starts(hashes[order])
    symbols = prev_symbols[starts]
    is_left_diverse = np.minimum.reduceat(symbols, bounds) < np.maximum.reduceat(
        symbols, bounds
    )
    for low, high in zip(
        bounds[is_left_diverse], np.append(bounds[1:], len(starts))[is_left_diverse]
    ):
        yield np.sort(starts[low:high])


def sort_suffixes(
    data: bytes, suffixes: list[Suffix]
) -> tuple[list[Suffix], list[int]]:
    """Return the suffixes in lexicographic byte order and the LCP length of each adjacent pair."""
    get_lcp = _CommonPrefixCache(data).length

    def compare(left: Suffix, right: Suffix) -> int:
        lcp = get_lcp(left, right)
        left_byte, right_byte = (
            data[start + lcp] if start + lcp < end else -1
            for start, end in (left, right)
        )
        return left_byte - right_byte

    depth = max(16, _PRESORT_BYTES // len(suffixes))
    sorted_suffixes = sorted(
        suffixes, key=lambda suffix: data[suffix[0] : min(suffix[1], suffix[0] + depth)]
    )
    if any(end - start > depth for start, end in sorted_suffixes):
        sorted_suffixes.sort(key=cmp_to_key(compare))
    return sorted_suffixes, [
        get_lcp(left, right) for left, right in pairwise(sorted_suffixes)
    ]


def maximal_intervals(
    lcp: list[int], prev_symbols: list[int], origins: Iterable, min_bytes: int
) -> tuple[list[tuple[int, int, int]], list[int]]:
    """Return maximal repeats as (length, first rank, last rank), and each sorted suffix's longest repeat length.

    An LCP interval is always right-maximal. It is also left-maximal if the symbols preceding its suffixes are
    not all equal. It is reported only if its suffixes have at least two distinct ``origins``.
    """
    symbol_runs, origin_runs = (
        [0, *accumulate(a != b for a, b in pairwise(seq))]
        for seq in (prev_symbols, origins)
    )
    repeats, max_lengths = [], [0] * len(prev_symbols)
    open_intervals, pending_ranks = [(0, 0)], []
    for last, next_lcp in enumerate([*lcp, 0]):
        pending_ranks.append(last)
        first = last
        while next_lcp < open_intervals[-1][0]:
            length, first = open_intervals.pop()
            if (
                length >= min_bytes
                and symbol_runs[first] < symbol_runs[last]
                and origin_runs[first] < origin_runs[last]
            ):
                repeats.append((length, first, last))
                while pending_ranks and pending_ranks[-1] >= first:
                    max_lengths[pending_ranks.pop()] = length
        if next_lcp > open_intervals[-1][0]:
            open_intervals.append((next_lcp, first))
    return repeats, max_lengths


class _CommonPrefixCache:
    """Caches the last match for each distance between suffixes, to avoid quadratic time on periodic text."""

    def __init__(self, data: bytes):
        self._data = data
        self._matches: dict[int, tuple[int, int]] = {}

    def length(self, left: Suffix, right: Suffix) -> int:
        start = min(left[0], right[0])
        distance = abs(left[0] - right[0])
        limit = start + min(left[1] - left[0], right[1] - right[0])
        cached_start, cached_end = self._matches.get(distance, (0, 0))
        if cached_start <= start < cached_end:
            return cached_end - start
        can_reach_cached = start < cached_start < limit
        end = self._first_difference(
            start, distance, cached_start if can_reach_cached else limit
        )
        if can_reach_cached and end == cached_start:
            end = cached_end
        self._matches[distance] = start, end
        return end - start

    def _first_difference(self, start: int, distance: int, limit: int) -> int:
        chunk_size = 1024
        while start < limit:
            end = min(limit, start + chunk_size)
            left_chunk = self._data[start:end]
            right_chunk = self._data[start + distance : end + distance]
            if left_chunk != right_chunk:
                return (
                    end
                    - (
                        (
                            int.from_bytes(left_chunk) ^ int.from_bytes(right_chunk)
                        ).bit_length()
                        + 7
                    )
                    // 8
                )
            start, chunk_size = end, 2 * chunk_size
        return limit
