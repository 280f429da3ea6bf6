"""Suffix array construction over one shard's word ids, with vectorized binary search for batches of suffixes.

Id 0 is a sentinel that matches never cross. Every id sequence must end with a sentinel.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


def distance_to_sentinel(ids: np.ndarray) -> np.ndarray:
    """Return the number of ids from each position up to the next sentinel."""
    positions = np.arange(len(ids))
    return (
        np.minimum.accumulate(np.where(ids == 0, positions, len(ids))[::-1])[::-1]
        - positions
    )


def build_suffix_array(ids: np.ndarray) -> np.ndarray:
    """Return all non-sentinel positions, sorted by their suffix up to the next sentinel.

    Uses prefix doubling, re-sorting only the groups that are still tied (Larsson and Sadakane 2007).
    """
    suffix_array = np.flatnonzero(ids)
    suffix_lengths = distance_to_sentinel(ids)
    rank = np.zeros(len(ids), np.int64)
    pending = np.arange(len(suffix_array))
    keys = ids[suffix_array]
    depth = 1
    while len(pending):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffix_array[pending][sort_order]
        suffix_array[pending] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, pending, 0)) + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True)) & (
            suffix_lengths[suffixes] >= depth
        )
        pending = pending[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] << 32 | rank[suffixes + depth]
        depth *= 2
    return suffix_array


class Matches(NamedTuple):
    """Query ``queries[i]`` shares exactly `length` leading ids with each of ``suffix_array[lows[i]:highs[i]]``."""

    length: int
    queries: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def search(
    ids: np.ndarray, suffix_array: np.ndarray, query_ids: np.ndarray, starts: np.ndarray
) -> Iterator[Matches]:
    """Yield the longest match of each query suffix in `starts` with every suffix sharing its first id, shortest first.

    Each query's suffix array range is narrowed by two binary searches per word. A match ends when its suffix drops
    out of the range.
    """
    queries = np.arange(len(starts))
    lows = np.zeros_like(queries)
    highs = np.full_like(queries, len(suffix_array))
    depth = 0
    while len(queries):
        target_ids = query_ids[starts[queries] + depth]
        next_lows = _lower_bound(ids[depth:], suffix_array, lows, highs, target_ids)
        next_highs = np.where(
            target_ids,
            _lower_bound(ids[depth:], suffix_array, next_lows, highs, target_ids + 1),
            next_lows,
        )
        if depth:
            yield Matches(
                depth,
                np.tile(queries, 2),
                np.append(lows, next_highs),
                np.append(next_lows, highs),
            )
        has_matches = next_lows < next_highs
        queries = queries[has_matches]
        lows = next_lows[has_matches]
        highs = next_highs[has_matches]
        depth += 1


def _lower_bound(
    ids: np.ndarray,
    suffix_array: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    target_ids: np.ndarray,
) -> np.ndarray:
    lows, highs = lows.copy(), highs.copy()
    pending = np.flatnonzero(lows < highs)
    while len(pending):
        midpoints = (lows[pending] + highs[pending]) // 2
        below_target = ids[suffix_array[midpoints]] < target_ids[pending]
        lows[pending[below_target]] = midpoints[below_target] + 1
        highs[pending[~below_target]] = midpoints[~below_target]
        pending = pending[lows[pending] < highs[pending]]
    return lows
