"""Find duplicate substrings within a shard using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths are computed in increasing order by breadth-first backward
extension of suffix array intervals (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform", 2013). The search stops at the
requested length.
"""

from __future__ import annotations

import numpy as np

from parcelworks.llm.arrays import ranges, run_start_mask


def compute_window_classes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Assign a class id to each position of a cyclic text.

    Two positions share an id if and only if their next ``window_size`` symbols match.
    """
    suffix_array = build_suffix_array(symbols, window_size)
    lcp = build_bounded_lcp_array(symbols[suffix_array - 1], window_size)
    class_ids = np.empty(len(symbols), np.int64)
    class_ids[suffix_array] = np.cumsum(lcp < window_size) - 1
    return class_ids


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic suffix array by prefix doubling, sorted on at least the first ``depth`` symbols."""
    positions = np.arange(len(symbols), dtype=np.uint64)
    position_bits = len(symbols).bit_length()
    ranks = (np.cumsum(np.bincount(symbols) > 0) - 1).astype(np.uint64)[symbols]
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for i in range(1, max(ranks_per_key, 2)):
            keys <<= np.uint64(rank_bits)
            keys |= np.roll(ranks, -i * prefix_length)
        if ranks_per_key >= 2:
            # Sorting keys with their positions packed in is several times faster than an argsort.
            packed_keys = np.sort(keys << np.uint64(position_bits) | positions)
            suffix_array = (packed_keys & np.uint64(2**position_bits - 1)).view(
                np.int64
            )
            keys = packed_keys >> np.uint64(position_bits)
        else:
            suffix_array = np.argsort(keys)
            keys = keys[suffix_array]
        prefix_length *= max(ranks_per_key, 2)
        is_new_key = run_start_mask(keys)
        if prefix_length >= depth or is_new_key.all():
            return suffix_array
        ranks[suffix_array] = np.cumsum(is_new_key) - 1


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted rotation and its predecessor, capped at ``max_lcp``.

    Iteration ``n`` processes suffix array intervals for substrings of length ``n``. Prepending each
    symbol that occurs in an interval produces the next iteration's intervals. An interval with an
    unvisited end boundary marks an LCP of exactly ``n``, and only those intervals are extended further.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    is_first_occurrence = run_start_mask(bwt[symbol_order])
    prev_occurrence = np.where(
        is_first_occurrence, -1, np.roll(symbol_order, 1)
    ).astype(np.int32)[lf_mapping]
    next_occurrence = np.where(
        np.roll(is_first_occurrence, -1), size, np.roll(symbol_order, -1)
    )
    next_occurrence = next_occurrence.astype(np.int32)[lf_mapping]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    stops = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = stops - starts
        rows = ranges(starts, widths)
        # LF-mapping a symbol's first and last occurrence in an interval gives the new interval's bounds.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        stops = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(stops, widths)]])
            + 1
        )
        is_unvisited = lcp[stops] == max_lcp
        starts = starts[is_unvisited]
        stops = stops[is_unvisited]
        if not len(starts):
            break
        lcp[stops] = length
    return lcp[:size]
