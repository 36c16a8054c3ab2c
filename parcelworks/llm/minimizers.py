"""Rolling byte hashes and minimizers for grouping identical windows across texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from parcelworks.llm.arrays import splitmix64, run_start_mask


class MinimizerRuns(NamedTuple):
    """Maximal runs of consecutive windows with the same minimizer, in text order."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimizer: np.ndarray
    recurs: np.ndarray
    """Whether the minimizer occurs more than once in the run. If not, the run's windows are all distinct."""


def rolling_hashes(symbols: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of every full sliding window of ``length`` symbols."""
    hashes = symbols.astype(np.uint64) + np.uint64(1)
    span = 1
    for multiplier in splitmix64(np.arange(64) + 64 * seed) | np.uint64(1):
        if span == length:
            break
        step = min(span, length - span)
        combined = hashes[:-step] * multiplier
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, span = combined, span + step
    return splitmix64(hashes)


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> MinimizerRuns:
    """Group each text's sliding windows of ``window`` bytes into runs that share a minimizer.

    A window's minimizer is its smallest k-gram hash, where k is half the window size. It depends
    only on the window's bytes, so identical windows have the same minimizer.
    """
    k = (window + 1) // 2
    hashes = minimizers = rolling_hashes(data, k)
    span = k
    while span < window:
        step = min(span - k + 1, window - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_run_start = run_start_mask(minimizers)
    boundaries = np.concatenate([offsets, ends])
    is_run_start[boundaries[boundaries < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    recurs = np.zeros(len(starts), bool)
    repeat_positions = np.flatnonzero(
        (hashes[window - k :] == minimizers) & ~is_run_start
    )
    recurs[np.searchsorted(starts, repeat_positions) - 1] = True

    text_id = np.searchsorted(offsets, starts, "right") - 1
    runs = (
        text_id,
        starts - offsets[text_id],
        np.diff(starts, append=len(minimizers)),
        minimizers[starts].view(np.int64),
    )
    within_text = starts < ends[text_id]
    return MinimizerRuns(*(values[within_text] for values in (*runs, recurs)))
