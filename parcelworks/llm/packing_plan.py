"""Plan sequence packing from a histogram of chunk lengths.

Every combination of a few lengths that exactly fills the context window is a candidate. Non-negative
least squares (NNLS) fits a repeat count for each candidate to match the histogram (Krell et al.,
"Efficient Sequence Packing without Cross-contamination", 2021). The counts are rounded, and the
remaining chunks are packed greedily. The cost depends on the window size, not on the number of chunks.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Down-weight very short chunks in the fit, since a missing one adds only a little padding.
_SHORT_LENGTH, _SHORT_WEIGHT = 8, 0.09
# Convergence threshold: gains below a fraction of a chunk are lost to rounding.
_MIN_GAIN = 0.25
# Round repeat counts to nearest, down, or down minus one, and use whichever needs the fewest sequences.
# With few chunks, rounding to nearest uses up short chunks that the remainder needs to fill its gaps.
_ROUNDING_SHIFTS = (0.5, 0.0, -1.0)
_STEPS_PER_LENGTH = 4
_MAX_PENDING_UPDATES = 64


class Pack(NamedTuple):
    """A packing pattern for ``repeats`` sequences, each with ``pieces[length]`` chunks of each length."""

    pieces: dict[int, int]
    repeats: int


def plan_packs(histogram: np.ndarray, depth: int = 3) -> list[Pack]:
    """Plan packs with exactly ``histogram[length]`` chunks of each length. The last index is the window size."""
    combinations = find_exact_fit_combinations(
        np.flatnonzero(histogram), len(histogram) - 1, depth
    )
    weights = np.where(np.arange(len(histogram)) <= _SHORT_LENGTH, _SHORT_WEIGHT, 1.0)
    # Down-weight very frequent lengths, or the fit would pair them with chunks that don't exist.
    weights /= np.maximum(
        histogram / np.quantile([1, *histogram[histogram > 0]], 0.9), 1
    )
    selected, repeats = fit_repeat_counts(combinations, histogram, weights)
    roundings = (np.floor(repeats + shift).clip(0) for shift in _ROUNDING_SHIFTS)
    return min(
        (
            _build_packs(combinations[selected], counts, histogram)
            for counts in roundings
        ),
        key=sequences_in,
    )


def plan_cuts(
    histogram: np.ndarray, max_padding: float, depth: int = 3
) -> tuple[dict[int, int], list[Pack]]:
    """Return split points for lengths that pack poorly, and the packs for the resulting chunks.

    Nothing is split if a perfect packing would save at most a ``max_padding`` fraction of the
    sequences. Otherwise the lengths causing the most padding are shortened until one more chunk fits
    in a window. Each split maps a length to that of its first part, and applies recursively to both parts.
    """
    window_size = len(histogram) - 1
    histogram = histogram.copy()
    splits = {}
    min_sequences = -(-int(histogram @ np.arange(window_size + 1)) // window_size)
    packs = plan_packs(histogram, depth)
    while (
        excess_padding := (sequences_in(packs) * (1 - max_padding) - min_sequences)
        * window_size
    ) > 0:
        for length, padding in _padding_by_length(packs, window_size).most_common():
            if excess_padding > 0 and length > 1:
                splits[length] = window_size // (window_size // length + 1)
                excess_padding -= padding
        for length, head_length in sorted(splits.items(), reverse=True):
            np.add.at(histogram, [head_length, length - head_length], histogram[length])
            histogram[length] = 0
        # Greedy packing is a cheap way to check whether more splits are needed.
        packs = list(_pack_first_fit_decreasing(histogram.tolist()))
    nnls_packs = plan_packs(histogram, depth) if splits else packs
    return splits, (
        nnls_packs
        if sequences_in(nnls_packs) * (1 - max_padding) <= min_sequences
        else packs
    )


def sequences_in(packs: Iterable[Pack]) -> int:
    """Return the total number of sequences in a packing plan."""
    return sum(pack.repeats for pack in packs)


def find_exact_fit_combinations(
    lengths: np.ndarray, window_size: int, depth: int
) -> np.ndarray:
    """Return all combinations of up to ``depth`` lengths that sum to ``window_size``, descending and zero-padded."""
    candidates = np.append(0, lengths)
    partial = np.zeros((1, 0), np.int64)
    capacity = np.array([window_size])
    max_length = np.array([window_size])
    for slots in range(depth, 1, -1):
        fits = (candidates <= np.minimum(capacity, max_length)[:, None]) & (
            candidates * slots >= capacity[:, None]
        )
        rows, cols = np.nonzero(fits)
        max_length = candidates[cols]
        partial = np.column_stack([partial[rows], max_length])
        capacity = capacity[rows] - max_length
    return np.column_stack([partial, capacity])[
        np.isin(capacity, candidates) & (capacity <= max_length)
    ]


def fit_repeat_counts(
    combinations: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected combination indices and their positive repeat counts, using Lawson-Hanson NNLS."""
    active_set = _ActiveSet(combinations, histogram, weights)
    repeats = np.zeros(0)
    for _ in range(_STEPS_PER_LENGTH * len(histogram) if len(combinations) else 0):
        gains = active_set.gains(repeats)
        best_idx = int(gains.argmax())
        if gains[best_idx] < _MIN_GAIN or not active_set.add(best_idx):
            break
        repeats = np.append(repeats, 0)
        while (blocking := np.flatnonzero((solution := active_set.solve()) <= 0)).size:
            step_sizes = repeats[blocking] / np.maximum(
                repeats[blocking] - solution[blocking], np.finfo(float).tiny
            )
            repeats += step_sizes.min() * (solution - repeats)
            leaving_idx = blocking[step_sizes.argmin()]
            active_set.remove(leaving_idx)
            repeats[leaving_idx] = repeats[-1]
            repeats = repeats[:-1]
        repeats = solution
    return np.array(active_set.members, np.int64), repeats


class _ActiveSet:
    """Incremental least-squares solver that maintains the inverse Gram matrix of a set of sparse columns.

    Adding or removing a column is a rank-one update. Updates are buffered and applied as one matrix product.
    """

    def __init__(
        self, combinations: np.ndarray, histogram: np.ndarray, weights: np.ndarray
    ):
        self.members: list[int] = []
        self._slots = np.ascontiguousarray(combinations.T)
        self._histogram = histogram
        self._importance = np.append(0, weights[1:] ** 2)
        self._demand = (self._importance * histogram)[self._slots].sum(axis=0)
        capacity = np.count_nonzero(histogram) + 1
        self._inverse = np.zeros((capacity, capacity))
        self._solution = np.zeros(capacity)
        self._pending = np.zeros((_MAX_PENDING_UPDATES, capacity))
        self._factors: list[float] = []

    def gains(self, repeats: np.ndarray) -> np.ndarray:
        """Return the negative gradient of the error for each combination."""
        lengths = self._slots[:, self.members]
        used_counts = np.bincount(
            lengths.ravel(), np.tile(repeats, len(lengths)), len(self._histogram)
        )
        return sum(
            map((self._importance * (self._histogram - used_counts)).take, self._slots)
        )

    def solve(self) -> np.ndarray:
        return self._solution[: len(self.members)].copy()

    def add(self, combination_idx: int) -> bool:
        """Add a combination, or return False if it is linearly dependent on the active set."""
        size = len(self.members)
        lengths = self._slots[:, combination_idx]
        weighted_counts = self._importance * np.bincount(
            lengths, minlength=len(self._histogram)
        )
        gram_column = weighted_counts[self._slots[:, self.members]].sum(axis=0)
        indices = np.flatnonzero(gram_column)
        direction = self._times_inverse(indices, gram_column[indices])
        schur_complement = (
            weighted_counts[lengths].sum() - gram_column @ direction[:size]
        )
        if schur_complement < 1e-9 or size + 1 == len(self._inverse):
            return False
        direction[size] = -1
        self.members.append(combination_idx)
        self._update(direction, 1 / schur_complement)
        return True

    def remove(self, idx: int) -> None:
        """Remove the member at ``idx`` and move the last member into its position."""
        last_idx = len(self.members) - 1
        direction = self._times_inverse(np.array([idx]), np.ones(1))
        self._update(direction, -1 / direction[idx])
        for array in (self._inverse, self._inverse.T, self._pending.T, self._solution):
            array[idx] = array[last_idx]
            array[last_idx] = 0
        self.members[idx] = self.members[last_idx]
        self.members.pop()

    def _times_inverse(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        pending = self._pending[: len(self._factors)]
        return (
            values @ self._inverse[indices]
            + (pending[:, indices] @ values * self._factors) @ pending
        )

    def _update(self, direction: np.ndarray, factor: float) -> None:
        rhs = self._demand[self.members]
        self._solution += direction * (factor * (direction[: len(rhs)] @ rhs))
        self._pending[len(self._factors)] = direction
        self._factors.append(factor)
        if len(self._factors) == _MAX_PENDING_UPDATES:
            self._inverse += (self._pending.T * self._factors) @ self._pending
            self._solution = rhs @ self._inverse[: len(rhs)]
            self._factors.clear()


def _build_packs(
    combinations: np.ndarray, repeat_counts: np.ndarray, histogram: np.ndarray
) -> list[Pack]:
    """Allocate each combination's repeats, capped by the available chunks, then pack the rest greedily."""
    remaining, packs = histogram.tolist(), []
    for idx in np.argsort(-repeat_counts, kind="stable"):
        pattern = Counter(length for length in combinations[idx].tolist() if length)
        repeats = min(
            int(repeat_counts[idx]),
            *(remaining[length] // count for length, count in pattern.items()),
        )
        if repeats:
            packs.append(_allocate_pack(remaining, dict(pattern), repeats))
    return packs + list(_pack_first_fit_decreasing(remaining))


def _pack_first_fit_decreasing(remaining: list[int]) -> Iterator[Pack]:
    """Yield first-fit-decreasing packs, repeating each as often as the remaining chunks allow."""
    while lengths := [length for length, count in enumerate(remaining) if count]:
        pattern, capacity, stop = {}, len(remaining) - 1, len(lengths)
        while stop := bisect.bisect_right(lengths, capacity, hi=stop):
            stop -= 1
            length = lengths[stop]
            pattern[length] = min(remaining[length], capacity // length)
            capacity -= pattern[length] * length
        yield _allocate_pack(
            remaining,
            pattern,
            min(remaining[length] // count for length, count in pattern.items()),
        )


def _padding_by_length(packs: list[Pack], window_size: int) -> Counter[int]:
    """Sum the padding of all sequences, grouped by the length of their longest chunk."""
    padding: Counter[int] = Counter()
    for pattern, repeats in packs:
        padding[max(pattern)] += repeats * (
            window_size - sum(length * count for length, count in pattern.items())
        )
    return +padding


def _allocate_pack(remaining: list[int], pattern: dict[int, int], repeats: int) -> Pack:
    for length, count in pattern.items():
        remaining[length] -= count * repeats
    return Pack(pattern, repeats)
