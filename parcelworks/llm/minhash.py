"""Word shingling, MinHash signatures and Jaccard similarity estimation."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelworks.llm.arrays import (
    flatten_binary_array,
    flatten_list_array,
    splitmix64,
    lengths_to_offsets,
    ranges,
)

# Number of MinHash values compared per pair between checks of its posterior.
HASHES_PER_STEP = 32

_TARGET_SIGNATURE_SIZE = 160
_MAX_BAND_ROWS = 16


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's shingles of ``shingle_size`` lower-cased words, and their offsets.

    A text with fewer words produces a single shingle, and a blank text produces none.
    """
    words, word_offsets = flatten_list_array(
        pc.utf8_split_whitespace(pc.utf8_lower(texts))
    )
    data, offsets = flatten_binary_array(words)
    lengths = np.diff(offsets)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(splitmix64(ranges(0, lengths) << 8 | data), out=prefix_sums[1:])
    word_counts = np.diff(lengths_to_offsets(lengths > 0)[word_offsets])

    # Zero-pad each text so that a short text's shingle does not include words from the next.
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], word_counts)] = np.diff(prefix_sums[offsets])[
        lengths > 0
    ]
    hashes = splitmix64(padded)
    for step in range(1, shingle_size):
        hashes = splitmix64(hashes[:-1] + padded[step:])
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return hashes[ranges(starts[:-1], shingle_counts)], lengths_to_offsets(
        shingle_counts
    )


@dataclass(frozen=True)
class MinHasher:
    """MinHash LSH with ``bands`` bands of ``rows`` values each."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, tolerance: float) -> MinHasher:
        """Choose the most selective banding that fits the target signature size, or one row per band if none fits.

        ``tolerance`` is the maximum false negative rate for a pair whose similarity equals ``threshold``.
        """
        for rows in range(_MAX_BAND_ROWS, 0, -1):
            band_miss_prob = 1 - threshold**rows
            bands = (
                math.ceil(math.log(tolerance) / math.log1p(-(threshold**rows)))
                if band_miss_prob
                else 1
            )
            if bands * rows <= _TARGET_SIGNATURE_SIZE:
                break
        return cls(bands, rows)

    @property
    def size(self) -> int:
        """The signature length, rounded up to a multiple of `HASHES_PER_STEP`."""
        return math.ceil(self.bands * self.rows / HASHES_PER_STEP) * HASHES_PER_STEP

    def sketch(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's signature (the low byte of every MinHash value) and its LSH bucket in each band."""
        non_empty = np.flatnonzero(np.diff(offsets))
        minhashes = np.zeros((self.size, len(offsets) - 1), np.uint32)
        shingles32 = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        for row, multiplier in zip(
            minhashes, splitmix64(np.arange(self.size)).astype(np.uint32) | 1
        ):
            row[non_empty] = np.minimum.reduceat(shingles32 * multiplier, starts)
        buckets = splitmix64(np.arange(self.bands))[:, None]
        for row in minhashes[: self.bands * self.rows].reshape(
            self.rows, self.bands, -1
        ):
            buckets = splitmix64(buckets + row)
        return minhashes.T.astype(np.uint8), buckets.T.astype(np.int64)


def similarity_posterior(matches: int, compared: int, threshold: float) -> float:
    """Return the probability that the similarity is at least ``threshold``, given the observed MinHash matches.

    Under a uniform prior the similarity is Beta distributed, and its tail is a binomial sum.
    """
    if threshold == 1:
        return float(matches == compared)
    n, k = compared + 1, np.arange(matches + 1)
    log_binom_coeffs = np.cumsum(np.log(np.append(1, (n - k[:-1]) / k[1:])))
    return float(
        np.exp(
            log_binom_coeffs + k * np.log(threshold) + (n - k) * np.log1p(-threshold)
        ).sum()
    )


def min_matches_per_step(size: int, threshold: float, tolerance: float) -> list[int]:
    """Return the minimum cumulative matches at each step for `similarity_posterior` to reach ``tolerance``."""
    return [
        next(
            (
                k
                for k in range(compared)
                if similarity_posterior(k, compared, threshold) >= tolerance
            ),
            compared,
        )
        for compared in range(HASHES_PER_STEP, size + 1, HASHES_PER_STEP)
    ]


def prune_pairs(
    pair_mask: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Compare signatures incrementally and return a mask of the candidates that meet ``min_matches`` at every step."""
    rows, columns = np.nonzero(pair_mask)
    matches = np.zeros(len(rows), np.int32)
    for step, required in enumerate(min_matches):
        hash_slice = slice(step * HASHES_PER_STEP, (step + 1) * HASHES_PER_STEP)
        equal = left[:, hash_slice].take(rows, axis=0) == right[:, hash_slice].take(
            columns, axis=0
        )
        matches += np.einsum("ij->i", equal.view(np.uint8))
        keep_mask = matches >= required
        rows = rows[keep_mask]
        columns = columns[keep_mask]
        matches = matches[keep_mask]
        if not len(rows):
            break
    result_mask = np.zeros_like(pair_mask)
    result_mask[rows, columns] = True
    return result_mask
