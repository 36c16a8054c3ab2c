"""A gap-weighted subsequence kernel between words (Lodhi et al., "Text Classification using String Kernels").

Two words are similar if they share three-character subsequences, whose weights decay with each skipped
character. An insult with a character inserted, doubled or deleted therefore stays close to the original.

Subsequences are never enumerated. Those with a given middle character are all pairs of an earlier and a later
character, so two matching middle characters contribute the product of their left and right context similarities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelworks.llm.arrays import (
    flatten_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from parcelworks.llm.tasks import iter_bounded_slices

# A subsequence's weight is multiplied by this factor for each skipped character.
DECAY = 0.7

_MAX_MATRIX_ELEMENTS = 2**18
# Norms of longer words use an algorithm whose cost is not quadratic in word length.
_LONG_WORD_LENGTH = 256
_DECAY_MATRIX = np.tril(
    DECAY
    ** (
        np.subtract.outer(np.arange(_LONG_WORD_LENGTH), np.arange(_LONG_WORD_LENGTH))
        - 1.0
    ),
    -1,
)


class SubsequenceKernel:
    """Subsequence kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[str]):
        self.size = len(landmarks)
        code_points, offsets = _to_code_points(pa.array(landmarks, pa.string()))
        alphabet, codes = np.unique(code_points, return_inverse=True)
        # Characters outside the landmark alphabet all map to the last code.
        self._width = len(alphabet) + 1
        self._codes = np.full(alphabet.max(initial=0) + 2, len(alphabet))
        self._codes[alphabet] = np.arange(len(alphabet))
        left, right = _decayed_context_counts(codes, offsets, self._width)
        landmark_ids = lengths_to_segment_ids(np.diff(offsets))
        left /= _subsequence_norms(code_points, offsets)[landmark_ids, None]
        self._by_letter = {
            code: (landmark_ids[pos], left[pos].T, right[pos].T)
            for code, pos in _iter_interior_positions(codes, offsets)
        }

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return a matrix of similarities in [0, 1], with one row per word and one column per landmark."""
        return np.concatenate([np.zeros((0, self.size)), *self.blocks(words)])

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ weights`` in bounded memory."""
        return np.concatenate(
            [np.zeros(0), *(block @ weights for block in self.blocks(words))]
        )

    def blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the `similarities` matrix in blocks of rows."""
        for word_slice in iter_bounded_slices(
            flatten_binary_array(words)[1], _MAX_MATRIX_ELEMENTS // self._width
        ):
            code_points, offsets = _to_code_points(words[word_slice])
            codes = self._codes.take(code_points, mode="clip")
            word_ids = lengths_to_segment_ids(np.diff(offsets))
            left, right = _decayed_context_counts(codes, offsets, self._width)
            cosines = np.zeros((word_slice.stop - word_slice.start, self.size))
            for code, pos in _iter_interior_positions(codes, offsets):
                if code in self._by_letter:
                    landmark_ids, landmark_left, landmark_right = self._by_letter[code]
                    products = left.take(pos, axis=0) @ landmark_left
                    products *= right.take(pos, axis=0) @ landmark_right
                    np.add.at(
                        cosines.ravel(),
                        (word_ids[pos, None] * self.size + landmark_ids).ravel(),
                        products.ravel(),
                    )
            cosines /= _subsequence_norms(code_points, offsets)[:, None]
            # Cubing keeps the kernel valid and suppresses chance overlaps between unrelated words.
            cosines *= cosines * cosines
            yield cosines


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the words, and the word offsets.

    Each word is padded with a space on both sides so that word boundaries contribute to the kernel.
    """
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        flatten_binary_array(padded)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    return code_points, lengths_to_offsets(pc.utf8_length(padded).to_numpy())


def _iter_interior_positions(
    codes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over ``(code, positions)`` pairs, excluding the first and last position of each word."""
    positions = np.delete(
        np.arange(len(codes)), np.append(offsets[:-1], offsets[1:] - 1)
    )
    positions = positions[np.argsort(codes[positions], kind="stable")]
    unique_codes, starts = np.unique(codes[positions], return_index=True)
    return zip(unique_codes.tolist(), np.split(positions, starts[1:]))


def _decayed_context_counts(
    codes: np.ndarray, offsets: np.ndarray, num_codes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return decayed left and right context counts within each word, with a row per position and a column per code."""
    left, right = np.zeros((2, len(codes), num_codes))
    order = np.argsort(-np.diff(offsets))
    active_per_step = len(order) - np.cumsum(np.bincount(np.diff(offsets)))[1:-1]
    for context, pos, step in (left, offsets[order], 1), (
        right,
        offsets[order + 1] - 1,
        -1,
    ):
        counts = np.zeros((len(order), num_codes))
        for num_active in active_per_step:
            counts = counts[:num_active]
            pos = pos[:num_active]
            counts *= DECAY
            counts[np.arange(num_active), codes[pos]] += 1
            pos += step
            context[pos] = counts
    return left, right


def _subsequence_norms(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each word's subsequence vector, or 1 for an empty word, which has no subsequences."""
    lengths = np.diff(offsets)
    squared_norms = np.ones(len(lengths))
    for length in np.unique(lengths[(lengths > 2) & (lengths <= _LONG_WORD_LENGTH)]):
        word_ids, decays = (
            np.flatnonzero(lengths == length),
            _DECAY_MATRIX[:length, :length],
        )
        chars = code_points[offsets[word_ids] + np.arange(length)[:, None]]
        matches = (chars[:, :, None] == chars.T).astype(float).reshape(length, -1)
        left, right = (
            (weights @ matches).reshape(-1, length) @ weights.T
            for weights in (decays, decays.T)
        )
        squared_norms[word_ids] = (
            (matches.reshape(-1, length) * left * right)
            .reshape(length, -1, length)
            .sum(axis=0)
            .sum(axis=1)
        )
    for word_id in np.flatnonzero(lengths > _LONG_WORD_LENGTH):
        alphabet, codes = np.unique(
            code_points[offsets[word_id] : offsets[word_id + 1]], return_inverse=True
        )
        bounds = np.array([0, len(codes)])
        left, right = _decayed_context_counts(codes, bounds, len(alphabet))
        squared_norms[word_id] = sum(
            np.square(left[pos].T @ right[pos]).sum()
            for _, pos in _iter_interior_positions(codes, bounds)
        )
    return np.sqrt(squared_norms)
