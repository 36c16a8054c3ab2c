"""Spherical-cap filters from random product codes.

Each filter is a direction that matches unit vectors whose inner product with it reaches the cap
height. A product code's directions are all concatenations of one codeword from each of a few small
random subcodes, so a vector's matching filters can be listed without scanning the rest (Becker,
Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching", 2016).
"""

from __future__ import annotations

import math

import numpy as np

from parcelworks.llm.arrays import lengths_to_offsets
from parcelworks.llm.vectors import (
    l2_normalize,
    random_rotation,
    squared_projection_threshold,
)

# With this many filters per vector, collisions between unrelated vectors are rare.
_FILTERS_PER_VECTOR = 1_000
_FILTERS_PASSED_PER_CODE = 2
_MAX_SUBCODE_WORDS = 256
_MIN_SUBCODE_DIMENSION = 16
_SIMULATED_PAIRS = 4_000


def build_filter_codes(
    num_vectors: int, dimension: int, threshold: float, miss_rate: float, seed: int
) -> tuple[np.ndarray, float]:
    """Generate enough independent codes to meet ``miss_rate`` for pairs at the cosine ``threshold``.

    Returns the codes and their cap height. The codes have shape (code, dimension, subcode, codeword),
    and each includes a random rotation. The collision probability therefore depends only on the
    angle between two vectors, and is estimated by simulation.
    """
    rng = np.random.default_rng(seed)
    num_filters = _FILTERS_PER_VECTOR * max(num_vectors, 1)
    num_subcodes = math.ceil(math.log(num_filters, _MAX_SUBCODE_WORDS))
    num_words = math.ceil(num_filters ** (1 / num_subcodes))
    sub_dim = max(math.ceil(dimension / num_subcodes), _MIN_SUBCODE_DIMENSION)
    padded_dim = sub_dim * num_subcodes
    cap_height = math.sqrt(
        squared_projection_threshold(
            1, padded_dim, 2 * _FILTERS_PASSED_PER_CODE / num_words**num_subcodes
        )
    )

    def sample_code() -> np.ndarray:
        rotation = random_rotation(rng, padded_dim).reshape(
            padded_dim, num_subcodes, sub_dim
        )
        code = l2_normalize(rng.standard_normal((num_subcodes * num_words, sub_dim)))[
            0
        ].reshape(num_subcodes, num_words, sub_dim)
        rotated_code = np.einsum("dsw,scw->dsc", rotation, code, optimize=True)
        return (rotated_code / math.sqrt(num_subcodes)).astype(np.float32)

    collision_rate = _estimate_collision_rate(sample_code(), cap_height, threshold, rng)
    num_codes = math.ceil(math.log(miss_rate) / math.log1p(-collision_rate))
    return np.stack([sample_code()[:dimension] for _ in range(num_codes)]), cap_height


def find_matching_filters(
    unit_vectors: np.ndarray, codes: np.ndarray, cap_height: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching filter ids for each unit vector, as a flat array and row offsets."""
    unit_vectors = unit_vectors.astype(np.float32)
    matches = [list_decode(unit_vectors, code, cap_height) for code in codes]
    rows = np.concatenate([rows for rows, _ in matches])
    filter_ids = np.concatenate(
        [
            local_ids * len(codes) + code_idx
            for code_idx, (_, local_ids) in enumerate(matches)
        ]
    )
    return filter_ids[np.argsort(rows, kind="stable")], lengths_to_offsets(
        np.bincount(rows, minlength=len(unit_vectors))
    )


def list_decode(
    unit_vectors: np.ndarray, code: np.ndarray, cap_height: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (row, filter id) pairs for one code with an inner product of at least ``cap_height``.

    A filter prefix is extended only if the best codewords of the remaining subcodes would let it
    reach the cap height, so the cost scales with the output size.
    """
    dimension, num_subcodes, num_words = code.shape
    scores = (unit_vectors @ code.reshape(dimension, -1)).reshape(
        len(unit_vectors), num_subcodes, num_words
    )
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=1) - cap_height
    rows = np.flatnonzero(slack >= 0)
    slack = slack[rows]
    filter_ids = np.zeros(len(rows), np.int64)
    for subcode in range(num_subcodes):
        next_slack = slack[:, None] - (
            max_scores[rows, subcode, None] - scores[rows, subcode]
        )
        prefix_idx, word_idx = np.nonzero(next_slack >= 0)
        rows = rows[prefix_idx]
        slack = next_slack[prefix_idx, word_idx]
        filter_ids = filter_ids[prefix_idx] * num_words + word_idx
    return rows, filter_ids


def _estimate_collision_rate(
    code: np.ndarray, cap_height: float, cosine: float, rng: np.random.Generator
) -> float:
    """Estimate the probability that two vectors with this cosine similarity share a filter in ``code``."""
    left, orthogonal = (
        l2_normalize(rng.standard_normal((_SIMULATED_PAIRS, len(code))))[0]
        for _ in range(2)
    )
    orthogonal = l2_normalize(
        orthogonal - left * np.sum(left * orthogonal, axis=1, keepdims=True)
    )[0]
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    left_matches, right_matches = (
        set(zip(*list_decode(vectors, code, cap_height))) for vectors in (left, right)
    )
    return (len({row for row, _ in left_matches & right_matches}) + 1) / (
        _SIMULATED_PAIRS + 2
    )
