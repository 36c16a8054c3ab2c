"""Brute-force reference implementations of the corpus operators, using exhaustive comparison."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Sequence


def classes(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's ID, the minimum ID in its connected component, its degree, and whether it is kept."""
    neighbours = [set() for _ in ids]
    for a, b in itertools.combinations(range(len(ids)), 2):
        if has_edge(a, b):
            neighbours[a].add(b)
            neighbours[b].add(a)
    rows = []
    for node, row_id in enumerate(ids):
        visited, frontier = {node}, {node}
        while (
            frontier := set().union(*(neighbours[member] for member in frontier))
            - visited
        ):
            visited |= frontier
        min_id = min(
            (ids[member] for member in visited if ids[member] is not None), default=None
        )
        rows.append(
            (
                row_id,
                min_id,
                len(neighbours[node]),
                row_id is not None and row_id == min_id,
            )
        )
    return rows


def jaccard_clusters(
    rows: Sequence[tuple], width: int = 5, threshold: float = 0.8
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        shingle_sets.append(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            - {()}
        )

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return (
            overlap > 0
            and overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        )

    return classes([doc_id for doc_id, _ in rows], is_similar)


def repeated_byte_masks(texts: Sequence[str | None], window: int) -> list[list[bool]]:
    """Return a mask per text marking the bytes in any window that occurs more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    masks = [[False] * len(data) for data in encoded]
    for data, mask in zip(encoded, masks):
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                mask[i : i + window] = [True] * window
    return masks


def without_repeats(texts: Sequence[str | None], window: int) -> list[bytes]:
    pairs = zip(texts, repeated_byte_masks(texts, window))
    return [
        bytes(
            byte for byte, repeated in zip((text or "").encode(), mask) if not repeated
        )
        for text, mask in pairs
    ]
