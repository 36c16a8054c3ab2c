"""Byte-pair encoding (BPE) using dynamic programming over prefixes.

Dropping the last token of a BPE encoding leaves the encoding of the remaining prefix. A table of
each prefix's last token therefore stores the encodings of all prefixes, and each new byte adds one entry.

The entry's first candidate is the single-byte token. Its possible left neighbours are the tokens on
the right spine of the preceding token's merge tree, since each of them ended the preceding text at
some point during merging. If any of them merges with the candidate before being consumed by another
merge, the lowest-ranked such pair becomes the next candidate. A candidate with no further merge is
the only valid last token.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelworks.llm.arrays import flatten_binary_array

_NO_TOKEN = -1
_NO_MERGE_RANK = 2**31 - 1
_HASH_COLLISION = -2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_MERGE = 16
# Encoding is vectorized across pieces, one byte per step. That is inefficient for the few longer pieces.
_MAX_VECTORIZED_BYTES = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file in which each line has a base64-encoded token followed by its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def derive_merges(ranks: Mapping[bytes, int]) -> tuple[list[bytes | None], np.ndarray]:
    """Return the tokens and their merge pairs, indexed by rank. Tokens that no merge produces get (-1, -1)."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    merges = np.full((len(tokens), 2), _NO_TOKEN, np.int32)
    for token, rank in ranks.items():
        tokens[rank] = token
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            min_rank, i = min(
                (ranks.get(a + b, _NO_MERGE_RANK), i)
                for i, (a, b) in enumerate(zip(parts, parts[1:]))
            )
            if min_rank == _NO_MERGE_RANK:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            if any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(
                    f"The ranks are no merge order: {token!r} comes before one of its halves"
                )
            merges[rank] = [ranks[part] for part in parts]
    return tokens, merges


class Vocabulary:
    """BPE lookup tables built from the output of `derive_merges`."""

    def __init__(self, tokens: list[bytes | None], merges: np.ndarray):
        self.tokens = pa.array(tokens, pa.large_binary())
        data, offsets = flatten_binary_array(self.tokens)
        self.lengths = np.diff(offsets)
        self.right = merges[:, 1].copy()
        single_byte_ids = np.flatnonzero(self.lengths == 1)
        self.of_byte = single_byte_ids[
            np.argsort(data[offsets[single_byte_ids]])
        ].astype(np.int32)
        # No merge produces these tokens, so they are only emitted when a whole piece matches exactly.
        self.unmerged = np.flatnonzero((self.lengths > 1) & (self.right == _NO_TOKEN))

        merged_ids = np.flatnonzero(self.right != _NO_TOKEN)
        self._pair_keys = np.append(
            self.pair_key(merges[:, 0].astype(np.int64), self.right),
            [_NO_TOKEN, _NO_TOKEN],
        )
        keys = self._pair_keys[merged_ids]
        self._by_key = merged_ids[np.argsort(keys)]
        self._sorted_keys = np.sort(keys)
        self._slot_bits = (_SLOTS_PER_MERGE * len(tokens)).bit_length()
        slots = self._slot(keys)
        self._slots = np.full(2**self._slot_bits, _NO_TOKEN, np.int32)
        self._slots[slots] = np.where(
            np.bincount(slots)[slots] > 1, _HASH_COLLISION, merged_ids
        )
        self.scalar_tables = (
            dict(zip(keys.tolist(), merged_ids.tolist())),
            *(table.tolist() for table in (self.of_byte, self.lengths, self.right)),
        )

    def pair_key(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        """Encode a token pair as a single integer key."""
        return left * len(self.lengths) + right

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``_NO_MERGE_RANK`` if the pair has no merge."""
        keys = self.pair_key(left.astype(np.int64), right)
        token_ids = self._slots[self._slot(keys)]
        collisions = np.flatnonzero(token_ids == _HASH_COLLISION)
        token_ids[collisions] = self._by_key[
            np.searchsorted(self._sorted_keys[:-1], keys[collisions])
        ]
        return np.where(self._pair_keys[token_ids] == keys, token_ids, _NO_MERGE_RANK)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)


class PrefixEncoder:
    """Incremental BPE encoder for a mutable byte sequence, without pre-tokenization."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self._data = bytearray()
        self.last_tokens: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Append ``data``. Only the new bytes are processed, and the result matches a full re-encode."""
        merge_ranks, byte_to_token, lengths, right_child = (
            self._vocabulary.scalar_tables
        )
        last_tokens = self.last_tokens
        vocab_size = len(lengths)
        self._data += data
        for byte in data:
            token = candidate = byte_to_token[byte]
            while candidate != _NO_TOKEN:
                token = candidate
                candidate = _NO_TOKEN
                rank_limit = _NO_MERGE_RANK
                left_idx = len(last_tokens) - lengths[token]
                left_token = last_tokens[left_idx] if left_idx >= 0 else _NO_TOKEN
                while left_token != _NO_TOKEN:
                    if (
                        rank := merge_ranks.get(
                            left_token * vocab_size + token, _NO_MERGE_RANK
                        )
                    ) < rank_limit:
                        candidate = rank
                    rank_limit = left_token
                    left_token = right_child[left_token]
            last_tokens.append(token)

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Replace the bytes in ``[start, stop)`` with ``data`` and return the number of table entries computed.

        An entry's lookback is bounded by the maximum token length. Once that many consecutive entries
        after the edit are unchanged, the rest of the table is reused.
        """
        tail = self._data[stop:]
        tail_tokens = self.last_tokens[stop:]
        del self._data[start:], self.last_tokens[start:]
        self.append(data)
        max_lookback = int(self._vocabulary.lengths.max())
        n_recomputed = 0
        n_unchanged = 0
        while n_recomputed < len(tail) and n_unchanged < max_lookback:
            self.append(tail[n_recomputed : n_recomputed + 1])
            n_unchanged = (
                n_unchanged + 1
                if self.last_tokens[-1] == tail_tokens[n_recomputed]
                else 0
            )
            n_recomputed += 1
        self._data += tail[n_recomputed:]
        self.last_tokens += tail_tokens[n_recomputed:]
        return len(data) + n_recomputed

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids for the whole sequence, or for its first ``length`` bytes."""
        end = len(self._data) if length is None else length
        ids = []
        while end:
            ids.append(self.last_tokens[end - 1])
            end -= int(self._vocabulary.lengths[ids[-1]])
        return ids[::-1]


def encode_pieces(vocabulary: Vocabulary, pieces: pa.Array) -> np.ndarray:
    """Encode each piece of text independently and concatenate the token ids. Pieces must be non-empty."""
    data, offsets = flatten_binary_array(pieces)
    starts, stops = offsets[:-1], offsets[1:]
    last_tokens = vocabulary.of_byte[data]
    is_long = stops - starts > _MAX_VECTORIZED_BYTES
    for start, stop in zip(starts[is_long], stops[is_long]):
        last_tokens[start:stop] = PrefixEncoder(
            vocabulary, data[start:stop].tobytes()
        ).last_tokens
    active_starts = starts[~is_long]
    lengths = (stops - starts)[~is_long]
    for offset in range(1, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > offset)
        active_starts = active_starts[active]
        lengths = lengths[active]
        _append_byte_vectorized(vocabulary, last_tokens, active_starts + offset, offset)
    if len(vocabulary.unmerged):
        matches = pc.index_in(
            pieces.cast(pa.large_binary()), vocabulary.tokens.take(vocabulary.unmerged)
        )
        matches = matches.fill_null(_NO_TOKEN).to_numpy()
        last_tokens[stops[matches != _NO_TOKEN] - 1] = vocabulary.unmerged[
            matches[matches != _NO_TOKEN]
        ]

    is_token_end = np.zeros(len(data), bool)
    while len(stops):
        is_token_end[stops - 1] = True
        stops = stops - vocabulary.lengths[last_tokens[stops - 1]]
        unfinished = np.flatnonzero(stops > starts)
        starts = starts[unfinished]
        stops = stops[unfinished]
    return last_tokens[is_token_end]


def _append_byte_vectorized(
    vocabulary: Vocabulary, last_tokens: np.ndarray, positions: np.ndarray, offset: int
) -> None:
    """Run a vectorized `PrefixEncoder.append` for the byte at ``offset`` within each piece."""
    while len(positions):
        tokens = last_tokens[positions]
        rows = np.arange(len(positions))
        rank_limits = _NO_MERGE_RANK
        left_tokens = last_tokens[positions - vocabulary.lengths[tokens]]
        while len(rows):
            ranks = vocabulary.merged(left_tokens, tokens[rows])
            mergeable = np.flatnonzero(ranks < rank_limits)
            last_tokens[positions[rows[mergeable]]] = ranks[mergeable]
            right_children = vocabulary.right[left_tokens]
            non_leaf = np.flatnonzero(right_children != _NO_TOKEN)
            rows = rows[non_leaf]
            rank_limits = left_tokens[non_leaf]
            left_tokens = right_children[non_leaf]
        new_tokens = last_tokens[positions]
        positions = positions[
            np.flatnonzero(
                (new_tokens != tokens) & (vocabulary.lengths[new_tokens] <= offset)
            )
        ]
