"""Byte-level tokenisation with a cache that avoids re-encoding frequent words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelworks.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
)

# Byte-level BPE encodes each match of this pattern independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger slices benefit more from word deduplication, but use more memory.
SLICE_BYTES = 2 * 2**20

# Maximum total size of the cached words.
_CACHE_BYTES = 4 * 2**20
_WORDS_PER_RUN = 256
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_WORD_START_BYTE = np.array(
    [
        bytes([byte]).isalnum() or (byte >= 0xC0 and byte not in _WHITESPACE_LEAD_BYTES)
        for byte in range(256)
    ]
)


class WordEncoder:
    """Encodes successive slices of texts, keeping each word's token ids in an LRU cache.

    A match of `SPLIT_PATTERN` starts at every space followed by a letter or digit, regardless of
    what precedes it, so texts can be split and joined there without changing the token ids.
    ``encode`` converts strings to a flat array of ids, and receives only distinct, uncached words.
    ``token_bytes`` holds the byte length of each token. ``memory_bytes`` limits the total size of
    the cached words and doesn't affect the result.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], np.ndarray],
        token_bytes: np.ndarray,
        memory_bytes: int = _CACHE_BYTES,
    ):
        self._encode = encode
        self._token_bytes = token_bytes
        self._memory_bytes = memory_bytes
        self._words = to_binary_array(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        self._ids = to_list_array(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, offsets = flatten_binary_array(texts)
        is_boundary = np.append(
            _find_word_starts(data) | _find_punctuation_boundaries(data), True
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, token_offsets = flatten_list_array(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids.to_numpy(), token_offsets[np.searchsorted(word_offsets, offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct ``words`` and move them to the front of the cache."""
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        source_indices = np.full(len(words), -1)
        source_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = np.flatnonzero(source_indices < 0)
        source_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(cache_misses))]
        ).take(source_indices)

        self._words = pa.concat_arrays([words, self._words.filter(match_indices < 0)])
        self._ids = pa.concat_arrays([ids, self._ids.filter(match_indices < 0)])
        num_retained = (
            np.searchsorted(
                flatten_binary_array(self._words)[1], self._memory_bytes, "right"
            )
            - 1
        )
        self._words, self._ids = self._words[:num_retained], self._ids[:num_retained]
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(words)
        is_run_start = ~np.append(_find_word_starts(data), False)[offsets]
        # A single-space word is misdetected as a word start if the first word of a text follows it.
        is_run_start[:-1] |= np.diff(offsets) == 1
        is_run_start[::_WORDS_PER_RUN] = True
        ids = self._encode(
            to_binary_array(data, offsets[is_run_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        return to_list_array(
            ids.astype(np.int32),
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
        )


def _find_punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of extra match boundaries, so that cache keys exclude trailing punctuation.

    Boundaries fall after a word's last ASCII letter or digit, and after an isolated newline.
    """
    is_alnum = (((data | 0x20) - ord("a")) < 26) | ((data - ord("0")) < 10)
    is_ascii = data < 0x80
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_alnum[:-1] & is_ascii[1:] & ~is_alnum[1:]
    is_boundary[2:] |= (
        is_ascii[:-2]
        & (data[:-2] > ord(" "))
        & (data[1:-1] == ord("\n"))
        & is_alnum[2:]
    )
    return is_boundary


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    is_word_start = data == ord(" ")
    is_word_start[-1:] = False
    space_indices = np.flatnonzero(is_word_start)
    is_word_start[space_indices] = _IS_WORD_START_BYTE[data[space_indices + 1]]
    return is_word_start
