"""Split texts into sentences, each represented as a set of normalized lowercase words."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelworks.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_start_mask,
)

# Sentences and words that exceed these limits are split into multiple sentences or words.
MAX_SENTENCE_WORDS = 32
MAX_WORD_BYTES = 128

_MIN_SPELLED_OUT_LETTERS = 4
_MIN_REPEATED_LETTERS = 3
# Byte lookup table for sentence-ending punctuation.
_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))


class SentenceBatch(NamedTuple):
    """A batch of tokenized texts, stored as dictionary-encoded words with sentence and text offsets."""

    vocabulary: pa.Array
    words: np.ndarray
    """Indices into ``vocabulary`` for the distinct words of each sentence."""
    first_word: np.ndarray
    """Offsets of the sentences in ``words``."""
    first_sentence: np.ndarray
    """Offsets of the texts in the sequence of sentences."""


def split_sentences(texts: pa.Array, target_words: Sequence[str] = ()) -> SentenceBatch:
    """Split texts into sentences at line breaks and after ``.``, ``!`` or ``?``.

    Non-alphanumeric characters are stripped from words, and words spelled out with spaces are
    merged, so "f.o.o.l" and "f o o l" both become "fool". If adjacent words concatenate to one of
    ``target_words``, as in "fo ol", that word is also added to the sentence. A letter repeated
    three or more times in a row is collapsed to one, so "foollll" becomes "fool" too.
    """
    terminated_texts = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "\n", ""
    )
    data, offsets = flatten_binary_array(terminated_texts)
    is_visible = data > ord(" ")
    starts, stops = _find_word_boundaries(data, is_visible)
    is_sentence_start = np.zeros(len(starts) + 1, bool)
    is_sentence_start[np.searchsorted(starts, np.flatnonzero(data == ord("\n")))] = True
    is_sentence_start[1:] |= _IS_SENTENCE_TERMINATOR[data[stops - 1]]
    is_sentence_start[0] = True
    is_sentence_start = is_sentence_start[:-1]

    tokens = (
        to_binary_array(data[is_visible], lengths_to_offsets(stops - starts))
        .cast(pa.large_string())
        .dictionary_encode()
    )
    normalized = _collapse_repeated_letters(
        pc.replace_substring_regex(tokens.dictionary, r"[^\pL\pM\pN]+", "")
    ).dictionary_encode()
    word_ids = normalized.indices.to_numpy()[tokens.indices.to_numpy()]
    vocabulary, word_ids, keep_mask = _merge_spelled_out_words(
        normalized.dictionary, word_ids, is_sentence_start
    )

    sentence_starts = np.flatnonzero(is_sentence_start[keep_mask])
    match_starts, target_ids = _find_split_words(
        vocabulary, word_ids, is_sentence_start[keep_mask], target_words
    )
    word_positions = ranges(0, np.diff(sentence_starts, append=len(word_ids)))
    is_sentence_start = word_positions % MAX_SENTENCE_WORDS == 0
    sentence_keys = np.cumsum(is_sentence_start) << 32
    pair_keys = np.sort(
        np.append(
            sentence_keys | word_ids,
            sentence_keys[match_starts] | (len(vocabulary) + target_ids),
        )
    )
    vocabulary = pa.concat_arrays([vocabulary, pa.array(target_words, vocabulary.type)])
    pair_keys = pair_keys[run_start_mask(pair_keys)]
    sentence_offsets = np.append(
        np.flatnonzero(run_start_mask(pair_keys >> 32)), len(pair_keys)
    )
    return SentenceBatch(
        vocabulary,
        pair_keys & (2**32 - 1),
        sentence_offsets,
        np.searchsorted(starts[keep_mask][is_sentence_start], offsets),
    )


def _find_word_boundaries(
    data: np.ndarray, is_visible: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and stop offsets of visible byte runs, splitting long runs at UTF-8 character boundaries."""
    starts, stops = np.flatnonzero(np.diff(is_visible, prepend=False)).reshape(-1, 2).T
    chunk_counts = -((starts - stops) // MAX_WORD_BYTES)
    starts = np.repeat(starts, chunk_counts) + ranges(0, chunk_counts) * MAX_WORD_BYTES
    while (is_continuation_byte := data[starts] & 0xC0 == 0x80).any():
        starts -= is_continuation_byte
    return starts, np.minimum(
        np.repeat(stops, chunk_counts), np.append(starts, len(data))[1:]
    )


def _collapse_repeated_letters(words: pa.Array) -> pa.Array:
    """Collapse runs of three or more identical lowercase letters to one. Digits and ideographs are preserved."""
    data, offsets = flatten_binary_array(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    word_ids = lengths_to_segment_ids(pc.utf8_length(words).to_numpy())
    is_run_start = run_start_mask(word_ids, code_points)
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(code_points))
    keep_mask = (
        is_run_start
        | np.repeat(run_lengths < _MIN_REPEATED_LETTERS, run_lengths)
        | ~np.char.islower(code_points.view("<U1"))
    )
    keep_mask = keep_mask[np.cumsum(data & 0xC0 != 0x80) - 1]
    return to_binary_array(
        data[keep_mask], lengths_to_offsets(keep_mask)[offsets]
    ).cast(words.type)


def _merge_spelled_out_words(
    vocabulary: pa.Array, word_ids: np.ndarray, is_sentence_start: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge runs of single letters into words. Return the vocabulary, word ids and a mask of retained positions."""
    single_positions = np.flatnonzero(
        (pc.utf8_length(vocabulary).to_numpy() == 1)[word_ids]
    )
    run_starts = np.flatnonzero(
        run_start_mask(single_positions - np.arange(len(single_positions)))
        | is_sentence_start[single_positions]
    )
    lengths = np.diff(run_starts, append=len(single_positions))
    run_starts = single_positions[run_starts[lengths >= _MIN_SPELLED_OUT_LETTERS]]
    lengths = lengths[lengths >= _MIN_SPELLED_OUT_LETTERS]
    merge_positions = ranges(run_starts, lengths)
    data, offsets = flatten_binary_array(vocabulary.take(word_ids[merge_positions]))
    merged_words = to_binary_array(data, offsets[lengths_to_offsets(lengths)]).cast(
        vocabulary.type
    )

    keep_mask = np.ones(len(word_ids), bool)
    keep_mask[merge_positions], keep_mask[run_starts] = False, True
    word_ids[run_starts] = len(vocabulary) + np.arange(len(run_starts))
    return pa.concat_arrays([vocabulary, merged_words]), word_ids[keep_mask], keep_mask


def _find_split_words(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    is_sentence_start: np.ndarray,
    target_words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray]:
    """Find ``target_words`` split across adjacent words of a sentence. Return start positions and target indices."""
    targets = pa.array(target_words, vocabulary.type)
    separator = pa.scalar("", vocabulary.type)
    prefixes = pa.array(
        [word[:stop] for word in target_words for stop in range(1, len(word))],
        vocabulary.type,
    )
    starts = np.flatnonzero(np.asarray(pc.is_in(vocabulary, prefixes))[word_ids])
    joined = vocabulary.take(word_ids[starts])
    num_parts = 1
    continues_sentence = np.append(~is_sentence_start, False)
    matches = [np.zeros((2, 0), np.int64)]
    while (can_extend := continues_sentence[starts + num_parts]).any():
        starts = starts[can_extend]
        joined = pc.binary_join_element_wise(
            joined.filter(can_extend),
            vocabulary.take(word_ids[starts + num_parts]),
            separator,
        )
        target_ids = pc.index_in(joined, targets).fill_null(-1).to_numpy()
        matches.append(np.stack([starts, target_ids])[:, target_ids >= 0])
        is_prefix = np.asarray(pc.is_in(joined, prefixes))
        starts = starts[is_prefix]
        joined = joined.filter(is_prefix)
        num_parts = num_parts + 1
    return tuple(np.concatenate(matches, axis=1))
