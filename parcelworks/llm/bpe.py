"""Byte-level BPE for DataFrame columns: encoding, decoding and incremental re-encoding after edits."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from parcelworks.functions.sqltext import column
from parcelworks.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
)
from parcelworks.llm.prefix_tokens import (
    Vocabulary,
    encode_pieces,
    derive_merges,
    read_ranks,
)
from parcelworks.llm.tasks import iter_bounded_slices, sanitize_text
from parcelworks.llm.words import SLICE_BYTES, SPLIT_PATTERN, WordEncoder

_DECODE_BATCH_TOKENS = 2**21
_ENCODE_BATCH_SIZE = 2**15
_WORD_START_PATTERN = regex.compile(rb" [0-9A-Za-z]")


class BytePairCodec:
    """BPE column expressions backed by a ranked vocabulary that is broadcast once.

    The expressions are row-wise and need no shuffle, so duplicate rows get identical results, an
    empty table stays empty, and other columns are unaffected. Null inputs are treated as empty.
    There is no limit on text length.
    """

    def __init__(self, spark: SparkSession, ranks: str | Mapping[bytes, int]):
        """Broadcast the merges for ``ranks``, a token-to-rank mapping or a driver-local rank file path."""
        merges = derive_merges(
            ranks if isinstance(ranks, Mapping) else read_ranks(ranks)
        )
        self._merges = spark.sparkContext.broadcast(merges)

    def encode(self, text_col: str) -> Column:
        """Encode text as token ids, without special tokens. Each `SPLIT_PATTERN` match is encoded separately."""
        broadcast_merges = self._merges

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _build_word_encoder(Vocabulary(*broadcast_merges.value))
            for texts in batches:
                for row_slice in iter_bounded_slices(
                    flatten_binary_array(texts)[1], SLICE_BYTES
                ):
                    yield to_list_array(*encoder(texts[row_slice]))

        return arrow_udf(encode, "array<int>")(sanitize_text(text_col))

    def decode(self, ids_col: str) -> Column:
        """Decode token ids to bytes, skipping null and out-of-vocabulary ids."""
        broadcast_merges = self._merges

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(
                [*(token or b"" for token in broadcast_merges.value[0]), b""],
                pa.large_binary(),
            )
            for ids in batches:
                for row_slice in iter_bounded_slices(
                    flatten_list_array(ids)[1], _DECODE_BATCH_TOKENS
                ):
                    yield _decode(tokens, ids[row_slice])

        return arrow_udf(decode, "binary")(column(ids_col))

    def append(self, ids_col: str, text_col: str) -> Column:
        """Append text to a token id sequence. Only the last word of the existing text is re-encoded."""
        end_offset = lit(None).cast("long")
        return self._edit(
            column(ids_col), end_offset, end_offset, sanitize_text(text_col)
        )

    def replace(
        self, ids_col: str, start_col: str, stop_col: str, text_col: str
    ) -> Column:
        """Replace a byte range of the encoded text and return the updated token ids.

        Offsets must fall on character boundaries, and a null offset means the end of the text.
        Only the words around the edit are re-encoded.
        """
        return self._edit(
            column(ids_col),
            column(start_col),
            column(stop_col),
            sanitize_text(text_col),
        )

    def _edit(self, *input_cols: Column) -> Column:
        broadcast_merges = self._merges

        def edit(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(*broadcast_merges.value)
            tokens = broadcast_merges.value[0]
            encoder = _build_word_encoder(vocabulary)
            is_word_start = np.array(
                [bool(token and _WORD_START_PATTERN.match(token)) for token in tokens]
            )
            for ids, *edit_args in batches:
                flat_ids, offsets = flatten_list_array(ids)
                rows = zip(
                    np.split(flat_ids.to_numpy(), offsets[1:-1]),
                    *(arg.to_pylist() for arg in edit_args),
                )
                splits = [
                    _split_around_edit(vocabulary, is_word_start, *row) for row in rows
                ]
                spans = to_list_array(
                    *encoder(pa.array([text for _, text, _ in splits], pa.string()))
                )
                edited_ids = [
                    np.concatenate([prefix, span.values, suffix])
                    for (prefix, _, suffix), span in zip(splits, spans)
                ]
                yield pa.array(edited_ids, pa.list_(pa.int32()))

        return arrow_udf(edit, "array<int>")(*input_cols)


def _build_word_encoder(vocabulary: Vocabulary) -> WordEncoder:
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_segments(segments: list[str]) -> np.ndarray:
        id_batches = [np.zeros(0, np.int32)]
        pieces = itertools.chain.from_iterable(map(pretokenize, segments))
        while batch := list(itertools.islice(pieces, _ENCODE_BATCH_SIZE)):
            id_batches.append(
                encode_pieces(vocabulary, pa.array(batch, pa.large_string()))
            )
        return np.concatenate(id_batches)

    return WordEncoder(encode_segments, vocabulary.lengths)


def _decode(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode token id lists to bytes. ``tokens`` must end with an empty token, used for unknown ids."""
    (ids, offsets), unk_id = flatten_list_array(id_lists), len(tokens) - 1
    ids = ids.fill_null(unk_id).to_numpy()
    data, byte_offsets = flatten_binary_array(
        tokens.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
    )
    return to_binary_array(data, byte_offsets[offsets]).cast(pa.binary())


def _split_around_edit(
    vocabulary: Vocabulary,
    is_word_start: np.ndarray,
    ids: np.ndarray,
    start: int | None,
    stop: int | None,
    replacement: str,
) -> tuple[np.ndarray, str, np.ndarray]:
    """Return the unchanged prefix ids, the edited text to re-encode, and the unchanged suffix ids."""
    offsets = lengths_to_offsets(vocabulary.lengths[ids])
    num_bytes = offsets[-1]
    start = num_bytes if start is None else min(max(start, 0), num_bytes)
    stop = num_bytes if stop is None else min(max(stop, start), num_bytes)
    word_starts = np.flatnonzero(is_word_start[ids])
    span_start = word_starts[offsets[word_starts] + 2 <= start].max(initial=0)
    span_stop = word_starts[offsets[word_starts] >= stop].min(initial=len(ids))
    old_bytes = flatten_binary_array(vocabulary.tokens.take(ids[span_start:span_stop]))[
        0
    ].tobytes()
    new_bytes = (
        old_bytes[: start - offsets[span_start]]
        + replacement.encode()
        + old_bytes[stop - offsets[span_start] :]
    )
    return ids[:span_start], new_bytes.decode(errors="replace"), ids[span_stop:]
