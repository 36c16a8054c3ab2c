"""Pack tokenised documents into training sequences with little padding.

`tokenize_and_chunk` splits documents into token chunks, `pack_chunks` assigns them to sequences, and
`assemble_sequences` concatenates their token ids. Packing needs only the chunk lengths, so callers
that only want the layout can drop the token ids first. `pack_documents` combines the first two
steps, and splits chunks further where padding would be large.
"""

from __future__ import annotations

import itertools
import json
import logging
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from parcelworks.functions.sqltext import column
from parcelworks.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from parcelworks.llm.packing_plan import Pack, plan_cuts, plan_packs, sequences_in
from parcelworks.llm.staging import stage
from parcelworks.llm.tasks import (
    Columns,
    map_batches,
    iter_text_slices,
    select_id_and_text,
)
from parcelworks.llm.words import SLICE_BYTES, WordEncoder
from parcelworks.sources.literal import create_local_df

_log = logging.getLogger(__name__)

CONTEXT_LENGTH = 1024

# Row numbering uses about this many equally sized salt buckets, however skewed the chunk lengths are.
_SALT_BUCKETS = 8_192
_RUNS_PER_BATCH = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = CONTEXT_LENGTH,
    end_id: int = 0,
    max_padding: float = 0.01,
    content: Column | str = "ids",
) -> DataFrame:
    """Tokenise, chunk and pack documents, limiting the fraction of padding to ``max_padding``.

    Combines `tokenize_and_chunk` and `pack_chunks`. Documents stay whole where the limit allows.
    If too many chunks cannot be packed with others, such as copies of a 600-token text, the input
    is read again and all chunks of those lengths are split (see `plan_cuts`). ``content`` selects
    what to store for each chunk's ``ids``, for example a checksum. Null, empty, long and duplicate
    rows are handled as in `tokenize_and_chunk`, other columns are ignored, and empty input returns
    no rows.
    """
    if not 0 <= max_padding <= 1:
        raise ValueError("max_padding must lie between 0 and 1")

    def chunk_and_stage(cuts: Mapping[int, int]) -> tuple[DataFrame, np.ndarray]:
        chunks = tokenize_and_chunk(
            docs, tokenizer_file, id_col, text_col, window, end_id, cuts
        )
        chunks = chunks.select(column(id_col), "start", "length", content, "doc_tokens")
        return _stage_chunks(chunks, (id_col, "start"), "length", window)

    staged, histogram = chunk_and_stage({})
    cuts, packs = plan_cuts(histogram, max_padding)
    if cuts:
        _log.info("Cutting the pieces of %d lengths that lack partners", len(cuts))
        staged, histogram = chunk_and_stage(cuts)
    return _assign_to_sequences(staged, histogram, packs)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = CONTEXT_LENGTH,
    end_id: int = 0,
    cuts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, and split it into chunks of at most ``window`` tokens.

    Returns one row per chunk: the id, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian 32-bit integers). A document that fits in a window is
    not split unless ``cuts`` maps its length to a split position, in which case ``cuts`` is applied
    recursively to both parts. A null or empty text produces only ``end_id``. Every row is processed,
    including duplicates and rows with a null id. Special token strings within a text are encoded as
    ordinary text, which prevents special token injection. ``tokenizer_file`` is read on the driver
    and broadcast.
    """
    if window < 1:
        raise ValueError("window must be 1 or more")
    head_lengths = np.arange(window + 1)
    for chunk_length, head_length in (cuts or {}).items():
        if not 0 < head_length < chunk_length <= window:
            raise ValueError(
                f"Cannot cut a piece of {chunk_length} tokens after {head_length}"
            )
        head_lengths[chunk_length] = head_length
    tokenizer_json = Path(tokenizer_file).read_bytes()
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _token_bytes(json.loads(tokenizer_json)))
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenize = None
        for rows in iter_text_slices(batches, SLICE_BYTES):
            tokenize = tokenize or _build_tokenizer(*tokenizer_bc.value)
            ids, offsets = tokenize(rows["text"])
            ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // window)
            doc = lengths_to_segment_ids(chunk_counts)
            start = ranges(0, chunk_counts) * window
            length = np.minimum(doc_tokens[doc] - start, window)
            while (idx := np.flatnonzero(head_lengths[length] < length)).size:
                head_length = head_lengths[length[idx]]
                doc = np.insert(doc, idx + 1, doc[idx])
                start = np.insert(start, idx + 1, start[idx] + head_length)
                length = np.insert(
                    head_lengths[length], idx + 1, length[idx] - head_length
                )
            yield rows["id"].take(doc), start, length, doc_tokens[doc], to_binary_array(
                ids, lengths_to_offsets(length)
            )

    schema = "id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        select_id_and_text(docs, id_col, text_col), chunk_batches, schema
    ).withColumnRenamed("id", id_col)


def pack_chunks(
    chunks: DataFrame,
    key_cols: Sequence[str] = ("doc_id", "start"),
    length_col: str = "length",
    window: int = CONTEXT_LENGTH,
    depth: int = 3,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence, replacing columns of those names.

    Sequences are numbered from 0, have no gaps and hold at most ``window`` tokens. The packing plan
    is built from the length histogram (see `plan_packs`), with exact fits of up to ``depth`` chunks.
    Chunks of equal length are assigned in an order derived from a hash of ``key_cols``, which may
    contain nulls or duplicates. Chunks whose length is null or 0 are dropped, and a length that is
    negative or exceeds ``window`` raises ``ValueError``. Empty input returns no rows.
    """
    staged, histogram = _stage_chunks(chunks, key_cols, length_col, window)
    return _assign_to_sequences(staged, histogram, plan_packs(histogram, depth))


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id, ids, piece_lengths``.

    Sequences are padded to ``window`` with ``pad_id``, unless their length is a power of two.
    ``piece_lengths`` gives the chunk boundaries for attention masking.
    """

    def concat_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunks, chunk_offsets = flatten_list_array(batch["pieces"])
            data, bounds = flatten_binary_array(chunks.field("ids"))
            sizes = np.diff(bounds[chunk_offsets]) // 4
            offsets = lengths_to_offsets(np.where(sizes & (sizes - 1), window, sizes))
            ids = np.full(offsets[-1], pad_id, np.int32)
            ids[ranges(offsets[:-1], sizes)] = data.view("<u4")
            yield batch["sequence_id"], to_list_array(ids, offsets), to_list_array(
                np.diff(bounds) // 4, chunk_offsets
            )

    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    schema = "sequence_id long, ids array<int>, piece_lengths array<int>"
    return map_batches(
        packed.groupBy("sequence_id").agg(sorted_chunks), concat_chunks, schema
    )


def _stage_chunks(
    chunks: DataFrame, key_cols: Sequence[str], length_col: str, window: int
) -> tuple[DataFrame, np.ndarray]:
    """Stage the non-empty chunks as ``length, lot, row`` and return them with their length histogram."""
    passthrough_cols = [
        column(name)
        for name in chunks.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    staged = stage(
        chunks.select(
            column(length_col).cast("long").alias("length"),
            xxhash64(*map(column, key_cols)).alias("lot"),
            struct(*passthrough_cols).alias("row"),
        ).filter("length != 0")
    )
    counts = dict(
        staged.groupBy(expr(f"if(length BETWEEN 1 AND {window}, length, 0)"))
        .count()
        .collect()
    )
    if 0 in counts:
        raise ValueError(f"{counts[0]} pieces have a length outside 1 to {window}")
    return staged, np.array([counts.get(length, 0) for length in range(window + 1)])


def _assign_to_sequences(
    staged: DataFrame, histogram: np.ndarray, packs: Sequence[Pack]
) -> DataFrame:
    """Assign each staged chunk to a slot of matching length in the packing plan."""
    counts = {length: count for length, count in enumerate(histogram.tolist()) if count}
    num_tokens = sum(map(math.prod, counts.items()))
    num_sequences = sequences_in(packs)
    _log.info(
        "Packing %d tokens into %d sequences of %d",
        num_tokens,
        num_sequences,
        len(histogram) - 1,
    )

    schema = "length long, first long, pieces long, per_sequence long, sequence long, offset long"
    slots = create_local_df(staged.sparkSession, _slots(packs), schema)
    return (
        _add_row_number_by_length(staged, counts)
        .join(broadcast(slots), "length")
        .filter("number >= first AND number < first + pieces")
        .selectExpr(
            "row.*",
            "sequence + (number - first) DIV per_sequence AS sequence_id",
            "offset + (number - first) % per_sequence * length AS offset",
        )
    )


def _slots(packs: Sequence[Pack]) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk row numbers and their target positions for each length in each pack."""
    assigned_counts, sequence_id = Counter(), 0
    for pack in packs:
        offset = 0
        for length, count in pack.pieces.items():
            yield length, assigned_counts[
                length
            ], count * pack.repeats, count, sequence_id, offset
            assigned_counts[length] += count * pack.repeats
            offset += count * length
        sequence_id += pack.repeats


def _add_row_number_by_length(df: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add a 0-based row number per chunk length, salting frequent lengths to avoid skew."""
    spark = df.sparkSession
    rows_per_bucket = max(sum(counts.values()) / _SALT_BUCKETS, 1)
    bucket_counts = [
        (length, math.ceil(count / rows_per_bucket)) for length, count in counts.items()
    ]
    df = df.join(
        broadcast(create_local_df(spark, bucket_counts, "length long, lanes long")),
        "length",
    )
    df = df.withColumn("lane", pmod("lot", "lanes"))

    running_counts, offsets = Counter(), []
    for length, bucket, count in sorted(df.groupBy("length", "lane").count().collect()):
        offsets.append((length, bucket, running_counts[length]))
        running_counts[length] += count
    offsets = create_local_df(spark, offsets, "length long, lane long, before long")
    row_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )
    return df.join(broadcast(offsets), ["length", "lane"]).withColumn(
        "number", row_in_bucket + col("before")
    )


def _build_tokenizer(
    tokenizer_json: bytes, token_bytes: np.ndarray | None
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts into a flat array of token ids and per-text offsets."""
    # Each task has one core, so the library's threads would only add per-thread caches that are never freed.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def iter_token_ids(texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _RUNS_PER_BATCH):
            batch = texts[start : start + _RUNS_PER_BATCH]
            yield from (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    def flatten_ids(id_lists: Iterable[list[int]]) -> np.ndarray:
        return np.fromiter(itertools.chain.from_iterable(id_lists), np.int32)

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = list(iter_token_ids(texts.to_pylist()))
        return flatten_ids(id_lists), lengths_to_offsets(
            np.array([len(ids) for ids in id_lists])
        )

    if token_bytes is None:
        return encode_texts
    # Without special tokens, post-processing only trims offsets, which are unused here.
    tokenizer.post_processor = None
    return WordEncoder(lambda runs: flatten_ids(iter_token_ids(runs)), token_bytes)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of every token, or None if the tokenizer must encode whole texts."""
    if not _is_plain_byte_level_bpe(config):
        return None
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, so that a `WordEncoder` produces the same ids."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(added_token["special"] for added_token in config["added_tokens"])
    )
