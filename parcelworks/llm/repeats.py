"""Exact substring deduplication: remove every byte covered by a long substring that occurs more than once.

A suffix array of the whole corpus does not fit on one machine, so the corpus is partitioned into
shards that can be indexed independently without missing a match:

1. Identical windows have identical minimizers. Windows whose minimizer occurs once are unique and
   are filtered out. This eliminates most of the corpus.
2. Each remaining minimizer selects one of its occurrences as its *anchor*, the partition key. Similar
   texts mostly select the same anchor, so they are shuffled in long contiguous segments.
3. Each shard finds its duplicate windows by interval expansion on its Burrows-Wheeler transform.
4. A skewed anchor is salted across several shards. Those shards then compare one 128-bit
   digest for each of their distinct windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from parcelworks.functions.sqltext import column
from parcelworks.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    flatten_list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_start_mask,
)
from parcelworks.llm.burrows_wheeler import compute_window_classes
from parcelworks.llm.minimizers import find_minimizer_runs, rolling_hashes
from parcelworks.llm.staging import join_salted, stage
from parcelworks.llm.tasks import Columns, map_groups, map_text_slices

SHARD_BYTES = 2**20

_SLICE_BYTES = 2**16
_INDEX_BYTES = 2**18
_DIGEST_BATCH_BYTES = 2**23
_MAX_SEGMENT_WINDOWS = 2**15
_SEPARATOR = 256
_RESOLVED = -1

# Rows are keyed by id and text checksum, so null and duplicate ids are handled safely.
_ROW_KEY_COLS = ["id", "checksum"]
_SPAN_SCHEMA = "id long, checksum int, start int, stop int"
_DIGEST_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u8"), ("id", "i8"), ("checksum", "i4"), ("start", "i4")]
)


def remove_duplicate_substrings(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 200,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed. Matches are computed on the original input. They may overlap or occur
    within one text, but never span texts. ``shard_bytes`` bounds memory and doesn't affect the result.

    Returns one row per input row: the id, ``n_bytes``, ``spans`` (the maximal removed byte ranges, each
    with ``start`` and an exclusive ``stop``) and ``kept`` (the remaining bytes).

    Null text is treated as empty, and texts may have any length. Duplicate rows match each other like
    any other copies, and null ids are passed through. An empty input returns no rows.
    """
    spans_df = _with_duplicate_spans(
        df.select(column(id_col), column(text_col)),
        id_col,
        text_col,
        min_bytes,
        shard_bytes,
    )
    text = _to_binary(col("row")[text_col])
    return spans_df.select(
        col("row")[id_col].alias(id_col),
        octet_length(text).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(text, col("spans")).alias("kept"),
    )


def drop_repeated_passages(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 200
) -> DataFrame:
    """Deduplicate the text column as in `remove_duplicate_substrings`, preserving all other columns.

    Spans are expanded to character boundaries so the text stays valid UTF-8. Rows whose text is fully
    removed are dropped. Rows without duplicates are unchanged, including those with null or empty text.
    """
    spans_df = _with_duplicate_spans(df, id_col, text_col, min_bytes, SHARD_BYTES)
    original_text = col("row")[text_col]
    is_unchanged = size("spans") == 0

    def deduplicate(text: Column) -> Column:
        aligned_spans = transform(
            "spans",
            lambda span: struct(
                _align_to_utf8_boundary(text, span["start"], -1).alias("start"),
                _align_to_utf8_boundary(text, span["stop"], 1).alias("stop"),
            ),
        )
        return _remove_spans(text, aligned_spans).cast("string")

    deduped_text = when(is_unchanged, original_text).otherwise(
        _evaluate_once(_to_binary(original_text), deduplicate)
    )
    spans_df = spans_df.withColumn("kept", deduped_text).filter(
        is_unchanged | (col("kept") != "")
    )
    return spans_df.select(
        *(
            (col("kept") if name == text_col else col("row")[name]).alias(name)
            for name in df.columns
        )
    )


def _with_duplicate_spans(
    df: DataFrame, id_col: str, text_col: str, window_size: int, shard_bytes: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, with the duplicate ``spans`` to remove from its text."""
    if window_size < 1:
        raise ValueError("min_bytes must be 1 or more")
    text = _to_binary(column(text_col))
    key_cols = coalesce(column(id_col).cast("long"), xxhash64(text)).alias(
        "id"
    ), F.hash(text).alias("checksum")
    texts_df = df.select(*key_cols, text.alias("text"))

    segments_df = _extract_segments(
        texts_df, _find_candidate_runs(texts_df, window_size, shard_bytes), window_size
    )
    schema = f"{_SPAN_SCHEMA}, part long, data binary"
    per_shard_df = stage(
        map_groups(
            segments_df,
            "shard",
            lambda table: _find_duplicates_in_shards(table, window_size),
            schema,
            _INDEX_BYTES,
        )
    )
    # All shards of a common passage emit identical digests, so deduplicate them before grouping.
    digests_df = (
        per_shard_df.filter("part IS NOT NULL").select("part", "data").distinct()
    )
    cross_shard_df = map_groups(
        digests_df,
        "part",
        lambda table: _find_cross_shard_duplicates(table, window_size),
        _SPAN_SCHEMA,
        _DIGEST_BATCH_BYTES,
    )
    spans_df = stage(
        per_shard_df.filter("part IS NULL")
        .select(cross_shard_df.columns)
        .union(cross_shard_df)
        .groupBy(*_ROW_KEY_COLS)
        .agg(
            _merge_spans(sort_array(collect_list(struct("start", "stop")))).alias(
                "spans"
            )
        )
    )
    joined_df = df.select(*key_cols, struct("*").alias("row")).join(
        spans_df, _ROW_KEY_COLS, "left"
    )
    return joined_df.select("row", coalesce("spans", array()).alias("spans"))


def _find_candidate_runs(
    texts_df: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Return each row's ``runs`` of candidate duplicate windows, with their anchors and shard counts."""

    def find_runs(batch: pa.RecordBatch) -> Columns:
        runs = find_minimizer_runs(*flatten_binary_array(batch["text"]), window_size)
        return *(batch[name].to_numpy()[runs.text] for name in _ROW_KEY_COLS), *runs[1:]

    schema = (
        "id long, checksum int, start int, windows int, minimizer long, recurs boolean"
    )
    runs_df = stage(map_text_slices(texts_df, find_runs, schema, _SLICE_BYTES))
    shared_minimizers_df = (
        runs_df.groupBy("minimizer")
        .agg(
            expr("count(*) > 1 OR bool_or(recurs)").alias("may_repeat"),
            F.min(
                xxhash64(*_ROW_KEY_COLS, expr(f"start DIV {_MAX_SEGMENT_WINDOWS}"))
            ).alias("anchor"),
            F.sum(col("windows") + window_size).alias("bytes"),
        )
        .filter("may_repeat")
        .withColumn(
            "shards",
            ceil(F.sum("bytes").over(Window.partitionBy("anchor")) / shard_bytes),
        )
        .select("minimizer", "anchor", "shards")
    )
    run = struct("start", "windows", "anchor", "shards")
    # Too large to broadcast: there is one shared minimizer for every few dozen duplicated bytes.
    candidates_df = join_salted(runs_df, stage(shared_minimizers_df), "minimizer")
    return stage(
        candidates_df.groupBy(*_ROW_KEY_COLS).agg(
            sort_array(collect_set(run)).alias("runs")
        )
    )


def _extract_segments(
    texts_df: DataFrame, candidates_df: DataFrame, window_size: int
) -> DataFrame:
    """Extract the bytes covered by adjacent runs with the same anchor. Each window is in exactly one segment."""

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        runs, run_offsets = flatten_list_array(batch["runs"])
        start, n_windows, anchor, n_shards = (
            field.to_numpy() for field in runs.flatten()
        )
        row_idx = lengths_to_segment_ids(np.diff(run_offsets))
        run_idx = np.flatnonzero(
            run_start_mask(row_idx, anchor, start - lengths_to_offsets(n_windows)[:-1])
        )
        n_windows = np.add.reduceat(n_windows, run_idx)

        n_segments = -(-n_windows // _MAX_SEGMENT_WINDOWS)
        window_offsets = ranges(0, n_segments) * _MAX_SEGMENT_WINDOWS
        run_idx = np.repeat(run_idx, n_segments)
        sizes = (
            np.minimum(
                np.repeat(n_windows, n_segments) - window_offsets, _MAX_SEGMENT_WINDOWS
            )
            + window_size
            - 1
        )
        row_idx, start = row_idx[run_idx], start[run_idx] + window_offsets
        data, offsets = flatten_binary_array(batch["text"])
        segments = to_binary_array(
            data[ranges(offsets[row_idx] + start, sizes)], lengths_to_offsets(sizes)
        )
        return (
            *(batch[name].to_numpy()[row_idx] for name in _ROW_KEY_COLS),
            start,
            anchor[run_idx],
            n_shards[run_idx],
            segments,
        )

    schema = "id long, checksum int, start int, anchor long, shards long, data binary"
    segments_df = map_text_slices(
        texts_df.join(candidates_df, _ROW_KEY_COLS), extract_batch, schema, _INDEX_BYTES
    )
    return segments_df.withColumn(
        "shard", xxhash64("anchor", pmod(xxhash64(*_ROW_KEY_COLS, "start"), "shards"))
    )


def _find_duplicates_in_shards(
    segments: pa.Table, window_size: int
) -> Iterator[Columns]:
    """Yield the duplicate spans in a batch of shards, then digests for cross-shard comparison of salted anchors."""
    row_id, checksum, start, anchor, n_shards = (
        segments[name].to_numpy()
        for name in (*_ROW_KEY_COLS, "start", "anchor", "shards")
    )
    encoded = segments["data"].combine_chunks().dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    data, offsets = flatten_binary_array(encoded.dictionary)
    symbols = np.insert(data.astype(np.uint16), offsets[1:], _SEPARATOR)

    n_windows = np.diff(offsets) - window_size + 1
    string_idx = lengths_to_segment_ids(n_windows)
    window_offsets = ranges(0, n_windows)
    positions = offsets[string_idx] + string_idx + window_offsets
    classes = compute_window_classes(symbols, window_size)[positions]
    is_duplicate = (
        np.bincount(classes, np.bincount(dict_indices)[string_idx])[classes] > 1
    )

    # Find runs of duplicate windows once per distinct string, then emit them for every segment with that string.
    run_starts = np.flatnonzero(run_start_mask(string_idx, is_duplicate))
    run_lengths = np.diff(run_starts, append=len(string_idx))[is_duplicate[run_starts]]
    run_starts = run_starts[is_duplicate[run_starts]]
    runs_per_string = np.bincount(string_idx[run_starts], minlength=len(n_windows))
    segment_idx = lengths_to_segment_ids(runs_per_string[dict_indices])
    run_idx = ranges(
        lengths_to_offsets(runs_per_string)[dict_indices], runs_per_string[dict_indices]
    )
    span_start = start[segment_idx] + window_offsets[run_starts[run_idx]]
    nulls = pa.nulls(len(run_idx))
    yield row_id[segment_idx], checksum[
        segment_idx
    ], span_start, span_start + run_lengths[run_idx] + window_size - 1, nulls, nulls

    segment_idx = np.unique(dict_indices, return_index=True)[1][string_idx]
    representatives = np.empty(classes.max() + 1, np.int64)
    representatives[classes] = positions
    selected = np.flatnonzero(
        (n_shards[segment_idx] > 1) & (representatives[classes] == positions)
    )
    if not len(selected):
        return
    segment_idx = segment_idx[selected]
    digests = np.empty(len(selected), _DIGEST_DTYPE)
    for seed, hash_field in enumerate(("high", "low"), 1):
        digests[hash_field] = rolling_hashes(symbols, window_size, seed)[
            positions[selected]
        ]
    location = {
        "id": row_id[segment_idx],
        "checksum": checksum[segment_idx],
        "start": start[segment_idx] + window_offsets[selected],
    }
    for name, values in location.items():
        digests[name] = np.where(is_duplicate[selected], _RESOLVED, values)
    partition_keys = (
        splitmix64(anchor[segment_idx])
        + digests["low"] % (4 * n_shards[segment_idx]).astype(np.uint64)
    ).view(np.int64)
    order = np.argsort(partition_keys, kind="stable")
    partition_starts = np.flatnonzero(run_start_mask(partition_keys[order]))
    packed = to_binary_array(
        digests[order].view(np.uint8),
        np.append(partition_starts, len(order)) * _DIGEST_DTYPE.itemsize,
    )
    yield *[pa.nulls(len(partition_starts))] * 4, partition_keys[
        order[partition_starts]
    ], packed


def _find_cross_shard_duplicates(
    partitions: pa.Table, window_size: int
) -> Iterator[Columns]:
    """Yield spans for windows that are unique within their shard but also occur in another shard."""
    digests = flatten_binary_array(partitions["data"])[0].view(_DIGEST_DTYPE)
    _, inverse, counts = np.unique(
        digests["high"], return_inverse=True, return_counts=True
    )
    digests = digests[counts[inverse] > 1]
    digests = digests[np.lexsort((digests["low"], digests["high"]))]
    classes = np.cumsum(run_start_mask(digests["high"], digests["low"]))
    matches = digests[
        (np.bincount(classes)[classes] > 1) & (digests["start"] != _RESOLVED)
    ]
    yield matches["id"].copy(), matches["checksum"].copy(), matches[
        "start"
    ].copy(), matches["start"] + window_size


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent. No two share a window, so their ends are sorted too."""

    def merge(spans: Column) -> Column:
        first_spans = F.filter(
            spans,
            lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["stop"]),
        )
        last_spans = F.filter(
            spans,
            lambda span, i: (i == size(spans) - 1)
            | (span["stop"] < get(spans, i + 1)["start"]),
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: struct(
                first["start"].alias("start"), last["stop"].alias("stop")
            ),
        )

    return _evaluate_once(spans, merge)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` with the sorted ``spans`` removed."""

    def concat_gaps(text: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], octet_length(text))
        substrings = zip_with(
            starts, stops, lambda start, stop: substring(text, start + 1, stop - start)
        )
        return array_join(substrings.cast("array<string>"), "").cast("binary")

    return _evaluate_once(text, concat_gaps)


def _align_to_utf8_boundary(text: Column, position: Column, direction: int) -> Column:
    """Move ``position`` to the nearest UTF-8 character boundary in the given direction."""

    def is_continuation(step: int) -> Column:
        return substring(text, position + direction * step + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )

    steps = (
        when(~is_continuation(0), 0)
        .when(~is_continuation(1), 1)
        .when(~is_continuation(2), 2)
        .otherwise(3)
    )
    return position + direction * steps


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for every array element."""
    return transform(array(value), func)[0]


def _to_binary(text: Column) -> Column:
    return coalesce(text.cast("string"), lit("")).cast("binary")
