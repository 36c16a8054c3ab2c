"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

MinHash LSH bands generate candidate pairs. Their signatures are compared incrementally, and a pair
is pruned once the posterior probability that it reaches the threshold falls below a tolerance
(Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search",
2012). Shingle sets are shuffled only for cells with remaining candidates, which are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from parcelworks.functions.sqltext import column
from parcelworks.llm.arrays import (
    binary_rows,
    flatten_binary_array,
    to_list_array,
    binary_array_to_matrix,
    lengths_to_segment_ids,
)
from parcelworks.llm.linking import (
    NODES_PER_CELL,
    Tile,
    assign_duplicate_clusters,
    deduplicate_by_digest,
    join_tile_members,
    link_tiles,
    plan_tiles,
    iter_tiles,
)
from parcelworks.llm.minhash import (
    MinHasher,
    min_matches_per_step,
    prune_pairs,
    hash_shingles,
)
from parcelworks.llm.staging import broadcast_if_small, stage
from parcelworks.llm.tasks import (
    Columns,
    map_batches,
    map_text_slices,
    sanitize_text,
    select_id_and_text,
)

_SLICE_BYTES = 2**19
_SHINGLES_PER_NODE = 512
_MAX_MATRIX_ELEMENTS = 2**22


def cluster_by_jaccard(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-5,
    cell_nodes: int = NODES_PER_CELL,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: the id, ``class_id`` (the minimum id in its connected component),
    ``n_links`` (the number of directly linked rows) and ``kept`` (whether the id equals ``class_id``).
    Pairs below the threshold are never linked. For pairs exactly at the threshold, the false negative
    rate is on the order of ``tolerance``; it is much lower for more similar pairs.

    Texts of any length are split on whitespace and lowercased. A text shorter than a shingle forms
    a single shingle. Null and blank texts are never linked. Repeated rows are treated like any other
    duplicates. A row with a null id is clustered, but never supplies a ``class_id`` and is not
    ``kept``. Empty input produces an empty result.
    """
    clusters = _cluster_texts(
        select_id_and_text(docs, id_col, text_col),
        shingle_words,
        threshold,
        tolerance,
        cell_nodes,
    )
    is_representative = coalesce(col("id") == col("class_id"), lit(False))
    return clusters.select(
        col("id").alias(id_col), "class_id", "n_links", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Keep the row with the minimum id in each `cluster_by_jaccard` cluster, preserving all columns.

    If that row is repeated, only one copy is kept. Unlinked rows are always kept. A linked row with
    a null id is dropped unless every id in its cluster is null.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    clusters = _cluster_texts(
        texts, shingle_words, threshold, tolerance, NODES_PER_CELL
    )
    duplicate_keys = stage(
        clusters.filter("n_links > 0")
        .groupBy(_row_key(col("id"), col("digest")).alias("key"))
        .agg(
            bool_or(expr("id <=> class_id")).alias("kept"), count("*").alias("repeats")
        )
        .filter("NOT kept OR repeats > 1")
    )
    join_key = _row_key(column(id_col).cast("long"), _digest(sanitize_text(text_col)))
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    ).select("row")
    repeated_keys = duplicate_keys.filter("kept")
    if not repeated_keys.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(to_json("row"))
        )
        ranked = keyed_docs.join(
            broadcast_if_small(repeated_keys), "key", "left_semi"
        ).withColumn("repeat", row_number)
        deduplicated = deduplicated.union(ranked.filter("repeat = 1").select("row"))
    return deduplicated.select("row.*")


def _cluster_texts(
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    tolerance: float,
    cell_nodes: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < tolerance < 1:
        raise ValueError(
            "Need shingle_words >= 1, 0 < threshold <= 1 and 0 < tolerance < 1"
        )
    texts = texts.withColumn("digest", _digest(col("text")))
    hasher = MinHasher.for_threshold(threshold, tolerance)
    sketches = stage(_compute_sketches(texts, shingle_words, hasher))
    nodes = deduplicate_by_digest(sketches)
    weight = greatest(lit(1), col("size") / _SHINGLES_PER_NODE) / cell_nodes
    cells, tiles = plan_tiles(nodes.withColumn("weight", weight))
    members = stage(nodes.drop("buckets", "size").join(cells, "node"))

    signature_tiles = join_tile_members(
        tiles, members.select("cell", "node", "signature")
    )
    candidate_tiles = stage(
        _prune_tiles(
            signature_tiles, min_matches_per_step(hasher.size, threshold, tolerance)
        )
    )
    candidate_cells = candidate_tiles.selectExpr(
        "explode(array(left_cell, right_cell)) AS cell"
    ).distinct()
    shingle_sets = _build_shingle_sets(
        texts, members.join(candidate_cells, "cell"), shingle_words
    )
    link_results = link_tiles(
        join_tile_members(candidate_tiles, shingle_sets),
        lambda tile: _verify_candidate_pairs(tile, threshold),
    )
    return assign_duplicate_clusters(sketches, nodes, link_results)


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _row_key(row_id: Column, digest: Column) -> Column:
    """Build a join key that handles null or duplicate ids and avoids skew from duplicate texts."""
    return concat(digest, coalesce(row_id.cast("string"), lit("")).cast("binary"))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, hasher: MinHasher
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = hash_shingles(batch["text"], shingle_words)
        signatures, buckets = hasher.sketch(shingles, offsets)
        buckets = to_list_array(buckets.ravel(), np.arange(len(offsets)) * hasher.bands)
        return (
            batch["id"],
            batch["digest"],
            np.diff(offsets),
            binary_rows(signatures),
            buckets,
        )

    schema = "id long, digest binary, size long, signature binary, buckets array<long>"
    sketches = map_text_slices(texts, sketch_batch, schema, _SLICE_BYTES)
    return sketches.withColumn("digest", when(col("size") > 0, col("digest")))


def _prune_tiles(signature_tiles: DataFrame, min_matches: list[int]) -> DataFrame:
    """Return the tiles with candidate pairs left after pruning, marked in a ``survivors`` bitmap."""

    def build_bitmap(tile: Tile) -> bytes | None:
        left, right = (
            binary_array_to_matrix(side.field("signature"), np.uint8)
            for side in (tile.left, tile.right)
        )
        candidate_mask = prune_pairs(tile.all_pairs(), left, right, min_matches)
        return np.packbits(candidate_mask).tobytes() if candidate_mask.any() else None

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch["left_cell"], batch["right_cell"], list(
                map(build_bitmap, iter_tiles(batch))
            )

    pruned = map_batches(
        signature_tiles,
        prune_batches,
        "left_cell long, right_cell long, survivors binary",
    )
    return pruned.filter("survivors IS NOT NULL")


def _build_shingle_sets(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Build each member's sorted shingle set from the text of its lowest-id copy."""
    join_key = _row_key(col("least"), col("digest"))
    member_lookup = broadcast_if_small(
        stage(members.select(join_key.alias("key"), "cell", "node", "copies"))
    )
    member_texts = texts.select(
        _row_key(col("id"), col("digest")).alias("key"), "text"
    ).join(member_lookup, "key")

    def to_shingle_sets(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = hash_shingles(batch["text"], shingle_words)
        shingle_sets = [
            np.unique(doc_shingles).tobytes()
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ]
        return batch["cell"], batch["node"], batch["copies"], shingle_sets

    return map_text_slices(
        member_texts,
        to_shingle_sets,
        "cell long, node long, copies long, shingles binary",
        _SLICE_BYTES,
    )


def _verify_candidate_pairs(tile: Tile, threshold: float) -> np.ndarray:
    shape = len(tile.left), len(tile.right)
    bitmap = np.frombuffer(tile.batch["survivors"][tile.row].as_buffer(), np.uint8)
    linked = (
        np.unpackbits(bitmap, count=shape[0] * shape[1]).reshape(shape).astype(bool)
    )
    rows, columns = np.nonzero(linked)
    left, right = (
        _ShingleSets(side.field("shingles")) for side in (tile.left, tile.right)
    )
    if len(rows) <= sum(shape):
        pairs = zip(rows, columns)
        intersection_sizes = np.array(
            [
                np.intersect1d(left[i], right[j], assume_unique=True).size
                for i, j in pairs
            ]
        )
    else:
        intersection_sizes = _pairwise_intersection_sizes(left, right)[rows, columns]
    linked[rows, columns] = (
        intersection_sizes
        / (left.sizes[rows] + right.sizes[columns] - intersection_sizes)
        >= threshold
    )
    return linked


class _ShingleSets:
    """The shingle sets of one cell, stored as a flat array with offsets."""

    def __init__(self, cells: pa.Array):
        data, offsets = flatten_binary_array(cells)
        self.shingles = data.view(np.uint64)
        self.offsets = offsets // 8
        self.sizes = np.diff(self.offsets)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.shingles[self.offsets[index] : self.offsets[index + 1]]

    def indicators(
        self, vocabulary: np.ndarray, block_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the member-by-shingle indicator matrix for a sorted vocabulary, ``block_size`` columns at a time."""
        positions = np.searchsorted(vocabulary, self.shingles).clip(
            max=len(vocabulary) - 1
        )
        in_vocabulary = vocabulary[positions] == self.shingles
        members = lengths_to_segment_ids(self.sizes)[in_vocabulary]
        positions = positions[in_vocabulary]
        for start in range(0, len(vocabulary), block_size):
            matrix = np.zeros(
                (len(self.sizes), min(block_size, len(vocabulary) - start)), np.float32
            )
            in_block = (positions >= start) & (positions < start + block_size)
            matrix[members[in_block], positions[in_block] - start] = 1
            yield matrix


def _pairwise_intersection_sizes(left: _ShingleSets, right: _ShingleSets) -> np.ndarray:
    """Compute all intersection sizes by matrix multiplication, which is faster when most pairs are candidates."""
    vocabulary = np.intersect1d(left.shingles, right.shingles)
    intersection_sizes = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    if len(vocabulary):
        block_size = max(1, _MAX_MATRIX_ELEMENTS // max(intersection_sizes.shape))
        for left_block, right_block in zip(
            left.indicators(vocabulary, block_size),
            right.indicators(vocabulary, block_size),
        ):
            intersection_sizes += (left_block @ right_block.T).astype(np.int64)
    return intersection_sizes
