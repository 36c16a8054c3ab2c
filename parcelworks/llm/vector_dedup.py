"""Near-duplicate detection for embeddings, using spherical cap filters as join keys."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when, xxhash64

from parcelworks.llm.arrays import to_list_array
from parcelworks.llm.cap_filters import build_filter_codes, find_matching_filters
from parcelworks.llm.linking import (
    NODES_PER_CELL,
    Tile,
    assign_duplicate_clusters,
    deduplicate_by_digest,
    join_tile_members,
    link_tiles,
    plan_tiles,
)
from parcelworks.llm.staging import stage
from parcelworks.llm.tasks import Columns, map_batches
from parcelworks.llm.vectors import (
    as_matrix,
    count_and_dimension,
    l2_normalize,
    select_id_and_vector,
)

_log = logging.getLogger(__name__)


def cosine_components(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    cell_nodes: int = NODES_PER_CELL,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold``, and mark one id to keep per connected component.

    Each vector is list-decoded to all the cap filters it matches. Vectors that share a filter are
    compared in double precision, so no link falls below the threshold. A pair exactly at the threshold
    is missed with probability of about ``miss_rate``; more similar pairs are missed less often.

    Returns one row per input row: the id, ``n_links`` (number of directly linked rows), ``component_id``
    (the minimum id in the connected component) and ``kept`` (whether the id equals ``component_id``).

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked.
    Shorter vectors are zero-padded. Repeated rows are treated like any other duplicates. A row with a
    null id can be linked, but never represents a component and is not kept. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("Need 0 < threshold <= 1 and 0 < miss_rate < 1")
    hashes = [F.hex(xxhash64(lit(salt), "vector")) for salt in range(2)]
    digest = when(col("vector").isNotNull(), concat_ws("-", *hashes))
    vectors_df = select_id_and_vector(embeddings, id_col, vector_col).withColumn(
        "digest", digest
    )
    nodes_df = deduplicate_by_digest(vectors_df)
    num_vectors, dimension = count_and_dimension(nodes_df)
    codes, cap_height = build_filter_codes(
        num_vectors, dimension, threshold, miss_rate, seed
    )
    _log.info(
        "Filtering %d distinct vectors with %d codes, at height %.3f",
        num_vectors,
        len(codes),
        cap_height,
    )
    broadcast_codes = embeddings.sparkSession.sparkContext.broadcast(codes)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            unit_vectors, _ = l2_normalize(as_matrix(batch["vector"], dimension))
            yield batch["node"], to_list_array(
                *find_matching_filters(unit_vectors, broadcast_codes.value, cap_height)
            )

    def verify_pairs(tile: Tile) -> np.ndarray:
        left, right = (
            as_matrix(side.field("vector"), dimension)
            for side in (tile.left, tile.right)
        )
        return (
            l2_normalize(left)[0] @ l2_normalize(right)[0].T >= threshold
        ) & tile.all_pairs()

    buckets_df = map_batches(
        nodes_df.select("node", "vector"),
        assign_buckets,
        "node long, buckets array<long>",
    )
    cells_df, tiles_df = plan_tiles(
        stage(buckets_df).withColumn("weight", lit(1 / cell_nodes))
    )
    members_df = nodes_df.select("node", "copies", "vector").join(cells_df, "node")
    link_results = link_tiles(join_tile_members(tiles_df, members_df), verify_pairs)
    return assign_duplicate_clusters(vectors_df, nodes_df, link_results).select(
        col("id").alias(id_col),
        "n_links",
        col("class_id").alias("component_id"),
        coalesce(col("id") == col("class_id"), lit(False)).alias("kept"),
    )
