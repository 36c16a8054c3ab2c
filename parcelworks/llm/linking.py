"""Shared similarity join steps that turn hash buckets into link counts and clusters.

Pairs are never materialized as rows. Exact duplicates collapse into one *node*. Each node that
shares a bucket with another is assigned to one *cell* of bounded size, with other nodes from its
largest bucket. Two cells with a bucket in common form a *tile*, which one task compares in memory.
Each pair of nodes is therefore compared at most once, however many buckets it shares, and a skewed
bucket is split into many tiles across executors. A tile emits one row per linked node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from parcelworks.llm.arrays import flatten_list_array
from parcelworks.llm.components import connected_components, min_reachable_nodes
from parcelworks.llm.staging import join_summary, stage
from parcelworks.llm.tasks import Columns, map_batches
from parcelworks.session import get_parallelism

NODES_PER_CELL = 512


class Tile(NamedTuple):
    """The members of two cells as structs sorted by node, and the tile's row index in its batch."""

    left: pa.StructArray
    right: pa.StructArray
    on_diagonal: bool
    batch: pa.RecordBatch
    row: int

    def all_pairs(self) -> np.ndarray:
        """Return a mask of the tile's pairs, including each pair only once if both cells are the same."""
        pairs = np.ones((len(self.left), len(self.right)), bool)
        return np.triu(pairs, 1) if self.on_diagonal else pairs


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Return one staged node per non-null ``digest``, with its row count (``copies``) and minimum id (``least``).

    Columns other than ``id`` are preserved and must be functionally dependent on the digest.
    """
    passthrough_cols = [
        first(name).alias(name) for name in df.columns if name not in ("id", "digest")
    ]
    nodes = (
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(count("*").alias("copies"), F.min("id").alias("least"), *passthrough_cols)
    )
    return stage(nodes.withColumn("node", monotonically_increasing_id()))


def plan_tiles(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Partition ``node, weight, buckets`` into cells (``node, cell``) and tiles (``left_cell, right_cell``).

    ``weight`` is the fraction of a cell's capacity that a node uses.
    """
    postings = nodes.select("node", "weight", explode("buckets").alias("bucket"))
    shared_postings = join_summary(
        postings, postings.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    primary_buckets = stage(
        shared_postings.groupBy("node", "weight").agg(
            F.max(struct("count", "bucket"))["bucket"].alias("home"),
            collect_list("bucket").alias("buckets"),
        )
    )
    skewed_buckets = (
        primary_buckets.groupBy("home")
        .agg(ceil(F.sum("weight")).alias("parts"))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("node"), coalesce("parts", lit(1)))
    cells = join_summary(primary_buckets, skewed_buckets, "home", "left").withColumn(
        "cell", xxhash64("home", salt)
    )

    tiles = (
        cells.select("cell", explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(sort_array(collect_set("cell")).alias("cells"))
        .select("cells", posexplode("cells").alias("position", "left_cell"))
        .selectExpr(
            "left_cell",
            "explode(slice(cells, position + 1, size(cells))) AS right_cell",
        )
        .distinct()
    )
    return cells.select("node", "cell"), tiles


def join_tile_members(tiles: DataFrame, members: DataFrame) -> DataFrame:
    """Join each tile to the rows of ``members`` (``cell, node, ...``) in its two cells."""
    member = struct(
        "node", *(name for name in members.columns if name not in ("cell", "node"))
    )
    cells = stage(members.groupBy("cell").agg(sort_array(collect_set(member))))
    return (
        tiles.join(cells.toDF("left_cell", "left"), "left_cell")
        .join(cells.toDF("right_cell", "right"), "right_cell")
        .repartition(get_parallelism(tiles.sparkSession), "left_cell", "right_cell")
    )


def iter_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    """Yield the tiles in one batch of `join_tile_members` output."""
    (left, left_offsets), (right, right_offsets) = flatten_list_array(
        batch["left"]
    ), flatten_list_array(batch["right"])
    on_diagonal = batch["left_cell"].to_numpy() == batch["right_cell"].to_numpy()
    for row in range(batch.num_rows):
        members = (
            left[left_offsets[row] : left_offsets[row + 1]],
            right[right_offsets[row] : right_offsets[row + 1]],
        )
        yield Tile(*members, on_diagonal[row], batch, row)


def link_tiles(tiles: DataFrame, verify: Callable[[Tile], np.ndarray]) -> DataFrame:
    """Verify tiles whose members have ``node`` and ``copies``; ``verify`` returns a mask of linked pairs.

    Each tile emits ``node, label, links`` for its linked nodes. ``label`` is the minimum node
    reachable within the tile, and ``links`` is the number of rows the node is linked to in that tile.
    """

    def compute_tile_links(tile: Tile) -> np.ndarray:
        left, right = np.nonzero(verify(tile))
        if not len(left):
            return np.zeros((3, 0), np.int64)
        sides = [tile.left] if tile.on_diagonal else [tile.left, tile.right]
        nodes, copies = (
            np.concatenate([side.field(name) for side in sides])
            for name in ("node", "copies")
        )
        right += len(nodes) - len(tile.right)
        link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        sorted_nodes, ranks = np.unique(nodes, return_inverse=True)
        labels = sorted_nodes[
            min_reachable_nodes(len(nodes), ranks[left], ranks[right])[ranks]
        ]
        return np.stack([nodes, labels, link_counts.astype(np.int64)])[
            :, link_counts > 0
        ]

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield np.hstack([compute_tile_links(tile) for tile in iter_tiles(batch)])

    return stage(map_batches(tiles, link_batches, "node long, label long, links long"))


def assign_duplicate_clusters(
    df: DataFrame, nodes: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Return ``id, digest, n_links, class_id`` for every row, using the output of `link_tiles`.

    Exact duplicates are linked to each other. ``class_id`` is the minimum id in the cluster.
    """
    labels = connected_components(
        tile_links.selectExpr("node AS member", "label")
    ).toDF("node", "label")
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = stage(
        nodes.join(link_counts.join(labels, "node"), "node", "left")
        .filter("copies > 1 OR links IS NOT NULL")
        .selectExpr(
            "digest", "least", "label", "copies - 1 + coalesce(links, 0) AS n_links"
        )
    )
    representatives = (
        linked_nodes.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min("least").alias("leader"))
    )
    clusters = join_summary(linked_nodes, representatives, "label", "left").selectExpr(
        "digest", "n_links", "coalesce(leader, least) AS class_id"
    )
    return join_summary(
        df.select("id", "digest"), clusters, "digest", "left"
    ).selectExpr(
        "id",
        "digest",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_id, id) AS class_id",
    )
