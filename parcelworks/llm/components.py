"""Connected components by randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, collect_set, size

from parcelworks.llm.arrays import flatten_list_array, splitmix64
from parcelworks.llm.staging import join_summary, stage
from parcelworks.llm.tasks import Columns, map_batches


def connected_components(memberships_df: DataFrame, depth: int = 0) -> DataFrame:
    """Merge overlapping groups of ``member, label`` rows and return one such row per member.

    Two members get the same label if and only if they are transitively connected by shared labels.
    Members with multiple labels define a smaller graph over the labels, which is solved recursively.
    Roots are chosen by hash, so even a long chain shrinks by a constant factor per iteration.
    """
    members_df = stage(
        memberships_df.groupBy("member").agg(collect_set("label").alias("labels"))
    )
    labelled_df = members_df.select("member", array_min("labels").alias("label"))
    linked_labels_df = members_df.filter(size("labels") > 1).select("labels")
    if linked_labels_df.isEmpty():
        return labelled_df

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            labels, offsets = flatten_list_array(batch["labels"])
            labels = labels.to_numpy()
            _, first_idx, nodes = np.unique(
                splitmix64(labels + depth), return_index=True, return_inverse=True
            )
            roots = min_reachable_nodes(
                len(first_idx), nodes, np.repeat(nodes[offsets[:-1]], np.diff(offsets))
            )
            yield labels[first_idx], labels[first_idx[roots]]

    components_df = connected_components(
        map_batches(linked_labels_df, contract_edges, "member long, label long"),
        depth + 1,
    )
    joined_df = join_summary(
        labelled_df, components_df.toDF("label", "leader"), "label", "left"
    )
    return joined_df.select("member", coalesce("leader", "label").alias("label"))


def min_reachable_nodes(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's lowest reachable node in a small graph with undirected edges ``(src[i], dst[i])``."""
    parents = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return parents
