"""Approximate maximum inner product search over an inverted file (IVF) index.

Vectors are clustered into inverted lists, which are assigned to shards of bounded size. Each query
is routed only to the shards that hold its top-scoring lists. Within a shard, an adaptive dimension
scan prunes most candidates early, and the rest are scored exactly.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    xxhash64,
)

from parcelworks.llm.arrays import (
    binary_rows,
    flatten_list_array,
    to_list_array,
    binary_array_to_matrix,
    lengths_to_segment_ids,
    ranges,
    run_start_mask,
)
from parcelworks.llm.dimension_scan import (
    TopKCandidates,
    rejection_bounds,
    filter_candidate_pairs,
)
from parcelworks.llm.staging import broadcast_if_small, stage
from parcelworks.llm.tasks import Columns, map_batches
from parcelworks.llm.vectors import (
    as_matrix,
    count_and_dimension,
    l2_normalize,
    random_rotation,
    select_id_and_vector,
)
from parcelworks.session import get_parallelism
from parcelworks.sources.literal import create_local_df

_log = logging.getLogger(__name__)

_SAMPLE_ROWS_PER_LIST = 16
_KMEANS_ITERATIONS = 8
_MAX_MATRIX_ELEMENTS = 2**20
_QUERIES_PER_TASK = 2_048
_SCAN_BATCH_ROWS = 256
_MIN_SHARD_ROWS = 128
_NEARBY_ROWS_PER_NEIGHBOUR = 16


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    target_recall: float = 0.97,
) -> DataFrame:
    """Index ``embeddings``, and `search` the index with enough probes to reach ``target_recall``."""
    index = build_index(embeddings, id_col, vector_col)
    return search(
        index, queries, k, estimate_probes_for_recall(index, queries, k, target_recall)
    )


@dataclass(frozen=True)
class VectorIndex:
    """A table's valid vectors, assigned to inverted lists and shards, with rotated copies in column blocks."""

    table: DataFrame
    id_col: str
    vector_col: str
    block_widths: tuple[int, ...]
    geometry: Broadcast
    """The rotation matrix and the centroids of the inverted lists."""
    list_sizes: np.ndarray
    first_shards: np.ndarray
    shard_counts: np.ndarray


def build_index(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 32_768,
    shard_rows: int = 8_192,
    block_width: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Index every valid vector. Only the centroids are fitted on a sample, of ``sample_rows`` rows.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or have null or
    non-finite elements. Rows are deduplicated by id, keeping the maximum vector. Shorter vectors
    are zero-padded. Shards hold about ``shard_rows`` rows, or fewer if needed to use the available
    parallelism. Larger lists are split across several shards.
    """
    spark = embeddings.sparkSession
    rng = np.random.default_rng(seed)
    vectors = stage(_get_valid_vectors(embeddings, id_col, vector_col))
    count, dimension = count_and_dimension(vectors)
    sample = as_matrix(
        _sample_vectors(vectors, sample_rows, count)["vector"], dimension
    )
    centroids = _fit_centroids(sample, most_lists=2 * math.isqrt(count))
    num_lists = len(centroids)
    geometry = spark.sparkContext.broadcast(
        (random_rotation(rng, dimension), centroids)
    )
    widths = tuple(
        min(block_width, dimension - start)
        for start in range(0, dimension, block_width)
    )

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rotation, centroids = geometry.value
        for batch in batches:
            matrix = as_matrix(batch["vector"], dimension)
            blocks, norms = _rotated_blocks(matrix, rotation, widths)
            yield batch["id"], batch["vector"], _nearest_centroids(
                matrix, centroids
            ), norms, *map(binary_rows, blocks)

    block_fields = ", ".join(f"block_{i} binary" for i in range(len(widths)))
    schema = f"id long, vector {dict(vectors.dtypes)['vector']}, list int, norm double, {block_fields}"
    assigned = stage(map_batches(vectors, assign_to_lists, schema))
    sizes = dict(assigned.groupBy("list").count().collect())
    sizes = np.array([sizes.get(list_id, 0) for list_id in range(num_lists)])
    rows_per_task = max(math.ceil(count / get_parallelism(spark)), _MIN_SHARD_ROWS)
    first_shards, shard_counts = _plan_shard_layout(
        sizes, min(shard_rows, rows_per_task)
    )
    layout = create_local_df(
        spark,
        zip(range(num_lists), first_shards, shard_counts),
        "list int, first int, count int",
    )
    table = assigned.join(broadcast(layout), "list").withColumn(
        "shard", expr("first + pmod(hash(id), count)")
    )
    table = table.drop("first", "count")
    return VectorIndex(
        table, id_col, vector_col, widths, geometry, sizes, first_shards, shard_counts
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    significance: float = 1e-3,
) -> DataFrame:
    """Find each query's top ``k`` neighbours by inner product in its ``probes`` top-scoring lists.

    Returns ``query_id``, ``rank`` (1-based, ties broken by the smaller id), the neighbour's id and
    ``score``, computed on the original vectors in double precision. A query never matches its own
    id, and gets ``k`` rows whenever the index has that many other vectors. Queries have the same
    columns as the indexed table and are filtered the same way (see `build_index`). The result is
    empty if the index or ``queries`` is empty. Each partial distance test wrongly prunes a
    neighbour with probability at most ``significance``.
    """
    if k < 1 or probes < 1:
        raise ValueError("k and probes must be 1 or more")
    queries = stage(_get_valid_vectors(queries, index.id_col, index.vector_col))
    bounds = rejection_bounds(index.block_widths, significance)
    neg_inf = lit(float("-inf"))

    # Scan the nearest lists first to get a minimum score per query, which makes pruning effective in the rest.
    unbounded = queries.withColumn("floor", neg_inf)
    first_pass = stage(
        _scan_index(
            index,
            _route_queries_to_shards(index, unbounded, k, probes, nearest=True),
            k,
            bounds,
        )
    )
    min_scores = (
        _rank_top_k(first_pass, k)
        .filter(col("rank") == k)
        .selectExpr("query_id AS id", "score")
    )
    bounded = queries.join(min_scores, "id", "left").withColumn(
        "floor", coalesce("score", neg_inf)
    )
    second_pass = _scan_index(
        index,
        _route_queries_to_shards(index, bounded, k, probes, nearest=False),
        k,
        bounds,
    )
    top_k = _rank_top_k(first_pass.union(second_pass), k)
    return top_k.select("query_id", "rank", col("id").alias(index.id_col), "score")


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    sample_queries: int = 256,
) -> int:
    """Estimate the minimum number of probes that reaches ``target_recall`` on ``sample_queries`` queries.

    The ground truth comes from one brute-force pass over the whole index.
    """
    if not 0 < target_recall <= 1:
        raise ValueError("Need 0 < target_recall <= 1")
    dimension = sum(index.block_widths)
    centroids = index.geometry.value[1]
    sample = _sample_vectors(
        _get_valid_vectors(queries, index.id_col, index.vector_col), sample_queries
    )
    ids = sample["id"].to_numpy()
    matrix = as_matrix(sample["vector"], dimension)

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            scores = matrix @ as_matrix(batch["vector"], dimension).T
            top_rows = np.argpartition(-scores, min(k, batch.num_rows - 1), axis=1)[
                :, : k + 1
            ]
            query = np.repeat(np.arange(len(ids)), top_rows.shape[1])
            row = top_rows.ravel()
            yield query, ids[query], batch["id"].take(row), batch["list"].take(
                row
            ), scores[query, row]

    schema = "query long, query_id long, id long, list int, score double"
    scored = map_batches(
        index.table.select("id", "list", "vector"), brute_force_search, schema
    )
    ground_truth = (
        _rank_top_k(scored.filter("id != query_id"), k)
        .select("query", "list")
        .toArrow()
    )
    if not ground_truth.num_rows:
        return 1
    probe_ranks = (
        np.argsort(_probe_order(matrix, centroids), axis=1)[
            ground_truth["query"], ground_truth["list"]
        ]
        + 1
    )
    probes = int(np.quantile(probe_ranks, target_recall, method="higher"))
    _log.info(
        "%d of %d lists hold %.3f of the true neighbours",
        probes,
        len(centroids),
        (probe_ranks <= probes).mean(),
    )
    return probes


def _route_queries_to_shards(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, nearest: bool
) -> DataFrame:
    """Return one row per query and shard, with the lists to scan in that shard.

    If ``nearest`` is true, select the closest few lists, always enough to cover ``k`` vectors other
    than the query itself. Otherwise, select the remaining probed lists.
    """
    geometry = index.geometry
    dimension = sum(index.block_widths)
    sizes = index.list_sizes
    first_shards = index.first_shards
    shard_counts = index.shard_counts

    def route(rows: pa.RecordBatch) -> Columns:
        order = _probe_order(as_matrix(rows["vector"], dimension), geometry.value[1])
        rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        is_probed = np.arange(len(sizes)) < probes
        is_nearest = (rows_before <= k) | (
            is_probed & (rows_before < _NEARBY_ROWS_PER_NEIGHBOUR * k)
        )
        query, probe_rank = np.nonzero(
            is_nearest if nearest else is_probed & ~is_nearest
        )
        lists = order[query, probe_rank]
        shard = ranges(first_shards[lists], shard_counts[lists])
        probe = lengths_to_segment_ids(shard_counts[lists])
        sort_order = np.lexsort((shard, query[probe]))
        query = query[probe[sort_order]]
        shard = shard[sort_order]
        lists = lists[probe[sort_order]]
        starts = np.flatnonzero(run_start_mask(query, shard))
        return (
            *rows.take(query[starts]).columns,
            shard[starts],
            to_list_array(lists, np.append(starts, len(lists))),
        )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        step = max(1, _MAX_MATRIX_ELEMENTS // max(len(sizes), shard_counts.sum()))
        for batch in batches:
            yield from (
                route(batch[start : start + step])
                for start in range(0, batch.num_rows, step)
            )

    schema = f"id long, vector {dict(queries.dtypes)['vector']}, floor double, shard int, lists array<int>"
    return stage(
        map_batches(queries.select("id", "vector", "floor"), route_batches, schema)
    )


def _scan_index(
    index: VectorIndex, routed_queries: DataFrame, k: int, bounds: list[float]
) -> DataFrame:
    """Return the top ``k`` candidates per query and shard. Hot shards are replicated to bound the work per task."""
    geometry = index.geometry
    widths = index.block_widths
    num_replicas = ceil(F.count("*") / _QUERIES_PER_TASK).cast("int").alias("copies")
    replica_counts = broadcast_if_small(
        stage(routed_queries.groupBy("shard").agg(num_replicas))
    )
    query_rows = routed_queries.join(replica_counts, "shard").withColumn(
        "copy", expr("pmod(hash(id), copies)")
    )
    index_rows = index.table.join(replica_counts, "shard").withColumn(
        "copy", expr("explode(sequence(0, copies - 1))")
    )

    def scan(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        top_k = TopKCandidates(query_rows["floor"].to_numpy(), k)
        if query_rows.num_rows and index_rows.num_rows:
            _scan_shard(
                query_rows,
                index_rows.sort_by("list"),
                top_k,
                geometry.value[0],
                widths,
                bounds,
            )
        query, ids, scores = top_k.best()
        return pa.table(
            {"query_id": query_rows["id"].to_numpy()[query], "id": ids, "score": scores}
        )

    num_partitions = get_parallelism(routed_queries.sparkSession)
    query_rows, index_rows = (
        df.drop("copies")
        .repartition(num_partitions, "shard", "copy")
        .groupBy("shard", "copy")
        for df in (query_rows, index_rows)
    )
    return query_rows.cogroup(index_rows).applyInArrow(
        scan, "query_id long, id long, score double"
    )


def _scan_shard(
    query_rows: pa.Table,
    index_rows: pa.Table,
    top_k: TopKCandidates,
    rotation: np.ndarray,
    widths: tuple[int, ...],
    bounds: list[float],
) -> None:
    queries, vectors = (
        as_matrix(table["vector"], sum(widths)) for table in (query_rows, index_rows)
    )
    query_ids = query_rows["id"].to_numpy()
    ids = index_rows["id"].to_numpy()
    query_blocks, query_norms = _rotated_blocks(queries, rotation, widths)
    blocks = [
        binary_array_to_matrix(index_rows[f"block_{i}"], np.float32)
        for i in range(len(widths))
    ]
    norms = index_rows["norm"].to_numpy()
    probe_lists, offsets = flatten_list_array(query_rows["lists"])
    probe_lists = probe_lists.to_numpy()
    probe_queries = lengths_to_segment_ids(np.diff(offsets))
    step = max(1, _MAX_MATRIX_ELEMENTS // sum(widths))

    for list_id, list_start, size in zip(
        *np.unique(index_rows["list"], return_index=True, return_counts=True)
    ):
        active_queries = probe_queries[probe_lists == list_id]
        active_blocks = [block[active_queries] for block in query_blocks]
        for start in (
            range(list_start, list_start + size, _SCAN_BATCH_ROWS)
            if len(active_queries)
            else ()
        ):
            rows = slice(start, min(start + _SCAN_BATCH_ROWS, list_start + size))
            min_cosines = (top_k.floors[active_queries] / query_norms[active_queries])[
                :, None
            ] / norms[rows]
            query, row = filter_candidate_pairs(
                active_blocks, [block[rows] for block in blocks], min_cosines, bounds
            )
            pairs = np.stack([active_queries[query], row + start])
            pairs = pairs[:, query_ids[pairs[0]] != ids[pairs[1]]]
            for query, row in np.split(
                pairs, range(step, pairs.shape[1], step), axis=1
            ):
                top_k.offer(
                    query, ids[row], (queries[query] * vectors[row]).sum(axis=1)
                )


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return scored.withColumn("rank", rank).filter(col("rank") <= k)


def _get_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return (
        select_id_and_vector(df, id_col, vector_col)
        .dropna()
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _sample_vectors(vectors: DataFrame, rows: int, count: int = 0) -> pa.Table:
    """Sample the ``rows`` vectors with the lowest id hashes. Passing the total ``count`` avoids most of the sort."""
    sample_key = xxhash64("id") / 2.0**64 + 0.5
    return (
        vectors.filter(sample_key <= 2 * rows / max(count, 1))
        .orderBy(sample_key, "id")
        .limit(rows)
        .toArrow()
    )


def _fit_centroids(sample: np.ndarray, most_lists: int) -> np.ndarray:
    """Run Lloyd's k-means, initialised from the first distinct rows of a randomly ordered sample."""
    distinct = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    num_lists = max(1, min(most_lists, len(distinct) // _SAMPLE_ROWS_PER_LIST))
    centroids = (
        sample[distinct[:num_lists]]
        if len(sample)
        else np.zeros((num_lists, sample.shape[1]))
    )
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(sample, centroids)
        counts = np.bincount(labels, minlength=num_lists)
        sums = np.stack(
            [np.bincount(labels, values, num_lists) for values in sample.T], axis=1
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _nearest_centroids(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    step = max(1, _MAX_MATRIX_ELEMENTS // len(centroids))
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(matrix, range(step, len(matrix), step))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _probe_order(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-(queries @ centroids.T), axis=1, kind="stable")


def _rotated_blocks(
    matrix: np.ndarray, rotation: np.ndarray, widths: tuple[int, ...]
) -> tuple[list[np.ndarray], np.ndarray]:
    unit_vectors, norms = l2_normalize(matrix)
    blocks = np.split(unit_vectors @ rotation, np.cumsum(widths)[:-1], axis=1)
    return [np.ascontiguousarray(block, np.float32) for block in blocks], norms


def _plan_shard_layout(
    sizes: np.ndarray, shard_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's first shard and shard count. Small lists share a shard, and empty lists get none."""
    shard_counts = -(-sizes // shard_rows)
    first_shards = []
    num_shards = 0
    remaining_capacity = 0
    for size, count in zip(sizes, shard_counts):
        if size > remaining_capacity:
            num_shards = num_shards + count
            remaining_capacity = shard_rows
        first_shards.append(num_shards - count)
        remaining_capacity = max(remaining_capacity - size, 0)
    return np.array(first_shards), shard_counts
