"""Approximate nearest neighbour search using a few stable projections, following Sun, Wang, Qin, Zhang and Lin.

Vectors are projected onto ``m`` Gaussian directions. The ratio of projected to original squared distance then follows
a chi-square distribution with ``m`` degrees of freedom. The search visits the leaves of a kd-tree over the projections
in order of distance from the projected query, and verifies candidates against the original vectors. It stops at the
projected distance within which any vector closer than the current k-th best would have been found with probability
``confidence``.

The top of the tree is fitted on a bounded sample. Its leaves are the *cells* by which Spark partitions the vectors, and
each task builds the subtree for its own cell. A query searches its home cell first, then probes the cells that the
stopping test has not pruned. The number of probes depends on the data: few if neighbours are much closer than other
vectors, and nearly every cell if distances are almost uniform, as in random noise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    size,
    xxhash64,
)

from clickcast.distributed.workspace import ScratchDir
from clickcast.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from clickcast.llm.frames import column, settle
from clickcast.llm.kdtree import KdTree

SAMPLE_ROWS = 1 << 19
ROWS_PER_TASK = 1 << 16

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLES_PER_CELL = 256
_MIN_CELL_ROWS = 48
_LEAF_ROWS = 64
_QUERIES_PER_BATCH = 256


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    projections: int = 8,
    confidence: float = 0.98,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1, the score is the exact Euclidean distance, and ties go to the smaller id. Ids are integers, and
    vectors with the query's id are excluded. Each true neighbour is found with probability at least ``confidence``.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, has a null or non-finite component, or
    does not have the most common dimension. Duplicate rows are separate candidates, but queries are deduplicated by id,
    keeping the smallest vector. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and projections must be positive, and the confidence must lie between 0 and 1"
        )
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    dim_counts = (
        vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
    )
    dim, num_vectors = dim_counts.first() or (1, 0)
    vectors = vectors.filter(size("vector") == dim)
    queries = _filter_valid_vectors(queries, id_col, vector_col).filter(
        size("vector") == dim
    )
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))

    directions = np.random.default_rng(seed).standard_normal((projections, dim))
    search = _NeighbourSearch(
        directions, chi_square_quantile(confidence, projections), k
    )
    cell_tree = _fit_cells(vectors, num_vectors, search, rows_per_task)

    @arrow_udf("long")
    def assign_cell(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
        return pa.array(
            cell_tree.leaf_of(
                search.project(search.matrix(embeddings)),
                ids.to_numpy().view(np.uint64),
            )
        )

    @arrow_udf("array<long>")
    def find_probe_cells(embeddings: pa.Array, bounds: pa.Array) -> pa.Array:
        points = search.project(search.matrix(embeddings))
        squared_radii = search.reach(bounds.to_numpy())
        cells = []
        for chunk in np.array_split(
            np.arange(len(points)), 1 + (len(points) << cell_tree.depth >> 20)
        ):
            leaves, _, counts = cell_tree.leaves_near(
                points[chunk], squared_radii[chunk]
            )
            cells.append(list_array(leaves, counts))
        return pa.concat_arrays(cells)

    with ScratchDir(spark, "neighbours") as scratch:
        vectors = scratch.stage(
            vectors.withColumn("cell", assign_cell("id", "vector")), "vectors"
        )
        queries = scratch.stage(
            queries.withColumn("home", assign_cell("id", "vector")), "queries"
        )
        home_probes = queries.select(
            "id", "vector", lit(math.inf).alias("bound"), col("home").alias("cell")
        )
        home_top_k = settle(
            _select_top_k(
                _search_cells(vectors, home_probes, search, rows_per_task), k
            ),
            "first",
            scratch,
        )
        bounds = home_top_k.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS bound"
        )
        probes = queries.join(bounds, "id", "left").fillna(math.inf, "bound")
        probes = (
            probes.withColumn("cell", explode(find_probe_cells("vector", "bound")))
            .filter("cell != home")
            .drop("home")
        )
        candidates = home_top_k.drop("rank").unionByName(
            _search_cells(vectors, probes, search, rows_per_task)
        )
        return settle(_select_top_k(candidates, k), "neighbours")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute a chi-square quantile by bisection on the series expansion of the CDF."""

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < math.inf, lit(False))

    vectors = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    return vectors.filter(
        col("id").isNotNull()
        & forall("vector", is_finite)
        & exists("vector", lambda x: x != 0)
    )


def _fit_cells(
    vectors: DataFrame, num_vectors: int, search: _NeighbourSearch, rows_per_task: int
) -> KdTree:
    """Fit a kd-tree with one leaf per task on the projections of at most ``SAMPLE_ROWS`` vectors."""
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_cells = max(
        math.ceil(2 * num_vectors / rows_per_task),
        min(num_partitions, num_vectors // _MIN_CELL_ROWS),
        1,
    )
    modulus = max(
        num_vectors // min(num_cells * _SAMPLES_PER_CELL, SAMPLE_ROWS // 2), 1
    )

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return list_array(
            search.project(search.matrix(embeddings)).ravel(),
            np.full(len(embeddings), len(search.directions)),
        )

    sample = (
        vectors.filter(xxhash64("id") % modulus == 0)
        .select(project("vector").alias("point"))
        .limit(SAMPLE_ROWS)
    )
    points = (
        sample.toArrow()["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(search.directions))
    )
    return KdTree(
        points[np.lexsort(points.T)],
        (min(num_cells, SAMPLE_ROWS // 32) - 1).bit_length(),
    )


def _search_cells(
    vectors: DataFrame, probes: DataFrame, search: _NeighbourSearch, rows_per_task: int
) -> DataFrame:
    """Run each query against the cells it probes. Oversized cells are split into (vector shard, query block) tiles."""

    def count_splits(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / rows_per_task).alias(output_col)
        )

    # Safe to collect: there is one row per cell, and the sample size bounds the number of cells.
    tiling = (
        count_splits(vectors, "shards")
        .join(count_splits(probes, "blocks"), "cell")
        .toArrow()
    )
    tiling = broadcast(vectors.sparkSession.createDataFrame(tiling))
    tiled_vectors = vectors.join(tiling, "cell").selectExpr(
        "cell",
        "pmod(xxhash64(id), shards) AS shard",
        "explode(sequence(0, blocks - 1)) AS block",
        "id",
        "vector",
    )
    tiled_queries = probes.join(tiling, "cell").selectExpr(
        "cell",
        "explode(sequence(0, shards - 1)) AS shard",
        "pmod(xxhash64(id), blocks) AS block",
        "id",
        "vector",
        "bound",
    )
    tile_keys = ("cell", "shard", "block")
    cogrouped = tiled_vectors.groupBy(*tile_keys).cogroup(
        tiled_queries.groupBy(*tile_keys)
    )
    return cogrouped.applyInArrow(
        lambda candidates, queries: search.tile(candidates, queries), _CANDIDATES_SCHEMA
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    directions: np.ndarray
    quantile: float
    k: int

    def matrix(self, embeddings: pa.Array) -> np.ndarray:
        return (
            embeddings.flatten()
            .to_numpy()
            .reshape(-1, self.directions.shape[1])
            .astype(np.float64)
        )

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """Project each row onto the random directions.

        Unlike a BLAS product, this rounds a row the same way in every batch, so duplicates get identical projections.
        """
        return np.einsum("ij,kj->ik", matrix, self.directions)

    def reach(self, distances: np.ndarray) -> np.ndarray:
        """Return the stopping threshold: the squared projected radius expected to cover vectors within ``distances``."""
        return self.quantile * distances**2

    def tile(self, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        ids = candidates["id"].to_numpy()
        vectors = self.matrix(candidates["vector"].combine_chunks())
        points = self.project(vectors)
        tree = KdTree(points, (len(points) // _LEAF_ROWS).bit_length())
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for batch in queries.to_batches(_QUERIES_PER_BATCH):
            results.append(self._walk(tree, ids, vectors, points, batch))
        return pa.table(
            list(map(np.concatenate, zip(*results, strict=True))),
            ["query_id", "vec_id", "score"],
        )

    def _walk(
        self,
        tree: KdTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        points: np.ndarray,
        queries: pa.RecordBatch,
    ):
        """Search the tree for a batch of queries. At each step, every active query scans its next nearest leaf."""
        query_ids = queries["id"].to_numpy()
        query_vectors = self.matrix(queries["vector"])
        query_points = self.project(query_vectors)
        bounds = queries["bound"].to_numpy().copy()
        leaves, leaf_sq_dists, counts = tree.leaves_near(
            query_points, self.reach(bounds)
        )
        offsets = lengths_to_offsets(counts)
        leaf_sizes = np.diff(tree.leaf_offsets)
        result_query_idx, neighbours, distances = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
        )
        active = np.arange(len(query_ids))
        for step in range(counts.max(initial=0)):
            active = active[counts[active] > step]
            active = active[
                leaf_sq_dists[offsets[active] + step] <= self.reach(bounds[active])
            ]
            if not len(active):
                break
            current_leaves = leaves[offsets[active] + step]
            candidate_idx = tree.order[
                concat_ranges(
                    tree.leaf_offsets[current_leaves], leaf_sizes[current_leaves]
                )
            ]
            query_idx = active[parent_indices(leaf_sizes[current_leaves])]
            eligible = (
                _squared_norms(points[candidate_idx] - query_points[query_idx])
                <= self.reach(bounds)[query_idx]
            )
            eligible &= ids[candidate_idx] != query_ids[query_idx]
            candidate_idx = candidate_idx[eligible]
            query_idx = query_idx[eligible]
            exact_distances = np.sqrt(
                _squared_norms(vectors[candidate_idx] - query_vectors[query_idx])
            )
            in_range = exact_distances <= bounds[query_idx]

            result_query_idx, neighbours = np.append(
                result_query_idx, query_idx[in_range]
            ), np.append(neighbours, ids[candidate_idx[in_range]])
            distances = np.append(distances, exact_distances[in_range])
            order, ranks = np.lexsort(
                (neighbours, distances, result_query_idx)
            ), concat_ranges(1, np.bincount(result_query_idx))
            bounds[result_query_idx[order[ranks == self.k]]] = distances[
                order[ranks == self.k]
            ]
            result_query_idx, neighbours, distances = (
                arr[order[ranks <= self.k]]
                for arr in (result_query_idx, neighbours, distances)
            )
        return query_ids[result_query_idx], neighbours, distances


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
