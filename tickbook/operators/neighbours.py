"""Approximate nearest neighbour search over sparse unit vectors by cosine similarity, with a bounded error.

Vectors are partitioned into cells around sampled centroids, and large cells are split into shards. Each vector first
searches its own shard, then probes only the cells that could improve on its neighbours by more than the tolerance.
Denser data needs fewer probes. Only the top-k results from each shard are materialised as rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.operators.joins import lookup
from tickbook.storage import checkpoint

# Together, these two limits cap the broadcast centroids at 8 MiB.
MAX_CELLS = 16_384
MAX_CENTROID_ENTRIES = 32
SHARD_VECTORS = 4096
_CHUNK_ROWS = 512
_CHUNK_DIMENSIONS = 256
_NEIGHBOUR_SCHEMA = "id bigint, neighbour bigint, similarity double"


class _SparseVectors:
    """An Arrow ``vector`` column in coordinate (COO) format: the row, dimension and weight of each entry."""

    def __init__(self, batch: pa.Table | pa.RecordBatch):
        list_type = pa.list_(pa.struct({"key": pa.int64(), "value": pa.float64()}))
        vectors = pa.table(batch)["vector"].cast(list_type).combine_chunks()
        self.count = len(vectors)
        self.rows = np.repeat(np.arange(len(vectors)), vectors.value_lengths())
        self.dimensions, self.weights = (
            field.to_numpy() for field in vectors.flatten().flatten()
        )

    def dense(self, selected_dims: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one column per dimension in ``selected_dims``, which must be sorted ascending."""
        matrix = np.zeros((self.count, len(selected_dims)))
        mask = np.isin(self.dimensions, selected_dims)
        matrix[
            self.rows[mask], np.searchsorted(selected_dims, self.dimensions[mask])
        ] = self.weights[mask]
        return matrix


def _compute_cosine_similarities(
    left: _SparseVectors, right: _SparseVectors
) -> np.ndarray:
    """Compute pairwise dot products of two sets of vectors. Only shared dimensions are densified, one chunk at a time."""
    shared_dims = np.intersect1d(left.dimensions, right.dimensions)
    products = np.zeros((left.count, right.count))
    for dim_chunk in np.split(
        shared_dims, range(_CHUNK_DIMENSIONS, len(shared_dims), _CHUNK_DIMENSIONS)
    ):
        products += left.dense(dim_chunk) @ right.dense(dim_chunk).T
    return products


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _CHUNK_ROWS)
        for batch in batches
        for start in range(0, batch.num_rows, _CHUNK_ROWS)
    )


def _sample_centroids(vectors: DataFrame) -> pa.Table:
    """Sample up to ``MAX_CELLS`` vectors, keep their largest entries, normalise, and deduplicate on rounded weights."""
    num_cells = min(math.ceil(math.sqrt(vectors.count()) / 2), MAX_CELLS)
    sorted_entries = "sort_array(transform(map_entries(vector), e -> struct(abs(e.value), e.key, e.value)), false)"
    sample = vectors.selectExpr(
        "id", f"slice({sorted_entries}, 1, {MAX_CENTROID_ENTRIES}) AS heaviest"
    ).orderBy(F.xxhash64("id"))
    centroids = {}
    for row in sample.take(num_cells):
        norm = math.hypot(*(weight for _, _, weight in row.heaviest))
        centroid = sorted(
            (dimension, weight / norm) for _, dimension, weight in row.heaviest
        )
        centroids[
            tuple((dimension, round(weight, 6)) for dimension, weight in centroid)
        ] = centroid
    return pa.table(
        {
            "vector": pa.array(
                list(centroids.values()), pa.map_(pa.int64(), pa.float64())
            )
        }
    )


def _find_probe_cells(vectors: DataFrame, centroids: Broadcast) -> DataFrame:
    """Return one row for each vector's own cell, plus one for every other cell whose boundary is within its ``radius``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroid_vectors = _SparseVectors(centroids.value)
        for chunk in _iter_chunks(batches):
            similarity = _compute_cosine_similarities(
                _SparseVectors(chunk), centroid_vectors
            )
            nearest = similarity.argmax(axis=1)
            centroid_distances = np.sqrt(
                np.maximum(
                    2
                    - 2
                    * _compute_cosine_similarities(
                        _SparseVectors(centroids.value.take(nearest)), centroid_vectors
                    ),
                    0,
                )
            )
            margins = similarity.max(axis=1, keepdims=True) - similarity
            probe_mask = (
                margins < chunk["radius"].to_numpy()[:, None] * centroid_distances
            )
            probe_mask[np.arange(chunk.num_rows), nearest] = True
            row_idx, cell_idx = np.nonzero(probe_mask)
            yield chunk.select(["id", "vector"]).take(row_idx).append_column(
                "cell", pa.array(cell_idx)
            )

    return vectors.mapInArrow(
        assign_cells, "id bigint, vector map<bigint, double>, cell bigint"
    )


def _find_top_neighbours(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` most similar candidates for each query vector, excluding self-matches."""
    result_batches = [
        pa.record_batch(
            {
                "id": np.int64([]),
                "neighbour": np.int64([]),
                "similarity": np.float64([]),
            }
        )
    ]
    if candidates.num_rows:
        candidate_ids = candidates["id"].to_numpy()
        candidate_vectors = _SparseVectors(candidates)
        for chunk in _iter_chunks(queries.to_batches()):
            query_ids = chunk["id"].to_numpy()
            similarity = _compute_cosine_similarities(
                _SparseVectors(chunk), candidate_vectors
            )
            similarity[query_ids[:, None] == candidate_ids] = -np.inf
            for _ in range(k):
                best_idx = np.arange(len(query_ids)), similarity.argmax(axis=1)
                neighbours = {
                    "id": query_ids,
                    "neighbour": candidate_ids[best_idx[1]],
                    "similarity": similarity[best_idx],
                }
                result_batches.append(
                    pa.record_batch(neighbours).filter(
                        np.isfinite(similarity[best_idx])
                    )
                )
                similarity[best_idx] = -np.inf
    return pa.Table.from_batches(result_batches).combine_chunks()


def nearest_neighbours(
    vectors: DataFrame, k: int, tolerance: float, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each vector as ``id, place, neighbour, similarity``.

    Input rows have a bigint ``id`` and a unit-length ``vector`` mapping any number of bigint dimensions to weights.
    Each similarity is exact, and at most ``tolerance`` below that of the true neighbour at the same rank.
    """
    vectors = checkpoint(vectors)
    centroids = vectors.sparkSession.sparkContext.broadcast(_sample_centroids(vectors))

    def count_splits_per_cell(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            *aliased_exprs(**{output_col: f"int(ceil(count(*) / {shard_vectors}))"})
        )

    assignments = checkpoint(
        _find_probe_cells(vectors.selectExpr("*", "0D AS radius"), centroids)
    )
    shard_counts = count_splits_per_cell(assignments, "shards")
    sharded = lookup(assignments, shard_counts, ["cell"]).selectExpr(
        "id", "vector", "cell", "pmod(hash(id), shards) AS shard"
    )
    by_shard = sharded.groupBy("cell", "shard")
    local_top_k = checkpoint(
        by_shard.applyInArrow(
            lambda shard: _find_top_neighbours(shard, shard, k), _NEIGHBOUR_SCHEMA
        )
    )

    # Only a vector within this radius can improve on the current k-th neighbour by more than the tolerance.
    thresholds = local_top_k.groupBy("id").agg(
        *aliased_exprs(
            to_beat=f"if(count(*) = {k}, min(similarity) + {tolerance}, NULL)"
        )
    )
    pending_queries = (
        vectors.join(thresholds, "id", "left")
        .filter("(to_beat >= 1) IS NOT TRUE")
        .selectExpr("id", "vector", "sqrt(2 - 2 * nvl(to_beat, -2)) AS radius")
    )
    probes = checkpoint(_find_probe_cells(pending_queries, centroids))
    query_batch_counts = count_splits_per_cell(probes, "turns")
    tile_keys = ["cell", "shard", "turn"]
    tiled_queries = lookup(
        probes, query_batch_counts.join(shard_counts, "cell"), ["cell"], "inner"
    ).selectExpr(
        "id",
        "vector",
        "cell",
        "explode(sequence(0, shards - 1)) AS shard",
        "pmod(hash(id), turns) AS turn",
    )
    tiled_candidates = lookup(
        sharded, query_batch_counts, ["cell"], "inner"
    ).selectExpr(
        "id", "vector", "cell", "shard", "explode(sequence(0, turns - 1)) AS turn"
    )
    probed_top_k = (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_candidates.groupBy(*tile_keys))
        .applyInArrow(
            lambda queries, candidates: _find_top_neighbours(queries, candidates, k),
            _NEIGHBOUR_SCHEMA,
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY id ORDER BY similarity DESC, neighbour) AS place"
    return (
        local_top_k.join(probes, "id", "left_anti")
        .unionByName(probed_top_k)
        .selectExpr("id", rank_expr, "neighbour", "least(similarity, 1) AS similarity")
        .filter(f"place <= {k}")
    )
