"""Connected components of a graph, and of cells on a grid."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickbook.functions.expressions import aliased_exprs
from tickbook.operators.joins import lookup
from tickbook.storage import checkpoint, scratch_folder, stage

EDGES_PER_PARTITION = 500_000
# Adjacency is symmetric, so only four of a cell's eight neighbours need checking.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, given edges between zero-based node indices."""
    parent = np.arange(num_nodes)
    while (parent[left] != parent[right]).any():
        endpoint_roots = np.stack([parent[left], parent[right]])
        np.minimum.at(parent, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _label_partition(edges: pa.Table) -> pa.RecordBatch:
    """Label each source node with the lowest-ranked node reachable through the given edges."""
    source, target, source_rank, target_rank = (column.to_numpy() for column in edges)
    nodes, first_idx, endpoint_idx = np.unique(
        np.concatenate([source, target]), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(
        np.concatenate([source_rank, target_rank])[first_idx], kind="stable"
    )
    left, right = np.split(np.argsort(rank_order)[endpoint_idx], 2)
    ranked = nodes[rank_order]
    source_idx = np.unique(left)
    return pa.record_batch(
        {
            "node": ranked[source_idx],
            "label": ranked[_find_component_roots(len(nodes), left, right)[source_idx]],
        }
    )


def _merge_neighbourhoods(
    edges: DataFrame, seed: int, edges_per_partition: int, in_one_piece: bool
) -> DataFrame:
    """Assign each node a ``label``: the node with the lowest random rank reachable within any local subgraph."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * edges_per_partition:
                yield _label_partition(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _label_partition(pa.Table.from_batches(buffer))

    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    labels = (
        (
            symmetric_edges.repartition(1)
            if in_one_piece
            else symmetric_edges.hint("rebalance", "source")
        )
        .selectExpr(
            "*",
            f"xxhash64(source, {seed}) AS source_rank",
            f"xxhash64(target, {seed}) AS target_rank",
        )
        .mapInArrow(label_partition, "node bigint, label bigint")
    )
    min_rank_label = aliased_exprs(label=f"min_by(label, xxhash64(label, {seed}))")
    return labels if in_one_piece else labels.groupBy("node").agg(*min_rank_label)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup(df, labels.toDF(column, "_label"), [column])
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return ``node, label`` for each node of an undirected graph, given its edges as two non-null bigint columns.

    Each component is labelled with one of its own node IDs. Every iteration contracts the graph by merging the
    nodes that are connected within a task. With random ranks, each iteration is expected to remove a constant
    fraction of the nodes, so even a long chain converges in O(log n) iterations. A task holds about
    ``edges_per_partition`` edges at a time; once the graph is that small, it is finished in a single task.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        label_stack = []
        remaining = edges.toDF("source", "target")
        while remaining.count() > edges_per_partition:
            labels = _merge_neighbourhoods(
                remaining, len(label_stack), edges_per_partition, in_one_piece=False
            )
            labels = stage(labels, f"{scratch_dir}/labels-{len(label_stack)}")
            contracted = _relabel(
                _relabel(remaining, "source", labels), "target", labels
            )
            remaining = stage(
                contracted.filter("source != target").distinct(),
                f"{scratch_dir}/edges-{len(label_stack)}",
            )
            label_stack.append(labels)
        final_labels = _merge_neighbourhoods(
            remaining, len(label_stack), edges_per_partition, in_one_piece=True
        )
        while label_stack:
            final_labels = lookup(
                label_stack.pop(), final_labels.toDF("label", "later"), ["label"]
            ).selectExpr("node", "coalesce(later, label) AS label")
        return checkpoint(final_labels)


def label_grid_components(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``area``, a per-key component label shared by cells connected through edges or corners (8-connectivity).

    Cells are identified by ``cell_x`` and ``cell_y``. Each key runs in one task, so the caller must bound its cell count.
    """

    def label_cells(grid: pa.Table) -> pa.Table:
        cell_index = {
            cell: idx
            for idx, cell in enumerate(
                zip(grid["cell_x"].to_pylist(), grid["cell_y"].to_pylist())
            )
        }
        edges = [
            (idx, cell_index.get((x + dx, y + dy), idx))
            for (x, y), idx in cell_index.items()
            for dx, dy in _NEIGHBOUR_OFFSETS
        ]
        return grid.append_column(
            "area", pa.array(_find_component_roots(len(cell_index), *np.array(edges).T))
        )

    schema = StructType([*cells.schema, StructField("area", LongType())])
    return cells.groupBy(*keys).applyInArrow(label_cells, schema)
