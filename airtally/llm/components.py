"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a partial aggregation plus a join, so no task collects all of a node's neighbours.
Between iterations, each task reduces its local edges to a spanning forest, which makes most graphs
converge immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.llm.tables import StoredTable, store
from airtally.llm.tasks import prepare_workers

_MAX_EDGES_IN_MEMORY = 500_000


def connected_components(adjacency: DataFrame, temp_dir: Folder) -> StoredTable:
    """Map each non-root ``node`` to its component's root (the smallest node) as ``parent``.

    ``adjacency`` has a long ``node`` column and a ``neighbours`` array; each edge only needs to be
    listed in one direction. The result and intermediate tables are written under ``temp_dir``.
    """
    edges = store(_build_spanning_forests(adjacency), temp_dir)
    while not _is_star_forest(edges.rows):
        reparented = _small_star(_large_star(edges.rows, temp_dir), temp_dir)
        edges = store(
            _build_spanning_forests(
                reparented.withColumn("neighbours", F.array("parent"))
            ),
            temp_dir,
        )
    return edges


def _find_min_parents(edges: DataFrame, named: str, temp_dir: Folder) -> DataFrame:
    min_parents = edges.groupBy(F.col("node").alias(named)).agg(
        F.min("parent").alias("least")
    )
    return store(min_parents, temp_dir).for_iterative_join()


def _large_star(edges: DataFrame, temp_dir: Folder) -> DataFrame:
    """Attach each node's children to its smallest parent."""
    joined = edges.join(_find_min_parents(edges, "parent", temp_dir), "parent", "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, temp_dir: Folder) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_find_min_parents(edges, "node", temp_dir), "node")
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 and n > 1").isEmpty()


def _build_spanning_forests(adjacency: DataFrame) -> DataFrame:
    """Reduce each in-memory edge buffer to at most one edge per node, preserving connectivity."""

    def reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for nodes, neighbours in (batch.columns for batch in batches):
            sources = np.repeat(nodes.to_numpy(), neighbours.value_lengths().to_numpy())
            buffer.append(np.stack([sources, neighbours.flatten().to_numpy()]))
            edge_count += len(sources)
            if edge_count >= _MAX_EDGES_IN_MEMORY:
                yield _find_local_components(np.hstack(buffer))
                buffer, edge_count = [], 0
        if edge_count:
            yield _find_local_components(np.hstack(buffer))

    prepare_workers(adjacency.sparkSession)
    return adjacency.select("node", "neighbours").mapInArrow(
        reduce_edges, "node long, parent long"
    )


def _find_local_components(edges: np.ndarray) -> pa.RecordBatch:
    """Map each non-root node in a 2 x n edge array to the smallest node in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})
