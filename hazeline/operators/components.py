"""Connected components of a graph stored as an edge list with integer node ids."""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hazeline.folders import materialize
from hazeline.frames import join_without_broadcast
from hazeline.functions.sql import to_columns

# Number of Arrow batches that a task contracts at a time (one million edges at the default batch size).
_BATCHES_PER_CHUNK = 100


def label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its component. Nodes are indexed from 0."""
    roots = np.arange(num_nodes)
    while not np.array_equal(
        source_roots := roots[sources], target_roots := roots[targets]
    ):
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def _contract_edges(
    batches: Iterator[pd.DataFrame], salt: int
) -> Iterator[pd.DataFrame]:
    """For each chunk of edges, map every node to the `root` of its component within that chunk."""
    for edges in map(pd.concat, batched(batches, _BATCHES_PER_CHUNK)):
        endpoints = edges[["source", "target"]].to_numpy().ravel()
        nodes = pd.unique(endpoints)
        nodes = nodes[np.argsort(pd.util.hash_array(nodes + salt))]
        sources, targets = pd.Index(nodes).get_indexer(endpoints).reshape(-1, 2).T
        yield pd.DataFrame(
            {
                "node": nodes,
                "root": nodes[label_components(len(nodes), sources, targets)],
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` id of each `node` that has an edge (`source`, `target`) to another node.

    Each task contracts its partition of the edges to one root per component. Roots that share a node form a smaller
    graph, and the process repeats until no edges remain. Edges are partitioned by source node and roots are chosen by
    hash, so the graph shrinks geometrically regardless of path length, as in randomised contraction (Bögeholz,
    Brand and Todor, 2020). A component does not need to fit in a single task.
    """
    symmetric_edges_expr = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    label_mappings = []
    while True:
        partitioned_edges = (
            edges.where("source != target")
            .distinct()
            .selectExpr(symmetric_edges_expr)
            .hint("rebalance", "source")
        )
        contract = partial(_contract_edges, salt=len(label_mappings))
        roots = partitioned_edges.sortWithinPartitions("source").mapInPandas(
            contract, "node BIGINT, root BIGINT"
        )
        # A node has at most one root per chunk, regardless of its degree.
        roots_by_node = roots.groupBy("node").agg(
            *to_columns("min(root) AS component", "collect_set(root) AS roots")
        )
        label_mappings.append(materialize(roots_by_node))
        edges = (
            label_mappings[-1]
            .where("size(roots) > 1")
            .selectExpr("explode(roots) AS source", "component AS target")
        )
        if edges.isEmpty():
            break

    # A label that is absent from the next iteration covers a whole component. Resolve the others to their final label.
    labels = label_mappings.pop().select("node", "component")
    for mapping in reversed(label_mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        joined = join_without_broadcast(mapping, final_labels, ["component"], "left")
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels
