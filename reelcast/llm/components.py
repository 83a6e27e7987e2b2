"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelcast.functions.columns import named_struct, explode_structs
from reelcast.operators.joins import lookup_join
from reelcast.sources.scratch import stage, workspace

MAX_EDGES_IN_TASK = 1 << 17


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's component, given 0-based ids and edges (``left``, ``right``)."""
    roots = np.arange(n_nodes)
    while (is_cross_edge := roots[left] != roots[right]).any():
        left = roots[left[is_cross_edge]]
        right = roots[right[is_cross_edge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _label_components_locally(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["left"].to_numpy(), edges["right"].to_numpy()], return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[
                find_local_components(len(nodes), *endpoints.reshape(2, -1))
            ],
        }
    )


def _label_components(
    edges: DataFrame, n_edges: int, max_edges_in_task: int, depth: int = 0
) -> DataFrame:
    """Label each ``node`` with ``component``, an arbitrary representative node of its connected component."""
    if n_edges <= max_edges_in_task:
        return edges.groupBy(lit(True)).applyInArrow(
            _label_components_locally, "node bigint, component bigint"
        )
    # Merge each node into the node with the lowest hash among itself and its neighbours.
    left_if_lower = when(
        xxhash64("left", lit(depth)) < xxhash64("right", lit(depth)), col("left")
    )
    endpoints = edges.select(
        explode_structs(
            named_struct(node=col(side), lower=left_if_lower.otherwise(col("right")))
            for side in edges.columns
        )
    )
    merge_map = stage(
        endpoints.groupBy("node").agg(
            min_by("lower", xxhash64("lower", lit(depth))).alias("merged")
        )
    )
    contracted = edges
    for side in edges.columns:
        joined = lookup_join(
            contracted,
            merge_map.withColumnRenamed("node", side),
            [side],
            keys_from=edges,
        )
        contracted = joined.drop(side).withColumnRenamed("merged", side)
    contracted = _normalize_edges(contracted)
    contracted_labels = stage(
        _label_components(contracted, contracted.count(), max_edges_in_task, depth + 1)
    )
    labelled = lookup_join(
        merge_map,
        contracted_labels.withColumnRenamed("node", "merged"),
        ["merged"],
        "left",
    )
    return labelled.select("node", coalesce("component", "merged").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return stage(ordered.filter(col("left") != col("right")).distinct())


def connected_components(
    edges: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Label each ``node`` with ``component``, the minimum node id in its connected component.

    Only nodes with an edge (``left``, ``right``) to a different node are returned. Each contraction shrinks the graph
    by a constant factor, even for long chains. Once at most ``max_edges_in_task`` edges remain, they are processed in
    a single task. This threshold affects only the execution plan, not the result.
    """
    with workspace(edges.sparkSession) as persist_result:
        edges = _normalize_edges(edges)
        n_edges = edges.count()
        labels = _label_components(edges, n_edges, max_edges_in_task)
        if n_edges <= max_edges_in_task:
            return persist_result(labels)
        labels = stage(labels)
        min_nodes = stage(
            labels.groupBy("component").agg(F.min("node").alias("lowest"))
        )
        return persist_result(
            lookup_join(labels, min_nodes, ["component"]).select(
                "node", col("lowest").alias("component")
            )
        )
