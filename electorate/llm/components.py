"""Distributed connected components for graphs too large for a single machine or task.

Every edge points from a node to a smaller one, its parent. Each iteration applies pointer jumping,
groups the edges by node, and contracts the edges within each task into stars. Path lengths halve
with each iteration, until every node points to the smallest node in its component.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.llm.batches import Batches, coalesce_batches
from electorate.llm.tables import salted_lookup_join
from electorate.session import materialize

_CONTRACTED_BYTES = 16 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node except the smallest in each component.

    ``edges`` has two columns of the same sortable type, and a component's ID is its smallest node.
    Edge direction, duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("one", "other").filter("one <> other")
    directed_edges = valid_edges.selectExpr(
        "greatest(one, other) AS node",
        "array(least(one, other)) AS parents",
        "true AS moved",
    )
    # Contract before the first shuffle so that a high-degree node has only one edge per task.
    forest = _regroup_by_node(_contract_partitions(directed_edges))
    while not forest.filter("moved").isEmpty():
        forest = _regroup_by_node(_jump_pointers(forest))
    return forest.select("node", F.col("parent").alias("component"))


def to_star_edges(src: pa.Array, dst: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return edges linking each non-root node directly to the smallest node in its component."""
    nodes = pc.unique(pa.concat_arrays([src, dst])).sort()
    left, right = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in (src, dst))
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes.take(leaves), nodes.take(roots[leaves])


def _jump_pointers(forest: DataFrame) -> DataFrame:
    grandparents = forest.filter("own").selectExpr(
        "node AS parent", "parent AS grandparent"
    )
    return salted_lookup_join(
        forest, grandparents, "parent", spread_by="node"
    ).selectExpr(
        "node",
        "coalesce(grandparent, parent) AS parent",
        "grandparent IS NOT NULL OR NOT own AS moved",
    )


def _regroup_by_node(forest: DataFrame) -> DataFrame:
    adjacency = forest.groupBy("node").agg(
        F.collect_set("parent").alias("parents"), F.max("moved").alias("moved")
    )
    return materialize(_contract_partitions(adjacency))


def _contract_partitions(adjacency: DataFrame) -> DataFrame:
    """Contract partitions into stars. ``own`` flags the one edge from a node's own partition."""

    def contract(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, _CONTRACTED_BYTES):
            children, parents, moved = batch.columns
            node, parent = to_star_edges(
                children.take(parents.value_parent_indices()), parents.flatten()
            )
            converged = pc.is_in(node, children.filter(pc.invert(moved)))
            columns = [node, parent, pc.is_in(node, children), pc.invert(converged)]
            yield pa.record_batch(columns, names=["node", "parent", "own", "moved"])

    node_type = adjacency.schema["node"].dataType.simpleString()
    return adjacency.mapInArrow(
        contract, f"node {node_type}, parent {node_type}, own BOOLEAN, moved BOOLEAN"
    )
