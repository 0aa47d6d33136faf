"""Connected components for graphs with 64-bit integer node IDs."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if

from flowlens.operators.side_tables import SideTable
from flowlens.sources.storage import scratch_folder, scratch_scope
from flowlens.sources.tables import materialize, write_table


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to the smallest node in its component.

    This preserves the connected components while emitting a star, rather than all pairs, for a dense component.
    """
    nodes, node_indices = np.unique(np.concatenate((left, right)), return_inverse=True)
    left, right = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def with_roots(df: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Add ``root``, the smallest node reachable from each row's ``node``, including the node itself.

    Args:
        df: Rows with a ``node`` column, which need not be unique.
        input_edges: Undirected edges as ``node`` and ``other`` columns. Duplicates are allowed.
    """
    oriented_edges = input_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented_edges.filter("node > other"), "links")
    changed = True
    while changed:
        edges, changed = _contract_edges(edges)
    roots = SideTable.store(edges.selectExpr("node", "other AS root"), "roots")
    return roots.attach_to(df, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id``, the smallest ID among rows with the same ``root``, or null if all their IDs are null."""
    components = df.groupBy("root").agg(
        F.min(id_col).alias("component_id"), count("*").alias("members")
    )
    id_lookup = SideTable.store(
        components.filter("members > 1").drop("members"), "components"
    )
    return id_lookup.attach_to(df, ["root"], "left").withColumn(
        "component_id", coalesce("component_id", id_col)
    )


def _contract_edges(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Contract edges one step towards each component's smallest node. Return the edges and whether any changed.

    A node's parent is its smallest neighbour with a lower ID. Parent edges are redirected to the grandparent, and
    all other edges to the parents of their endpoints (connect, shortcut and alter; Liu and Tarjan, 2019).
    Path lengths halve, the edge count never grows, and at convergence each component is a star.
    """
    path = f"{scratch_folder(edges.sparkSession, 'links')}/rows"
    observation = Observation()
    with scratch_scope():
        parents = SideTable.store(
            edges.groupBy("node").agg(F.min("other").alias("parent")), "parents"
        )
        with_parent = parents.attach_to(edges, ["node"])
        with_both_parents = parents.renamed(node="other", parent="beyond").attach_to(
            with_parent, ["other"], "left"
        )
        new_edges = (
            with_both_parents.selectExpr(
                "IF(other = parent, node, parent) AS one_end",
                "nvl(beyond, other) AS other_end",
                "other != parent OR beyond IS NOT NULL AS moved",
            )
            .filter("one_end != other_end")
            .selectExpr(
                "greatest(one_end, other_end) AS node",
                "least(one_end, other_end) AS other",
                "moved",
            )
            .groupBy("node", "other")
            .agg(F.max("moved").alias("moved"))
        )
        stored_df = write_table(
            new_edges.observe(observation, count_if("moved").alias("moved")).drop(
                "moved"
            ),
            path,
        )
    return stored_df, observation.get["moved"] > 0
