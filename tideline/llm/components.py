"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tideline.llm.frames import Batches, Workspace, coalesce_batches, salted_join

LINKS_PER_BLOCK = 1 << 20


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(node, label)`` component assignments for a table of ``(node, other)`` edges.

    The label is the smallest node in the component, which has no row of its own. Each block of
    edges is first contracted locally, so the iterations only merge components that span blocks.
    The iteration count is logarithmic in component size, and each step's result is materialized.
    """
    input_edges = workspace.store(input_edges.select("node", "other"))
    blocks_df = input_edges.coalesce(input_edges.count() // LINKS_PER_BLOCK + 1)
    edges = workspace.store(
        blocks_df.mapInArrow(_contract_edges, "node long, label long")
    )
    while not _is_star_forest(edges):
        edges = workspace.store(_large_star(edges))
        edges = workspace.store(_small_star(edges))
    return edges


def _contract_edges(batches: Batches) -> Batches:
    """Replace each block of edges with a star forest that has the same connected components."""
    for edges in coalesce_batches(batches, 16 * LINKS_PER_BLOCK):
        nodes, endpoints = np.unique(np.stack(edges.columns), return_inverse=True)
        root = np.arange(len(nodes))
        while (
            endpoints := root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
        ).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
        stars = pa.record_batch({"node": nodes, "label": nodes[root]})
        yield stars.filter(nodes != nodes[root])


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("label").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    smallest_df = _smallest_neighbours(edges).toDF("label", "smallest")
    joined_df = salted_join(edges, smallest_df, "label", "left")
    return joined_df.select(
        "node", coalesce("smallest", "label").alias("label")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = when(col("label") == col("smallest"), col("node")).otherwise(
        col("label")
    )
    joined_df = salted_join(edges, _smallest_neighbours(edges), "node")
    return joined_df.select(
        source_node.alias("node"), col("smallest").alias("label")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every labelled node appears in exactly one edge."""
    endpoints_df = edges.select(
        posexplode(array("node", "label")).alias("is_label", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("edges"), F.min("is_label").alias("root")
    )
    return degrees_df.where("edges > 1 AND root = 0").count() == 0
