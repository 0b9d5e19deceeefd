"""Centrality in an undirected, weighted graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tideline.operators.skew import (
    HotKeys,
    find_hot_keys,
    replicate_across_salts,
    add_salt,
)
from tideline.storage import cached, materialize


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank ``(node, score)`` from an edge table ``(a, b, weight)``. Scores sum to 1.

    In each iteration, a node distributes its score to its neighbours in proportion to edge weight.
    Scores are materialized every iteration, so losing an executor costs at most one iteration.
    """
    directed_edges = materialize(_symmetrize_edges(edges))
    hot_nodes = find_hot_keys(directed_edges, "node")
    # Shuffle and sort the edges once, so that each iteration shuffles only the scores.
    num_partitions = max(
        len(directed_edges.inputFiles()),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    directed_edges = add_salt(directed_edges, "node", hot_nodes, "lane").repartition(
        num_partitions, "node", "lane"
    )
    with cached(directed_edges.sortWithinPartitions("node", "lane")) as directed_edges:
        # Scores average 1 while iterating, so the node count is only needed to normalize at the end.
        strength = F.sum("weight").alias("strength")
        scores = directed_edges.groupBy("node").agg(lit(1.0).alias("score"), strength)
        for _ in range(iterations):
            scores = materialize(
                _propagate_scores(scores, directed_edges, hot_nodes, damping)
            )
    node_count = scores.agg(count("*")).scalar()
    return scores.select("node", (col("score") / node_count).alias("score"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("a").alias("node"), col("b").alias("neighbour"))
    reverse = struct(col("b").alias("node"), col("a").alias("neighbour"))
    return edges.select(inline(array(forward, reverse)), "weight")


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, hot_nodes: HotKeys, damping: float
) -> DataFrame:
    contributions = scores.select(
        "node", (col("score") / col("strength")).alias("per_weight")
    )
    contributions = replicate_across_salts(contributions, "node", hot_nodes, "lane")
    incoming_score = F.sum(col("per_weight") * col("weight"))
    # A node's incoming and outgoing weights are equal, which avoids a join to get its strength.
    return (
        edges.join(contributions.hint("merge"), ["node", "lane"])
        .groupBy(col("neighbour").alias("node"))
        .agg(
            (1 - damping + damping * incoming_score).alias("score"),
            F.sum("weight").alias("strength"),
        )
    )
