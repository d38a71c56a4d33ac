"""Iterative graph algorithms over DataFrames with string node ids.

Neighbours are aggregated and joined, never collected into a list, so a high-degree node costs no more than its edges.
Iterations are checkpointed to the shared scratch directory to truncate query plans and tolerate executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.operators.keys import lookup_join
from tillguard.scratch import materialize, materialize_with_metrics

PLAIN_PEELS = 24
STEPS_PER_CHECKPOINT = 10


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each undirected (``node``, ``neighbour``) edge in both directions."""
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``node``."""
    return symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("degree"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the smallest reachable node id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of iterations is logarithmic in the path length.
    """
    directed_edges = edges.filter("node != neighbour").selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    while True:
        directed_edges, metrics = materialize_with_metrics(
            _small_star(_large_star(directed_edges)), "stars", moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            members = directed_edges.select(
                "node", F.col("neighbour").alias("component")
            )
            return members.union(
                directed_edges.select("neighbour", "neighbour").distinct()
            )


def two_core(edges: DataFrame) -> DataFrame:
    """Return the edges of the 2-core by repeatedly pruning nodes with fewer than two neighbours.

    ``edges`` must be distinct. Pruning leaves is cheap but shortens a dangling path by only one node per
    iteration, so after ``PLAIN_PEELS`` iterations entire dangling paths are removed at once.
    """
    previous_edge_count = None
    for iteration in count():
        nodes_to_prune = (
            degrees(edges).filter("degree = 1").select("node")
            if iteration < PLAIN_PEELS
            else _dangling_path_nodes(edges)
        )
        remaining_edges = lookup_join(
            lookup_join(edges, nodes_to_prune, "node", "left_anti"),
            nodes_to_prune.toDF("neighbour"),
            "neighbour",
            "left_anti",
        )
        edges, metrics = materialize_with_metrics(
            remaining_edges, "core", edges=F.count("*")
        )
        if metrics["edges"] in (previous_edge_count, 0):
            return edges
        previous_edge_count = metrics["edges"]


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Compute the personalised PageRank ``score`` of every ``node`` over a fixed number of iterations.

    Each seed starts with a score of 1. In each iteration, every node distributes ``damping`` times its score
    evenly among its neighbours and each seed gains ``1 - damping``, so the total score is conserved.
    Edges and seeds must be distinct.
    """
    edges = materialize(edges, "edges")
    seeded_nodes = (
        degrees(edges)
        .join(seeds.select("node", F.lit(1.0).alias("base")), "node", "left")
        .fillna({"base": 0.0})
    )
    # Numeric ids shuffle much faster than strings. Materialize them immediately so a task retry cannot change them.
    nodes = materialize(
        seeded_nodes.withColumn("number", F.monotonically_increasing_id()), "nodes"
    )
    senders = nodes.select("node", "number", (damping / F.col("degree")).alias("share"))
    receivers = nodes.selectExpr("node AS neighbour", "number AS receiver")
    weighted_edges = (
        symmetrize_edges(edges)
        .join(senders, "node")
        .join(receivers, "neighbour")
        .select("number", "receiver", "share")
    )
    weighted_edges = materialize(weighted_edges, "arcs")

    scores = nodes.filter("base > 0").selectExpr("number", "base AS score")
    restart_scores = scores.withColumn("score", (1 - damping) * F.col("score"))
    for iteration in range(1, num_iterations + 1):
        contributions = lookup_join(weighted_edges, scores, "number").selectExpr(
            "receiver AS number", "score * share AS score"
        )
        scores = (
            contributions.union(restart_scores)
            .groupBy("number")
            .agg(F.sum("score").alias("score"))
        )
        if iteration % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
    return nodes.join(scores, "number", "left").selectExpr(
        "node", "coalesce(score, 0d) AS score"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest outgoing neighbour, if any. Edges run from larger to smaller ids."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("neighbour")).toDF("neighbour", "least")
    )
    return lookup_join(edges, min_neighbours, "neighbour", "left").selectExpr(
        "node", "coalesce(least, neighbour) AS neighbour", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    rewired_edges = lookup_join(edges, min_neighbours, "node").selectExpr(
        "if(neighbour = least, node, neighbour) AS node",
        "least AS neighbour",
        "moved OR neighbour != least AS moved",
    )
    return rewired_edges.groupBy("node", "neighbour").agg(
        F.bool_or("moved").alias("moved")
    )


def _dangling_path_nodes(edges: DataFrame) -> DataFrame:
    """Return the leaves and all nodes on non-branching paths that end in a leaf."""
    low_degree_nodes = materialize(degrees(edges).filter("degree <= 2"), "thin-nodes")
    induced_edges = edges.join(low_degree_nodes, "node", "left_semi").join(
        low_degree_nodes.selectExpr("node AS neighbour"), "neighbour", "left_semi"
    )
    paths = low_degree_nodes.join(
        connected_components(induced_edges), "node", "left"
    ).withColumn("path", F.coalesce("component", "node"))
    return lookup_join(
        paths, paths.filter("degree = 1").select("path"), "path", "left_semi"
    ).select("node")
