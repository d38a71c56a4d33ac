"""Graph analysis of fraud: clients linked by shared documents, and cards linked by the terminals they use."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.analytics.measures import filter_confirmed_fraud
from tillguard.operators.graphs import (
    connected_components,
    degrees,
    personalised_pagerank,
    two_core,
)
from tillguard.operators.keys import lookup_join, union_all
from tillguard.scratch import materialize, materialize_with_metrics

# Entered when a client gives no phone number, so it must not link clients.
PLACEHOLDER_PHONE = "+7 000 000-00-00"
# Maximum size of a ring that is searched within a single task.
MAX_SMALL_RING_SIZE = 100_000
EDGES_PER_BFS_BATCH = 200_000
FRONTIERS_PER_TABLE = 32


def find_identity_rings(clients: DataFrame) -> DataFrame:
    """Group clients who share a passport or phone into connected components, with ``ring_id`` and ``ring_size``."""
    documents_df = _client_document_edges(clients)
    # Linking each holder to the document's minimum client_id connects them all without generating every pair.
    holders_df = documents_df.groupBy("document").agg(
        F.min("client_id").alias("neighbour"), F.count("*").alias("holders")
    )
    edges_df = lookup_join(
        documents_df, holders_df.where("holders > 1"), "document"
    ).selectExpr("client_id AS node", "neighbour")
    members_df = connected_components(materialize(edges_df, "ties")).toDF(
        "client_id", "ring_id"
    )
    ring_sizes_df = members_df.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return lookup_join(members_df, ring_sizes_df, "ring_id").select(
        "client_id", "ring_id", "ring_size"
    )


def compute_blacklist_distances(
    clients: DataFrame,
    blacklist: DataFrame,
    max_small_ring_size: int = MAX_SMALL_RING_SIZE,
) -> DataFrame:
    """Compute the ``hops`` over shared documents from each client to the nearest blacklisted one, ``nearest_listed``.

    A join-based breadth-first search (BFS) takes one Spark job per hop, so rings are found first, in a logarithmic
    number of steps. Small rings are then searched in batches within tasks, and only large rings use joins.
    """
    clients = materialize(
        clients.select("client_id", "passport_num", "phone"), "clients"
    )
    passports_df = blacklist.selectExpr("passport AS passport_num").distinct()
    blacklisted_df = lookup_join(
        clients, passports_df, "passport_num", "left_semi"
    ).selectExpr("client_id", "true AS listed")
    members_df = (
        find_identity_rings(clients)
        .join(blacklisted_df, "client_id", "left")
        .fillna({"listed": False})
    )
    is_small = F.col("ring_size") <= max_small_ring_size
    count_exprs = {"small": F.count_if(is_small), "large": F.count_if(~is_small)}
    edges_df, edge_counts = materialize_with_metrics(
        _client_document_edges(clients).join(members_df, "client_id"),
        "holdings",
        **count_exprs,
    )
    distances_df = blacklisted_df.selectExpr(
        "client_id", "0 AS hops", "client_id AS nearest_listed"
    )
    distances_df = distances_df.union(
        _bfs_in_tasks(edges_df.where(is_small), edge_counts["small"])
    )
    if edge_counts["large"]:
        distances_df = distances_df.union(_bfs_with_joins(edges_df.where(~is_small)))
    return distances_df


def propagate_risk(
    transactions: DataFrame,
    reviews: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute a ``score`` for every card and terminal by personalised PageRank, seeded by cards with confirmed fraud."""
    seeds_df = (
        _card_terminal_edges(filter_confirmed_fraud(transactions, reviews))
        .select("node")
        .distinct()
    )
    return personalised_pagerank(
        _card_terminal_edges(transactions), seeds_df, iterations, damping
    ).select(*_node_columns(), "score")


def find_fraud_core(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the 2-core of the confirmed-fraud graph: cards and terminals linked to at least two others in the core."""
    edges_df = materialize(
        _card_terminal_edges(filter_confirmed_fraud(transactions, reviews)),
        "fraud-links",
    )
    core_df = (
        degrees(two_core(edges_df))
        .toDF("node", "core_links")
        .join(degrees(edges_df).toDF("node", "all_links"), "node")
    )
    return core_df.select(*_node_columns(), "core_links", "all_links")


def _client_document_edges(clients: DataFrame) -> DataFrame:
    """Unpivot each client's passport and phone into ``document`` values, prefixed by type to avoid collisions."""
    phone = F.nullif(F.col("phone"), F.lit(PLACEHOLDER_PHONE)).alias("phone")
    unpivoted_df = clients.select("client_id", "passport_num", phone).unpivot(
        "client_id", None, "kind", "value"
    )
    return unpivoted_df.where("value != ''").selectExpr(
        "client_id", "kind || ':' || value AS document"
    )


def _card_terminal_edges(transactions: DataFrame) -> DataFrame:
    """Return one edge per distinct card-terminal pair."""
    pairs_df = (
        transactions.where("card_num IS NOT NULL AND terminal IS NOT NULL")
        .select("card_num", "terminal")
        .distinct()
    )
    return pairs_df.selectExpr(
        "'card:' || card_num AS node", "'terminal:' || terminal AS neighbour"
    )


def _node_columns() -> list[Column]:
    type_and_id = F.split("node", ":", limit=2)
    return [type_and_id[0].alias("node_type"), type_and_id[1].alias("node_id")]


def _bfs_in_tasks(edges: DataFrame, num_edges: int) -> DataFrame:
    """Compute distances for non-blacklisted clients with one in-memory BFS per batch of complete rings."""

    def run_bfs(batch_pdf: pd.DataFrame) -> pd.DataFrame:
        clients_by_doc = defaultdict(list)
        docs_by_client = defaultdict(list)
        for client, doc in zip(batch_pdf["client_id"], batch_pdf["document"]):
            clients_by_doc[doc].append(client)
            docs_by_client[client].append(doc)
        # The queue stays sorted by (hops, source), so the first visit is from the nearest source, lowest ID on ties.
        queue = [
            (client, 0, client)
            for client in sorted(set(batch_pdf["client_id"][batch_pdf["listed"]]))
        ]
        visited = {client for client, _, _ in queue}
        for client, hops, source in queue:
            neighbours = {
                neighbour
                for doc in docs_by_client[client]
                for neighbour in clients_by_doc.pop(doc, ())
            } - visited
            visited |= neighbours
            queue.extend((neighbour, hops + 1, source) for neighbour in neighbours)
        return pd.DataFrame(queue)

    suspect_edges_df = edges.join(
        edges.where("listed").select("ring_id"), "ring_id", "left_semi"
    )
    num_batches = max(
        num_edges // EDGES_PER_BFS_BATCH,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    batched_df = suspect_edges_df.withColumn(
        "batch", F.pmod(F.xxhash64("ring_id"), F.lit(num_batches))
    )
    distances_df = batched_df.groupBy("batch").applyInPandas(
        run_bfs, "client_id string, hops int, nearest_listed string"
    )
    return distances_df.where("hops > 0")


def _bfs_with_joins(edges: DataFrame) -> DataFrame:
    """Compute distances for non-blacklisted clients with a join-based BFS, advancing all rings one hop at a time.

    Only each hop's frontier is materialized. No visited set is needed, because a frontier's neighbours can only be
    in the previous, current or next frontier.
    """
    seeds_df = (
        edges.where("listed")
        .selectExpr("client_id", "0 AS hops", "client_id AS nearest_listed")
        .distinct()
    )
    edges = edges.select("client_id", "document")
    nearest_listed = F.min("nearest_listed").alias("nearest_listed")
    frontier_df = materialize(seeds_df, "frontier")
    prev_frontier_df = frontier_df.limit(0)
    compacted_dfs = [frontier_df.limit(0)]
    pending_dfs = []
    for hops in count(1):
        documents_df = (
            lookup_join(edges, frontier_df, "client_id")
            .groupBy("document")
            .agg(nearest_listed)
        )
        neighbours_df = (
            lookup_join(edges, documents_df, "document")
            .groupBy("client_id")
            .agg(F.lit(hops).alias("hops"), nearest_listed)
        )
        unvisited_df = neighbours_df.join(
            prev_frontier_df.union(frontier_df).select("client_id"),
            "client_id",
            "left_anti",
        )
        prev_frontier_df, (frontier_df, metrics) = (
            frontier_df,
            materialize_with_metrics(unvisited_df, "frontier", size=F.count("*")),
        )
        if not metrics["size"]:
            return union_all(compacted_dfs + pending_dfs)
        pending_dfs.append(frontier_df)
        if len(pending_dfs) == FRONTIERS_PER_TABLE:
            compacted_dfs = [
                *compacted_dfs,
                materialize(union_all(pending_dfs), "frontiers"),
            ]
            pending_dfs = []
