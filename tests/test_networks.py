"""Compare the graph algorithms with pure Python references on graphs with hubs, long chains and dangling paths."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.comparison import run_sql
from tests.samples import count_rows, make_client, make_dataframe
from tillguard import schemas
from tillguard.analytics.networks import PLACEHOLDER_PHONE, compute_blacklist_distances
from tillguard.operators import graphs
from tillguard.queries import networks
from tillguard.queries.inputs_sql import CONFIRMED_IDS


def make_edges_df(spark, edges):
    return spark.createDataFrame(sorted(edges), "node string, neighbour string")


def reference_two_core(edges: set) -> set:
    while True:
        degree = Counter(node for edge in edges for node in edge)
        remaining_edges = {
            edge for edge in edges if min(degree[node] for node in edge) > 1
        }
        if remaining_edges == edges:
            return remaining_edges
        edges = remaining_edges


def test_connected_components_on_shuffled_chain_hub_and_random_graph(spark):
    rng = random.Random(1)
    edges = set(pairwise(rng.sample([f"chain{n}" for n in range(400)], 400))) | {
        ("hub", f"a{n}") for n in range(200)
    }
    edges |= {
        (str(rng.randrange(150)), str(rng.randrange(150))) for _ in range(110)
    } | {("loop", "loop")}
    components: dict[str, frozenset] = {}
    for src, dst in (edge for edge in edges if edge[0] != edge[1]):
        merged = frozenset(
            {src, dst, *components.get(src, ()), *components.get(dst, ())}
        )
        components |= dict.fromkeys(merged, merged)
    assert count_rows(graphs.connected_components(make_edges_df(spark, edges))) == {
        (node, min(component)): 1 for node, component in components.items()
    }


def test_two_core_keeps_cycles_and_bridges_and_prunes_long_tails_quickly(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "PLAIN_PEELS", 2)
    edges = (
        set(pairwise("abca"))
        | set(pairwise("xyzx"))
        | set(pairwise("amnx"))
        | set(pairwise("0123456"))
    )
    edges |= set(pairwise(["m", *(f"tail{n}" for n in range(60))])) | set(
        pairwise(["tail9", *"pqrstu"])
    )
    assert count_rows(graphs.two_core(make_edges_df(spark, edges))) == Counter(
        reference_two_core(edges)
    )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_fraud_core(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    frauds = run_sql(
        data_dir,
        f"SELECT card_num, terminal FROM card_transactions WHERE transaction_id IN ({CONFIRMED_IDS})",
    )
    fraud_edges = {
        (("card", row["card_num"]), ("terminal", row["terminal"]))
        for row in frauds.drop_null().to_pylist()
    }
    core_degrees, total_degrees = (
        Counter(node for edge in edges for node in edge)
        for edges in (reference_two_core(fraud_edges), fraud_edges)
    )
    assert core_degrees and count_rows(networks.fraud_core(spark, data_dir)) == {
        (*node, degree, total_degrees[node]): 1 for node, degree in core_degrees.items()
    }


@pytest.mark.parametrize(
    "small_ring", [10_000, 4], ids=["in tasks", "large rings by joins"]
)
def test_blacklist_distances_match_reference_shortest_paths(spark, small_ring):
    rng = random.Random(5)
    identifiers = [None, "", PLACEHOLDER_PHONE, *map(str, range(60))]
    client_identifiers = {
        f"C{n}": (
            rng.choice(identifiers[:2] + identifiers[3:]),
            rng.choice(identifiers),
        )
        for n in range(90)
    }
    blacklisted = ["", "1", "2", "3", "4", "5"]

    def shares_identifier(src: str, dst: str) -> bool:
        return any(
            left == right and left not in identifiers[:3]
            for left, right in zip(client_identifiers[src], client_identifiers[dst])
        )

    nearest = {
        client_id: (0, client_id)
        for client_id, (passport, _) in client_identifiers.items()
        if passport in blacklisted
    }
    for _ in range(30):
        for client_id in client_identifiers:
            paths = [
                (hops + (other_id != client_id), origin)
                for other_id, (hops, origin) in nearest.items()
                if shares_identifier(client_id, other_id)
            ]
            if paths:
                nearest[client_id] = min(paths)

    clients_df = make_dataframe(
        spark,
        schemas.DIM_CLIENTS,
        [
            make_client(client_id, passport, phone=phone)
            for client_id, (passport, phone) in client_identifiers.items()
        ],
    )
    blacklist_df = make_dataframe(
        spark,
        schemas.STG_BLACKLIST,
        [(passport,) for passport in [*blacklisted, "1", None]],
    )
    assert max(nearest.values())[0] > 3
    assert count_rows(
        compute_blacklist_distances(clients_df, blacklist_df, small_ring)
    ) == {(client_id, *path): 1 for client_id, path in nearest.items()}


@pytest.mark.parametrize("small_ring", [10_000, 4], ids=["in tasks", "by joins"])
def test_blacklist_distances_on_chain_ending_in_hub(spark, monkeypatch, small_ring):
    monkeypatch.setattr("tillguard.analytics.networks.FRONTIERS_PER_TABLE", 3)
    chain = [
        make_client(f"chain{n}", f"P{n // 2}", phone=f"+{(n + 1) // 2}")
        for n in range(10)
    ]
    hub = [make_client(f"hub{n}", None, phone="+5") for n in range(2000)]
    blacklist_df = make_dataframe(spark, schemas.STG_BLACKLIST, [("P0",)])
    distances_df = compute_blacklist_distances(
        make_dataframe(spark, schemas.DIM_CLIENTS, chain + hub),
        blacklist_df,
        small_ring,
    )
    assert count_rows(distances_df.filter("hops > 0"), "hops", "nearest_listed") == {
        (hops, "chain1"): 2000 if hops == 9 else 1 for hops in range(1, 10)
    }
