from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    ascii_lower,
    index_by_id,
    generate_random_text,
    table,
    write_corpus,
)
from tillguard.llm import queries, simhash
from tillguard.llm.golay import GolayCode
from tillguard.llm.simhash import SimHashSettings
from tillguard.session import with_setting


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def test_query_matches_brute_force_pairwise_comparison(spark, tmp_path, texts):
    texts = [
        *texts,
        *(
            f"{text} {suffix}"
            for text in texts[:60]
            for suffix in ("End.", "Read more here.")
        ),
    ]
    corpus = write_corpus(tmp_path, texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    doc_ids = range(len(texts))
    similar_pairs = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_components(doc_ids, similar_pairs)
    actual = {
        key: tuple(row.values())[1:]
        for key, row in index_by_id(queries.simhash_groups(spark, corpus)).items()
    }
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in doc_ids
    }
    assert len(set(component_ids.values())) < len(set(fingerprints)) < len(texts)


def test_long_text_is_fingerprinted_without_truncation():
    text = generate_random_text(70_000, 1, vocabulary=3)
    assert simhash.fingerprint(text) % 2**64 == reference_fingerprint(text)


def test_golay_code_corrects_three_errors_and_returns_one_or_six_indices():
    code = GolayCode()
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(4)
            for bits in combinations(range(23), weight)
        ]
    )
    assert set(code.decode(errors)) == {0} and set(
        code.decode(errors ^ (2**23 - 1))
    ) == {4095}
    words = np.random.default_rng(1).integers(0, 2**23, 2000)
    neighbours = code.decode(
        words[:, None] ^ np.array([0, *(1 << bit for bit in range(23))])
    )
    assert [set(row) for row in code.nearby_indices(words)] == [
        set(row) for row in neighbours
    ]
    assert {len(set(row)) for row in neighbours} == {1, 6}


def test_fingerprints_within_hamming_distance_two_share_a_key():
    code = GolayCode()
    fingerprints = np.random.default_rng(2).integers(-(2**63), 2**63, 200)
    keys = code.keys(fingerprints)
    for bits in combinations(range(65), 2):
        flipped = fingerprints ^ np.array(
            [sum(1 << bit for bit in bits) % 2**64], np.uint64
        ).view(np.int64)
        assert (
            (keys[:, :, None] == code.keys(flipped)[:, None, :]).any(axis=(1, 2)).all()
        )


@pytest.mark.parametrize("distance, crowded", [(2, 8), (1, 10_000)])
def test_dense_clusters_and_long_chains_match_reference_components(
    spark, distance, crowded
):
    rng = random.Random(3)
    cluster_centre = rng.getrandbits(64)
    chain_node = rng.getrandbits(64)
    fingerprints = {
        cluster_centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(500)
    }
    for _ in range(150):
        chain_node ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 2, 3]))
        )
        fingerprints.add(chain_node)
    signed_df = table(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    edges = simhash.build_fingerprint_edges(
        signed_df, SimHashSettings(max_distance=distance, crowded_bucket=crowded)
    ).collect()
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert reference_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == reference_components(fingerprints, similar_pairs)


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_keys(spark):
    text_a, text_b, text_c, text_d = (
        generate_random_text(3000, seed) for seed in range(4)
    )
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a + " more"),
        (None, text_a),
        (9, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(7, None), (6, " "), (8, text_d)]
    docs = table(
        spark,
        [(*row, "kept") for row in rows],
        "doc_id long, text string, fingerprint string",
    )
    actual = simhash.drop_near_duplicates(docs).collect()
    expected = [(5, text_a), (9, text_b), (None, text_c), (6, " "), (8, text_d)]
    assert len(actual) == 5 and set(map(tuple, actual)) == {
        (*row, "kept") for row in expected
    }


def test_texts_are_shuffled_once(spark, small_data):
    deduplicated_df = simhash.drop_near_duplicates(
        queries.read_table(spark, small_data, "documents")
    )
    with with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("FileScan parquet [doc_id")[0].count("Exchange") == 1


def test_rejects_unsupported_max_distance():
    with pytest.raises(ValueError, match="distance"):
        SimHashSettings(max_distance=3)
