"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay-code fuzzy keys.

Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as one document.
Distinct fingerprints are bucketed by the keys from :mod:`tillguard.llm.golay` and compared within each bucket.
Collected buckets are bounded in size: oversized ones are rebucketed under keys shared by at most 65 fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.llm.golay import TOLERATED_BITS, GolayCode
from tillguard.llm.tasks import column, sanitize_text, with_computed_columns
from tillguard.operators.graphs import connected_components
from tillguard.operators.keys import first_per_key, lookup_join
from tillguard.scratch import materialize

SEED = 42
HASH_BATCH_SIZE = 1 << 15
EDGE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate detection.

    Attributes:
        max_distance: the maximum Hamming distance between matching fingerprints, from 0 to 2.
        crowded_bucket: buckets larger than this are rebucketed with finer keys. Does not affect the results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    crowded_bucket: int = 64

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= TOLERATED_BITS:
            raise ValueError(
                f"shingles need a word, and the distance must be 0 to {TOLERATED_BITS} bits"
            )


DEFAULT_SETTINGS = SimHashSettings()


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bitwise majority of the lowercased shingles' hashes, including repeats.

    A text shorter than ``shingle_words`` is treated as one shingle, and a text with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def with_fingerprints(
    df: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column of type long, computed over each full text."""
    return with_computed_columns(
        df,
        [sanitize_text(text)],
        "fingerprint long",
        lambda content: (fingerprint(content, shingle_words),),
    )


def near_duplicate_groups(
    df: DataFrame,
    settings: SimHashSettings = DEFAULT_SETTINGS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id`` (the minimum key in its connected component).

    Texts with no words share fingerprint zero and are matched like any others. Rows with a null key are matched
    too, but never supply the component ID; a component with only null keys has a null ID.
    """
    members_df = df.select(column(key).alias("member"), column(text).alias("text"))
    fingerprints_df, representatives_df = _group_near_duplicates(members_df, settings)
    return lookup_join(fingerprints_df, representatives_df, "fingerprint").select(
        F.col("member").alias(key), "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    df: DataFrame,
    settings: SimHashSettings = DEFAULT_SETTINGS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group, choosing the minimum key (nulls last), even with duplicate keys or rows."""
    row_id = _row_identity(key, text)
    _, representatives_df = _group_near_duplicates(
        df.select(row_id.alias("member"), column(text).alias("text")), settings
    )
    # The join key is unique on both sides, and serializing it to a string lets the join reuse the dedup shuffle.
    keyed_df = df.select(F.to_json(row_id).alias("name"), F.struct("*").alias("row"))
    retained_keys_df = representatives_df.filter("leader = least").select(
        F.to_json("leader").alias("name")
    )
    return (
        first_per_key(keyed_df, ["name"], ["name"])
        .join(retained_keys_df, "name", "left_semi")
        .select("row.*")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build (``node``, ``neighbour``) edges between distinct fingerprints.

    The edges have the same connected components as the graph of all pairs within ``settings.max_distance``.
    """
    keyed_df = materialize(
        _explode_bucket_keys(fingerprints, GolayCode().keys), "fuzzy-keys"
    )
    shared_keys_df = materialize(
        keyed_df.groupBy("key").count().filter("count > 1"), "shared-keys"
    )
    candidates_df = lookup_join(keyed_df, shared_keys_df, "key").select(
        "key", "fingerprint", "count"
    )
    candidates_df = materialize(candidates_df, "sharing-fingerprints")
    is_oversized = F.col("count") > settings.crowded_bucket
    rekeyed_df = _explode_bucket_keys(
        candidates_df.filter(is_oversized).select("fingerprint").distinct(),
        _one_bit_neighbours,
    )
    buckets_df = _candidate_buckets(candidates_df.filter(~is_oversized)).union(
        _candidate_buckets(rekeyed_df)
    )
    max_distance = settings.max_distance

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _build_spanning_forests(
            pairs
            for batch in batches
            for pairs in _find_close_pairs(batch["members"], max_distance)
        )

    def prune_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _build_spanning_forests(
            np.stack([col.to_numpy() for col in batch.columns]) for batch in batches
        )

    # Several buckets can emit the same edge. A task reading the materialized edges sees many buckets, so prune again.
    edges_df = materialize(
        buckets_df.mapInArrow(verify_candidates, "node long, neighbour long"),
        "verified-links",
    )
    return materialize(edges_df.mapInArrow(prune_edges, edges_df.schema), "links")


def _group_near_duplicates(
    members_df: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return a DataFrame of each ``member``'s fingerprint and a DataFrame of representatives.

    The second maps each fingerprint to its minimum member (``least``) and its group's minimum member (``leader``).
    """
    fingerprints_df = with_fingerprints(members_df, settings.shingle_words).select(
        "member", "fingerprint"
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("member").alias("least")),
        "classes",
    )
    components_df = connected_components(
        build_fingerprint_edges(distinct_df.select("fingerprint"), settings)
    )
    connected_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint"
    )
    component_min_df = connected_df.groupBy("component").agg(
        F.min("least").alias("leader")
    )
    representatives_df = materialize(
        lookup_join(connected_df, component_min_df, "component").select(
            "fingerprint", "leader"
        ),
        "leaders",
    )
    return fingerprints_df, distinct_df.join(
        representatives_df, "fingerprint", "left"
    ).withColumn("leader", F.coalesce("leader", "least"))


def _row_identity(key: str, text: str) -> Column:
    """Build a non-null row ID that sorts by key (nulls last) and distinguishes different texts with the same key."""
    fields = {
        "keyless": column(key).isNull(),
        "key": column(key),
        "content": F.xxhash64(column(text)),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _explode_bucket_keys(
    fingerprints: DataFrame, key_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return one row per fingerprint and distinct bucket ``key``."""

    def compute_keys(values: pa.Array) -> pa.Array:
        matrix = key_fn(values.to_numpy())
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.int64())
        )

    bucket_keys = F.arrow_udf(compute_keys, "array<long>")("fingerprint")
    return fingerprints.select(
        "fingerprint", F.explode(F.array_distinct(bucket_keys)).alias("key")
    )


def _one_bit_neighbours(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint and its 64 one-bit neighbours as bucket keys.

    Two fingerprints share a key if and only if their Hamming distance is at most 2.
    """
    bit_masks = np.array([0, *(1 << bit for bit in range(64))], np.uint64).view(
        np.int64
    )
    return fingerprints[:, None] ^ bit_masks


def _candidate_buckets(keyed_df: DataFrame) -> DataFrame:
    buckets_df = keyed_df.groupBy("key").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return buckets_df.filter("size(members) > 1").select("members")


def _find_close_pairs(buckets: pa.ListArray, max_distance: int) -> Iterator[np.ndarray]:
    """Self-join each bucket, one offset at a time, and yield the pairs within Hamming distance ``max_distance``."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    positions = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        positions = positions[positions + offset < bucket_ends[positions]]
        pairs = np.stack([members[positions], members[positions + offset]])
        yield pairs[
            :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        ]


def _build_spanning_forests(
    edge_batches: Iterator[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Reduce each bounded batch of a task's edges to at most one edge per node, preserving connectivity."""
    buffer, n_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        n_edges += edges.shape[1]
        if n_edges >= EDGE_BATCH_SIZE:
            yield _build_star_edges(np.concatenate(buffer, axis=1))
            buffer, n_edges = [], 0
    if n_edges:
        yield _build_star_edges(np.concatenate(buffer, axis=1))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "neighbour": nodes[roots][is_leaf]})
