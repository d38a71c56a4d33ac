"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution with the maximum-likelihood estimate of each order. The
weights depend on a *bucket*: the length of the longest observed context, and the log2 bin of its count.
Expectation-maximisation fits each bucket's weights on leave-one-out counts: every tuning document is removed from
the counts in turn, and its tokens are predicted from the remaining counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillguard.llm.ngram_counts import (
    COUNTED,
    TUNING,
    UNSEEN,
    TokenBlock,
    NgramCountBatch,
    compute_corpus_counts,
    iter_count_batches,
    pack_blocks,
)
from tillguard.llm.tasks import column, sanitize_text
from tillguard.operators.keys import union_all
from tillguard.scratch import materialize
from tillguard.session import with_setting

MAX_ORDER = 4
N_LOG2_BINS = 64
EM_ITERATIONS = 500
EM_TOLERANCE = 1e-5

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class CorpusSize:
    """The number of documents, tokens and distinct tokens in the training corpus."""

    documents: int
    tokens: int
    types: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Document ``scores`` and per-bucket mixture ``weights`` (the uniform distribution first, then each order)."""

    scores: DataFrame
    weights: np.ndarray
    size: CorpusSize


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tuning: Column,
    order: int = 3,
    key: str = "doc_id",
    text: str = "text",
    block_tokens: int = 1 << 20,
) -> ScoredCorpus:
    """Train on all documents that are not ``held_out``, and score every document.

    Tokens are the lower-cased words plus one end token; null or empty text has only the end token. Duplicate
    rows are counted each time. Without training documents every token has probability 1, so all scores are 0;
    without tuning documents the weights are equal. N-grams are identified by 64-bit hashes.

    Args:
        held_out: true for documents that are scored but excluded from training; null counts as false.
        tuning: true for training documents that are also used to tune the weights; about 10% is enough.
        block_tokens: approximate number of tokens a task holds in memory at a time. Does not affect results.

    Returns:
        Scores with only the key, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, ``base_score`` (log10 probability under add-one unigrams) and ``score`` (log10 probability
        under the model). ``score`` is inflated for training documents, so filter by ``unseen_score``, which excludes
        the document's own counts, or by the ``perplexity`` derived from it.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be 1 to {MAX_ORDER}")
    spark = docs.sparkSession
    role = F.when(held_out, UNSEEN).when(tuning, TUNING).otherwise(COUNTED)
    input_df = docs.select(
        column(key).alias("key"), role.alias("role"), sanitize_text(text).alias("text")
    )
    blocks_df = materialize(pack_blocks(input_df, block_tokens), "token-blocks")
    is_training = F.col("role") != UNSEEN
    sum_cols = (
        F.lit(1),
        F.col("n_tokens"),
        F.when(is_training, F.size("lengths")),
        F.when(is_training, F.col("n_tokens")),
    )
    n_blocks, total_tokens, train_docs, train_tokens = (
        total or 0 for total in blocks_df.agg(*map(F.sum, sum_cols)).first()
    )
    n_ranges = max(
        total_tokens // block_tokens,
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    # Each step is materialized, so its shuffle files can be deleted immediately instead of accumulating across orders.
    with with_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        lengths = range(1, order + 1)
        count_dfs = [
            materialize(
                compute_corpus_counts(blocks_df, n_blocks, length, n_ranges), "totals"
            )
            for length in lengths
        ]
        size = CorpusSize(
            train_docs,
            train_tokens,
            count_dfs[0].agg(F.sum("n_distinct")).first()[0] or 0,
        )
        weights = fit_weights(
            *_held_out_counts(blocks_df, union_all(count_dfs), size, order), order
        )
    scores_df = _score_blocks(
        blocks_df, union_all(count_dfs), size, weights
    ).withColumnRenamed("key", key)
    return ScoredCorpus(scores_df, weights, size)


def estimate_probabilities(
    batch: NgramCountBatch, size: CorpusSize
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under the uniform distribution and under each order.

    Every word is followed by a token, so a context's count equals that of the n-gram ending one token earlier.
    """
    block, _, counts = batch
    context_counts = [np.broadcast_to(size.tokens, counts[0].shape)]
    context_counts += [block.previous(count, size.documents) for count in counts[:-1]]
    buckets = np.zeros(len(block.tokens), np.int64)
    probabilities = [np.broadcast_to(1 / (size.types + 1), buckets.shape)]
    for length, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        np.copyto(
            buckets,
            length * N_LOG2_BINS + np.frexp(context_count)[1],
            where=context_count > 0,
        )
        probabilities.append(count / np.maximum(context_count, 1))
    return buckets, probabilities


def estimate_leave_one_out(
    batch: NgramCountBatch, size: CorpusSize
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Like :func:`estimate_probabilities`, but first subtract each training document's own n-grams from the counts."""
    lengths = batch.block.lengths
    remaining_counts = []
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    for ngram, count in zip(batch.ngrams, batch.counts):
        _, pair_indices, pair_counts = np.unique(
            doc_indices << 32 | ngram, return_inverse=True, return_counts=True
        )
        remaining_counts.append(count - pair_counts[pair_indices])
    remaining_size = CorpusSize(
        size.documents - 1, size.tokens - lengths[doc_indices], size.types
    )
    return estimate_probabilities(
        batch._replace(counts=remaining_counts), remaining_size
    )


def fit_weights(
    buckets: np.ndarray, probabilities: np.ndarray, counts: np.ndarray, order: int
) -> np.ndarray:
    """Fit mixture weights by EM to maximise held-out likelihood; an event is a bucket and one probability per component.

    Each active component gets a pseudocount of one, so that no bucket assigns a token zero probability.
    """
    active_mask = (
        np.arange(order + 1)
        <= (np.arange((order + 1) * N_LOG2_BINS) // N_LOG2_BINS)[:, None]
    )
    weights = active_mask / active_mask.sum(axis=1, keepdims=True)
    for _ in range(EM_ITERATIONS):
        responsibilities = weights.T[:, buckets] * probabilities
        responsibilities *= counts / responsibilities.sum(axis=0)
        soft_counts = active_mask + np.stack(
            [np.bincount(buckets, r, len(weights)) for r in responsibilities], axis=1
        )
        weights, prev_weights = (
            soft_counts / soft_counts.sum(axis=1, keepdims=True),
            weights,
        )
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights


def _held_out_counts(
    blocks_df: DataFrame, counts_df: DataFrame, size: CorpusSize, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count all tuning tokens by bucket and log2 bin of each estimate. The number of histogram cells is bounded."""

    def compute_cell_ids(batch: NgramCountBatch) -> np.ndarray:
        cells, probabilities = estimate_leave_one_out(batch, size)
        for probability in probabilities[1:]:
            cells = cells * N_LOG2_BINS + np.rint(
                -np.log2(np.maximum(probability, 2.0 ** (1 - N_LOG2_BINS)))
            ).astype(np.int64)
        return cells

    def build_histogram(row: pa.Table, block_counts: pa.Table) -> pa.Table:
        cells = np.concatenate(
            list(
                map(
                    compute_cell_ids,
                    iter_count_batches(TokenBlock.unpack(row), block_counts, order),
                )
            )
        )
        return pa.table(list(np.unique(cells, return_counts=True)), ["cell", "events"])

    is_tuning = F.col("role") == TUNING
    histograms_df = _cogroup_by_block(
        blocks_df.filter(is_tuning),
        counts_df.filter(is_tuning),
        build_histogram,
        "cell long, events long",
    )
    table = (
        histograms_df.groupBy("cell")
        .agg(F.sum("events").alias("events"))
        .toArrow()
        .sort_by("cell")
    )
    cells = table["cell"].to_numpy()
    log2_bins = [
        cells // N_LOG2_BINS**power % N_LOG2_BINS for power in reversed(range(order))
    ]
    probabilities = [
        np.full(len(cells), 1 / (size.types + 1)),
        *(0.5**log2_bin for log2_bin in log2_bins),
    ]
    return (
        cells // N_LOG2_BINS**order,
        np.stack(probabilities),
        table["events"].to_numpy(),
    )


def _score_blocks(
    blocks_df: DataFrame, counts_df: DataFrame, size: CorpusSize, weights: np.ndarray
) -> DataFrame:
    def compute_log_probs(
        buckets: np.ndarray, probabilities: list[np.ndarray]
    ) -> np.ndarray:
        return np.log10(
            sum(
                weight[buckets] * probability
                for weight, probability in zip(weights.T, probabilities)
            )
        )

    def score_batch(batch: NgramCountBatch, is_held_out: bool) -> pa.Table:
        log_probs = compute_log_probs(*estimate_probabilities(batch, size))
        per_token = {
            "n_known": (batch.counts[0] > 0).astype(np.int64),
            "base_score": np.log10(
                (batch.counts[0] + 1) / (size.tokens + size.types + 1)
            ),
            "score": log_probs,
            "unseen_score": (
                log_probs
                if is_held_out
                else compute_log_probs(*estimate_leave_one_out(batch, size))
            ),
        }
        totals = {
            name: np.add.reduceat(values, batch.block.starts)
            for name, values in per_token.items()
        }
        lengths = batch.block.lengths
        return pa.table(
            {
                "held_out": pa.repeat(is_held_out, len(lengths)),
                "n_tokens": lengths,
                **totals,
            }
        )

    def score_block(row: pa.Table, block_counts: pa.Table) -> pa.Table:
        batches = iter_count_batches(
            TokenBlock.unpack(row), block_counts, weights.shape[1] - 1
        )
        totals = pa.concat_tables(
            score_batch(batch, row["role"][0].as_py() == UNSEEN) for batch in batches
        )
        return totals.combine_chunks().append_column("key", row["keys"][0].values)

    fields = "held_out boolean, n_tokens long, n_known long, base_score double, score double, unseen_score double"
    schema = StructType.fromDDL(fields).add(
        "key", blocks_df.schema["keys"].dataType.elementType
    )
    return _cogroup_by_block(blocks_df, counts_df, score_block, schema).selectExpr(
        "key",
        "held_out",
        "n_tokens",
        "n_known",
        f"{size.tokens}L AS train_tokens",
        "base_score",
        "score",
        "unseen_score",
        "pow(10, -unseen_score / n_tokens) AS perplexity",
    )


def _cogroup_by_block(
    blocks_df: DataFrame, counts_df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Cogroup each block with the corpus counts of its n-grams and apply ``func``."""
    totals_df = counts_df.select("block", "length", "key_range", "totals")
    return (
        blocks_df.groupBy("block")
        .cogroup(totals_df.groupBy("block"))
        .applyInArrow(func, schema)
    )
