from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_id,
    documents,
    table,
)
from tillguard.llm import ngram_counts, queries
from tillguard.llm.language_model import N_LOG2_BINS, fit_weights, score_documents
from tillguard.llm.ngram_counts import pack_counts, unpack_counts


def tokens_of(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), ""]


def extract_ngrams(text: str | None) -> list[list[tuple]]:
    padded = [None, None, *tokens_of(text)]
    return [
        [tuple(padded[end - size : end]) for size in (1, 2, 3)]
        for end in range(3, len(padded) + 1)
    ]


def reference_score(
    text: str | None, train_texts: list, weights: np.ndarray, vocab_size: int
) -> float:
    counts = Counter(
        ngram
        for train_text in train_texts
        for ngrams in extract_ngrams(train_text)
        for ngram in ngrams
    )
    context_counts = Counter(ngram[:-1] for ngram in counts.elements())
    log_prob = 0.0
    for ngrams in extract_ngrams(text):
        supported_ngrams = [ngram for ngram in ngrams if context_counts[ngram[:-1]]]
        mixture = weights[
            len(supported_ngrams) * N_LOG2_BINS
            + context_counts[supported_ngrams[-1][:-1]].bit_length()
        ]
        probs = [
            1 / (vocab_size + 1),
            *(counts[ngram] / context_counts[ngram[:-1]] for ngram in supported_ngrams),
        ]
        assert mixture[: len(probs)].sum() == pytest.approx(1)
        log_prob += math.log10(mixture[: len(probs)] @ probs)
    return log_prob


def chained_text(seed: int) -> str:
    """Generate text from a second-order Markov chain, where most words are determined by the previous two."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(60):
        words.append(
            (3 * words[-1] + words[-2] ** 2) % 17
            if rng.random() < 0.8
            else rng.randrange(25)
        )
    return " ".join(f"W{word}" for word in words)


def test_query_counts_and_base_scores_match_reference(spark, corpus, texts):
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for token in tokens_of(text)
    )
    actual = index_by_id(queries.language_model_scores(spark, corpus))
    total = counts.total()
    assert len(actual) == len(texts)
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        assert tuple(actual[doc_id].values())[1:6] == (
            held_out[doc_id],
            len(tokens),
            n_in_vocab,
            total,
            pytest.approx(base_score),
        )
        assert -math.inf < actual[doc_id]["score"] < 0
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in actual.values()
            if row["held_out"]
        )
        > 0
    )


def test_multi_block_scores_match_reference_and_beat_unigram_baseline(spark):
    texts = [*map(chained_text, range(120)), *EDGE_CASE_TEXTS]
    fold = F.col("doc_id") % 4
    result = score_documents(
        documents(spark, texts), held_out=fold == 0, tuning=fold == 1, block_tokens=500
    )
    actual = index_by_id(result.scores)
    train_by_id = {doc_id: text for doc_id, text in enumerate(texts) if doc_id % 4}
    assert result.size.types == len(
        {token for text in train_by_id.values() for token in tokens_of(text)}
    )
    for doc_id in (*range(6), *range(120, len(texts))):
        leave_one_out_texts = [
            text for train_id, text in train_by_id.items() if train_id != doc_id
        ]
        for column, train_texts in (
            ("score", train_by_id.values()),
            ("unseen_score", leave_one_out_texts),
        ):
            expected = reference_score(
                texts[doc_id], train_texts, result.weights, result.size.types
            )
            assert actual[doc_id][column] == pytest.approx(expected)
    held_out_rows = [actual[doc_id] for doc_id in range(0, 120, 4)]
    assert sum(row["score"] for row in held_out_rows) > 0.6 * sum(
        row["base_score"] for row in held_out_rows
    )


def test_relays_limit_fan_in_and_fan_out_without_changing_scores(spark, monkeypatch):
    docs = documents(spark, [*map(chained_text, range(40)), None, ""])
    fold = F.col("doc_id") % 4
    direct = score_documents(docs, fold == 0, fold == 1, order=2, block_tokens=50)
    build_requests = ngram_counts._questions
    build_responses = ngram_counts._answer

    def build_requests_with_limit(*args) -> pa.RecordBatch:
        if len(requests := build_requests(*args)) > 5:
            raise ValueError(f"a block or relay wrote to {len(requests)} ranges")
        return requests

    def build_responses_with_limit(requests: pa.Table) -> pa.Table:
        if len(requests) > 5:
            raise ValueError(f"{len(requests)} questions met in one group")
        return build_responses(requests)

    monkeypatch.setattr(ngram_counts, "FAN_IN", 5)
    monkeypatch.setattr(ngram_counts, "_questions", build_requests_with_limit)
    monkeypatch.setattr(ngram_counts, "_answer", build_responses_with_limit)
    relayed = score_documents(docs, fold == 0, fold == 1, order=2, block_tokens=50)
    assert relayed.size == direct.size and index_by_id(relayed.scores) == index_by_id(
        direct.scores
    )


def test_expectation_maximisation_recovers_known_mixture():
    components = np.array([[1 / 3, 1 / 3, 1 / 3], [0.9, 0.1, 0], [0, 0.2, 0.8]])
    true_weights = np.array([0.2, 0.3, 0.5])
    bucket = 2 * N_LOG2_BINS + 5
    weights = fit_weights(
        np.full(3, bucket), components, 1e7 * true_weights @ components, order=2
    )
    assert weights[bucket] == pytest.approx(true_weights, abs=0.01)
    assert weights[N_LOG2_BINS + 5].tolist() == [0.5, 0.5, 0]


@pytest.mark.parametrize("held_out, tokens", [(True, 0), (None, 7)])
def test_handles_null_keys_duplicates_and_empty_training_set(spark, held_out, tokens):
    docs = table(
        spark,
        [(None, "a b", 1), (1, None, 1), (None, "a b", 1)],
        "doc_id long, text string, role int",
    )
    rows = score_documents(
        docs, F.lit(held_out).cast("boolean"), F.col("role") == 1, order=2
    ).scores.collect()
    assert sorted(row.n_tokens for row in rows) == [1, 3, 3] and {
        row.train_tokens for row in rows
    } == {tokens}
    assert all(
        (row.score == 0) == bool(held_out) and math.isfinite(row.perplexity)
        for row in rows
    )


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**62)), min_size=1))
def test_pack_counts_round_trips(counts):
    packed = pack_counts(np.array(counts), np.array([0, len(counts) // 2, len(counts)]))
    assert unpack_counts(pa.chunked_array([packed])).tolist() == counts
