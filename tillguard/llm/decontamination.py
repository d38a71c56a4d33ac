"""Detect and remove benchmark contamination in training documents.

Documents and benchmark items are normalised to lowercase words, so matching ignores case, punctuation and line
breaks. Documents are streamed through a suffix automaton of the items without a shuffle. A benchmark too large for
one automaton is sharded across several. This costs one extra pass over the documents regardless of the shard count:
a Bloom filter of all benchmark n-grams selects candidate texts, and the additional automata scan only those.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.llm.suffix_automaton import SuffixAutomaton
from tillguard.llm.tasks import (
    Shared,
    passthrough_columns,
    sanitize_text,
    rewrite_text_column,
    with_computed_columns,
)
from tillguard.llm.window_screen import WindowBloomFilter
from tillguard.llm.words import PLAIN_WORD, tokenize_words
from tillguard.operators.keys import lookup_join, union_all
from tillguard.scratch import materialize

Span = tuple[int, int]

_RESULT_COLUMNS = {
    "n_words": "long",
    "n_hit": "long",
    "longest_span": "long",
    "item_ids": "array<string>",
    "contaminated": "boolean",
    "spans": "array<struct<start: long, end: long>>",
    "scrubbed": "string",
}


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for contamination detection.

    Attributes:
        window: Number of consecutive words from an item required for a match. Shorter items must match in full.
        coverage_percent: Minimum percentage of matched words for a document to be flagged as contaminated.
        automaton_words: Approximate number of words per automaton. Each word uses about 600 bytes of worker memory.
            Does not affect the results.
    """

    window: int = 13
    coverage_percent: int = 5
    automaton_words: int = 400_000


DEFAULT_THRESHOLDS = ContaminationThresholds()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = DEFAULT_THRESHOLDS,
    text: str = "text",
) -> DataFrame:
    """Add columns describing each full text's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    The output columns are ``n_words``, ``n_hit`` (matched word count), ``longest_span`` (longest run of matched
    words), ``item_ids`` (distinct, sorted as strings), ``contaminated``, ``spans`` (match offsets in code points) and
    ``scrubbed`` (the text with those spans removed, or null if there are no matches).

    Null text has no words and is not contaminated. Items without words never match. Items with a null id can match
    but are omitted from ``item_ids``, and duplicate ids are listed once.
    """
    *extra_automata, last_automaton = _build_automata(benchmark, thresholds)
    df = docs.select(F.struct("*").alias("row"), sanitize_text(text).alias("content"))
    coverage_percent = thresholds.coverage_percent

    def score(
        content: str, found_spans: list[list[int]] | None, found_items: list[str] | None
    ) -> tuple:
        words = tokenize_words(content)
        spans, items = last_automaton.get().search(words)
        spans = merge_spans([*spans, *map(tuple, found_spans or ())])
        if not spans:
            return len(words), 0, 0, [], False, [], None
        sizes = [end - start for start, end in spans]
        word_offsets = [word.span() for word in PLAIN_WORD.finditer(content)]
        char_spans = [
            (word_offsets[start][0], word_offsets[end - 1][1]) for start, end in spans
        ]
        item_ids = sorted(items.union(found_items or ()) - {None})
        contaminated = 100 * sum(sizes) >= coverage_percent * len(words)
        return (
            len(words),
            sum(sizes),
            max(sizes),
            item_ids,
            contaminated,
            char_spans,
            _remove_spans(content, char_spans),
        )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_COLUMNS.items())
    inputs = [F.col(name) for name in ("content", "found_spans", "found_items")]
    scored = with_computed_columns(
        _with_matches(df, extra_automata, benchmark, thresholds.window),
        inputs,
        schema,
        score,
    )
    return scored.select(
        *passthrough_columns(docs, _RESULT_COLUMNS, inside="row"), *_RESULT_COLUMNS
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = DEFAULT_THRESHOLDS,
    text: str = "text",
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest. Rows without matches are unchanged."""

    def drop_contaminated(df: DataFrame) -> DataFrame:
        return find_contamination(df, benchmark, thresholds).filter("NOT contaminated")

    return rewrite_text_column(docs, text, drop_contaminated, "scrubbed")


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[Span] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((start, end))
    return result


def _iter_benchmark_items(
    benchmark: DataFrame,
) -> Iterator[tuple[str | None, list[bytes]]]:
    """Iterate over each item's id and words, fetching one partition at a time to the driver."""
    rows = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text")
    ).toLocalIterator()
    return ((item_id, tokenize_words(content)) for item_id, content in rows)


def _build_automata(
    benchmark: DataFrame, thresholds: ContaminationThresholds
) -> Iterator[Shared[SuffixAutomaton]]:
    """Split the items into size-bounded shards and yield a shared automaton for each. Always yields at least one."""
    spark, items, size = benchmark.sparkSession, [], 0
    for item_id, words in _iter_benchmark_items(benchmark):
        if size >= thresholds.automaton_words:
            yield Shared(spark, SuffixAutomaton, items, thresholds.window)
            items, size = [], 0
        items.append((item_id, words))
        size += len(words) + 1
    yield Shared(spark, SuffixAutomaton, items, thresholds.window)


def _with_matches(
    df: DataFrame,
    automata: list[Shared[SuffixAutomaton]],
    benchmark: DataFrame,
    window: int,
) -> DataFrame:
    """Add ``found_spans`` and ``found_items`` from the given automata. Both are null for rows without matches."""
    if not automata:
        column_types = {
            "found_spans": "array<array<long>>",
            "found_items": "array<string>",
        }
        return df.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
        )
    hashed = df.withColumn("digest", F.unhex(F.sha2("content", 256)))
    candidates = _prefilter_candidates(
        hashed,
        WindowBloomFilter.of(
            (words for _, words in _iter_benchmark_items(benchmark)), window
        ),
    )
    matches = union_all(
        [_match_candidates(candidates, automaton) for automaton in automata]
    )
    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("found_spans", "found_items")
    )
    return lookup_join(
        hashed, matches.groupBy("digest").agg(*agg_exprs), "digest", "left"
    )


def _prefilter_candidates(df: DataFrame, bloom_filter: WindowBloomFilter) -> DataFrame:
    """Materialize the ``digest`` and ``content`` of each distinct text that passes the Bloom filter."""
    shared_filter = Shared(
        df.sparkSession, WindowBloomFilter, bloom_filter.bits, bloom_filter.sizes
    )

    def may_match(content: str) -> tuple[bool]:
        return (shared_filter.get().may_hit(tokenize_words(content)),)

    flagged = with_computed_columns(
        df.select("digest", "content"), [F.col("content")], "passes boolean", may_match
    )
    materialized = materialize(
        flagged.filter("passes").drop("passes").distinct(), "suspect-texts"
    )
    shared_filter.release()
    return materialized


def _match_candidates(
    candidates: DataFrame, automaton: Shared[SuffixAutomaton]
) -> DataFrame:
    """Search the candidates with the automaton and materialize one row per matching text."""

    def search(content: str) -> tuple:
        spans, items = automaton.get().search(tokenize_words(content))
        return merge_spans(spans), sorted(items - {None})

    schema = "found_spans array<array<long>>, found_items array<string>"
    matches = with_computed_columns(candidates, [F.col("content")], schema, search)
    materialized = materialize(
        matches.filter("size(found_spans) > 0").drop("content"), "findings"
    )
    automaton.release()
    return materialized


def _remove_spans(text: str, spans: list[Span]) -> str:
    starts, ends = zip(*spans)
    return "".join(
        text[prev_end:next_start]
        for prev_end, next_start in zip((0, *ends), (*starts, len(text)))
    )
