from __future__ import annotations

import duckdb
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.samples import index_by_id, documents, generate_random_text, table
from tillguard.llm import queries, queries_sql
from tillguard.llm.decontamination import (
    ContaminationThresholds,
    decontaminate,
    find_contamination,
)
from tillguard.llm.suffix_automaton import SuffixAutomaton
from tillguard.llm.window_screen import WindowBloomFilter

BENCHMARK_ITEM = "Which of the following rivers flows through both Vienna and Budapest on its way east?"


def test_query_matches_reference_sql(spark, corpus):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{corpus}/{name}.parquet'"
        )
    actual = queries.benchmark_overlap(spark, corpus).toArrow()
    assert_same_rows(actual, pa.table(connection.sql(queries_sql.BENCHMARK_OVERLAP)))
    assert 3 < sum(actual["contaminated"].to_pylist()) < actual.num_rows / 4


@settings(max_examples=600)
@given(
    st.lists(st.text("abc", max_size=9), max_size=6),
    st.text("aabbcx", max_size=40),
    st.integers(1, 5),
)
def test_automaton_matches_brute_force_window_search(items, text, window):
    expected_positions, expected_ids = set(), set()
    for item_id, item in enumerate(items):
        size = min(window, len(item))
        for start in range(len(text) - size + 1):
            if item and text[start : start + size] in item:
                expected_positions.update(range(start, start + size))
                expected_ids.add(item_id)
    spans, matched_ids = SuffixAutomaton(list(enumerate(items)), window).search(text)
    assert ({pos for span in spans for pos in range(*span)}, matched_ids) == (
        expected_positions,
        expected_ids,
    )


def test_sharded_automata_match_single_automaton(spark, corpus):
    docs, benchmark = (
        queries.read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    sharded_df = find_contamination(
        docs, benchmark, ContaminationThresholds(automaton_words=500)
    )
    assert index_by_id(sharded_df) == index_by_id(find_contamination(docs, benchmark))


def test_scans_documents_twice_regardless_of_automaton_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [generate_random_text(20, seed) for seed in range(5)]
    texts = [
        *items,
        items[0],
        None,
        *(generate_random_text(50, seed) for seed in range(10, 30)),
    ]
    docs = documents(spark, texts).mapInArrow(count_rows, "doc_id long, text string")
    benchmark = table(spark, list(enumerate(items)), "item_id long, text string")
    actual = index_by_id(
        find_contamination(docs, benchmark, ContaminationThresholds(automaton_words=1))
    )
    assert [
        doc_id for doc_id in sorted(actual) if actual[doc_id]["contaminated"]
    ] == list(range(6))
    assert rows_read.value == 2 * len(texts)


@given(
    st.lists(st.text("abc", max_size=9), max_size=6),
    st.text("aabbcx", max_size=40),
    st.integers(1, 5),
)
def test_sparse_bloom_filter_agrees_with_automaton(items, text, window):
    *item_words, words = (
        [letter.encode() for letter in letters] for letters in (*items, text)
    )
    spans, _ = SuffixAutomaton(list(enumerate(item_words)), window).search(words)
    assert WindowBloomFilter.of(item_words, window).may_hit(words) == bool(spans)


def test_drops_documents_at_coverage_threshold_and_strips_matches_below_it(spark):
    reformatted_item = BENCHMARK_ITEM.upper().replace(" ", ",\n")
    twelve_words = " ".join(BENCHMARK_ITEM.split()[:12])
    texts = [
        f"{generate_random_text(285, 1)} {BENCHMARK_ITEM}",
        f"\U0001f9ed {generate_random_text(284, 1)} {reformatted_item} end",
        twelve_words,
        None,
    ]
    benchmark = table(
        spark, [(None, BENCHMARK_ITEM), (7, None)], "item_id long, text string"
    )
    actual = {
        doc_id: row["text"]
        for doc_id, row in index_by_id(
            decontaminate(documents(spark, texts), benchmark)
        ).items()
    }
    assert actual == {
        1: f"\U0001f9ed {generate_random_text(284, 1)} ? end",
        2: twelve_words,
        3: None,
    }


def test_item_ids_are_distinct_and_sorted_as_strings_and_empty_benchmark_has_no_hits(
    spark,
):
    benchmark = table(
        spark,
        [(9, BENCHMARK_ITEM), (10, "Vienna"), (9, "rivers"), (11, "Paris")],
        "item_id long, text string",
    )
    assert find_contamination(
        documents(spark, [BENCHMARK_ITEM]), benchmark
    ).first().item_ids == ["10", "9"]
    assert (
        find_contamination(documents(spark, [BENCHMARK_ITEM]), benchmark.limit(0))
        .first()
        .n_hit
        == 0
    )
