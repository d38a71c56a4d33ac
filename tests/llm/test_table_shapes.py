"""Test every operator against nulls, duplicate rows, column name conflicts, invalid UTF-8 and empty input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.samples import SAMPLE_PROSE, generate_shuffled_prose, table
from tillguard.llm import tasks
from tillguard.llm.bpe import encode_texts
from tillguard.llm.crf import LinearChainCRF
from tillguard.llm.decontamination import find_contamination
from tillguard.llm.language_model import score_documents
from tillguard.llm.licenses import scan_licenses
from tillguard.llm.main_text import extract_main_text
from tillguard.llm.pii import find_personal_data
from tillguard.llm.quality import judge_quality
from tillguard.llm.simhash import near_duplicate_groups
from tillguard.llm.token_store import write_token_store
from tillguard.llm.url_filter import classify_urls, build_default_rules
from tillguard.scratch import create_scratch_path

KEEP_ALL_MODEL = LinearChainCRF({"in:html": 1.0}, [[[0.0, 0.0], [0.0, 0.0]]] * 3)
COLUMN_ADDING_OPERATORS = {
    "personal data": find_personal_data,
    "main text": lambda docs: extract_main_text(docs, KEEP_ALL_MODEL, html="text"),
    "licenses": scan_licenses,
    "urls": lambda docs: classify_urls(
        docs, build_default_rules(docs.sparkSession), url="text"
    ),
    "contamination": lambda docs: find_contamination(
        docs, docs.sparkSession.sql("SELECT 1 item_id, 'old ferry' text")
    ),
    "bpe": encode_texts,
    "quality": judge_quality,
}
OPERATORS = COLUMN_ADDING_OPERATORS | {
    "simhash": near_duplicate_groups,
    "language model": lambda docs: score_documents(
        docs, F.col("doc_id") == 1, F.lit(True)
    ).scores,
    "token store": lambda docs: write_token_store(
        docs, create_scratch_path(docs.sparkSession, "store")
    ).read_all(),
}
CONFLICTING_COLUMNS = "row key content address token fingerprint SCORE n_words n_tokens kept findings host start a.b".split()


def make_edge_case_documents(spark) -> DataFrame:
    long_text = generate_shuffled_prose(200_000, 1).encode()
    rows = [
        (1, SAMPLE_PROSE.encode()),
        (1, SAMPLE_PROSE.encode()),
        (None, None),
        (2, b""),
        (None, b"cut \xe2\x82"),
        (3, long_text),
    ]
    docs = table(spark, rows, "doc_id long, text binary").withColumn(
        "text", F.col("text").cast("string")
    )
    return docs.withColumns(
        {"lang": F.lit(None), **dict.fromkeys(CONFLICTING_COLUMNS, F.array(F.lit(7)))}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_row_count_for_edge_cases_and_empty_input(spark, name):
    docs = make_edge_case_documents(spark)
    result_df = OPERATORS[name](docs)
    empty_df = OPERATORS[name](docs.filter("doc_id < 0"))
    rows = result_df.drop("text").toArrow().to_pylist()
    assert Counter(row["doc_id"] for row in rows) == {1: 2, None: 2, 2: 1, 3: 1}
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert name not in COLUMN_ADDING_OPERATORS or all(
        row["row"] == row["a.b"] == row["address"] == [7] for row in rows
    )
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


def test_filtering_result_evaluates_udf_once_without_shuffle(spark, small_data):
    filtered_df = (
        judge_quality(spark.read.parquet(f"{small_data}/documents.parquet"))
        .filter("kept")
        .select("doc_id")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "source" not in plan
    )


def test_limits_arrow_batch_size_unless_already_configured(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    tasks.limit_arrow_batch_size(session)
    assert session.conf.get(conf_key) == str(tasks.SLICE_BYTES)
    session.conf.set(conf_key, "9m")
    tasks.limit_arrow_batch_size(session)
    assert session.conf.get(conf_key) == "9m"


def test_rejects_model_over_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(tasks, "BROADCAST_LIMIT", 1000)
    with pytest.raises(ValueError, match="too large"):
        tasks.Shared(spark, bytes, b"x" * 2000)
