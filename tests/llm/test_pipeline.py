from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import index_by_id, generate_shuffled_prose, write_corpus
from tests.llm.test_table_shapes import make_edge_case_documents
from tillguard.llm.bpe import decode_ids
from tillguard.llm.queries import read_table

BENCHMARK_ITEM = "Name the three largest islands that lie between the northern coast and the edge of the pack ice"


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Return a corpus path, with one case per pipeline decision, and the expected texts. The email is fictitious."""
    clean_text = generate_shuffled_prose(100, 1)
    long_text = generate_shuffled_prose(3000, 2)
    medium_text = generate_shuffled_prose(600, 3)
    texts = [
        clean_text,
        "too short",
        " | ".join(generate_shuffled_prose(100, 4).split()),
        None,
        clean_text,
        long_text,
        f"{long_text} Goodbye.",
        f"{generate_shuffled_prose(100, 5)} {BENCHMARK_ITEM}",
        f"{medium_text} {BENCHMARK_ITEM}.",
        f"{generate_shuffled_prose(100, 6)} Write to jo@example.org now.",
    ]
    expected = {
        0: clean_text,
        5: long_text,
        8: f"{medium_text} .",
        9: texts[9].replace("jo@example.org", "[EMAIL]"),
    }
    return (
        write_corpus(tmp_path_factory.mktemp("planted"), texts, [BENCHMARK_ITEM]),
        expected,
    )


def test_token_ids_reflect_every_stage(spark, planted):
    data_dir, expected = planted
    encoded = index_by_id(decode_ids(corpus_pipeline.run(spark, data_dir)))
    assert {doc_id: row["decoded"] for doc_id, row in encoded.items()} == expected


def test_interrupted_job_resumes_from_incomplete_stage(
    spark, planted, tmp_path, monkeypatch, small_data
):
    def failing_stage(_, docs, __):
        return docs.withColumn("text", F.raise_error("stopped").cast("string"))

    (data_dir, expected), stages, output_dir = (
        planted,
        corpus_pipeline.STAGES,
        str(tmp_path / "results"),
    )
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:1] + failing_stages[1:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:1] + stages[1:])
    assert list(
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir).values()
    ) == [10, 7, 5, 4, 4, 4]
    encoded = index_by_id(decode_ids(spark.read.parquet(f"{output_dir}/bpe_encoding")))
    assert {doc_id: row["decoded"] for doc_id, row in encoded.items()} == expected
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run_with_checkpoints(spark, small_data, output_dir)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_benchmark_text, corpus_pipeline.hide_personal_data]
)
def test_text_rewriting_stage_updates_n_chars(spark, planted, stage):
    docs = read_table(spark, planted[0], "documents")
    rewritten_df = stage(spark, docs, planted[0])
    assert (
        rewritten_df.dtypes == docs.dtypes and rewritten_df.exceptAll(docs).count() == 1
    )
    assert rewritten_df.filter(~F.length("text").eqNullSafe(F.col("n_chars"))).isEmpty()


@pytest.mark.parametrize(
    "place, kept",
    list(enumerate([2, 4, 6, 6, 6])),
    ids=list(dict(corpus_pipeline.STAGES)),
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, planted, place, kept):
    (_, stage), docs = corpus_pipeline.STAGES[place], make_edge_case_documents(spark)
    result_df = stage(spark, docs, planted[0])
    assert len(result_df.drop("text").collect()) == kept
    assert place == len(corpus_pipeline.STAGES) - 1 or result_df.dtypes == docs.dtypes
    assert stage(spark, docs.filter("doc_id < 0"), planted[0]).collect() == []
