"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask PII and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
tables listed in :mod:`tillguard.llm.queries`. Every stage except the last preserves its input columns, including
any extra ones. All stages accept an empty DataFrame.

When run as a job, ``python corpus_pipeline.py <input directory> <output directory>`` checkpoints each stage's output
and resumes after an interruption.
"""

from __future__ import annotations

import argparse
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.llm.decontamination import decontaminate
from tillguard.llm.pii import mask_personal_data
from tillguard.llm.quality import drop_low_quality
from tillguard.llm.queries import encode_with_digests, read_table
from tillguard.llm.simhash import drop_near_duplicates
from tillguard.scratch import materialize, step_with_scratch
from tillguard.session import build_session
from tillguard.sources.folders import Folder

SOURCE_MARKER = "_source"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Null languages fall back to script."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ``doc_id`` (nulls last) in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from the rest. Null text counts as uncontaminated."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_text_transform(docs, lambda df: decontaminate(df, benchmark))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets with placeholders. Every row stays, and a null text stays null."""
    return _apply_text_transform(docs, mask_personal_data)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed ``token_ids`` with digests of the IDs and the decoded text. Null text has no tokens."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_text),
    ("pii", hide_personal_data),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, int]:
    """Like :func:`run`, but checkpoint to ``<output>/<stage name>`` and return the input and per-stage row counts.

    Each checkpoint is written to a staging directory and renamed once complete, so an interrupted job resumes at its
    first unfinished stage. The input tables must not change between runs. Staging directories left by interrupted
    runs are prefixed with ``_draft`` and can be deleted.

    Raises:
        ValueError: the output directory was initialized from a different input directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_folder = Folder(spark, output)
    source_uri = Folder(spark, sf_dir).uri
    if not output_folder.has(SOURCE_MARKER):
        output_folder.write_text(SOURCE_MARKER, source_uri)
    if (recorded_uri := output_folder.read_text(SOURCE_MARKER)) != source_uri:
        raise ValueError(
            f"{output} holds results for {recorded_uri}, not for {source_uri}"
        )
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        if not output_folder.has(name):
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            with step_with_scratch():
                stage(spark, docs, sf_dir).write.parquet(f"{output}/{staging_dir}")
            output_folder.reveal(staging_dir, name)
        docs = spark.read.parquet(f"{output}/{name}")
        row_counts[name] = docs.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the job, and print the row counts as JSON."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    print(
        json.dumps(
            run_with_checkpoints(build_session(args.master), args.tables, args.output)
        )
    )


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform to the ``text`` column and recompute ``n_chars`` for rows whose text changed."""
    original_row = F.col("before")
    columns = {name: original_row[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        is_unchanged = F.col("text").eqNullSafe(original_row["text"])
        columns["n_chars"] = F.when(is_unchanged, original_row["n_chars"]).otherwise(
            F.length("text")
        )
    transformed_df = transform(docs.select(F.struct("*").alias("before"), "text"))
    return transformed_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


if __name__ == "__main__":
    main()
