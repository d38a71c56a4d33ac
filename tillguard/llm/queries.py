"""Queries that run each operator on the tables in a data directory, replacing large outputs with digests.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet`` (page_id, url,
html) and ``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.llm.bpe import encode_texts
from tillguard.llm.decontamination import find_contamination
from tillguard.llm.language_model import score_documents
from tillguard.llm.licenses import scan_licenses
from tillguard.llm.main_text import (
    extract_main_text,
    bootstrap_training_pages,
    train_extractor,
)
from tillguard.llm.pii import CORE_KINDS, find_personal_data
from tillguard.llm.quality import judge_quality
from tillguard.llm.simhash import near_duplicate_groups
from tillguard.llm.token_store import write_token_store
from tillguard.llm.url_filter import ALLOW, BLOCK, classify_urls, build_default_rules
from tillguard.scratch import create_scratch_path

NUM_FOLDS = 7
HELD_OUT_FOLD = 2
TUNING_FOLD = 3
# Crawl-specific URL rules as (verdict, host, path).
SITE_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per core kind, a digest of its core findings, and all ``spans``."""
    findings_df = find_personal_data(_read_texts(spark, data_dir))
    return findings_df.select(
        "doc_id",
        *(
            F.size(_filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_KINDS
        ),
        F.sha2(_format_findings(_filter_findings(*CORE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_findings(F.col("findings")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum ``doc_id`` in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an extractor on a bounded number of labelled pages, then extract the main text of every page."""
    pages_df = read_table(spark, data_dir, "pages")
    return extract_main_text(
        pages_df, train_extractor(bootstrap_training_pages(pages_df))
    ).select("page_id", "url", "text", "n_chars")


def detect_license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions and labels, plus all detected labels and the best score."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the site rules, falling back to the pattern list."""
    urls_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(urls_df, build_default_rules(spark, SITE_RULES)).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with one of seven folds held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS
    return score_documents(
        _read_texts(spark, data_dir),
        held_out=fold == HELD_OUT_FOLD,
        tuning=fold == TUNING_FOLD,
    ).scores


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, a digest of matched items and a contamination flag."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_span",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token IDs and decoded text."""
    return encode_with_digests(_read_texts(spark, data_dir)).drop("token_ids")


def encode_with_digests(df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per document, with digests of the IDs and decoded text."""
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encode_texts(df, round_trip=True).select(
        "doc_id", "n_tokens", *digests, "token_ids"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, read each back by key, and return its offset, length and checksum."""
    store = write_token_store(
        _read_texts(spark, data_dir), create_scratch_path(spark, "token-store")
    )
    return store.read_all().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and fertility metrics, and whether it passes the quality filter."""
    return judge_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    ).drop("text", "lang")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _filter_findings(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def _format_findings(findings: Column) -> Column:
    return F.array_join(
        F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        ),
        ",",
    )
