"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks.

The model is trained on a bounded sample of labelled pages. Inference is a single pass over the pages, with no shuffle.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.llm.crf import LabelledSequence, LinearChainCRF, fit_crf
from tillguard.llm.html_blocks import parse_page
from tillguard.llm.html_features import (
    APART,
    LANDMARK_TAGS,
    compute_ancestries,
    extract_features,
)
from tillguard.llm.page_layouts import labelled_page
from tillguard.llm.tasks import Shared, sanitize_text, with_computed_columns
from tillguard.sources.folders import Folder

BLOCKS_PER_SEQUENCE = 96
MODEL_FILE = "extractor.json"

_SEMANTIC_TAG = re.compile(
    rf"<(/?)(?:div|section|{'|'.join(LANDMARK_TAGS)})(?=[\s>])[^<>]*>", re.IGNORECASE
)


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF, html: str = "html"
) -> DataFrame:
    """Add the main ``text`` extracted from each full page, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks classified as main text
    are joined with newlines in document order. Null pages, empty pages and pages with no main text yield empty text.
    """
    shared_model = Shared(
        pages.sparkSession, LinearChainCRF, model.weights, model.transitions
    )

    def extract(content: str) -> tuple[str, int]:
        text = extract_page_text(content, shared_model.get())
        return text, len(text)

    return with_computed_columns(
        pages, [sanitize_text(html)], "text string, n_chars long", extract
    )


def extract_page_text(html: str, model: LinearChainCRF) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    return "\n".join(
        block.text
        for block, is_main in zip(page.blocks, model.decode(*extract_features(page)))
        if is_main
    )


def train_extractor(
    labelled_pages: DataFrame, max_sequences: int = 1500
) -> LinearChainCRF:
    """Train a model on ``html`` pages labelled with their main ``text``.

    A block is labelled as main text if it equals a line of ``text``. Executors parse the pages and split them into
    sequences of at most 96 blocks. Up to ``max_sequences`` distinct sequences are sampled by hash and collected to
    the driver for training.
    """

    def build_sequences(html: str, text: str) -> tuple[list[tuple]]:
        page = parse_page(html)
        main_lines = set(text.split("\n"))
        columns = *extract_features(page), [
            int(block.text in main_lines) for block in page.blocks
        ]
        starts = range(0, len(page.blocks), BLOCKS_PER_SEQUENCE)
        return (
            [
                tuple(values[start : start + BLOCKS_PER_SEQUENCE] for values in columns)
                for start in starts
            ],
        )

    schema = "chains array<struct<features: array<array<string>>, kinds: array<int>, labels: array<int>>>"
    features_df = with_computed_columns(
        labelled_pages,
        [sanitize_text("html"), sanitize_text("text")],
        schema,
        build_sequences,
    )
    sequences_df = (
        features_df.select(F.explode("chains").alias("chain"))
        .select(F.to_json("chain").alias("chain"))
        .distinct()
    )
    sample_rows = (
        sequences_df.orderBy(F.xxhash64("chain")).limit(max_sequences).collect()
    )
    return fit_crf(
        [LabelledSequence(**json.loads(row.chain)) for row in sample_rows],
        n_kinds=APART + 1,
    )


def bootstrap_training_pages(
    pages: DataFrame, n_synthetic: int = 900, sample_size: int = 100, html: str = "html"
) -> DataFrame:
    """Build labelled training pages for an unlabelled crawl.

    Generates ``n_synthetic`` pages, then samples up to ``sample_size`` crawled pages and adds those that explicitly
    mark up their article. Each of these is included twice, with and without its semantic markup, so the model
    learns to recognise the crawl's articles when that markup is absent.
    """

    def label_from_markup(content: str) -> tuple[list[tuple[str, str]]]:
        page = parse_page(content)
        ancestries = compute_ancestries(page)
        text = "\n".join(
            block.text
            for block in page.blocks
            if ancestries[block.element].zone == "article"
        )
        has_single_article = (
            sum(element.tag == "article" for element in page.elements) == 1 and text
        )
        return (
            (
                [(content, text), (_SEMANTIC_TAG.sub(r"<\1div>", content), text)]
                if has_single_article
                else []
            ),
        )

    seeds_df = pages.sparkSession.range(n_synthetic)
    synthetic_df = with_computed_columns(
        seeds_df,
        [F.col("id").cast("string")],
        "html string, text string",
        _generate_layout,
    ).drop("id")
    # Pre-filter by hash so each task sends few rows to the final top-N, regardless of the number of tasks.
    fraction = 4 * sample_size / max(pages.count(), 1)
    candidates_df = pages.select(sanitize_text(html).alias("page")).filter(
        F.abs(F.xxhash64("page") / 2.0**63) <= fraction
    )
    sample_df = candidates_df.distinct().orderBy(F.xxhash64("page")).limit(sample_size)
    labelled_df = with_computed_columns(
        sample_df,
        [F.col("page")],
        "uses array<struct<html: string, text: string>>",
        label_from_markup,
    )
    return synthetic_df.union(labelled_df.select(F.inline("uses")))


def save_extractor(spark: SparkSession, model: LinearChainCRF, location: str) -> None:
    """Save a model to a folder, which must not already contain one."""
    Folder(spark, location).write_text(MODEL_FILE, json.dumps(asdict(model)))


def load_extractor(spark: SparkSession, location: str) -> LinearChainCRF:
    """Load a model saved by :func:`save_extractor`."""
    return LinearChainCRF(**json.loads(Folder(spark, location).read_text(MODEL_FILE)))


def _generate_layout(seed: str) -> tuple[str, str]:
    return labelled_page(int(seed))
