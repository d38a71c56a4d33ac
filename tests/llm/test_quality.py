from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import SAMPLE_PROSE, index_by_id, read_fixture_rows, table
from tillguard.llm import quality, queries
from tillguard.llm.quality import QualityThresholds, QualityRules

RUSSIAN_PROSE = """Старый паром вышел из гавани вскоре после рассвета и повёз через залив нескольких крестьян, два
велосипеда и ящик яблок для рынка. Во время переправы почти никто не разговаривал. Мальчик считал чаек с верхней
палубы, пока его бабушка читала вчерашнюю газету, а двигатель терпеливо стучал до тех пор, пока белые дома на
дальнем берегу не выступили медленно из тумана."""


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, n_duplicate_lines = len(re.findall(r"[#*$%&|<>]", text)), sum(
        line in lines[:i] for i, line in enumerate(lines)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        len(words) < 50 or 2 * n_repeated_words > len(words),
    )


def test_query_counts_match_reference_implementation(spark, corpus, texts):
    actual = index_by_id(queries.quality_verdicts(spark, corpus))
    assert {doc_id: tuple(row.values())[1:7] for doc_id, row in actual.items()} == {
        doc_id: reference_counts(text or "") for doc_id, text in enumerate(texts)
    }
    assert not any(row["kept"] and row["base_failed"] for row in actual.values())


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, medium_data):
    actual = index_by_id(queries.quality_verdicts(spark, medium_data))
    labelled = [
        (label["quality"], actual[label["doc_id"]])
        for label in read_fixture_rows(medium_data, "labels")
    ]
    confusion_matrix = Counter(
        (quality_label, row["kept"])
        for quality_label, row in labelled
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[1, True] > 250
        and confusion_matrix[0, False] > 8 * confusion_matrix[0, True]
    )


def test_each_metric_reports_its_rejection_reason(spark):
    # The corrupted texts are synthetic.
    rng = random.Random(5)
    cases = [
        (SAMPLE_PROSE, "EN", "en", None),
        (RUSSIAN_PROSE, None, "Cyrillic", None),
        (RUSSIAN_PROSE, "unheard-of", "Cyrillic", None),
        (
            " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(80)),
            "en",
            "en",
            "short_tokens",
        ),
        (
            " ".join(
                word + chr(0xE000 + i) for i, word in enumerate(SAMPLE_PROSE.split())
            ),
            "en",
            "en",
            "byte_fallback",
        ),
        (" | ".join(SAMPLE_PROSE.split()), "en", "en", "low_entropy"),
        (f"{SAMPLE_PROSE} {SAMPLE_PROSE}", "en", "en", "repeats"),
        (SAMPLE_PROSE, "terse", "terse", "long_tokens"),
        (None, None, "Latin", "too_short"),
    ]
    docs = table(
        spark,
        [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)],
        "id long, text string, lang string",
    )
    actual = index_by_id(
        quality.judge_quality(
            docs, QualityRules(bands={"terse": QualityThresholds(1, 3, 1, 0)})
        )
    )
    assert [(row["band"], row["reason"]) for _, row in sorted(actual.items())] == [
        case[2:] for case in cases
    ]


@pytest.mark.parametrize("length", [1, 63, 64, 65, 128, 1000])
def test_entropy_is_the_mean_over_windows(length):
    ids = np.random.default_rng(length).integers(0, 30, length).tolist()
    windows = [ids[start : start + 64] for start in range(0, length - 64, 64)] + [
        ids[-64:]
    ]
    distributions = [
        [count / len(window) for count in Counter(window).values()]
        for window in windows
    ]
    expected = np.mean(
        [-sum(p * math.log2(p) for p in window) for window in distributions]
    )
    assert quality.mean_window_entropy(np.array(ids)) == pytest.approx(expected)


def test_fitted_thresholds_keep_held_out_high_quality_documents(spark, medium_data):
    positive_labels_df = queries.read_table(spark, medium_data, "labels").filter(
        "quality = 1"
    )
    docs = queries.read_table(spark, medium_data, "documents").join(
        positive_labels_df, "doc_id", "left_semi"
    )
    thresholds = quality.fit_quality_bands(
        quality.judge_quality(docs.filter("doc_id % 2 = 0"))
    )
    holdout_df = quality.judge_quality(
        docs.filter("doc_id % 2 = 1"), QualityRules(bands=thresholds)
    ).filter("NOT base_failed")
    kept_counts = Counter(row.kept for row in holdout_df.collect())
    assert (
        thresholds["en"].max_chars_per_token
        < quality.LANGUAGE_THRESHOLDS["en"].max_chars_per_token
        and kept_counts[True] > 20 * kept_counts[False]
    )
