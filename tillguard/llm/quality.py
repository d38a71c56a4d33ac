"""Quality filtering based on tokenizer fertility: how efficiently public vocabularies encode a text.

Tokenizers are built for prose, so prose encodes to few, varied tokens with almost no byte fallback. Encoded data,
all-caps text and symbol runs produce too many tokens; broken encodings fall back to bytes; lists, menus and repeated
text have low entropy. Typical values vary by language and script, so each has its own set of thresholds (a *band*).
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.llm.bpe import PRETOKENIZER_PATTERN, UNICODE_CLASSES
from tillguard.llm.tasks import Shared, column, sanitize_text, with_computed_columns
from tillguard.llm.vocabularies import PieceCache, read_vocabulary

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
FALLBACK_MODEL = "piece_bpe_32k.model"
ENTROPY_WINDOW = 64
# BPE merging is slow on very long words, so they are encoded in segments of this many characters.
MAX_SEGMENT_LENGTH = 1024
SYMBOLS = b"#*$%&|<>"

# Inclusive code point ranges of the main letter blocks of each script.
SCRIPT_BLOCKS = {
    "Latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Indic": [(0x900, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Han": [(0x3040, 0x30FF), (0x3400, 0x9FFF)],
    "Other": [
        (0x530, 0x58F),
        (0x700, 0x74F),
        (0x780, 0x7FF),
        (0xE80, 0x10FF),
        (0x1200, 0x1CFF),
    ],
}


class QualityThresholds(NamedTuple):
    """Limits on characters per token, the fraction of byte tokens, and entropy in bits (at most 6)."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


# Thresholds by language code, with lenient per-script fallbacks for unlisted languages.
LANGUAGE_THRESHOLDS = {
    "en": QualityThresholds(2.00, 7.0, 0.10, 4.85),
    "de": QualityThresholds(2.05, 7.0, 0.10, 4.85),
    "es": QualityThresholds(1.90, 7.0, 0.10, 4.85),
    "fr": QualityThresholds(1.85, 7.0, 0.10, 4.85),
    "Latin": QualityThresholds(1.70, 7.0, 0.25, 4.70),
    "Greek": QualityThresholds(1.20, 6.0, 0.25, 4.50),
    "Cyrillic": QualityThresholds(1.20, 7.0, 0.25, 4.50),
    "Hebrew": QualityThresholds(0.80, 6.0, 0.40, 4.30),
    "Arabic": QualityThresholds(0.80, 6.0, 0.40, 4.30),
    "Indic": QualityThresholds(0.30, 6.0, 1.00, 2.50),
    "Thai": QualityThresholds(0.60, 6.0, 0.40, 4.00),
    "Hangul": QualityThresholds(0.80, 5.0, 0.70, 4.50),
    "Han": QualityThresholds(0.50, 4.0, 0.70, 4.50),
    "Other": QualityThresholds(0.30, 7.0, 1.00, 2.50),
}


@dataclass(frozen=True)
class QualityRules:
    """The thresholds a document must meet and the vocabularies used to compute its metrics.

    Attributes:
        max_repeat_percent: the maximum percentage of words that may belong to repeated trigrams.
        bands: thresholds that extend or override ``LANGUAGE_THRESHOLDS``.
        ranks: a byte-level vocabulary, used to compute characters per token and entropy.
        fallback_model: a SentencePiece model with byte fallback, used to compute the fraction of byte tokens.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Mapping[str, QualityThresholds] | None = None
    ranks: str = MULTILINGUAL_RANKS
    fallback_model: str = FALLBACK_MODEL


DEFAULT_RULES = QualityRules()

_FIELDS = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, reason string, band string, chars_per_token double, byte_share double, token_entropy double"""


def judge_quality(
    df: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Add counts, fertility metrics and a pass/fail result for each full text. Words are split on ASCII whitespace.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words``; ``base_failed`` flags too few words or too much repetition. The metrics
    are ``chars_per_token``, ``byte_share`` and ``token_entropy``, which is averaged over 64-token windows so that it
    does not depend on length. ``kept`` is true if all checks pass; otherwise ``reason`` names the first failure.

    ``band`` names the thresholds applied: the language's, or the dominant script's if the language is null or
    unknown or its column is missing. A text with no words has null metrics and is rejected.
    """
    vocabularies = read_vocabulary(rules.ranks), read_vocabulary(rules.fallback_model)
    shared_evaluator = Shared(df.sparkSession, QualityEvaluator, rules, *vocabularies)
    lang_code = (column(language) if language in df.columns else F.lit(None)).cast(
        "string"
    )
    return with_computed_columns(
        df,
        [sanitize_text(text), F.lower(lang_code)],
        _FIELDS,
        lambda *row: shared_evaluator.get().judge(*row),
    )


def drop_low_quality(
    df: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, unchanged."""
    input_cols = [
        column(text).alias("text"),
        *([column(language).alias("lang")] if language in df.columns else []),
    ]
    return (
        judge_quality(df.select(F.struct("*").alias("row"), *input_cols), rules)
        .filter("kept")
        .select("row.*")
    )


def fit_quality_bands(
    metrics_df: DataFrame, tail_fraction: float = 0.001, margin: float = 0.05
) -> dict[str, QualityThresholds]:
    """Fit thresholds for another corpus or vocabulary from :func:`judge_quality` output on known-good documents.

    Each threshold is set at the quantile that excludes ``tail_fraction`` of the documents, then relaxed by
    ``margin`` (absolute for ``byte_share``, relative for the other metrics).
    """
    threshold_exprs = [
        F.percentile_approx("chars_per_token", tail_fraction) * (1 - margin),
        F.percentile_approx("chars_per_token", 1 - tail_fraction) * (1 + margin),
        F.percentile_approx("byte_share", 1 - tail_fraction) + margin,
        F.percentile_approx("token_entropy", tail_fraction) * (1 - margin),
    ]
    # Safe to collect: there is at most one row per configured band.
    band_rows = (
        metrics_df.filter("NOT base_failed AND n_words > 0")
        .groupBy("band")
        .agg(*threshold_exprs)
        .collect()
    )
    return {band: QualityThresholds(*values) for band, *values in band_rows}


class QualityEvaluator:
    """Computes quality metrics and applies the rules to one text at a time."""

    def __init__(self, rules: QualityRules, ranks: bytes, fallback_model: bytes):
        self._rules = rules
        self._bands = {**LANGUAGE_THRESHOLDS, **(rules.bands or {})}
        mergeable_ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        self._ranks = tiktoken.Encoding(
            "fertility",
            pat_str=PRETOKENIZER_PATTERN.format(**UNICODE_CLASSES),
            mergeable_ranks=mergeable_ranks,
            special_tokens={},
        )
        self._cache = PieceCache(self._encode_word)

        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=fallback_model)
        piece_ids = list(range(self._pieces.get_piece_size()))
        self._is_byte = np.array(self._pieces.is_byte(piece_ids))
        known_chars = "".join(
            piece for piece in self._pieces.id_to_piece(piece_ids) if len(piece) == 1
        )
        self._unknown_character = re.compile(f"[^ \t-\r{re.escape(known_chars)}]")

        self._script_of = np.zeros(0x110000, np.uint8)
        for script_id, blocks in enumerate(SCRIPT_BLOCKS.values(), 1):
            for first, last in blocks:
                self._script_of[first : last + 1] = script_id

    def judge(self, text: str, language: str | None) -> tuple:
        content, rules = text.encode(), self._rules
        words = content.split()
        word_chars = len(text) - (
            len(content) - len(content.translate(None, b" \t\n\v\f\r"))
        )
        n_symbols = len(content) - len(content.translate(None, SYMBOLS))
        lines = [line for line in content.split(b"\n") if line.strip()]
        n_repeat_words = count_repeated_words(words)
        counts = (
            len(words),
            word_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
        )
        band = language if language in self._bands else self._main_script(text)
        if not words:
            return (
                *counts,
                rules.min_words > 0,
                False,
                "too_short",
                band,
                None,
                None,
                None,
            )

        token_ids = np.frombuffer(self._cache.ids_of(words), np.uint32)
        metrics = (
            (word_chars + len(words)) / len(token_ids),
            self._byte_share(text, words),
            mean_window_entropy(token_ids),
        )
        (chars_per_token, byte_share, entropy), thresholds = metrics, self._bands[band]
        violations = {
            "too_short": len(words) < rules.min_words,
            "repeats": 100 * n_repeat_words > rules.max_repeat_percent * len(words),
            "byte_fallback": byte_share > thresholds.max_byte_share,
            "short_tokens": chars_per_token < thresholds.min_chars_per_token,
            "long_tokens": chars_per_token > thresholds.max_chars_per_token,
            "low_entropy": len(token_ids) >= ENTROPY_WINDOW
            and entropy < thresholds.min_entropy,
        }
        reason = next((check for check, failed in violations.items() if failed), None)
        return (
            *counts,
            violations["too_short"] or violations["repeats"],
            reason is None,
            reason,
            band,
            *metrics,
        )

    def _encode_word(self, word: bytes) -> bytes:
        prefixed = " " + word.decode()
        if len(prefixed) <= MAX_SEGMENT_LENGTH:
            return array("I", self._ranks.encode_ordinary(prefixed)).tobytes()
        return b"".join(
            array("I", self._ranks.encode_ordinary(segment)).tobytes()
            for segment in _stretches(prefixed)
        )

    def _byte_share(self, text: str, words: list[bytes]) -> float:
        """Return the fraction of byte-fallback tokens.

        Only out-of-vocabulary characters fall back to bytes, so most texts can skip encoding.
        """
        if not self._unknown_character.search(text):
            return 0.0
        encoded = self._pieces.encode(
            _stretches(b" ".join(words).decode()), num_threads=1
        )
        return float(self._is_byte[np.concatenate(encoded).astype(np.int64)].mean())

    def _main_script(self, text: str) -> str:
        """Return the script with the most letters. Ties go to the first listed, so text with no letters is Latin."""
        script_ids = self._script_of[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        return list(SCRIPT_BLOCKS)[np.bincount(script_ids, minlength=2)[1:].argmax()]


def count_repeated_words(words: list[bytes]) -> int:
    """Count the words that belong to a trigram occurring more than once."""
    n_words = len(words)
    if n_words < 4:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, range(n_words)), np.int64, n_words)
    bigrams = word_ids[:-2] * n_words + word_ids[1:-1]
    if n_words**3 >= 1 << 63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * n_words + word_ids[2:]
    order = trigrams.argsort()
    duplicate_indices = np.flatnonzero(trigrams[order[1:]] == trigrams[order[:-1]])
    is_repeat_start = np.zeros(n_words, bool)
    is_repeat_start[order[duplicate_indices]] = is_repeat_start[
        order[duplicate_indices + 1]
    ] = True
    covered = is_repeat_start.copy()
    covered[1:] |= is_repeat_start[:-1]
    covered[2:] |= is_repeat_start[:-2]
    return int(np.count_nonzero(covered))


def mean_window_entropy(token_ids: np.ndarray) -> float:
    """Return the mean per-window token entropy in bits. The last window is aligned to the end of the text."""
    width = min(ENTROPY_WINDOW, len(token_ids))
    prefix_length = (len(token_ids) - 1) // width * width
    windows = np.sort(
        np.concatenate([token_ids[:prefix_length], token_ids[-width:]]).reshape(
            -1, width
        )
    ).ravel()
    is_run_start = np.ones(len(windows) + 1, bool)
    is_run_start[1:-1] = windows[1:] != windows[:-1]
    is_run_start[::width] = True
    run_bounds = np.flatnonzero(is_run_start)
    counts = run_bounds[1:] - run_bounds[:-1]
    return float(np.log2(width) - (counts * np.log2(counts)).sum() / len(windows))


def _stretches(text: str) -> list[str]:
    return [
        text[start : start + MAX_SEGMENT_LENGTH]
        for start in range(0, len(text), MAX_SEGMENT_LENGTH)
    ]
