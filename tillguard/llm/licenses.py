"""Detect license statements using a prioritized table of signatures.

Text is tokenized into lowercase words, so comment markers, punctuation and line breaks are ignored. A signature is
evaluated only if one of its keywords occurs. A detection is then suppressed if it overlaps a higher-priority one, or
is contained in a longer one of the same priority. As a result, "GNU Lesser General Public License" is not also
reported as the GPL, and the three-clause BSD text is not also reported as the two-clause license.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillguard.llm.license_signatures import SIGNATURE_TABLES
from tillguard.llm.tasks import Shared, sanitize_text, with_computed_columns
from tillguard.llm.words import tokenize_words

NO_LICENSE = "-"
# Phrases that are always reported regardless of context, mapped to their labels.
WATCHED_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
GRANT_BONUS = 0.2

# Matches the wording before a license name that indicates a grant rather than a mere mention.
_GRANT = re.compile(
    rb" (?:under|sous|unter|bajo|identifier|subject to|governed by)(?: (?:terms|of|the|an?|der|la))*$"
)


class Signature(NamedTuple):
    """A regex over space-joined words, evaluated only on texts that contain one of the ``keywords``."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    score: float


class Detection(NamedTuple):
    """A matched span of words, with zero-based offsets and an exclusive end."""

    label: str
    start: int
    end: int
    score: float


def parse_signatures(
    tables: Sequence[tuple[str, float]] = SIGNATURE_TABLES,
) -> list[Signature]:
    """Parse signature tables written in the notation of :mod:`tillguard.llm.license_signatures`."""
    signatures = []
    for table_idx, (table, score) in enumerate(tables):
        for line in table.strip().splitlines():
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = re.sub(
                r"<([0-9 ]+)>", r"(?:version |ver |v ?)?\1(?: 0)?", pattern
            )
            pattern = re.sub(r" ~([0-9]+)", r"(?: [^ ]+){0,\1}?", pattern).replace(
                "license", "licen[cs]e"
            )
            spellings = {
                *keywords.split(","),
                *keywords.replace("license", "licence").split(","),
            }
            signatures.append(
                Signature(
                    label,
                    tuple(sorted(spellings)),
                    pattern,
                    len(tables) - table_idx,
                    score,
                )
            )
    return signatures


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] | None = None,
    phrases: Mapping[str, str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Scan the full text of each document and add license detection columns.

    Adds ``n_words``; ``phrases``, every occurrence of a watched phrase; ``detections``, the matches left after
    overlap resolution; ``labels``, the sorted distinct labels of both; and ``score``, their maximum score, from 0 to
    1. A text with no matches, including a null text, gets empty arrays and a score of 0. If signatures of equal
    priority match the same span, the first one listed takes precedence.
    """
    args = parse_signatures() if signatures is None else signatures, (
        WATCHED_PHRASES if phrases is None else phrases
    )
    scanner = Shared(docs.sparkSession, LicenseScanner, *args)
    spans_ddl = "array<struct<label: string, start: long, end: long, score: double>>"
    schema = f"n_words long, phrases {spans_ddl}, detections {spans_ddl}, labels array<string>, score double"
    return with_computed_columns(
        docs, [sanitize_text(text)], schema, lambda content: scanner.get().scan(content)
    )


class LicenseScanner:
    """Scans a single text for license signatures and watched phrases."""

    def __init__(self, signatures: Sequence[Signature], phrases: Mapping[str, str]):
        watched = [
            Signature(
                label,
                (max(phrase.split(), key=len),),
                re.escape(phrase),
                priority=0,
                score=0.5,
            )
            for phrase, label in phrases.items()
        ]
        self._phrases = _KeywordFilteredPatterns(watched)
        self._signatures = _KeywordFilteredPatterns(signatures)

    def scan(
        self, text: str
    ) -> tuple[int, list[Detection], list[Detection], list[str], float]:
        words = tokenize_words(text)
        phrases = _sort_by_position(
            detection for _, detection in self._phrases.matches(words)
        )
        detections = _sort_by_position(
            _resolve_overlaps(self._signatures.matches(words), len(words))
        )
        matches = phrases + detections
        labels = sorted({detection.label for detection in matches})
        return (
            len(words),
            phrases,
            detections,
            labels,
            max((detection.score for detection in matches), default=0.0),
        )


class _KeywordFilteredPatterns:
    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = signatures
        self._patterns = [
            re.compile(f" (?:{signature.pattern})(?= )".encode())
            for signature in signatures
        ]
        self._by_keyword: dict[bytes, list[int]] = defaultdict(list)
        for idx, signature in enumerate(signatures):
            for keyword in signature.keywords:
                self._by_keyword[keyword.encode()].append(idx)
        self._keywords = frozenset(self._by_keyword)

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, Detection]]:
        """Return a ``(priority, detection)`` pair for every match, in signature order."""
        candidates = {
            idx
            for keyword in self._keywords.intersection(words)
            for idx in self._by_keyword[keyword]
        }
        if not candidates:
            return []
        joined_text = b" ".join([b"", *words, b""])
        space_offsets = np.flatnonzero(np.frombuffer(joined_text, np.uint8) == ord(" "))
        results = []
        for idx in sorted(candidates):
            signature, position = self._signatures[idx], 0
            while match := self._patterns[idx].search(joined_text, position):
                position = match.start() + 1
                is_grant = (
                    _GRANT.search(
                        joined_text, max(0, match.start() - 40), match.start()
                    )
                    is not None
                )
                score = round(min(1.0, signature.score + GRANT_BONUS * is_grant), 2)
                start, end = space_offsets.searchsorted(match.span()).tolist()
                results.append(
                    (signature.priority, Detection(signature.label, start, end, score))
                )
        return results


def _resolve_overlaps(
    matches: Sequence[tuple[int, Detection]], n_words: int
) -> list[Detection]:
    resolved, covered = [], bytearray(n_words)
    sorted_matches = sorted(
        matches, key=lambda match: (-match[0], match[1].start, -match[1].end)
    )
    for _, priority_group in groupby(sorted_matches, key=lambda match: match[0]):
        accepted: list[Detection] = []
        for _, detection in priority_group:
            is_contained = bool(accepted) and detection.end <= accepted[-1].end
            if not is_contained and covered.find(1, detection.start, detection.end) < 0:
                accepted.append(detection)
        for _, start, end, _ in accepted:
            covered[start:end] = b"\1" * (end - start)
        resolved += accepted
    return [detection for detection in resolved if detection.label != NO_LICENSE]


def _sort_by_position(detections: Iterable[Detection]) -> list[Detection]:
    return sorted(detections, key=lambda detection: detection.start)
