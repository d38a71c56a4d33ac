"""Finding and masking personal data and secrets.

A regular expression proposes a span, a validator such as Luhn or mod-97 confirms it, and the words around it raise
or lower its score. The four *core* kinds (email, ip, card, phone) are reported whenever they are confirmed. The
other kinds need a score of ``min_score``, so a bare number that could be anything counts only beside a telling word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from tillguard.llm import checksums
from tillguard.llm.tasks import (
    Shared,
    sanitize_text,
    rewrite_text_column,
    with_computed_columns,
)

CONTEXT_BEFORE = 48
CONTEXT_AFTER = 24
CONTEXT_WEIGHT = 0.35
MIN_SCORE = 0.5
# Words that lower the score because they suggest a catalogue number or example data.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy example invoice isbn order part sample serial sku tracking version".split()
)


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII or secret.

    Attributes:
        pattern: a ``regex`` module pattern. Matches are leftmost and non-overlapping; invalid ones are dropped.
        trigger: a cheap prefilter pattern that must occur in the text for ``pattern`` to match.
        score: the base score of a validated match, before the context adjustment.
        context: space-separated lowercase words that raise the score.
        is_core: whether validated matches are reported regardless of score.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    context: str = ""
    confirm: Callable[[str], bool] = bool
    is_core: bool = False


class Finding(NamedTuple):
    """A detected span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def _with_word_boundaries(pattern: str) -> str:
    """Wrap the pattern so that it does not match inside a longer word or number."""
    return rf"(?<![\w+]|[0-9][ .-])(?:{pattern})(?!\w|[ .-][0-9])"


def _iban_pattern() -> str:
    alternatives = (
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in checksums.IBAN_LENGTHS.items()
    )
    return rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(alternatives)})\b"


_CARD_WORDS = (
    "amex card carte credit cvv debit karte kreditkarte mastercard tarjeta visa карта"
)
_PHONE_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone телефон"
)

# A match can start only at the beginning of a run of its characters, or where the previous match ended. Anchoring
# the patterns there does not change the matches, but keeps the search linear on texts with very long runs.
CORE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        score=0.8,
        context="contact correo courriel email mail mailto почта",
        is_core=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        trigger=r"\.[0-9]",
        score=0.6,
        context="address client host ip ipv4 login server",
        confirm=checksums.is_ipv4,
        is_core=True,
    ),
    Recognizer(
        kind="card",
        pattern="[0-9](?:[ -]?[0-9])++",
        trigger="[0-9]",
        score=0.6,
        context=_CARD_WORDS,
        confirm=checksums.is_card,
        is_core=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        0.6,
        _PHONE_WORDS,
        checksums.is_phone,
        is_core=True,
    ),
)

EXTENDED_RECOGNIZERS = (
    # The greedy core patterns consume adjacent numbers and then fail validation. These two catch the common formats.
    Recognizer(
        kind="card_number",
        pattern=r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        trigger="[0-9]",
        score=0.6,
        context=_CARD_WORDS,
        confirm=checksums.is_card,
    ),
    Recognizer(
        "phone_number",
        r"\+[0-9]{1,3} ?\([0-9]{3}\) ?[0-9]{3}-[0-9]{2}-?[0-9]{2}\b",
        r"\+",
        0.6,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        "[0-9]",
        0.9,
        "account bank compte cuenta iban konto",
        checksums.is_iban,
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        "-[0-9]",
        0.5,
        "social ssn",
        checksums.is_us_ssn,
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries("[0-9]{3} [0-9]{2} [0-9]{4}"),
        "[0-9]",
        0.2,
        "social ssn",
        checksums.is_us_ssn,
    ),
    Recognizer(
        "national_id",
        _with_word_boundaries("[0-9XYZ][0-9]{7}-?[A-Z]"),
        "[0-9]",
        0.5,
        "dni nie nif",
        checksums.is_spanish_dni,
    ),
    Recognizer(
        kind="national_id",
        pattern=_with_word_boundaries(
            "[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}"
        ),
        trigger="[0-9]",
        score=0.5,
        context="insee nir sociale sécurité",
        confirm=checksums.is_french_nir,
    ),
    Recognizer(
        kind="national_id",
        pattern=_with_word_boundaries("[0-9]{3}-[0-9]{3}-[0-9]{3}[ -][0-9]{2}"),
        trigger="-[0-9]",
        score=0.5,
        context="snils снилс",
        confirm=checksums.is_russian_snils,
    ),
    Recognizer(
        "national_id",
        _with_word_boundaries("[0-9]{3}(?:[ -]?[0-9]{3}){2}"),
        "[0-9]",
        0.2,
        "insurance",
        checksums.passes_luhn,
    ),
    Recognizer(
        "health_id",
        _with_word_boundaries("[0-9]{3} ?[0-9]{3} ?[0-9]{4}"),
        "[0-9]",
        0.2,
        "nhs",
        checksums.is_nhs_number,
    ),
    Recognizer(
        kind="tax_id",
        pattern=_with_word_boundaries("[1-9][0-9](?: ?[0-9]{3}){3}"),
        trigger="[0-9]",
        score=0.2,
        context="identifikationsnummer idnr steuer tax",
        confirm=checksums.is_german_tax_id,
    ),
    Recognizer(
        "tax_id",
        _with_word_boundaries("[0-9]{12}"),
        "[0-9]",
        0.3,
        "inn tax инн",
        checksums.is_russian_inn,
    ),
    Recognizer(
        "routing_number",
        _with_word_boundaries("[0-9]{9}"),
        "[0-9]",
        0.2,
        "aba routing",
        checksums.is_routing_number,
    ),
    Recognizer(
        kind="passport",
        pattern=_with_word_boundaries("[0-9]{4} [0-9]{6}|[A-Z]{0,2}[0-9]{7,9}"),
        trigger="[0-9]",
        score=0.2,
        context="pasaporte passeport passport reisepass паспорт",
    ),
    Recognizer(
        kind="birth_date",
        pattern=_with_word_boundaries(
            "[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"
        ),
        trigger="[0-9]",
        score=0.2,
        context="birth birthday born dob geboren geburtsdatum nacimiento naissance рождения",
    ),
    Recognizer(
        "local_phone",
        _with_word_boundaries(r"\([2-9][0-9]{2}\) ?[0-9]{3}-[0-9]{4}"),
        "-[0-9]",
        0.5,
        _PHONE_WORDS,
    ),
    Recognizer(
        kind="local_phone",
        pattern=_with_word_boundaries("[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}"),
        trigger="[0-9]",
        score=0.2,
        context=_PHONE_WORDS,
        confirm=checksums.is_phone,
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        trigger=":",
        score=0.6,
        context="address host ip ipv6",
        confirm=checksums.is_ipv6,
    ),
    Recognizer(
        "mac_address",
        r"(?<![\w:])[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?![\w:])",
        ":",
        0.6,
        "device mac",
    ),
    Recognizer(
        "wallet",
        rf"\b[13][{checksums.BASE58}]{{25,34}}\b",
        "[0-9]",
        0.9,
        "btc",
        checksums.is_bitcoin_address,
    ),
    Recognizer(
        kind="secret",
        pattern=r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? ?[=:] ?["']?\K[\w+/=.~-]{8,}+""",
        trigger="[=:]",
        score=0.85,
        confirm=checksums.looks_random,
    ),
    Recognizer("secret", r"://[^\s:/@]++:\K[^\s:/@]++(?=@)", "://", 0.85),
    Recognizer("secret", r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b", "A[KS]IA", 0.85),
    Recognizer("secret", r"\b(?:gh[opsu]_|[rs]k_live_)[A-Za-z0-9]{24,}+", "_", 0.85),
    Recognizer(
        "secret",
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]++",
        "eyJ",
        0.9,
        confirm=checksums.is_web_token,
    ),
    Recognizer(
        kind="secret",
        pattern=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        trigger="-----BEGIN",
        score=1.0,
    ),
)

RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS
CORE_KINDS = tuple(recognizer.kind for recognizer in CORE_RECOGNIZERS)


def find_personal_data(
    df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Scan each text in full and add ``findings`` and a ``masked`` copy with placeholders such as ``[EMAIL]``.

    Findings are sorted by start offset, then by recognizer order. Core findings may overlap, in which case they are
    masked together; other findings are dropped if an earlier recognizer's findings fully cover them. A text with no
    findings, including a null text, gets an empty list and a null ``masked``.
    """
    shared_scanner = Shared(df.sparkSession, PiiScanner, recognizers, min_score)

    def scan(content: str) -> tuple:
        findings = shared_scanner.get().findings(content)
        return findings, mask_findings(content, findings) if findings else None

    output_schema = "findings array<struct<kind: string, start: long, end: long, score: double>>, masked string"
    return with_computed_columns(df, [sanitize_text(text)], output_schema, scan)


def mask_personal_data(
    df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Replace findings in the text column with placeholders, preserving all rows, columns and null texts."""
    return rewrite_text_column(
        df,
        text,
        lambda text_df: find_personal_data(text_df, recognizers, min_score),
        "masked",
    )


def mask_findings(text: str, findings: Sequence[Finding]) -> str:
    """Replace each group of overlapping findings with one placeholder, named after the first finding's kind."""
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


class PiiScanner:
    """Applies recognizers to one text at a time."""

    def __init__(
        self,
        recognizers: Sequence[Recognizer] = RECOGNIZERS,
        min_score: float = MIN_SCORE,
    ):
        self._min_score = min_score
        self._patterns = {
            recognizer: regex.compile(recognizer.pattern) for recognizer in recognizers
        }
        self._triggers = {
            recognizer.trigger: re.compile(recognizer.trigger)
            for recognizer in recognizers
        }

    def findings(self, text: str) -> list[Finding]:
        matched_triggers = {
            trigger
            for trigger, pattern in self._triggers.items()
            if pattern.search(text)
        }
        results, covered = [], bytearray(len(text))
        for recognizer in self._patterns:
            if recognizer.trigger not in matched_triggers:
                continue
            for finding in self._confirmed(recognizer, text):
                _, start, end, score = finding
                if recognizer.is_core or (
                    score >= self._min_score and covered.find(0, start, end) >= 0
                ):
                    results.append(finding)
                    covered[start:end] = b"\1" * (end - start)
        return sorted(results, key=lambda finding: finding.start)

    def _confirmed(self, recognizer: Recognizer, text: str) -> Iterator[Finding]:
        for match in self._patterns[recognizer].finditer(text):
            if recognizer.confirm(match[0]):
                start, end = match.span()
                context = f"{text[max(0, start - CONTEXT_BEFORE) : start]} {text[end : end + CONTEXT_AFTER]}"
                words = set(re.findall(r"[^\W\d_]+", context.lower()))
                polarity = bool(words.intersection(recognizer.context.split())) - bool(
                    words & NEGATIVE_CONTEXT_WORDS
                )
                score = min(1.0, max(0.0, recognizer.score + CONTEXT_WEIGHT * polarity))
                yield Finding(recognizer.kind, start, end, round(score, 2))
