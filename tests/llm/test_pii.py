"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic or published examples."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import SAMPLE_PROSE, index_by_id, documents
from tillguard.llm import queries
from tillguard.llm.pii import CORE_KINDS, PiiScanner, mask_personal_data

SCANNER = PiiScanner()
TEXT_FRAGMENTS = [
    *"a1 .@+-_(é٣\U0001f9ed",
    "255.",
    "0256",
    "1.2",
    "4242",
    "0000",
    "a@b.c",
]


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + pos % 2)) for pos, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_core_spans(text: str) -> list[tuple[str, int, int]]:
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_matches(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end, _ in SCANNER.findings(text)]


def test_query_matches_reference_regexes(spark, corpus, texts):
    actual = index_by_id(queries.detect_pii(spark, corpus))
    assert (
        len(actual) == len(texts)
        and sum(row["spans"] != "" for row in actual.values()) > 5
    )
    for doc_id, text in enumerate(texts):
        spans = reference_core_spans(text or "")
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in CORE_KINDS]
        assert list(actual[doc_id].values())[1:6] == [
            *counts,
            hashlib.sha256(",".join(span_strings).encode()).hexdigest(),
        ]
        assert set(span_strings) <= set(actual[doc_id]["spans"].split(","))


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30))
def test_core_kinds_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        finding[:3] for finding in SCANNER.findings(text) if finding.kind in CORE_KINDS
    ] == reference_core_spans(text)


@pytest.mark.parametrize(
    "kind, lead, valid, broken",
    [
        ("card", "", "4111 1111 1111 1111", "4111 1111 1111 1112"),
        ("iban", "", "GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 33"),
        ("iban", "", "DE89370400440532013000", "DE88370400440532013000"),
        ("national_id", "", "12345678Z", "12345678A"),
        ("national_id", "", "1 84 12 76 451 089 46", "1 84 12 76 451 089 45"),
        ("national_id", "", "112-233-445 95", "112-233-445 96"),
        ("national_id", "insurance number", "046 454 286", "046 454 287"),
        ("ssn", "", "219-09-9999", "666-09-9999"),
        ("health_id", "NHS number", "943 476 5919", "943 476 5918"),
        ("tax_id", "Steuer-ID", "86095742719", "86095742718"),
        ("tax_id", "ИНН", "500100732259", "500100732258"),
        ("routing_number", "routing", "111000025", "111000026"),
        ("ipv6", "", "2001:db8::8a2e:370:7334", "12:30:45"),
        (
            "wallet",
            "",
            "1BitcoinEaterAddressDontSendf59kuE",
            "1BitcoinEaterAddressDontSendf59kuF",
        ),
        ("secret", "api_key =", "9f8a7c6e5d4b3a21f0e9", "your_key_goes_here"),
        ("secret", "", "eyJhbGciOiJub25lIn0.e30.c2ln", "eyJub3RoaW5nIjoxfQ.e30.c2ln"),
    ],
)
def test_validators_accept_valid_and_reject_invalid_values(kind, lead, valid, broken):
    assert find_pii_matches(f"{lead} {valid}, or") == [(kind, valid)]
    assert kind not in dict(find_pii_matches(f"{lead} {broken}, or"))


def test_detects_adjacent_card_and_phone_numbers():
    card = "4111111111111111"
    phone = "+1 (202) 555-0100"
    assert find_pii_matches(f"{phone} {card} {card}") == [
        ("phone_number", phone),
        *[("card_number", card)] * 2,
    ]


def test_context_words_adjust_confidence_score():
    assert find_pii_matches("call 030 1234 5678 today") == [
        ("local_phone", "030 1234 5678")
    ]
    assert (
        find_pii_matches("we sold 030 1234 5678 today")
        == find_pii_matches("serial 219-09-9999")
        == find_pii_matches(SAMPLE_PROSE)
        == []
    )
    scores = [
        SCANNER.findings(f"{prefix} 10.0.0.1")[0].score
        for prefix in ("version", "at", "server")
    ]
    assert scores == [0.25, 0.6, 0.95]


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "1 ", "+1", "a@", "a:", "eyJ", "token=", "://a", "AB12", "-"],
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    SCANNER.findings(f"@ : .1 -1 + {unit * 60_000}")
    assert time.process_time() - start_time < 5


def test_masks_overlapping_spans_once_and_preserves_rows_without_pii(spark):
    texts = [
        "Mail jo@example.org or 4111111111111111@example.org from 192.0.2.7.",
        SAMPLE_PROSE,
        None,
        "",
    ]
    masked = [
        row["text"]
        for _, row in sorted(
            index_by_id(mask_personal_data(documents(spark, texts))).items()
        )
    ]
    assert masked == ["Mail [EMAIL] or [EMAIL] from [IP].", *texts[1:]]
