from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import SAMPLE_PROSE, ascii_lower, index_by_id, write_corpus
from tillguard.llm import queries
from tillguard.llm.licenses import WATCHED_PHRASES, LicenseScanner, parse_signatures

SCANNER = LicenseScanner(parse_signatures(), WATCHED_PHRASES)
BSD = """All rights reserved. Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions must retain the above notice."""
NO_ENDORSEMENT = "3. Neither the name of the holder nor those of its contributors may be used to endorse or promote"


def test_query_matches_reference_implementation(spark, tmp_path, texts):
    texts = [
        *texts,
        "cc-by-nc CC BY NC;cc by ncé",
        "not licensed under\nthe MIT_license",
        "Apache License Version 20",
    ]
    actual = index_by_id(
        queries.detect_license_statements(spark, write_corpus(tmp_path, texts))
    )
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        matches = {
            start: label
            for phrase, label in WATCHED_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        bounds = (min(matches, default=None), max(matches, default=None))
        labels = sorted(set(matches.values()))
        assert tuple(actual[doc_id].values())[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(actual[doc_id]["labels"].split(","))
        assert (
            (0 < actual[doc_id]["score"] <= 1)
            if actual[doc_id]["labels"]
            else actual[doc_id]["score"] == 0
        )


@pytest.mark.parametrize(
    "text, labels",
    [
        ("// SPDX-License-Identifier: Apache-2.0", ["apache-2"]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["lgpl-2.1"]),
        ("SPDX-License-Identifier: Glide", ["unknown-license"]),
        ("licensed under the GNU General Public License, version 3.", ["gpl-3"]),
        ("under the GNU Lesser General Public Licence", ["lgpl"]),
        ("the GNU Affero General Public License v3.0", ["agpl-3"]),
        (
            "GNU Lesser General Public License as published by the Free\n * Software Foundation; v2.1",
            ["lgpl-2.1"],
        ),
        (
            "Dual licensed: GPLv2 or the Mozilla Public License, v. 2.0",
            ["gpl-2", "mpl-2"],
        ),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", ["cc-by-nc-sa"]),
        ("https://creativecommons.org/licenses/by-nd/4.0/", ["cc-by-nd"]),
        ("Licensed under CC BY-SA 3.0", ["cc-by-sa"]),
        ("Creative Commons Namensnennung - Nicht-kommerziell 4.0", ["cc-by-nc"]),
        (
            "Copyright (c) 2021 Somebody. Tous droits réservés.",
            ["all-rights-reserved", "copyright"],
        ),
        (BSD, ["bsd-2-clause"]),
        (f"{BSD} {NO_ENDORSEMENT}", ["bsd-3-clause"]),
        (
            f"{BSD} 2. All advertising materials must mention it. {NO_ENDORSEMENT}",
            ["bsd-4-clause"],
        ),
        (
            "This is free and unencumbered software released into the public domain.",
            ["unlicense"],
        ),
        (
            "GNU Lesser General Public License as published by the Free Software Foundation; version 2, or",
            ["lgpl-2"],
        ),
        (
            "Permission is granted to make and distribute verbatim copies of this manual",
            ["latex2e"],
        ),
        (
            "Permission is granted to anyone to use this program as long as this comment stays.",
            ["custom-grant"],
        ),
        (
            'It may be copied and redistributed. Provided "as is", no warranty.',
            ["custom-grant", "warranty-disclaimer"],
        ),
        (
            "Apache-2.0 licensed. See the License for the specific language governing permissions.",
            ["apache-2"],
        ),
        ("Planning permission is granted for the new pier.", []),
        ("The film is not in the public domain.", []),
        ("This file is not licensed under the GNU GPL.", []),
        ("They studied at MIT, flew an Apache and lost their driver's license.", []),
        (SAMPLE_PROSE, []),
    ],
)
def test_selects_most_specific_signature(text, labels):
    assert SCANNER.scan(text)[3] == labels


def test_reports_watched_phrase_inside_longer_license_name():
    _, phrases, detections, labels, _ = SCANNER.scan("Shared as CC BY-NC-ND 4.0")
    assert [match[:3] for match in phrases + detections] == [
        ("cc-by-nc", 2, 5),
        ("cc-by-nc-nd", 2, 6),
    ]
    assert labels == ["cc-by-nc", "cc-by-nc-nd"]


def test_license_grant_scores_higher_than_mention():
    assert (
        SCANNER.scan("Provided under the terms of the ISC license")[4]
        > SCANNER.scan("I like the ISC license")[4]
    )


def test_resolves_overlaps_by_priority_then_length_then_order():
    tables = [
        ("strong b b c", 0.9),
        ("weak a a b\nshort x x y\nlong x x y z\ntwin x x y z\nnext z z z", 0.5),
    ]
    assert LicenseScanner(parse_signatures(tables), {}).scan("a b c x y z z")[3] == [
        "long",
        "next",
        "strong",
    ]


def test_every_signature_match_contains_a_keyword():
    signatures = parse_signatures()
    assert len(signatures) > 300
    for signature in signatures:

        @settings(max_examples=10, derandomize=True)
        @given(
            st.from_regex(signature.pattern.replace("[^ ]+", "word"), fullmatch=True),
            st.just(signature),
        )
        def assert_has_keyword(example, rule):
            assert set(example.split()) & set(rule.keywords)

        assert_has_keyword()
