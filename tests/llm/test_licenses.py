"""Tests for license signatures, keyword prefilters and resolution of overlapping detections."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.licenses import rules, scan_text, with_licenses
from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_sorted_rows


def get_unsuppressed_labels(text):
    return [hit.label for hit in scan_text(text.encode())[1] if not hit.suppressed]


@pytest.mark.parametrize(
    "text, labels",
    [
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0"]),
        ("SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("Licensed under the Apache Licence, Version 2.0.", ["apache-2.0"]),
        ("the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        ("GNU Affero General Public License v3", ["agpl-3.0"]),
        ("CC BY-NC-SA 4.0", ["cc-by-nc-sa-4.0"]),
        ("https://creativecommons.org/licenses/by-sa/3.0/", ["cc-by-sa-3.0"]),
        ("Photo: CC BY someone", ["cc-by"]),
        ("either the MIT License or GPLv2", ["mit", "gpl-2.0"]),
        (
            "Permission is hereby granted, free of charge,\nto any person obtaining a copy",
            ["mit"],
        ),
        ("No part of this little book may be reproduced", ["proprietary"]),
        ("Tous droits réservés. Alle Rechte vorbehalten.", ["reserved", "reserved"]),
        (
            "Ich gehe mit dem Hund; admit license fees, acc by all rights, the Apache people",
            [],
        ),
    ],
)
def test_most_specific_signature_takes_precedence(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_suppressed_detections_are_reported_with_word_offsets():
    n_words, detections = scan_text(
        b"Under: the GNU General Public License, version 3."
    )
    assert n_words == 8
    assert [
        (hit.evidence, hit.start, hit.end, hit.suppressed) for hit in detections
    ] == [
        ("name", 2, 6, True),
        ("version", 2, 8, False),
        ("phrase", 3, 6, True),
    ]


def test_rules_define_over_200_unique_signatures():
    assert len({rule.pattern for rule in rules()}) == len(rules()) > 200


@pytest.mark.parametrize("first", range(0, len(rules()), 12))
@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(data=st.data())
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in rules()[first : first + 12]:
        pattern = (
            rule.pattern.pattern.decode().removesuffix("(?= )").replace("[^ ]+", "gap")
        )
        text = data.draw(st.from_regex(pattern, fullmatch=True)).encode()
        assert rule.keywords & set(text.split())
        assert rule.label in [hit.label for hit in scan_text(text)[1]]


def test_scans_full_text_and_finds_no_license_in_edge_case_rows(spark):
    long_doc = (40, f"{prose(5, 50_000)} Released under the MIT License.", None)
    scanned = with_licenses(
        add_conflicting_columns(
            create_documents_df(spark, [long_doc, *edge_case_rows()])
        )
    )
    result = scanned.select("licenses", "license_score", "detections.start", "size")
    assert to_sorted_rows(result) == [([], 0, [], "mine")] * 12 + [
        (["mit"], 0.7, [50_003], "mine")
    ]
