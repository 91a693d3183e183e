"""Test anchor-based PII detection against reference regexes. All personal data is synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.personal_data import find_spans, mask_personal_data
from airtally.llm.queries import personal_data_spans
from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    texts_by_id,
    add_conflicting_columns,
)
from tests.support import to_sorted_rows


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_card(text):
    weighted = [
        digit * (1 + index % 2)
        for index, digit in enumerate(extract_digits(text)[::-1])
    ]
    return (
        14 <= len(weighted) <= 19
        and sum(n - 9 if n > 9 else n for n in weighted) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@ . - + ( ) a Z _ é K ſ 🙂 ٣ 0 7 255 256 0001 1.2 .3.4 b.org x@y.z +1 555 12345".split(),
    " ",
    "4111 1111",
    "4111111111111111",
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_anchor_expansion_matches_regex_search(text):
    assert [tuple(span) for span in find_spans(text)] == find_reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("999.1.2.3.4 1.2.3.4.5", [("ip", "1.2.3.4")]),
        ("1 4111-1111-1111-1111", []),
        ("see ftp://ann:pw@host/x or https://host:80/a@b", [("login", "ann:pw")]),
        (
            "at 12b Old Mill Street, not 2 doors up the road",
            [("address", "12b Old Mill Street")],
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 and more",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("iban gb83west12345698765432", []),
        (
            "account no. 12-345678, my account is 5 years old",
            [("account", "12-345678")],
        ),
        ("SSN: 000-12-3456, classn 1234567", [("identity", "000-12-3456")]),
        ("Passport number X1234567", [("identity", "X1234567")]),
        ('token = "0a1b2c3d4e", a token: gratitude', [("secret", "0a1b2c3d4e")]),
        ("SECRET_KEY='0a1b2c3d4e' token_count=12345678k", [("secret", "0a1b2c3d4e")]),
        ('{"secretAccessKey": "0a1b/2c3d+4e"}', [("secret", "0a1b/2c3d+4e")]),
        ("X-API-Key: 0a1b2c3d4e", [("secret", "0a1b2c3d4e")]),
        (
            "Authorization: Bearer 0a1b.2c3d, the bearer promised",
            [("secret", "0a1b.2c3d")],
        ),
        ("redis://:pw@host:6379", [("login", ":pw")]),
        ("mongodb+srv://ann:pw@host, not ://a:b@c", [("login", "ann:pw")]),
    ],
)
def test_span_boundaries_and_context_keywords(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "a@",
        "1",
        "1.",
        "+1 ",
        "http://",
        "a://:",
        "token=",
        "secret_key",
        "bearer ",
    ],
)
def test_pathological_inputs_take_linear_time(unit):
    text = f"{unit * 100_000}, a@b.org"
    assert find_spans(text)[-1] == ("email", len(text) - 7, len(text))


def test_masking_uses_code_point_offsets_and_preserves_non_pii_text(spark):
    pii_rows = [(40, "İ🙂 Ann@Example.org, +1 (555) 010-0199; 1.2.3.4@x.org!", None)]
    expected = [(40, "İ🙂 [EMAIL], [PHONE]; [EMAIL]!", None)]
    expected += [
        (doc_id, text or "", source) for doc_id, text, source in edge_case_rows()
    ]
    masked_df = mask_personal_data(
        add_conflicting_columns(create_documents_df(spark, pii_rows + edge_case_rows()))
    )
    assert to_sorted_rows(masked_df.drop("personal_data")) == to_sorted_rows(
        add_conflicting_columns(create_documents_df(spark, expected))
    )


def test_query_matches_regex_search(spark, sample_dir):
    texts = texts_by_id(sample_dir)
    rows = personal_data_spans(spark, sample_dir).collect()
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert len(rows) == len(texts) and any(row.n_email for row in rows)
