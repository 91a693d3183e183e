"""Tests for chunked fingerprinting and exact deduplication, including hash collisions."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.exact_dedup import (
    Fingerprinter,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.support import create_documents_df, prose, add_conflicting_columns
from tests.support import to_sorted_rows


@settings(deadline=None, derandomize=True, database=None)
@given(st.binary(max_size=200), st.integers(1, 64))
def test_chunk_hashes_sum_to_full_text_polynomial_hash(text, chunk_bytes):
    hasher = Fingerprinter(chunk_bytes)
    chunk_hashes = [
        hasher.share(chunk, index) for index, chunk in enumerate(hasher.chunks(text))
    ]
    polynomial = sum(
        byte * hasher.base**position for position, byte in enumerate(text.lower())
    )
    assert sum(chunk_hashes) % hasher.modulus == polynomial % hasher.modulus


@pytest.mark.parametrize(
    "hasher", [Fingerprinter(3), Fingerprinter(3, modulus=3, base=2)]
)
def test_duplicate_groups_are_exact_regardless_of_hash_collisions(spark, hasher):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAbéÉ", k=rng.randrange(6))) for _ in range(600)]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text.replace("A", "a")].append(doc_id)
    expected = [
        (n, ids[-1], len(ids), n == ids[-1]) for ids in groups.values() for n in ids
    ]
    result = exact_duplicates(create_documents_df(spark, enumerate(texts)), hasher)
    assert to_sorted_rows(result.drop("row_key")) == sorted(expected)


def test_keeps_one_row_per_text_with_duplicate_and_null_ids(spark):
    long_text = prose(1, 40_000)
    expected_rows = [
        (2, long_text.upper(), "a"),
        (3, f"{long_text[:-1]}!", "a"),
        (5, "twice", "a"),
        (5, "same id", "a"),
        (6, None, "a"),
        (-7, "beats null", "a"),
        (None, "only null ids", "a"),
    ]
    duplicate_rows = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (5, "twice", "a"),
        (5, "twice", "b"),
        (4, "", "a"),
        (None, "beats null", "a"),
        (None, "only null ids", "a"),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, duplicate_rows + expected_rows)
    )
    result = drop_exact_duplicates(docs)
    assert result.columns == docs.columns
    assert to_sorted_rows(result) == to_sorted_rows(
        add_conflicting_columns(create_documents_df(spark, expected_rows))
    )
