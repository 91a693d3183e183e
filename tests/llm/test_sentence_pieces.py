"""Test encoding and decoding against the sentencepiece library."""

import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from airtally.llm.queries import (
    PIECE_MODEL_FILE,
    load_piece_model,
    sentencepiece_round_trip,
)
from airtally.llm.sentence_pieces import with_decoded_text, with_token_ids
from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    prose,
    texts_by_id,
    add_conflicting_columns,
)
from tests.support import to_sorted_rows

deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

FRAGMENTS = [
    *"a the in er . = - 0 é 北 🙂 𠀀 ▁ <s> <0x41> �".split(),
    " ",
    "  ",
    "\n",
    "\r",
    "\x00",
]
text_strategy = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    return SentencePieceProcessor(model_file=path, add_bos=True, add_eos=True)


@deterministic_settings
@given(batch=st.lists(text_strategy, min_size=1, max_size=6))
def test_encode_matches_sentencepiece(model, library, batch):
    sliced = pa.array(["before", *batch, "after"])[1:-1]
    assert model.encode(sliced).to_pylist() == [library.encode(text) for text in batch]


@deterministic_settings
@given(
    batch=st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([0, 1, 2, 259, 28705]))
    )
)
def test_decode_matches_sentencepiece(model, library, batch):
    decoded = model.decode(pa.array(batch, pa.list_(pa.int32())))
    assert decoded == [library.decode(ids) if ids else "" for ids in batch]


@pytest.mark.parametrize(
    "unit", [" ", "a", "=", "ab", "𠀀e", prose(1).replace(" ", "")]
)
def test_merge_order_matches_sentencepiece_across_word_lengths(model, library, unit):
    lengths = [*range(1, 40), 254, 255, 256, 257, 30_000]
    batch = [(unit * length)[:length] for length in lengths]
    assert model.encode(pa.array(batch)).to_pylist() == library.encode(batch)


def test_edge_case_rows_round_trip(spark, model):
    encoded_df = with_token_ids(
        add_conflicting_columns(create_documents_df(spark, edge_case_rows())), model
    )
    expected_df = create_documents_df(
        spark, [(n, (text or "").replace("▁", " ")) for n, text, _ in edge_case_rows()]
    )
    decoded_df = with_decoded_text(encoded_df, model).select("doc_id", "decoded")
    assert to_sorted_rows(decoded_df) == to_sorted_rows(expected_df.drop("source"))


def test_decode_skips_nulls_and_rejects_out_of_vocabulary_ids(model):
    assert model.decode(pa.array([None, [None, 264]], pa.list_(pa.int32()))) == [
        "",
        "a",
    ]
    with pytest.raises(IndexError):
        model.decode(pa.array([[32_000]]))


def test_query_digests_match_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc_id, text in sorted(texts_by_id(sample_dir).items()):
        ids = library.encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert to_sorted_rows(sentencepiece_round_trip(spark, sample_dir)) == expected
