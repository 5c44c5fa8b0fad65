"""Tests that both encoders match their reference libraries on whole texts."""

import pickle
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tablemimic.errors import Refused
from tablemimic.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY
from tablemimic.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tablemimic.llm.tokens import DocumentEncoder, get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

FRAGMENTS = [*" \n\t\r.,!'*#aeé1▁\x1c\x85\xa0\u2028\u3000", "  ", " " * 17]
FRAGMENTS += ["'s", "the", "ing", "ß", "<|endoftext|>", "--"]
# IDs of the unknown and control tokens, byte tokens that can form characters, and spaces.
SPECIAL_IDS = [0, 1, 2, 35, 172, 198, 229, 153, 132, 259, 28705]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_vocabulary_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(get_vocabulary_path(PIECE_VOCABULARY)))


def as_bytes(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference(encoder, library_ids, texts):
    assert list(map(unpacked, encoder.encode(as_bytes(texts)))) == list(
        map(library_ids, texts)
    )


def test_encoder_handles_full_cache_and_is_picklable_after_use(
    library_ids, monkeypatch
):
    monkeypatch.setattr("tablemimic.llm.words.CACHE_BYTES", 500)
    encoder = DocumentEncoder(get_vocabulary_path(BYTE_VOCABULARY))
    for text in [generate_text(0, 300), *EDGE_CASE_TEXTS, generate_text(1, 300)]:
        assert unpacked(*encoder.encode(as_bytes([text]))) == library_ids(text)
    assert pickle.loads(pickle.dumps(encoder)).encode(as_bytes([""])) == [bytes(4)]


def test_rejects_vocabulary_that_normalises_text():
    with pytest.raises(Refused, match="byte-level"):
        DocumentEncoder(get_vocabulary_path("word_bpe_49k.json"))


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_backtracking_encoder_matches_sentencepiece(model, library, texts):
    assert list(
        map(unpacked, model.encode(as_bytes(texts)).to_pylist())
    ) == library.encode(texts)


def test_encoding_matches_sentencepiece_for_entire_vocabulary(model, library):
    pieces = (
        np.random.default_rng(0)
        .permutation([library.id_to_piece(n) for n in range(len(library))])
        .tolist()
    )
    texts = ["".join(pieces[start : start + 4]) for start in range(0, len(pieces), 4)]
    assert list(
        map(unpacked, model.encode(as_bytes(texts)).to_pylist())
    ) == library.encode(texts)


@given(st.lists(st.sampled_from(SPECIAL_IDS) | st.integers(0, 31_999), max_size=8))
@settings(deadline=None, max_examples=1_000)
def test_decoding_matches_sentencepiece(model, library, ids):
    assert model.decode(pa.array([struct.pack(f"<{len(ids)}I", *ids)])).to_pylist() == [
        library.decode(ids) or ""
    ]


def test_decode_handles_null_truncated_and_unknown_ids(model):
    assert model.decode(pa.array([None, b"\x01", b"\xff" * 4])).to_pylist() == [
        "",
        "",
        " ⁇ ",
    ]


def test_every_row_is_encoded_and_decoded(spark, model, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 600_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = make_documents(spark, rows)
    result = decode_pieces(
        encode_pieces(docs, model), model, output="decoded"
    ).collect()
    assert (
        len(result) == len(rows) and encode_pieces(docs.limit(0), model).collect() == []
    )
    for row in result:
        assert unpacked(row.ids) == library.encode(row.text or "")
        assert row.decoded == (library.decode(unpacked(row.ids)) or "")
