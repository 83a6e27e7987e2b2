"""Tests for the backtracking encoder and the decoder against the SentencePiece library."""

import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from reelcast.errors import MalformedInputError
from reelcast.llm import queries, tokenization
from reelcast.llm.piece_model import DEFAULT_MODEL_FILE, NORMAL, PieceModel
from reelcast.llm.tokenization import PieceDecoder, PieceEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)

MODEL_FILE = (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_FILE).read_bytes()
MODEL = PieceModel.parse(MODEL_FILE)
ENCODER = PieceEncoder(MODEL)
DECODER = PieceDecoder(MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=MODEL_FILE)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(deadline=None, database=None, max_examples=1500)
@given(st.text() | st.text(" ▁ab\n") | st.text("-=*. "))
def test_encode_matches_sentencepiece(text):
    assert ENCODER.encode(text) == packed(REFERENCE_TOKENIZER.encode(text))


def test_encodes_single_pieces_and_sequences_that_force_backtracking():
    rng = random.Random(1)
    pieces = list(MODEL.ids_of_kind(NORMAL))
    sequences = [
        "".join(rng.choices(pieces, k=12)).replace(" ", "") for _ in range(2000)
    ]
    repeats = [
        pattern * n + suffix
        for pattern in (" ", "-", "=", "a", "ab", "0")
        for n in range(70)
        for suffix in ("", "the")
    ]
    for text in [
        *pieces,
        *sequences,
        *repeats,
        "".join(sequences),
        " " * 100_000,
        "<s> </s> <unk> <0x41>",
    ]:
        assert ENCODER.encode(text) == packed(REFERENCE_TOKENIZER.encode(text)), text[
            :80
        ]


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        st.integers(0, 31_999)
        | st.integers(0, 265)
        | st.sampled_from([0, 1, 2, 35, 259, 28705]),
        max_size=9,
    )
)
def test_decode_matches_sentencepiece(ids):
    assert DECODER.decode(pa.array([packed(ids)])).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids)
    ]


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenization, "CACHE_ENTRIES", 3)
    text = "the quick brown fox jumps over the lazy dog " * 3
    assert PieceEncoder(MODEL).encode(text) == packed(REFERENCE_TOKENIZER.encode(text))


def test_decodes_null_as_empty_string_and_out_of_vocabulary_id_as_unknown():
    assert DECODER.decode(pa.array([None, packed([40_000])])).to_pylist() == [
        "",
        REFERENCE_TOKENIZER.decode([0]),
    ]


def test_rejects_unsupported_model_type():
    unigram_type_override = bytes([0x12, 2, 0x18, 1])
    with pytest.raises(MalformedInputError, match="merge type"):
        PieceModel.parse(MODEL_FILE + unigram_type_override)


def test_round_trips_edge_case_and_duplicate_rows_in_spark(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    ids_col = tokenization.encode("text", MODEL)
    rows = docs_df.select(
        "text", tokenization.id_array(ids_col), tokenization.decode(ids_col, MODEL)
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for text, token_ids, decoded in rows:
        assert (token_ids, decoded) == (
            REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True),
            text or "",
        )
    assert documents(spark, []).select(ids_col).collect() == []


def test_round_trip_digests_match_sentencepiece(spark, medium_data):
    actual = collect_by_id(queries.token_round_trip(spark, medium_data))
    for doc in read_parquet_rows(medium_data, "documents"):
        ids = REFERENCE_TOKENIZER.encode(doc["text"] or "", add_bos=True, add_eos=True)
        assert actual.pop(doc["doc_id"]) == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(packed(ids)).hexdigest(),
            "decoded_sha256": sha256(
                REFERENCE_TOKENIZER.decode(ids).encode()
            ).hexdigest(),
        }
    assert not actual
