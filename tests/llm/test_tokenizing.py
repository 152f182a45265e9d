"""Check the transducer's token IDs and decoded text against the SentencePiece library."""

import os
import random
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from offertrail.llm import tokenizing
from offertrail.llm.piece_models import PieceType, parse_model
from offertrail.llm.queries import piece_encodings
from offertrail.llm.transducer import Transducer
from tests.llm.corpora import make_edge_case_rows
from tests.support import values

EDGE_CASE_TEXT = st.text("   \n\t▁=-.aabcehintéß日本ﬁＡ①\u0301🙂\x00", max_size=60)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(max_size=30), max_size=20)


def load_tokenizers(model_proto: bytes) -> tuple[Transducer, SentencePieceProcessor]:
    return Transducer(parse_model(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.fixture(scope="module")
def bpe():
    return load_tokenizers(
        Path(os.environ["TOKENIZER_DIR"], tokenizing.DEFAULT_MODEL).read_bytes()
    )


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    size, varint_prefix = len(payload), b""
    while size > 127:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


def encode_piece(
    text: str, score: float = 0.0, kind: PieceType = PieceType.NORMAL
) -> bytes:
    return encode_proto_field(
        1,
        encode_proto_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([24, kind]),
    )


@pytest.fixture(scope="module")
def unigram():
    """Load a synthetic unigram model with the standard NFKC normaliser and no byte fallback."""
    rng = random.Random(1)
    vocabulary = "▁ a b c e h i n t f é 日 ▁a ab abc bc ▁t th the he in fi 日本 ▁the hint".split()
    pieces = b"".join(encode_piece(text, -rng.uniform(2, 9)) for text in vocabulary)
    normaliser = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return load_tokenizers(
        encode_piece("<unk>", kind=PieceType.UNKNOWN)
        + pieces
        + encode_proto_field(3, normaliser.serialized_normalizer_spec())
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(bpe, unigram, texts):
    for transducer, reference in (bpe, unigram):
        ids = transducer.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [reference.encode(text) for text in texts]
        assert transducer.decode(ids).to_pylist() == list(
            map(reference.decode, ids.to_pylist())
        )


def test_bpe_merge_tie_breaking_matches_sentencepiece(bpe):
    transducer, reference = bpe
    texts = [
        f"a{pattern * count}b"
        for pattern in (" ", "=", "ab", ".")
        for count in range(70)
    ]
    assert transducer.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_sample_corpus_encoding_matches_sentencepiece(sample, bpe):
    texts = dict(
        values(
            sample.spark.read.parquet(f"{sample.folder}/documents.parquet"),
            "doc_id",
            "text",
        )
    )
    encoded = values(piece_encodings(sample.spark, sample.folder))
    expected = {doc_id: bpe[1].encode(text) for doc_id, text in texts.items()}
    assert sorted(encoded) == [
        (n, ids, len(ids), True) for n, ids in sorted(expected.items())
    ]


def test_edge_case_rows_round_trip(frame):
    rows = make_edge_case_rows()
    decoded_df = tokenizing.decode(tokenizing.encode(frame(rows)).filter("round_trip"))
    assert Counter(values(decoded_df)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert values(tokenizing.encode(frame([(1, "a▁b")])), "round_trip") == [(False,)]
    assert tokenizing.decode(tokenizing.encode(frame([]))).isEmpty()


def test_decode_handles_null_control_and_invalid_token_ids(frame, bpe):
    hello_ids = bpe[1].encode("hello")
    token_id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [-1, None, 10**6],
        [bpe[1].piece_to_id("<0xFF>")],
    ]
    decoded_df = tokenizing.decode(
        frame(enumerate(token_id_lists), "doc_id long, token_ids array<int>")
    )
    assert [text for _, text in sorted(values(decoded_df))] == [
        "",
        "",
        "hello",
        " ⁇ " * 3,
        "\ufffd",
    ]


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="user-defined"):
        parse_model(encode_piece("<tag>", kind=PieceType.USER_DEFINED))
