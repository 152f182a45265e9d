"""Check vectorised word tokenization against equivalent regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offertrail.llm.arrays import sort_hashes
from offertrail.llm.texts import (
    tokenize_alphanumeric,
    slice_batches,
    tokenize_whitespace,
)

TEXTS = st.lists(
    st.none() | st.text("abAB9éÉ日 \t\n\x0b,—«。", max_size=40), max_size=6
)


def assert_hashes_match_words(tokens, expected: list[list[str]]) -> None:
    assert tokens.counts.tolist() == list(map(len, expected))
    expected_words = [word for doc_words in expected for word in doc_words]
    word_hash_pairs = set(zip(expected_words, tokens.hashes.tolist(), strict=True))
    assert (
        len(word_hash_pairs)
        == len(set(expected_words))
        == len(set(tokens.hashes.tolist()))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_whitespace_tokenizer_lowercases_only_ascii(texts):
    lowercased = [(text or "").encode().lower().decode() for text in texts]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in lowercased]
    assert_hashes_match_words(
        tokenize_whitespace(pa.array(texts, pa.string())), expected
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_alphanumeric_tokenizer_ignores_case_and_punctuation(texts):
    expected = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    assert_hashes_match_words(
        tokenize_alphanumeric(pa.array(texts, pa.string())), expected
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * offset + "b" + "a" * (40 - offset) for offset in range(41)] + [
        "a" * n for n in range(1, 42)
    ]
    assert_hashes_match_words(tokenize_whitespace(pa.array([" ".join(words)])), [words])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_hash_sort_is_stable_even_when_only_low_bits_differ(hashes):
    sorted_hashes, indices = sort_hashes(np.array(hashes, np.uint64))
    assert list(zip(sorted_hashes.tolist(), indices.tolist())) == sorted(
        zip(hashes, range(len(hashes)))
    )


def test_batch_slicing_preserves_rows_and_splits_at_long_texts():
    batch = pa.record_batch({"text": ["a" * 10, "b" * 5000, None, "c" * 10]})
    assert [
        len(chunk) for chunk in slice_batches([batch, batch.slice(0, 0)], 1000)
    ] == [2, 2]
