"""Represent text batches as byte buffers and hashed words, avoiding per-row Python objects."""

import itertools
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offertrail.llm import arrays

TextColumn = pa.Array | pa.ChunkedArray

SLICE_BYTES = 2 << 20
# Fixed per-row overhead, so that empty texts also count towards the slice size.
ROW_BYTES = 64

_SPACE = ord(" ")
_ASCII_FOLD_TABLE = bytes.maketrans(
    (string.ascii_uppercase + "\t\n\v\f\r").encode(),
    (string.ascii_lowercase + " " * 5).encode(),
)
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)
# UTF-8 encodings of Latin-1 symbols, general punctuation and CJK punctuation, given as
# (lead byte, minimum second byte, maximum second byte, width in bytes).
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


class Texts(NamedTuple):
    """A batch of texts stored as one contiguous byte buffer with row offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: TextColumn) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


class TokenizedTexts(NamedTuple):
    """A tokenized batch: each word's hash and first eight bytes, and each text's word count."""

    hashes: np.ndarray
    heads: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each word."""
        return arrays.parent_indices(self.counts)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return arrays.concat_ranges(0, self.counts)

    def ngrams(self, max_n: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each word, for n from 1 to ``max_n``.

        A hash is invalid if its n-gram would extend before the start of the word's text.
        """
        hashes = self.hashes
        yield hashes
        for _ in range(1, max_n):
            hashes = arrays.combine_hashes(np.roll(hashes, 1), self.hashes)
            yield hashes


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def tokenize_whitespace(column: TextColumn) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    texts = _with_trailing_space(column)
    return _split_at_spaces(
        Texts(_translate_bytes(texts.data, _ASCII_FOLD_TABLE), texts.offsets)
    )


def tokenize_alphanumeric(column: TextColumn) -> TokenizedTexts:
    """Split texts into lowercase runs of letters and digits in any script, dropping punctuation."""
    texts = _with_trailing_space(pc.utf8_lower(column))
    data = _translate_bytes(texts.data, _ASCII_PUNCTUATION_TO_SPACE)
    for lead_byte, low, high, width in _MULTIBYTE_PUNCTUATION:
        positions = np.flatnonzero(data == lead_byte)
        positions = positions[
            (data[positions + 1] >= low) & (data[positions + 1] <= high)
        ]
        data[positions[:, None] + np.arange(width)] = _SPACE
    return _split_at_spaces(Texts(data, texts.offsets))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by row into about ``target_bytes`` of ``text`` each, to bound task memory."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        starts = np.flatnonzero(
            arrays.changes(arrays.lengths_to_offsets(lengths)[:-1] // target_bytes)
        )
        for start, end in itertools.pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _with_trailing_space(column: TextColumn) -> Texts:
    return Texts.of(pc.binary_join_element_wise(column.cast(pa.binary()), b"", b" "))


def _translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data.data).translate(table), np.uint8)


def _split_at_spaces(texts: Texts) -> TokenizedTexts:
    boundaries = np.flatnonzero(np.diff(texts.data != _SPACE, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    windows = arrays.sliding_uint64(texts.data)
    prefixes = windows[starts] & arrays.LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = arrays.combine_hashes(prefixes, lengths)

    long_words = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunk_counts)
    chunk_offsets = 8 * arrays.concat_ranges(1, extra_chunk_counts)
    chunks = (
        windows[starts[word_indices] + chunk_offsets]
        & arrays.LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
    )
    np.add.at(hashes, word_indices, arrays.combine_hashes(chunks, -chunk_offsets))
    return TokenizedTexts(
        hashes, prefixes, np.diff(np.searchsorted(starts, texts.offsets))
    )
