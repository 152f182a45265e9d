"""Parse a SentencePiece model file into its pieces, scores and normalisation rules."""

import struct
from collections import defaultdict
from enum import IntEnum
from typing import NamedTuple

import numpy as np

# The symbol that represents a space inside a piece.
SPACE_SYMBOL = "▁"


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


class PieceModel(NamedTuple):
    """A unigram or BPE model. Token ids are indices into ``pieces``."""

    pieces: list[Piece]
    is_bpe: bool
    rewrites: dict[bytes, bytes]
    adds_leading_space: bool
    squeezes_spaces: bool
    unknown_text: bytes


def parse_model(content: bytes) -> PieceModel:
    """Parse a serialised model protobuf. Raises ``ValueError`` for unsupported models."""
    model = _ProtobufMessage(content)
    trainer_spec = _ProtobufMessage(model.last(2, b""))
    normaliser_spec = _ProtobufMessage(model.last(3, b""))
    pieces = [
        Piece(
            piece.last(1, b"").decode(),
            piece.last(2, 0.0),
            PieceType(piece.last(3, PieceType.NORMAL)),
        )
        for piece in map(_ProtobufMessage, model.fields[1])
    ]
    algorithm = {1: "unigram", 2: "bpe"}.get(trainer_spec.last(3, 1))
    unsupported_features = {
        "an algorithm other than unigram and BPE": algorithm is None,
        "user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
        "spaces as suffixes": trainer_spec.last(24, False),
        "unescaped spaces": not normaliser_spec.last(5, True),
        "rules for decoding": _ProtobufMessage(model.last(5, b"")).last(2, b""),
    }
    for feature, is_used in unsupported_features.items():
        if is_used:
            raise ValueError(f"Models with {feature} are not supported.")
    return PieceModel(
        pieces,
        is_bpe=algorithm == "bpe",
        rewrites=_parse_normalization_rules(normaliser_spec.last(2, b"")),
        adds_leading_space=bool(normaliser_spec.last(3, True)),
        squeezes_spaces=bool(normaliser_spec.last(4, True)),
        unknown_text=trainer_spec.last(44, " ⁇ ".encode()),
    )


class _ProtobufMessage:
    """A decoded protobuf message, with values keyed by field number."""

    def __init__(self, content: bytes):
        self.fields = defaultdict(list)
        self._content = content
        self._at = 0
        while self._at < len(content):
            field_number, wire_type = divmod(self._varint(), 8)
            if wire_type == 0:
                value = self._varint()
            elif wire_type == 2:
                value = self._take(self._varint())
            elif wire_type == 5:
                (value,) = struct.unpack("<f", self._take(4))
            else:
                raise ValueError("This is not a SentencePiece model.")
            self.fields[field_number].append(value)

    def last(self, field_number: int, default):
        return (self.fields[field_number] or [default])[-1]

    def _take(self, size: int) -> bytes:
        self._at += size
        if self._at > len(self._content):
            raise ValueError("This is not a whole SentencePiece model.")
        return self._content[self._at - size : self._at]

    def _varint(self) -> int:
        value = shift = 0
        while (byte := self._take(1)[0]) & 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return value | byte << shift


def _parse_normalization_rules(charsmap: bytes) -> dict[bytes, bytes]:
    """Decode a precompiled charsmap: a double-array trie, then null-terminated replacements."""
    if not charsmap:
        return {}
    (trie_size,) = struct.unpack_from("<I", charsmap)
    units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
    replacements = charsmap[4 + trie_size :]
    labels = np.arange(1, 256)
    bases = np.arange(len(units)) ^ (units >> 10) << ((units & 0x200) >> 6)
    rules, stack = {}, [(b"", 0)]
    while stack:
        prefix, node = stack.pop()
        if prefix and units[node] & 0x100:
            start = units[bases[node]] & 0x7FFFFFFF
            rules[prefix] = replacements[start : replacements.index(0, start)]
        for label in labels[
            units[bases[node] ^ labels] & 0x800000FF == labels
        ].tolist():
            stack.append((prefix + bytes([label]), bases[node] ^ label))
    return rules
