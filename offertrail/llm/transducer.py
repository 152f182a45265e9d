"""A SentencePiece tokenizer implemented as a weighted finite-state transducer (bytes to piece ids).

It is a cascade of three transducers over the tropical semiring, where weights add along a path and
the lowest-weight path is selected:

- The *normaliser* rewrites the text deterministically.
- The *lexicon* is a trie that emits a piece and returns to its root. An out-of-vocabulary character
  takes a high-cost fallback arc for each of its bytes.
- The *grammar* uses the previous piece as its state. A unigram model needs no grammar, because a
  piece's weight is its negated score. For BPE it assigns infinite weight to adjacent pieces that
  the merge rules cannot produce, leaving exactly one path (Berglund and van der Merwe, 2023).

Composing an input with the lexicon gives a lattice, which is composed with the grammar lazily
during the search. Every step is vectorised over a batch of texts.
"""

import itertools
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from offertrail.llm import arrays
from offertrail.llm.piece_models import SPACE_SYMBOL, PieceType, Piece, PieceModel
from offertrail.llm.texts import TextColumn, Texts, is_utf8_continuation

_NONE = -1
_MAX_RANK = np.iinfo(np.int32).max
# Extra cost of an unknown character relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1_000_003


class Transducer:
    """Batch encoder and decoder whose output matches the SentencePiece library."""

    def __init__(self, model: PieceModel):
        ids = {
            piece.text.replace(SPACE_SYMBOL, " "): piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        scores = np.array([piece.score for piece in model.pieces])
        piece_types = np.array([piece.kind for piece in model.pieces])
        self._normaliser = _Normaliser(model)
        self._grammar = _BpeMergeRules(ids, scores) if model.is_bpe else None
        vocabulary = self._grammar.reachable if self._grammar else ids
        self._lexicon = _Trie({text.encode(): ids[text] for text in vocabulary})
        self._weights = np.ones(len(scores)) if model.is_bpe else -scores
        self._weights[piece_types != PieceType.NORMAL] = (
            self._weights.max() + _UNKNOWN_PENALTY
        )

        surfaces = [_decode_piece(piece, model.unknown_text) for piece in model.pieces]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown = int(np.argmax(piece_types == PieceType.UNKNOWN))
        self._fallback = np.full(256, self._unknown, np.int32)
        for piece_id in np.flatnonzero(piece_types == PieceType.BYTE):
            self._fallback[ord(surfaces[piece_id])] = piece_id
        self._sheds_space = np.array(
            [piece.text.startswith(SPACE_SYMBOL) for piece in model.pieces]
        )
        self._sheds_space &= model.adds_leading_space or model.squeezes_spaces

        # Byte pairs that occur inside a piece or character. Text can be split at any other pair.
        self._is_bridged = np.zeros((256, 256), bool)
        self._is_bridged[:, is_utf8_continuation(np.arange(256))] = True
        for first, second in {
            pair for text in ids for pair in itertools.pairwise(text.encode())
        }:
            self._is_bridged[first, second] = True

    def encode(self, column: TextColumn) -> pa.ListArray:
        """Encode each text as a list of piece ids. Nulls are treated as empty strings."""
        texts = self._normaliser.apply(column)
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self._is_bridged.ravel()[
            texts.data[:-1] * np.uint16(256) + texts.data[1:]
        ]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Texts(texts.data, boundaries).to_arrow().dictionary_encode()

        paths = self._shortest_paths(Texts.of(segments.dictionary)).take(
            segments.indices
        )
        ids = paths.values.to_numpy()
        offsets = paths.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
        # Without byte fallback, consecutive unknown characters collapse into a single id.
        unknown_positions = np.flatnonzero(ids == self._unknown)
        duplicates = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        offsets = offsets - np.searchsorted(duplicates, offsets)
        return arrays.to_list_array(np.delete(ids, duplicates), np.diff(offsets))

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each id list. Null lists become empty strings; invalid ids decode as unknown."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self._surfaces)), self._unknown, ids)
        pieces = Texts.of(self._surfaces.take(ids))
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        offsets = pieces.offsets[arrays.lengths_to_offsets(counts)]

        starts = offsets[:-1][np.diff(offsets) > 0]
        leading_spaces = starts[self._sheds_space[ids[pieces.row_of(starts)]]]
        texts = Texts(
            np.delete(pieces.data, leading_spaces),
            offsets - np.searchsorted(leading_spaces, offsets),
        )
        decoded = [
            text.decode(errors="replace") for text in texts.to_arrow().to_pylist()
        ]
        return pa.array(decoded, pa.string())

    def _lattice(self, inputs: Texts) -> "_Arcs":
        """Build the lattice by composing the inputs with the lexicon."""
        matches = self._lexicon.matches(inputs)
        char_starts, char_widths = arrays.find_runs(~is_utf8_continuation(inputs.data))
        width_at = np.zeros(len(inputs.data), np.int8)
        width_at[char_starts] = char_widths
        width_at[
            matches.starts[matches.ends - matches.starts == width_at[matches.starts]]
        ] = 0
        unknown_starts = np.flatnonzero(width_at)
        fallback_starts = arrays.concat_ranges(
            unknown_starts, width_at[unknown_starts]
        ).astype(np.int32)
        fallback_arcs = _Arcs(
            fallback_starts,
            fallback_starts + 1,
            self._fallback[inputs.data[fallback_starts]],
        )
        return _Arcs(*map(np.concatenate, zip(fallback_arcs, matches, strict=True)))

    def _shortest_paths(self, inputs: Texts) -> pa.ListArray:
        """Run Viterbi search on all lattices at once, relaxing arcs in order of end position.

        One state per position is enough: the grammar allows at most one path to each position.
        """
        arcs = self._lattice(inputs)
        rows = arrays.parent_indices(inputs.lengths).astype(np.int32)[arcs.starts]
        depths = arcs.ends - inputs.offsets.astype(np.int32)[rows]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        # Apply the fallback cost once per character, on its first byte.
        weights = (
            self._weights[arcs.outputs]
            * ~is_utf8_continuation(inputs.data)[arcs.starts]
        )[order]
        sources = (arcs.starts + rows)[order]
        targets = (arcs.ends + rows)[order]
        pieces = arcs.outputs[order]
        layer_starts = np.flatnonzero(arrays.changes(depths[order]))

        state_offsets = inputs.offsets + np.arange(len(inputs.offsets))
        distance = np.full(state_offsets[-1], np.inf)
        distance[state_offsets[:-1]] = 0
        last_piece, backpointers = np.full((2, state_offsets[-1]), _NONE, np.int32)
        for begin, end in itertools.pairwise([*layer_starts.tolist(), len(pieces)]):
            source = sources[begin:end]
            target = targets[begin:end]
            piece = pieces[begin:end]
            path_costs = distance[source] + weights[begin:end]
            if self._grammar:
                path_costs[~self._grammar.admits(last_piece[source], piece)] = np.inf
            np.minimum.at(distance, target, path_costs)
            best = (path_costs == distance[target]).nonzero()[0]
            last_piece[target[best]], backpointers[target[best]] = (
                piece[best],
                source[best],
            )

        on_path = np.zeros(state_offsets[-1], bool)
        states = state_offsets[1:] - 1
        while len(states := states[backpointers[states] != _NONE]):
            on_path[states] = True
            states = backpointers[states]
        return arrays.to_list_array(
            last_piece[on_path],
            np.diff(arrays.lengths_to_offsets(on_path)[state_offsets]),
        )


class _Arcs(NamedTuple):
    """Transducer arcs. Each consumes the byte range ``[start, end)`` and emits its output id."""

    starts: np.ndarray
    ends: np.ndarray
    outputs: np.ndarray


class _Trie:
    """A deterministic automaton that maps byte strings to integer ids."""

    def __init__(self, outputs: Mapping[bytes, int]):
        transitions: dict[int, int] = {}
        final_outputs = {}
        for key, output in outputs.items():
            state = 0
            for byte in key:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            final_outputs[state] = output
        # The transition at index n leads to state n + 1.
        self._transitions = pd.Index(list(transitions), dtype=np.int64)
        self._outputs = np.full(len(transitions) + 1, _NONE, np.int32)
        self._outputs[list(final_outputs)] = list(final_outputs.values())
        self._may_start = bytes(byte in transitions for byte in range(256))

    def matches(self, texts: Texts) -> _Arcs:
        """Find all occurrences of every key in the texts, shortest matches first."""
        is_end = np.zeros(len(texts.data) + 1, bool)
        is_end[texts.offsets] = True
        may_start = np.frombuffer(texts.data.tobytes().translate(self._may_start), bool)
        positions = np.flatnonzero(may_start).astype(np.int32)
        states = np.zeros(len(positions), np.int64)
        matches = []
        for length in itertools.count(1):
            states = (
                self._transitions.get_indexer(states << 8 | texts.data[positions]) + 1
            )
            positions = positions + 1
            outputs = self._outputs[states]
            accepting = np.flatnonzero(outputs != _NONE)
            matches.append(
                (
                    positions[accepting] - length,
                    positions[accepting],
                    outputs[accepting],
                )
            )
            active = np.flatnonzero((states > 0) & ~is_end[positions])
            if not len(active):
                return _Arcs(*map(np.concatenate, zip(*matches, strict=True)))
            positions = positions[active]
            states = states[active]


class _Normaliser:
    """Applies rewrite rules by leftmost-longest match, then normalises whitespace."""

    def __init__(self, model: PieceModel):
        self._rules = _Trie(
            {source: rule_id for rule_id, source in enumerate(model.rewrites)}
        )
        self._results = Texts.of(pa.array(model.rewrites.values(), pa.binary()))
        self._squeezes = model.squeezes_spaces
        self._adds_space = model.adds_leading_space

    def apply(self, column: TextColumn) -> Texts:
        texts = self._rewrite(Texts.of(column)).to_arrow().view(pa.string())
        if self._squeezes:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, SPACE_SYMBOL, " ")
        if self._squeezes:
            texts = pc.ascii_rtrim(texts, " ")
        if self._adds_space:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return Texts.of(texts)

    def _rewrite(self, texts: Texts) -> Texts:
        matches = self._rules.matches(texts)
        if not len(matches.starts):
            return texts
        selected, last_end = [], 0
        order = np.lexsort((-matches.ends, matches.starts))
        for arc, start, end in zip(
            order, matches.starts[order].tolist(), matches.ends[order].tolist()
        ):
            if start >= last_end:
                selected.append(arc)
                last_end = end
        starts, ends, rule_ids = (column[selected] for column in matches)

        # Map each input byte to a slice of one buffer: the input followed by the replacements.
        sources = np.arange(len(texts.data))
        lengths = np.ones(len(texts.data), np.int64)
        lengths[arrays.concat_ranges(starts, ends - starts)] = 0
        sources[starts] = len(texts.data) + self._results.offsets[rule_ids]
        lengths[starts] = self._results.lengths[rule_ids]
        data = np.concatenate([texts.data, self._results.data])[
            arrays.concat_ranges(sources, lengths)
        ]
        return Texts(data, arrays.lengths_to_offsets(lengths)[texts.offsets])


class _BpeMergeRules:
    """The grammar of a BPE model, which determines whether two pieces can be adjacent.

    Each piece is built from its characters by a fixed merge sequence. Two pieces can be adjacent
    if, when both sequences are replayed, no merge across their boundary ever takes priority.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("Every character of a BPE piece must be a piece itself.")
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        rank_by_text = {text: ranks[piece_id] for text, piece_id in ids.items()}
        merges = {
            ids[text[:split]] << 32 | ids[text[split:]]: rank
            for text, rank in rank_by_text.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._pair_ranks = np.array([*merges.values(), _MAX_RANK], np.int32)

        # For each piece and merge step, store the first symbol, last symbol and next merge rank.
        # The extra final row is a start-of-text sentinel.
        merge_steps = [[(_NONE, _NONE, _MAX_RANK)]] * (len(scores) + 1)
        self.reachable = []
        for text, piece_id in ids.items():
            symbols, merge_steps[piece_id] = list(text), []
            while True:
                pair_ranks = [
                    rank_by_text.get(a + b, _MAX_RANK)
                    for a, b in itertools.pairwise(symbols)
                ]
                rank = min(pair_ranks, default=_MAX_RANK)
                merge_steps[piece_id].append((ids[symbols[0]], ids[symbols[-1]], rank))
                if rank == _MAX_RANK:
                    break
                index = pair_ranks.index(rank)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            if len(symbols) == 1:
                self.reachable.append(text)
        self._first_step = arrays.lengths_to_offsets(
            np.array(list(map(len, merge_steps)))
        )[:-1]
        self._heads, self._tails, self._ranks = np.array(
            list(itertools.chain(*merge_steps))
        ).T.copy()
        self._remembered = None

    def admits(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair can be adjacent, memoised in a fixed-size cache."""
        if self._remembered is None:
            self._remembered = np.full(_PAIR_CACHE_SIZE, _NONE)
        pair_keys = (left_ids + np.int64(1)) << 32 | right_ids
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._remembered[slots]
        if len(misses := (entries >> 1 != pair_keys).nonzero()[0]):
            entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
                left_ids[misses], right_ids[misses]
            )
            self._remembered[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        is_valid = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        left = self._first_step[left_ids]
        right = self._first_step[right_ids]
        while len(pending):
            boundary_pair = self._pairs.get_indexer(
                self._tails[left] << 32 | self._heads[right]
            )
            boundary_rank = self._pair_ranks[boundary_pair]
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            # Ties in rank are broken in favour of the leftmost merge.
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _MAX_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_valid


def _decode_piece(piece: Piece, unknown_text: bytes) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.kind == PieceType.BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    if piece.kind == PieceType.NORMAL:
        return piece.text.replace(SPACE_SYMBOL, " ").encode()
    return unknown_text if piece.kind == PieceType.UNKNOWN else b""
