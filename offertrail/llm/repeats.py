"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a ``min_bytes``-byte substring of one text. A suffix array only finds duplicates
within its shard, so the corpus is partitioned by content to co-locate identical windows:

1. A window's *anchor* is its minimizer: the smallest hash among its substrings of about half its
   length. Identical windows have the same anchor, and adjacent windows usually do too.
2. Anchor statistics are aggregated over the corpus. Anchors that occur in only one document are
   skipped. The rest get a *route* (partition key) based on their first occurrence, so a copied
   passage is shuffled as one fragment, to the same shard as the original.
3. A suffix array is built for each shard, which makes identical windows adjacent. All occurrences
   except those with the smallest ``doc_id`` are repeats.
4. The repeats are mapped back to their documents as spans.

Passages with more copies are split more finely to limit skew. A hot (*crowded*) anchor, which would
fill a shard by itself, is split into single windows that are deduplicated within each block and
partitioned by their own hash.
"""

import itertools
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from offertrail.functions.columns import pack_struct
from offertrail.llm import arrays
from offertrail.llm.blocks import (
    DocumentBlocks,
    BlockLayout,
    group_by_bucket,
    unpack_responses,
)
from offertrail.llm.suffixes import build_permuted_lcp, build_suffix_array
from offertrail.llm.texts import Texts, is_utf8_continuation

_UNSHARED, _CROWDED, _FIRST_ROUTE = 0, 1, 2
_ROUTES_PER_SHARD = 64
# Anchor key collisions are harmless: they only send a few extra bytes to the suffix arrays.
_KEY_BYTES = 4
# Windows hashed per batch, sized to fit the CPU cache. Also the maximum windows per fragment.
_STRIDE = 1 << 15
_CHUNK_SIZE = 1 << 19
_MAX_DOC_ID = np.iinfo(np.int64).max

# A fragment is a run of consecutive windows in one text. A row with null ``bytes`` is a
# pass-through marker that tells its block these windows are hot and were shuffled individually.
_FRAGMENT_SCHEMA = "shard int, route long, block int, start long, windows long, doc_id long, bytes binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def repeated_passages(
    docs: DataFrame, min_bytes: int = 50, layout: BlockLayout = BlockLayout()
) -> DataFrame:
    """Find substrings of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (maximal repeated byte ranges,
    from ``start`` to ``end`` exclusive), ``kept`` (the remaining bytes), ``text`` (the remainder as
    valid UTF-8, keeping partially covered characters) and ``row`` (the other input columns).
    Matches are exact, never cross document boundaries and are computed on the original input.

    Null text is treated as empty and stays null. Repeats within one text, or between rows with the
    same id, are not removed. Null ids sort last.
    """
    if min_bytes < 2:
        raise ValueError("A passage must have at least two bytes.")
    other_columns = pack_struct(name for name in docs.columns if name != "text")
    input_df = docs.select(
        col("doc_id").cast("long"), "text", other_columns.alias("row")
    )
    blocks = DocumentBlocks(input_df, layout)
    router = _WindowRouter(min_bytes, blocks.count, layout.block_bytes)

    aggregations = {"holders": np.add, "load": np.add, "first": np.minimum}
    routes = blocks.consult(
        router.describe_anchors, aggregations, _KEY_BYTES, router.choose_routes
    )
    fragments = blocks.apply_with(routes, router.cut_fragments, _FRAGMENT_SCHEMA)
    repeats = group_by_bucket(fragments, "shard", blocks.count).applyInArrow(
        lambda shard: _search_shard(shard, min_bytes, layout.block_bytes // 2),
        "block int, start long, windows long, is_crowded boolean",
    )
    output_schema = StructType.fromDDL(
        f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary, text string"
    )
    return blocks.apply_with(
        repeats,
        partial(_remove_block_repeats, min_bytes),
        output_schema.add(input_df.schema["row"]),
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, **options
) -> DataFrame:
    """Remove the spans found by ``repeated_passages`` and update ``n_chars`` if present.

    A document is dropped if the removal leaves only whitespace. All other rows are kept, including
    those whose text was already null or blank.
    """
    deduplicated_df = repeated_passages(docs, min_bytes, **options)
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(F.size("spans") > 0, length).otherwise(
            col("row.n_chars")
        )
    columns = [
        updated_columns.get(name, col("row")[name]).alias(name) for name in docs.columns
    ]
    return deduplicated_df.filter(
        (F.size("spans") == 0) | col("text").rlike(r"\S")
    ).select(*columns)


class _AnchorRuns(NamedTuple):
    """A block's runs of windows that share an anchor. ``anchor`` indexes the distinct ``keys``."""

    starts: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    keys: np.ndarray


class _WindowRouter(NamedTuple):
    """Partitions windows so that identical ones end up in the same shard."""

    width: int
    shards: int
    shard_bytes: int

    def describe_anchors(self, block: pa.Table) -> list[np.ndarray]:
        """Return each anchor's key, document count (capped at 2), byte size and first position."""
        texts = Texts.of(block["text"])
        runs = _find_anchor_runs(texts, self.width)
        first_pos = np.full(len(runs.keys), len(texts.data))
        last_pos = np.zeros(len(runs.keys), np.int64)
        np.minimum.at(first_pos, runs.anchor, runs.starts)
        np.maximum.at(last_pos, runs.anchor, runs.starts)
        doc_counts = 1 + (texts.row_of(first_pos) != texts.row_of(last_pos))
        byte_counts = np.bincount(runs.anchor, runs.windows + self.width - 1)
        return [
            runs.keys,
            doc_counts,
            byte_counts,
            block["block"][0].as_py() << 32 | first_pos,
        ]

    def choose_routes(
        self, holders: np.ndarray, load: np.ndarray, first: np.ndarray
    ) -> np.ndarray:
        """Assign the same route to anchors that first occur in the same byte range.

        ``holders``, ``load`` and ``first`` are the aggregated document count, byte size and first
        position of each anchor.
        """
        # A range is 8 KiB for up to about 16 copies, and shrinks 8x for every 16x more copies.
        tier = np.ceil(np.log2(load / self.width) / 4).astype(np.int64).clip(1, 5)
        routes = self._route(
            arrays.combine_hashes(arrays.mix64(first >> (16 - 3 * tier)), tier)
        )
        routes[load > self.shard_bytes] = _CROWDED
        routes[holders < 2] = _UNSHARED
        return routes

    def cut_fragments(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Extract the fragments of a block that must be shuffled to a shard."""
        texts = Texts.of(block["text"])
        runs = _find_anchor_runs(texts, self.width)
        routes = unpack_responses(messages)[runs.anchor]
        follows_gap = arrays.changes(
            runs.starts - arrays.lengths_to_offsets(runs.windows)[:-1]
        )
        boundaries = np.flatnonzero(
            follows_gap | arrays.changes(routes) | (runs.starts % _STRIDE == 0)
        )
        starts = runs.starts[boundaries]
        routes = routes[boundaries]
        window_counts = np.add.reduceat(runs.windows, boundaries)

        doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        is_routed = routes >= _FIRST_ROUTE
        is_hot = routes == _CROWDED
        tables = [
            self._fragments(
                texts,
                doc_ids,
                starts[is_routed],
                window_counts[is_routed],
                routes[is_routed],
            ),
            self._fragments(
                texts, doc_ids, starts[is_hot], window_counts[is_hot], None
            ),
        ]
        for positions, first_positions in _match_equal_windows(
            texts, starts[is_hot], window_counts[is_hot], self.width
        ):
            unique_starts = positions[positions == first_positions]
            hashes = np.zeros(len(unique_starts), np.uint64)
            for offset in range(self.width):
                hashes = arrays.combine_hashes(
                    hashes, texts.data[unique_starts + offset]
                )
            unit_counts = np.ones_like(unique_starts)
            tables.append(
                self._fragments(
                    texts, doc_ids, unique_starts, unit_counts, self._route(hashes)
                )
            )
        fragments = pa.concat_tables(tables)
        return fragments.append_column(
            "block", pa.repeat(block["block"][0], len(fragments))
        )

    def _fragments(
        self,
        texts: Texts,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
        routes: np.ndarray | None,
    ) -> pa.Table:
        fragment_doc_ids = doc_ids[texts.row_of(starts)]
        lengths = window_counts + self.width - 1
        if routes is None:
            routes = self._route(
                arrays.combine_hashes(arrays.mix64(fragment_doc_ids), starts)
            )
            contents = pa.nulls(len(starts), pa.binary())
        else:
            data = texts.data[arrays.concat_ranges(starts, lengths)]
            contents = Texts(data, arrays.lengths_to_offsets(lengths)).to_arrow()
        return pa.table(
            {
                "shard": (routes % self.shards).astype(np.int32),
                "route": routes,
                "start": starts,
                "windows": window_counts,
                "doc_id": fragment_doc_ids,
                "bytes": contents,
            }
        )

    def _route(self, hashes: np.ndarray) -> np.ndarray:
        return _FIRST_ROUTE + (
            hashes % np.uint64(self.shards * _ROUTES_PER_SHARD)
        ).astype(np.int64)


def _find_anchor_runs(texts: Texts, width: int) -> _AnchorRuns:
    packed_bytes = arrays.sliding_uint64(texts.data)
    is_window = _window_start_mask(texts.lengths, width)
    anchor_bytes = max(width // 16 * 8, min(width // 2, 8))
    run_batches = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    for begin in range(0, len(texts.data) - width + 1, _STRIDE):
        end = min(begin + _STRIDE, len(texts.data) - width + 1)
        hashes = _hash_substrings(
            packed_bytes[begin : end + width].copy(), anchor_bytes
        )
        anchors = (
            _sliding_minimum(hashes | np.uint64(1), width - anchor_bytes + 1)
            * is_window[begin:end]
        )
        starts, window_counts = arrays.find_runs(arrays.changes(anchors))
        is_valid = anchors[starts] > 0
        run_batches.append(
            (
                begin + starts[is_valid],
                window_counts[is_valid],
                anchors[starts[is_valid]],
            )
        )
    starts, window_counts, anchors = map(np.concatenate, zip(*run_batches, strict=True))
    keys, key_indices = arrays.factorize_hashes(arrays.mix64(anchors))
    return _AnchorRuns(starts, window_counts, key_indices, keys)


def _hash_substrings(packed_bytes: np.ndarray, length: int) -> np.ndarray:
    """Hash ``length`` bytes at each position. ``length`` must be below 8 or a multiple of 8."""
    mixed = arrays.mix64(packed_bytes & arrays.LOW_BYTE_MASKS[min(length, 8)])
    count = len(packed_bytes) - length
    return sum(
        mixed[offset : offset + count] * np.uint64(offset + 1)
        for offset in range(0, length, 8)
    )


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _window_start_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions in the concatenated texts where a full window starts."""
    tail_lengths = np.minimum(lengths, width - 1)
    counts = np.column_stack([lengths - tail_lengths, tail_lengths]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), counts)


def _match_equal_windows(
    texts: Texts, starts: np.ndarray, window_counts: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of window positions, with each window's first occurrence in its chunk."""
    all_positions = arrays.concat_ranges(starts, window_counts)
    for begin in range(0, len(all_positions), _CHUNK_SIZE):
        positions = all_positions[begin : begin + _CHUNK_SIZE]
        data = np.lib.stride_tricks.sliding_window_view(texts.data, width)[
            positions
        ].ravel()
        contents = Texts(data, np.arange(len(positions) + 1) * width).to_arrow()
        group_ids = contents.dictionary_encode().indices.to_numpy()
        yield positions, _min_by_group(group_ids, positions)[group_ids]


def _search_shard(shard: pa.Table, width: int, array_bytes: int) -> pa.Table:
    """Find runs of repeated windows. Large shards are split by route into several suffix arrays."""
    hot_markers = shard.filter(shard["bytes"].is_null()).select(
        ["block", "start", "windows"]
    )
    results = [
        hot_markers.append_column("is_crowded", pa.repeat(True, len(hot_markers)))
    ]
    shard = shard.filter(shard["bytes"].is_valid()).sort_by("route")
    byte_offsets = arrays.lengths_to_offsets(shard["windows"].to_numpy() + width - 1)
    route_starts = np.flatnonzero(arrays.changes(shard["route"].to_numpy()))
    split_points = route_starts[
        arrays.changes(byte_offsets[route_starts] // array_bytes)
    ]
    for start, end in itertools.pairwise([*split_points, len(shard)]):
        repeats = _find_repeated_windows(shard.slice(start, end - start), width)
        results.append(
            repeats.append_column("is_crowded", pa.repeat(False, len(repeats)))
        )
    return pa.concat_tables(results)


def _find_repeated_windows(fragments: pa.Table, width: int) -> pa.Table:
    """Find windows that also occur under a smaller id. Identical fragments are indexed once."""
    # Terminate each fragment with a byte that never occurs in UTF-8, so that runs of a single
    # byte cannot extend across fragments.
    terminated = pc.binary_join_element_wise(
        fragments["bytes"].cast(pa.binary()), b"", b"\xff"
    )
    encoded = terminated.combine_chunks().dictionary_encode()
    doc_ids = fragments["doc_id"].to_numpy()
    texts = Texts.of(encoded.dictionary)
    text_indices = encoded.indices.to_numpy()
    min_doc_ids = _min_doc_id_per_window(
        texts, _min_by_group(text_indices, doc_ids), width
    )

    # The position after a fragment's last window is never a repeat, so runs cannot span fragments.
    sizes = fragments["windows"].to_numpy() + 1
    is_repeat = min_doc_ids[
        arrays.concat_ranges(texts.offsets[text_indices], sizes)
    ] < np.repeat(doc_ids, sizes)
    starts, lengths = _find_consecutive_runs(np.flatnonzero(is_repeat))
    offsets = arrays.lengths_to_offsets(sizes)
    rows = np.searchsorted(offsets, starts, "right") - 1
    block_positions = fragments["start"].to_numpy()[rows] + starts - offsets[rows]
    return pa.table(
        {
            "block": fragments["block"].take(rows),
            "start": block_positions,
            "windows": lengths,
        }
    )


def _min_doc_id_per_window(texts: Texts, doc_ids: np.ndarray, width: int) -> np.ndarray:
    """Return, for the window at each position, the smallest id in its suffix array interval."""
    suffix_array = build_suffix_array(texts.data)
    permuted_lcp = build_permuted_lcp(texts.data, suffix_array)
    group_ids = np.cumsum((permuted_lcp < width)[suffix_array], dtype=np.int32)
    is_window = _window_start_mask(texts.lengths, width + 1)[suffix_array]
    window_starts = suffix_array[is_window]
    group_ids = group_ids[is_window]
    min_doc_ids = np.full(len(texts.data), _MAX_DOC_ID)
    min_doc_ids[window_starts] = _min_by_group(
        group_ids, np.repeat(doc_ids, texts.lengths)[window_starts]
    )[group_ids]
    return min_doc_ids


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value in each group."""
    minimums = np.full(group_ids.max() + 1, _MAX_DOC_ID)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive values in ascending ``positions``."""
    start_indices, lengths = arrays.find_runs(
        arrays.changes(positions - np.arange(len(positions)))
    )
    return positions[start_indices], lengths


def _resolve_repeat_positions(
    block: pa.Table, texts: Texts, found: pa.Table, width: int
) -> np.ndarray:
    """Return the positions of a block's repeated windows.

    A hot window is a repeat if its first occurrence is a repeat or has a smaller ``doc_id``.
    """
    found, doc_ids = (
        found.sort_by("start"),
        block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(),
    )
    starts, window_counts, is_hot = (
        found[name].to_numpy() for name in ("start", "windows", "is_crowded")
    )
    is_repeat = np.zeros(len(texts.data), bool)
    is_repeat[arrays.concat_ranges(starts[~is_hot], window_counts[~is_hot])] = True
    for positions, first_positions in _match_equal_windows(
        texts, starts[is_hot], window_counts[is_hot], width
    ):
        is_later = (
            doc_ids[texts.row_of(first_positions)] < doc_ids[texts.row_of(positions)]
        )
        is_repeat[positions] = is_repeat[first_positions] | is_later
    return np.flatnonzero(is_repeat)


def _remove_block_repeats(width: int, block: pa.Table, found: pa.Table) -> pa.Table:
    texts = Texts.of(block["text"])
    starts, window_counts = _find_consecutive_runs(
        _resolve_repeat_positions(block, texts, found, width)
    )
    ends = starts + window_counts + width - 1
    rows = texts.row_of(starts)
    group_starts, group_sizes = arrays.find_runs(
        arrays.changes(rows) | (starts > np.roll(ends, 1))
    )
    starts = starts[group_starts]
    ends = ends[group_starts + group_sizes - 1]
    rows = rows[group_starts]

    relative_bounds = [starts - texts.offsets[rows], ends - texts.offsets[rows]]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    text = _delete_spans(
        texts, rows, *_align_to_utf8_boundaries(texts.data, starts, ends)
    ).view(pa.string())
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": texts.lengths,
            "spans": arrays.to_list_array(
                spans, np.bincount(rows, minlength=len(block))
            ),
            "kept": _delete_spans(texts, rows, starts, ends),
            "text": pc.if_else(block["text"].is_valid(), text, None),
            "row": block["row"],
        }
    )


def _align_to_utf8_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans so that they start and end on UTF-8 character boundaries."""
    is_continuation = np.append(is_utf8_continuation(data), False)
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return starts, np.maximum(starts, ends)


def _delete_spans(
    texts: Texts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[arrays.concat_ranges(starts, ends - starts)] = False
    removed_bytes = np.bincount(rows, ends - starts, len(texts.lengths)).astype(
        np.int64
    )
    return Texts(
        texts.data[keep_mask], arrays.lengths_to_offsets(texts.lengths - removed_bytes)
    ).to_arrow()
