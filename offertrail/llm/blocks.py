"""Partition documents into bounded-size blocks and join them to corpus-wide aggregates by key.

Several operators need a corpus-wide statistic for each n-gram of a document, such as its count. As
Spark rows, the n-grams would take many times the space of the text. Instead, a block sends each
distinct key once, in columns packed into one row per hash partition. Each partition aggregates its
keys, joins the totals back to the requests and responds in request order, so responses do not need
to include the keys.

A sender writes to at most ``fan_out`` partitions, as otherwise its rows would hold too few keys to
be worth packing. A larger corpus is shuffled in several hops, each partitioning on the next bits of
the hash and partially aggregating before it forwards. Every task therefore handles about one
block's worth of keys, even with a hot key that occurs in every document.

Block assignment depends only on row content and blocks are sorted before use, so Spark can
deterministically recompute any of them after losing an executor.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from offertrail.llm import arrays
from offertrail.llm.texts import ROW_BYTES
from offertrail.scale.partitions import target_partition_count

_MAX_TASKS_PER_SHUFFLE_PARTITION = 8
# ``block`` is the sender of a request (a block, or a partition of the previous hop) and ``part`` is
# its destination partition. The response is routed back to ``block``.
_ROUTING_SCHEMA = "block int, part int, entries long"


class BlockLayout(NamedTuple):
    """Partitioning settings. They do not affect results.

    A task needs about 50 times ``block_bytes`` of memory. With the defaults, one hop handles up to
    16 GiB of text and two hops handle up to 64 TiB.
    """

    block_bytes: int = 4 << 20
    fan_out: int = 4096


class DocumentBlocks:
    """Rows with ``doc_id`` and ``text`` columns, hash-partitioned into blocks."""

    def __init__(self, rows: DataFrame, layout: BlockLayout):
        total_bytes = (
            rows.agg(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES)).first()[0]
            or 0
        )
        self.count = max(
            math.ceil(total_bytes / layout.block_bytes),
            target_partition_count(rows.sparkSession),
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        self._blocks = group_by_bucket(
            rows.withColumn("block", block_id), "block", self.count
        )
        self._fan_out = layout.fan_out

    def apply_with(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages`` on the ``block`` column and apply ``func`` to each."""
        cogrouped = self._blocks.cogroup(group_by_bucket(messages, "block", self.count))
        return cogrouped.applyInArrow(
            lambda block, block_messages: func(_sort_block(block), block_messages),
            schema,
        )

    def consult(
        self,
        ask: Callable[[pa.Table], Sequence[np.ndarray]],
        aggregates: Mapping[str, np.ufunc],
        key_bytes: int,
        answer: Callable[..., np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Join each block's keys to their aggregates over all blocks.

        ``ask`` returns a block's distinct 64-bit keys in ascending order, plus an array of
        non-negative integers for each of the ``aggregates``. ``answer`` maps a key's totals to one
        non-negative integer. Within a partition, keys are truncated to ``key_bytes`` bytes. Decode
        each block's result with ``unpack_responses``.
        """
        partition_bits = max((self.count - 1).bit_length(), 1)
        hop_count = math.ceil(partition_bits / (self._fan_out.bit_length() - 1))
        bit_offsets = [
            partition_bits * hop // hop_count for hop in range(hop_count + 1)
        ]
        key_bits = min(partition_bits + 8 * key_bytes, 64)
        hops = [
            _ShuffleHop(aggregates, end - start, partition_bits - end, key_bits - end)
            for start, end in itertools.pairwise(bit_offsets)
        ]
        packed_fields = ", ".join(f"{name} binary" for name in ("gaps", *aggregates))
        request_schema = f"{_ROUTING_SCHEMA}, first_key long, {packed_fields}"
        response_schema = f"{_ROUTING_SCHEMA}, answers binary"

        steps = [partial(_send_requests, ask, hops[0])]
        steps += [
            partial(_forward_requests, *pair) for pair in itertools.pairwise(hops)
        ]
        levels = [self._blocks]
        for step in steps:
            requests = levels[-1].applyInArrow(
                _as_single_table_udf(step), request_schema
            )
            levels.append(group_by_bucket(requests, "part", 1 << partition_bits))
        responses = levels[-1].applyInArrow(
            _as_single_table_udf(partial(_answer_requests, answer, hops[-1])),
            response_schema,
        )
        for hop, level in reversed(list(zip(hops[:-1], levels[1:]))):
            cogrouped = level.cogroup(
                group_by_bucket(responses, "block", 1 << partition_bits)
            )
            responses = cogrouped.applyInArrow(
                _make_response_forwarder(hop), response_schema
            )
        return responses


def unpack_responses(messages: pa.Table) -> np.ndarray:
    """Decode one block's responses from ``DocumentBlocks.consult``, in the order of its keys."""
    return _decompress_integers(messages.sort_by("part"), "answers")


def group_by_bucket(rows: DataFrame, column: str, num_buckets: int) -> GroupedData:
    """Group rows by a bucket id below ``num_buckets``, spreading buckets evenly across tasks."""
    num_tasks = min(
        num_buckets,
        _MAX_TASKS_PER_SHUFFLE_PARTITION * target_partition_count(rows.sparkSession),
    )
    return rows.repartitionById(num_tasks, column).groupBy(column)


class _ShuffleHop(NamedTuple):
    """One shuffle, which partitions keys by their leading ``bits`` and keeps the next ``bits_left``.

    A key's destination partition is the sender's id with those leading bits substituted at bit
    offset ``shift``.
    """

    aggregates: Mapping[str, np.ufunc]
    bits: int
    shift: int
    bits_left: int

    def send(
        self, sender: pa.Scalar, keys: np.ndarray, *values: np.ndarray
    ) -> pa.Table:
        prefixes = (keys >> np.uint64(64 - self.bits)).astype(np.int32)
        starts, sizes = arrays.find_runs(arrays.changes(prefixes))
        suffixes = (
            keys << np.uint64(self.bits) >> np.uint64(64 - self.bits_left)
        ).view(np.int64)
        deltas = suffixes - np.roll(suffixes, 1)
        deltas[starts] = 0
        base_partition = sender.as_py() & ~((1 << self.bits) - 1 << self.shift)
        columns = zip(("gaps", *self.aggregates), (deltas, *values), strict=True)
        return pa.table(
            {
                "block": pa.repeat(sender, len(starts)),
                "part": base_partition | prefixes[starts] << self.shift,
                "entries": sizes,
                "first_key": suffixes[starts],
                **{name: _compress_integers(column, sizes) for name, column in columns},
            }
        )

    def aggregate(self, part: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Aggregate a partition by key. Return each entry's group index, and the keys and totals."""
        sizes = part["entries"].to_numpy()
        cumulative_deltas = np.cumsum(_decompress_integers(part, "gaps"))
        base_keys = (
            part["first_key"].to_numpy()
            - cumulative_deltas[arrays.lengths_to_offsets(sizes)[:-1]]
        )
        keys = (cumulative_deltas + np.repeat(base_keys, sizes)).view(np.uint64)
        keys, order = arrays.sort_hashes(keys << np.uint64(64 - self.bits_left))
        starts, group_sizes = arrays.find_runs(arrays.changes(keys))
        group_indices = np.empty(len(keys), np.int32)
        group_indices[order] = arrays.parent_indices(group_sizes)
        totals = [
            ufunc.reduceat(_decompress_integers(part, name)[order], starts)
            for name, ufunc in self.aggregates.items()
        ]
        return group_indices, [keys[starts], *totals]


def _send_requests(ask: Callable, hop: _ShuffleHop, block: pa.Table) -> pa.Table:
    return hop.send(block["block"][0], *ask(_sort_block(block)))


def _forward_requests(
    hop: _ShuffleHop, next_hop: _ShuffleHop, part: pa.Table
) -> pa.Table:
    return next_hop.send(part["part"][0], *hop.aggregate(part)[1])


def _answer_requests(answer: Callable, hop: _ShuffleHop, part: pa.Table) -> pa.Table:
    group_indices, (_, *totals) = hop.aggregate(part)
    return _build_response(part, answer(*totals)[group_indices])


def _make_response_forwarder(
    hop: _ShuffleHop,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda part, messages: _build_response(
        part, unpack_responses(messages)[hop.aggregate(part)[0]]
    )


def _build_response(part: pa.Table, values: np.ndarray) -> pa.Table:
    packed = _compress_integers(values, part["entries"].to_numpy())
    return part.select(["block", "part", "entries"]).append_column("answers", packed)


def _as_single_table_udf(func: Callable) -> Callable[[pa.Table], pa.Table]:
    """Wrap ``func`` in a one-argument function, since Spark infers what to pass from the signature."""
    return lambda table: func(table)


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _compress_integers(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Compress each row's integers by byte plane, giving each plane its own entropy coding."""
    byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T.copy()
    compressor = zstandard.ZstdCompressor(level=1)
    rows = []
    for start, end in itertools.pairwise(arrays.lengths_to_offsets(sizes).tolist()):
        frame = compressor.compressobj(byte_width * (end - start))
        compressed_planes = [
            frame.compress(plane[start:end])
            + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        rows.append(b"".join([*compressed_planes, frame.flush()]))
    return pa.array(rows, pa.binary())


def _decompress_integers(messages: pa.Table, column: str) -> np.ndarray:
    offsets = arrays.lengths_to_offsets(messages["entries"].to_numpy()).tolist()
    planes = np.zeros((8, offsets[-1]), np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    for row, start, end in zip(messages[column].to_pylist(), offsets, offsets[1:]):
        row_planes = np.frombuffer(decompressor.decompress(row), np.uint8).reshape(
            -1, end - start
        )
        planes[: len(row_planes), start:end] = row_planes
    return planes.T.copy().view("<i8").ravel()
