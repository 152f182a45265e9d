"""Finding benchmark passages in training documents, even where a few words were replaced.

An *overlap* is ``window`` consecutive words of a document that equal as many of a benchmark item
in all but ``substitutions`` places. A *spaced seed* hashes only the words under the ``#`` of a
mask, and ignores those under ``-``. The masks are checked to leave at least one seed intact
wherever the substitutions fall, so joining on seeds and verifying around each hit misses nothing.

Before the join, a Bloom filter of bounded size discards the seeds that no item has. A larger
benchmark makes it less selective, and changes nothing else.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    reverse,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from offertrail.llm import arrays
from offertrail.llm.texts import tokenize_alphanumeric, slice_batches
from offertrail.scale.workspace import materialize_and_free_shuffles

_BLOOM_BITS_PER_SEED = 64
# The filter has at most 2 ** 22 words of 64 bits, which is 32 MiB.
_BLOOM_ADDRESS_BITS = 22


@dataclass(frozen=True)
class SeedConfig:
    """What counts as an overlap, and the masks that find it.

    An item with fewer words than ``window`` must match as a whole, with proportionally fewer
    substitutions. One with fewer than ``shortest`` proves nothing and is ignored.
    """

    masks: tuple[str, ...] = ("##-#--##", "###-##")
    window: int = 13
    substitutions: int = 2
    shortest: int = 8

    def __post_init__(self):
        if not 0 < self.shortest <= self.window <= 32:
            raise ValueError("The window must have from `shortest` to 32 words.")
        for length in range(self.shortest, self.window + 1):
            placements = [
                {start + place for place in self.places(mask)}
                for mask in self.masks
                for start in range(length - len(mask) + 1)
            ]
            allowed = self.substitutions * length // self.window
            for replaced in itertools.combinations(range(length), allowed):
                if not any(places.isdisjoint(replaced) for places in placements):
                    raise ValueError(
                        f"The masks miss {length} words replaced at {replaced}."
                    )

    @staticmethod
    def places(mask: str) -> list[int]:
        return [place for place, sign in enumerate(mask) if sign == "#"]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """One row for each alignment of a document with an item at which they overlap.

    Words are runs of letters and digits; case, punctuation and spacing do not matter. The columns
    are ``doc_id``, ``text_hash`` (which tells rows with one id apart), ``item_id``, and the words
    ``first_word`` to before ``end_word`` of the document, whose first faces ``item_word`` of the
    item. All count from 0. Null and empty texts overlap nothing, and ids may be null.
    """
    tested = materialize_and_free_shuffles(
        _extract_seeds(benchmark.select("item_id", "text"), seeds, None)
    )
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(tested))
    trained = _extract_seeds(docs.select("doc_id", "text"), seeds, bloom)
    hits = trained.alias("doc").join(tested.alias("item"), "seed")

    # Bit i of these masks describes the word i - (window - 1) places after the seed's first.
    same = zip_with(
        "doc.context", "item.context", lambda own, other: (own == other).cast("long")
    )
    hits = hits.select(
        col("doc.id").alias("doc_id"),
        "doc.text_hash",
        col("item.id").alias("item_id"),
        "doc.place",
        (col("doc.place") - col("item.place")).alias("shift"),
        least("doc.place", "item.place").alias("before"),
        least("doc.following", "item.following").alias("following"),
        least(col("item.place") + col("item.following"), lit(seeds.window)).alias(
            "length"
        ),
        # Exploding one value has it computed once, and not again for every window below.
        explode(array(_to_bitmask(same))).alias("agreeing"),
    )
    length = col("length")
    needed = length - floor(length * seeds.substitutions / seeds.window)

    def is_overlap(back: Column) -> Column:
        words = call_function("shiftright", col("agreeing"), seeds.window - 1 - back)
        inside = call_function("shiftleft", lit(1).cast("long"), length) - 1
        fits = (back <= col("before")) & (length - back <= col("following"))
        return fits & (bit_count(words.bitwiseAND(inside)) >= needed)

    backs = F.filter(sequence(lit(0), length - 1), is_overlap)
    start = col("place") - col("back")
    return (
        hits.filter(length >= seeds.shortest)
        .withColumn("back", explode(backs))
        .groupBy("doc_id", "text_hash", "item_id", "shift")
        .agg(F.min(start).alias("first_word"), F.max(start + length).alias("end_word"))
        .withColumn("item_word", col("first_word") - col("shift"))
        .drop("shift")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """Judge every row by its own text's ``benchmark_overlaps``, also if its id is null or repeated.

    Returns ``doc_id``, ``contaminated``, ``n_items`` (the distinct item ids that it overlaps) and
    ``overlap_words`` (the length of its longest alignment, or 0).
    """
    found = (
        find_benchmark_overlaps(docs, benchmark, seeds)
        .groupBy(struct("doc_id", "text_hash").alias("row"))
        .agg(
            count_distinct("item_id").alias("n_items"),
            F.max(col("end_word") - col("first_word")).alias("overlap_words"),
        )
    )
    judged = docs.select(_row_key(docs).alias("row")).join(
        materialize_and_free_shuffles(found), "row", "left"
    )
    return judged.select(
        "row.doc_id",
        isnotnull("n_items").alias("contaminated"),
        *(
            zeroifnull(name).cast("long").alias(name)
            for name in ("n_items", "overlap_words")
        ),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """The rows, unchanged, that ``contamination`` does not flag."""
    overlaps = find_benchmark_overlaps(docs, benchmark, seeds)
    flagged = materialize_and_free_shuffles(
        overlaps.select(struct("doc_id", "text_hash").alias("row")).distinct()
    )
    return docs.join(flagged, _row_key(docs) == flagged["row"], "left_anti")


def _row_key(docs: DataFrame) -> Column:
    own_id = docs["doc_id"].cast("long").alias("doc_id")
    return struct(own_id, xxhash64(docs["text"]).alias("text_hash"))


def _to_bitmask(flags: Column) -> Column:
    """An array of zeros and ones as a number, the first being its lowest bit."""
    return aggregate(
        reverse(flags), lit(0).cast("long"), lambda bits, flag: 2 * bits + flag
    )


def _extract_seeds(
    texts: DataFrame, seeds: SeedConfig, bloom: Broadcast | None
) -> DataFrame:
    """The seeds of ``(id, text)`` rows, each with its place and the words around it."""
    rows = texts.toDF("id", "text").select(
        col("id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    schema = "id long, text_hash long, seed long, place int, following int, context array<int>"
    return rows.mapInArrow(partial(_hash_seeds, seeds, bloom), schema)


def _hash_seeds(
    seeds: SeedConfig, bloom: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    around = np.arange(1 - seeds.window, seeds.window, dtype=np.int32)
    for batch in slice_batches(batches, 1 << 20):
        words = tokenize_alphanumeric(batch["text"])
        offsets = arrays.lengths_to_offsets(words.counts)
        short_hashes = words.hashes.astype(np.int32)
        for number, mask in enumerate(seeds.masks):
            factors = arrays.mix64(np.arange(len(mask)) + (number << 8)) | np.uint64(1)
            hashes = sum(
                np.roll(words.hashes, -at) * factors[at] for at in seeds.places(mask)
            )
            starts = (
                np.arange(len(hashes))
                if bloom is None
                else _probe_bloom_filter(bloom.value, hashes)
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            fits = starts + len(mask) <= offsets[rows + 1]
            starts, rows = starts[fits], rows[fits]
            context = short_hashes.take(starts[:, None] + around, mode="clip")
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "text_hash": batch["text_hash"].take(rows),
                    "seed": hashes[starts].view(np.int64),
                    "place": (starts - offsets[rows]).astype(np.int32),
                    "following": (offsets[rows + 1] - starts).astype(np.int32),
                    "context": arrays.to_list_array(
                        context.ravel(), np.full(len(rows), len(around))
                    ),
                }
            )


def _build_bloom_filter(tested: DataFrame) -> np.ndarray:
    """A seed's high bits choose a word of the filter, and its low ones three bits of that word."""
    wanted = tested.count() * _BLOOM_BITS_PER_SEED // 64
    address_bits = min(max(wanted.bit_length(), 1), _BLOOM_ADDRESS_BITS)
    pattern = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {by}) & 63))" for by in (0, 6, 12)
    )
    words = tested.groupBy(
        shiftrightunsigned("seed", 64 - address_bits).alias("address")
    )
    filled = words.agg(bit_or(expr(pattern)).alias("bits")).toArrow()
    bloom = np.zeros(1 << address_bits, np.uint64)
    bloom[filled["address"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bloom[(hashes >> np.uint64(65 - len(bloom).bit_length())).view(np.int64)]
    found = np.uint64(1)
    for by in (0, 6, 12):
        found = found & words >> (hashes >> np.uint64(by) & np.uint64(63))
    return np.flatnonzero(found)
