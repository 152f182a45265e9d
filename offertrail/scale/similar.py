"""An exact edit-distance similarity join that avoids all-pairs comparison within large groups.

Two strings within ``k`` edits share at least one of the shorter string's ``k + 1`` segments, at
nearly the same position (Li et al., "Pass-Join", 2011), and remain within ``k`` edits once that
segment is removed from both. Oversized blocks are therefore split recursively by shared segment
until they are small enough for pairwise comparison.

Every string acts both as an anchor, whose segments have fixed positions, and as a probe, which
matches anchors that are up to ``k`` characters shorter than itself.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    reverse,
    sequence,
    startswith,
    substr,
    when,
    xxhash64,
)

from offertrail.functions.columns import explode_records, integer_divide
from offertrail.scale.joins import join_lookup
from offertrail.scale.workspace import checkpoint


def find_similar_pairs(
    texts_df: DataFrame, max_edits: int, comparisons_per_row: int = 32
) -> DataFrame:
    """Find pairs of distinct strings in the same ``group`` within edit distance ``max_edits``.

    ``texts_df`` holds distinct ``group, text`` rows. The result has columns ``group, text_a,
    text_b, distance`` and may contain duplicate pairs, in either order. ``comparisons_per_row`` is
    the threshold for splitting a block; it affects only performance.
    """
    # Once width <= max_edits, all anchors in a block are within max_edits of each other anyway.
    is_oversized = (col("partners") > comparisons_per_row) & (col("width") > max_edits)
    entries = _initial_blocks(texts_df, max_edits)
    final_block_dfs = []
    while True:
        sized_df = checkpoint(_filter_two_sided_blocks(entries))
        final_block_dfs.append(sized_df.filter(~is_oversized))
        oversized_df = sized_df.filter(is_oversized)
        if oversized_df.isEmpty():
            return _compare_within_blocks(
                reduce(DataFrame.unionByName, final_block_dfs), max_edits
            )
        entries = _split_blocks(_trim_common_affixes(oversized_df), max_edits)


def _initial_blocks(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Block by group and ``width``, the anchor length. ``rest`` starts as the full text."""
    length = F.length("text")
    roles = [{"is_anchor": True, "width": length}]
    roles += [
        {"is_anchor": False, "width": length - length_diff}
        for length_diff in range(max_edits + 1)
    ]
    entries = texts_df.select(
        "group", "text", col("text").alias("rest"), explode_records(roles)
    )
    return entries.withColumn("block", xxhash64("group", "width"))


def _filter_two_sided_blocks(entries: DataFrame) -> DataFrame:
    """Keep blocks with both anchors and probes, and add the smaller count as ``partners``."""
    smaller_side_count = least(count_if("is_anchor"), count_if(~col("is_anchor")))
    block_sizes_df = entries.groupBy("block").agg(smaller_side_count.alias("partners"))
    return join_lookup(
        entries, block_sizes_df.filter("partners > 0"), "block", how="inner"
    )


def _trim_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix, which leaves edit distances unchanged.

    A segment shared by every entry would reproduce the whole block unsplit and double the work.
    """
    affix_lengths_df = entries.groupBy("block").agg(
        _common_prefix_length(col("rest")).alias("head"),
        _common_prefix_length(reverse("rest")).alias("tail"),
    )
    trim_length = least(col("head") + col("tail"), "width")
    remaining_text = substr("rest", col("head") + 1, F.length("rest") - trim_length)
    trimmed_columns = {"rest": remaining_text, "width": col("width") - trim_length}
    return join_lookup(entries, affix_lengths_df, "block", how="inner").withColumns(
        trimmed_columns
    )


def _common_prefix_length(text: Column) -> Column:
    """Aggregate to the longest common prefix length, which depends only on the min and max."""
    min_text, max_text = F.min(text), F.max(text)
    lengths = sequence(lit(0), F.length(min_text))
    return array_max(
        F.filter(lengths, lambda n: startswith(max_text, left(min_text, n)))
    )


def _split_blocks(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one sub-block per candidate segment, and remove that segment."""
    segment, width = col("segment"), col("width")
    # At least one shared segment has at most `segment` edits before it and the rest after it.
    length_diff = F.length("rest") - width
    edits_after = max_edits - segment
    probe_shifts = sequence(
        greatest(-segment, length_diff - edits_after),
        least(segment, length_diff + edits_after),
    )
    shifts = when(col("is_anchor"), array(lit(0))).otherwise(probe_shifts)
    exploded_df = entries.withColumn(
        "segment", explode(lit(list(range(max_edits + 1))))
    )
    exploded_df = exploded_df.withColumn("shift", explode(shifts))

    start = integer_divide(width * segment, max_edits + 1).cast("int") + col("shift")
    end = integer_divide(width * (segment + 1), max_edits + 1).cast("int") + col(
        "shift"
    )
    return exploded_df.select(
        "group",
        "text",
        concat(left("rest", start), substr("rest", end + 1)).alias("rest"),
        "is_anchor",
        (width - (end - start)).alias("width"),
        xxhash64("block", "segment", substr("rest", start + 1, end - start)).alias(
            "block"
        ),
    )


def _compare_within_blocks(entries: DataFrame, max_edits: int) -> DataFrame:
    def select_side(is_anchor: bool, suffix: str) -> DataFrame:
        side_df = entries.filter(col("is_anchor") == is_anchor)
        return side_df.selectExpr(
            "block", "group", f"text AS text_{suffix}", f"rest AS rest_{suffix}"
        )

    # With a threshold, levenshtein exits early and returns -1 when the distance exceeds it.
    is_candidate = levenshtein("rest_a", "rest_b", max_edits) >= 0
    distance = when(is_candidate, levenshtein("text_a", "text_b", max_edits))
    pairs_df = select_side(True, "a").join(select_side(False, "b"), ["block", "group"])
    distances_df = pairs_df.select(
        "group", "text_a", "text_b", distance.alias("distance")
    )
    return distances_df.filter("distance > 0")
