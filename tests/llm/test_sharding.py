"""Check that shards are complete, balanced and independent of input partitioning."""

from collections import Counter, defaultdict

import pytest

from offertrail.llm.queries import document_shards
from offertrail.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.support import get_executed_plan, values


def get_shard_sizes(sharded_df) -> list[int]:
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, size in values(sharded_df, "shard", "slot", "size"):
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def test_skewed_text_is_split_across_shards_deterministically(frame):
    docs_df = frame(
        (n, generate_text(n, n % 90) if n % 3 else generate_text(0, 45))
        for n in range(9000)
    )
    sharded_df = assign_shards(docs_df, 8)
    sizes = get_shard_sizes(sharded_df)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.03)
    resharded_df = assign_shards(docs_df.repartition(3), 8)
    assert set(values(resharded_df, "doc_id", "shard", "slot")) == set(
        values(sharded_df, "doc_id", "shard", "slot")
    )


def test_small_duplicate_groups_are_colocated(frame):
    sharded_df = assign_shards(
        frame((n, generate_text(n % 47, 30)) for n in range(900)), 5
    )
    assert (
        len(set(values(sharded_df, "text", "shard"))) == 47
        and len(get_shard_sizes(sharded_df)) == 5
    )


def test_assigns_all_edge_case_rows(frame):
    rows = make_edge_case_rows() + [(1, "same row")] * 500
    sharded_df = assign_shards(frame(rows), 4)
    assert len(get_shard_sizes(sharded_df)) <= 4
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "extra") for doc_id, text in rows
    ]
    assert Counter(values(sharded_df, "doc_id", "text", "size", "key")) == Counter(
        expected
    )


def test_written_shards_contain_all_rows(spark, frame, tmp_path):
    rows = [(n, generate_text(n, 20)) for n in range(300)]
    write_shards(frame(rows), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        len(get_shard_sizes(written_df)) == 3
        and sorted(values(written_df, "doc_id", "text")) == rows
    )


def test_handles_empty_and_single_row_inputs(frame):
    assert assign_shards(frame([]), 4).isEmpty()
    assert values(assign_shards(frame([(1, None)]), 1), "size", "shard", "slot") == [
        (1, 0, 0)
    ]


def test_sample_shards_are_balanced_without_python_udfs(large_sample):
    sharded_df = document_shards(large_sample.spark, large_sample.folder)
    sizes = get_shard_sizes(sharded_df)
    assert sizes == pytest.approx([sum(sizes) / 16] * 16, rel=0.05)
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
