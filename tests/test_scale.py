"""Tests for the skew-handling utilities: correct results and balanced partitions."""

import random
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, zeroifnull

from offertrail.scale import joins, similar, workspace
from offertrail.scale.components import connected_components
from offertrail.scale.copies import expand_duplicates
from offertrail.scale.running import (
    running_max,
    running_min,
    with_running_aggregates,
    total,
)
from offertrail.sources import files
from tests.support import edit_distance, get_executed_plan, values


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return 6,000 rows: 50% with key 0, 10% with a null key, the rest with low-frequency keys."""
    return cluster.range(6_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 701 END AS key",
        "nullif(pmod(hash(id), 50), 7) AS value",
        "sha2(string(id), 256) AS padding",
    )


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_running_aggregates_match_native_window(skewed, keys):
    order_by = [desc("value"), "id"]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "id",
        zeroifnull(F.sum("value").over(window)),
        F.min("padding").over(window),
        F.max("id").over(window),
    )
    actual_df = with_running_aggregates(
        skewed,
        keys,
        order_by,
        a=total("value"),
        b=running_min("padding"),
        c=running_max("id"),
    )
    assert sorted(values(actual_df, "id", "a", "b", "c")) == sorted(values(expected_df))


def test_running_aggregates_distribute_hot_key(skewed):
    assert (
        get_max_partition_share(
            with_running_aggregates(skewed, ["key"], ["id"], before=total("value"))
        )
        < 0.3
    )


def test_join_lookup_distributes_hot_key(skewed):
    counts_df = skewed.groupBy("key").count()
    assert get_max_partition_share(skewed.join(counts_df, "key", "left")) > 0.5
    assert get_max_partition_share(joins.join_lookup(skewed, counts_df, "key")) < 0.2


def test_semi_and_anti_joins_preserve_duplicates_and_never_match_null(spark):
    left_df = spark.sql(
        "VALUES (1, 'a'), (1, 'a'), (2, 'b'), (3, NULL) AS rows (n, key)"
    )
    right_df = spark.sql("VALUES ('a'), ('a'), (NULL) AS other (key)")
    assert values(joins.semi_join(left_df, right_df, "key")) == [(1, "a"), (1, "a")]
    assert sorted(values(joins.anti_join(left_df, right_df, "key"))) == [
        (2, "b"),
        (3, None),
    ]
    flagged_df = joins.flag_unmatched(left_df, right_df, "key", "lost")
    assert sorted(values(flagged_df, "n", "lost")) == [
        (1, False),
        (1, False),
        (2, True),
        (3, True),
    ]


def test_exclude_grouped_keys_joins_after_aggregation(spark):
    counts_df = spark.range(100).selectExpr("least(id, 3) AS id").groupBy("id").count()
    remaining_df = joins.exclude_grouped_keys(counts_df, spark.range(2), "id")
    plan = get_executed_plan(remaining_df)
    assert plan.index("Join") < plan.index("Aggregate")
    assert sorted(values(remaining_df)) == [(2, 1), (3, 97)]


def test_sharded_join_matches_native_join_and_balances_partitions(spark):
    left_df = spark.range(300).selectExpr("greatest(id, 295) AS key", "id AS a")
    right_df = spark.range(40).selectExpr("295 + id % 2 AS key", "id AS b")
    joined_df = joins.sharded_join(left_df, right_df, "key", rows_per_shard=3)
    assert sorted(values(joined_df)) == sorted(values(left_df.join(right_df, "key")))
    assert get_max_partition_share(joined_df) < 0.3


def test_sharded_join_distributes_right_side_hot_key(spark):
    left_df = spark.range(1).selectExpr("0 AS key", "id AS a")
    right_df = spark.range(100_000).selectExpr("0 AS key", "id AS b")
    joined_df = joins.sharded_join(left_df, right_df, "key")
    assert (
        joined_df.distinct().count() == joined_df.count() == 100_000
        and get_max_partition_share(joined_df) < 0.3
    )


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope(spark):
        (file_path,) = workspace.materialize_with_stats(
            spark.range(0, 3, numPartitions=1)
        ).inputFiles()
        assert files.exists(spark, file_path)
    assert not files.exists(spark, file_path)


@pytest.mark.parametrize(
    "first_known", [0, 19, 500], ids=["shortlist", "too few", "none of it"]
)
def test_top_n_matching_searches_beyond_initial_shortlist(spark, first_known):
    lookup_df = spark.range(first_known, 1_000)
    actual_df = joins.top_n_matching(
        spark.range(1_000), lookup_df.union(lookup_df), "id", ["id"], limit=5
    )
    assert values(actual_df) == [(first_known + n,) for n in range(5)]


def test_small_lookup_is_broadcast_once_materialized_with_stats(spark):
    large_df = spark.range(10**7)
    small_df = large_df.groupBy((col("id") % 3).alias("id")).count()
    assert "Broadcast" not in get_executed_plan(
        joins.join_lookup(large_df, small_df, "id")
    )
    materialized_df = workspace.materialize_with_stats(small_df)
    assert "Broadcast" in get_executed_plan(
        joins.join_lookup(large_df, materialized_df, "id")
    )


def test_expand_duplicates_distributes_rows_across_partitions(spark):
    counts_df = spark.sql(
        "VALUES ('hot', 1003L), ('one', 1L), ('gone', 0L) AS counted (key, copies)"
    )
    expanded_df = expand_duplicates(counts_df, copies_per_chunk=10)
    assert sorted(values(expanded_df)) == [("hot", n) for n in range(1, 1004)] + [
        ("one", 1)
    ]
    assert get_max_partition_share(expanded_df) < 0.3


def test_connected_components_handles_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = list(zip(chain, chain[1:])) + [(250, leaf) for leaf in range(200, 230)]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (9, 9)]
    actual = values(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    expected = [(2, 1), (3, 1)] + [(node, 100) for node in range(101, 140)]
    expected += [(node, 200) for node in [*range(201, 230), 250]]
    assert sorted(actual) == expected


def test_find_similar_pairs_matches_brute_force(spark):
    rng = random.Random(0)
    texts = {
        (
            rng.choice("gh"),
            template.format("".join(rng.choices("aé🌱", k=rng.randint(1, 6)))),
        )
        for template in ["{}", "ab{}@cd", "{}@cd"] * 60
    }
    expected = {
        (group, text_a, text_b): distance
        for (group, text_a), (other_group, text_b) in combinations(sorted(texts), 2)
        if group == other_group and (distance := edit_distance(text_a, text_b)) <= 2
    }
    texts_df = spark.createDataFrame(sorted(texts), "group string, text string")
    actual = values(
        similar.find_similar_pairs(texts_df, max_edits=2, comparisons_per_row=2)
    )
    assert {
        (group, *sorted(pair)): distance for group, *pair, distance in actual
    } == expected


def test_long_common_prefix_and_suffix_do_not_inflate_intermediate_rows(
    spark, monkeypatch
):
    row_counts = []

    def counting_checkpoint(df):
        checkpointed_df = workspace.checkpoint(df)
        row_counts.append(checkpointed_df.count())
        assert sum(row_counts) < 40 * len(numbers)
        return checkpointed_df

    monkeypatch.setattr(similar, "checkpoint", counting_checkpoint)
    numbers = [str(number) for number in random.Random(0).sample(range(10**5), 300)]
    template = "forwarded.via." * 14 + "{}@example.test"
    texts_df = spark.createDataFrame(
        [("g", template.format(n)) for n in numbers], ["group", "text"]
    )
    actual = values(
        similar.find_similar_pairs(texts_df, max_edits=2), "text_a", "text_b"
    )
    similar_pairs = [
        pair for pair in combinations(numbers, 2) if edit_distance(*pair) <= 2
    ]
    assert set(map(frozenset, actual)) == {
        frozenset(map(template.format, pair)) for pair in similar_pairs
    }


def test_shared_path_uses_configured_checkpoint_dir(spark):
    assert workspace.new_shared_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
