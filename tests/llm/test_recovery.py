"""Check that results are unchanged when shuffle output is lost mid-run, as on executor failure."""

import random
from collections import Counter

import pytest

from offertrail.llm.backoff import backoff_scores
from offertrail.llm.blocks import BlockLayout
from offertrail.llm.repeats import repeated_passages
from tests.llm.corpora import apply_random_edits, generate_text


def drop_some_shuffle_outputs(spark, spared: set[int]) -> int:
    """Unregister about half the map outputs of shuffles not in `spared` and return the count."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    rng = random.Random(1)
    dropped_count = 0
    for shuffle_id in get_shuffle_ids(spark) - spared:
        shuffle_status = tracker.shuffleStatuses().get(shuffle_id)
        for map_index, map_status in enumerate(
            shuffle_status.get().mapStatuses() if shuffle_status.isDefined() else []
        ):
            if map_status is not None and rng.random() < 0.5:
                tracker.unregisterMapOutput(
                    shuffle_id, map_index, map_status.location()
                )
                dropped_count += 1
    return dropped_count


def get_shuffle_ids(spark) -> set[int]:
    shuffle_ids = spark._jsc.sc().env().mapOutputTracker().shuffleStatuses().keys()
    return set(map(int, shuffle_ids.mkString(" ").split()))


@pytest.mark.parametrize("operator", [backoff_scores, repeated_passages])
def test_result_is_unchanged_after_partial_shuffle_recomputation(
    spark, frame, operator
):
    docs_df = frame(
        (n % 150, apply_random_edits(generate_text(n % 9, 80), n, 3))
        for n in range(200)
    ).repartition(5, "text")
    result_df = operator(docs_df, layout=BlockLayout(fan_out=4))
    existing_shuffle_ids = get_shuffle_ids(spark)
    expected = Counter(map(repr, result_df.collect()))
    assert drop_some_shuffle_outputs(spark, spared=existing_shuffle_ids) > 5
    assert Counter(map(repr, result_df.collect())) == expected
