"""Test held-out accuracy and co-training between the content and metadata views."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from offertrail.llm.quality import score_quality
from offertrail.llm.queries import document_quality, read_table
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.support import values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"


def test_co_training_generalises_to_unlabelled_patterns(frame):
    """A new spam pattern on an unseen source is linked to the labels only via a known source."""
    rng = random.Random(1)
    categories = [
        ("library", lambda n: generate_text(n, 40)),
        ("farm", lambda n: generate_text(n, 40).replace(" ", "$$$ ")),
        ("library", lambda n: generate_text(n, 40)),
        (
            "farm",
            lambda n: f"{generate_text(n, 25)} {' '.join(rng.choices('0123456789', k=25))}",
        ),
        (
            "forum",
            lambda n: f"{generate_text(n, 25)} {' '.join(rng.choices('0123456789', k=25))}",
        ),
    ]
    rows = [
        (n, categories[n % 5][1](n), "en", categories[n % 5][0], 100)
        for n in range(1000)
    ]
    labels_df = frame([(n, 1 - n % 5) for n in range(500) if n % 5 < 2], LABEL_SCHEMA)

    def count_kept_by_category(rounds: int) -> Counter:
        scores_df = score_quality(
            frame(rows, DOCUMENT_SCHEMA), labels_df, [col("source")], rounds
        )
        return Counter(
            doc_id % 5 for (doc_id,) in values(scores_df.filter("keep"), "doc_id")
        )

    assert count_kept_by_category(rounds=0)[4] > 150
    assert count_kept_by_category(rounds=3) == {0: 200, 2: 200}


def test_scores_all_edge_case_rows(frame):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in make_edge_case_rows()
    ] + [(1, "a", "", "", -1)]
    labels_df = frame(
        [(9000, 0), (9004, 1), (9004, 1), (9100, 1), (None, 1), (9002, None)],
        LABEL_SCHEMA,
    )
    scores = values(
        score_quality(frame(rows, DOCUMENT_SCHEMA), labels_df), "doc_id", "score"
    )
    assert Counter(doc_id for doc_id, _ in scores) == Counter(row[0] for row in rows)
    assert all(0 < score < 1 for _, score in scores)


def test_handles_empty_documents_or_labels(frame):
    assert score_quality(
        frame([], DOCUMENT_SCHEMA), frame([(1, 1)], LABEL_SCHEMA)
    ).isEmpty()
    unlabelled_df = score_quality(
        frame([(1, "a", "en", "s", 1)], DOCUMENT_SCHEMA), frame([], LABEL_SCHEMA)
    )
    assert values(unlabelled_df) == [(1, 0.5, 0.5, 0.5, True)]


def test_held_out_scores_are_accurate_and_calibrated(large_sample):
    spark = large_sample.spark
    folder = large_sample.folder
    scored_df = document_quality(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    mean_exprs = [avg(name) for name in ("content_score", "metadata_score", "score")]
    accuracy_expr = avg((col("keep") == (col("quality") == 1)).cast("int"))
    accuracy, positive_rate, *mean_scores = (
        scored_df.filter("held_out")
        .agg(accuracy_expr, avg("quality"), *mean_exprs)
        .first()
    )
    assert accuracy > 0.98
    assert mean_scores == pytest.approx([positive_rate] * 3, abs=0.03)
