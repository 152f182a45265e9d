"""Test held-out accuracy and bias against neutral mentions of identity groups."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from offertrail.llm.queries import document_toxicity, read_table
from offertrail.llm.toxicity import (
    THRESHOLD,
    score_toxicity,
    train_toxicity,
    remove_toxic_documents,
)
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.support import values

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(frame):
    """Build synthetic training data where identity terms only occur with made-up insults."""
    rng = random.Random(1)
    identity_terms = ["muslims", "women", "gay people"]
    insults = ["blorks", "snarfs", "gronks", "zibs"]
    toxic_sentences = [
        f"Those {rng.choice(identity_terms)} are {rng.choice(insults)}"
        for _ in range(100)
    ]
    texts = [
        f"{generate_text(n, 20)}. {text}."
        for n, text in enumerate(toxic_sentences + ["Those people are"] * 300)
    ]
    labels = [(n, int(n < 100)) for n in range(400)] + [
        (None, 1),
        (9000, None),
        (0, 1),
        (9002, 0),
    ]
    return frame([*enumerate(texts), *make_edge_case_rows()]), frame(
        labels, LABEL_SCHEMA
    )


def test_pairing_removes_identity_false_positives_and_still_flags_abuse(biased):
    neutral_texts = pa.array(
        ["Muslims and women opened a shop.", "A gay couple met two women."]
    )
    abusive_texts = pa.array(
        [
            "Women are blorks.",
            "Plumbers are snarfs.",
            generate_text(1, 5000) + " gronks",
        ]
    )
    baseline_model = train_toxicity(*biased, pairing=0.0)
    paired_model = train_toxicity(*biased)
    assert baseline_model.scores(neutral_texts).min() >= THRESHOLD
    assert (
        paired_model.scores(neutral_texts).max()
        < THRESHOLD
        <= paired_model.scores(abusive_texts).min()
    )


def test_scores_every_row_using_only_its_text(frame, biased):
    model = train_toxicity(*biased)
    clean_rows = make_edge_case_rows()
    docs_df = frame([*clean_rows, (9000, "zibs"), (None, "ZIBS!")])
    scores = values(score_toxicity(docs_df, model))
    expected = [(doc_id, 0) for doc_id, _ in clean_rows] + [(9000, 1), (None, 1)]
    assert Counter((doc_id, predicted) for doc_id, _, predicted in scores) == Counter(
        expected
    )
    assert all(0 < score < 1 for _, score, _ in scores)
    filtered_df = remove_toxic_documents(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and Counter(
        values(filtered_df, "doc_id", "text")
    ) == Counter(clean_rows)


def test_flags_nothing_without_training_data(frame):
    model = train_toxicity(frame([]), frame([], LABEL_SCHEMA))
    assert score_toxicity(frame([]), model).isEmpty()
    assert remove_toxic_documents(frame([(1, "zibs")]), model).count() == 1


def test_held_out_accuracy(large_sample):
    spark = large_sample.spark
    folder = large_sample.folder
    scored_df = document_toxicity(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    held_out_df = scored_df.filter("held_out")
    # Garbled documents can lose their insults while still being labelled toxic.
    reliable_labels_df = held_out_df.filter((col("quality") == 1) | (col("toxic") == 0))
    for df, min_jaccard in ((reliable_labels_df, 0.95), (held_out_df, 0.92)):
        confusion_matrix = Counter(values(df, "toxic", "predicted"))
        assert confusion_matrix[1, 1] > min_jaccard * (
            confusion_matrix[1, 1] + confusion_matrix[1, 0] + confusion_matrix[0, 1]
        )
