"""Test Stupid Backoff scores against a pure-Python reference implementation."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from offertrail.llm.backoff import backoff_scores
from offertrail.llm.blocks import BlockLayout
from tests.llm.corpora import apply_random_edits, make_edge_case_rows, generate_text
from tests.support import assert_same_records, collect_records, values


def ngrams(words: list[str], order: int) -> Counter:
    spans = [
        (i, i + n) for n in range(order + 1) for i in range(len(words) - max(n, 1) + 1)
    ]
    return Counter(tuple(words[start:end]) for start, end in spans)


def brute_force_backoff(rows: list[tuple], order: int, is_trusted) -> list[dict]:
    docs = [
        (doc_id, re.findall(r"[\w🙂]+", (text or "").lower())) for doc_id, text in rows
    ]
    corpus_counts = Counter()
    for doc_id, words in docs:
        corpus_counts.update(ngrams(words, order) if is_trusted(doc_id) else {})
    results = []
    for doc_id, words in docs:
        doc_counts = ngrams(words, order) if is_trusted(doc_id) else Counter()
        log_score, backoffs = 0.0, 0
        for end in range(1, len(words) + 1):
            ngram, factor = tuple(words[max(end - order, 0) : end]), 1.0
            while len(ngram) > 1 and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, factor = ngram[1:], 0.4 * factor
            count, context_count = (
                corpus_counts[g] - doc_counts[g] + (len(ngram) == 1)
                for g in (ngram, ngram[:-1])
            )
            log_score = log_score + math.log10(factor * count / context_count)
            backoffs = backoffs + (factor < 1)
        perplexity = 10 ** (-log_score / len(words)) if words else None
        results.append(
            {"doc_id": doc_id, "n_words": len(words), "n_backoffs": backoffs}
            | {"log_score": log_score, "perplexity": perplexity}
        )
    return results


ROWS = [
    (n, apply_random_edits(generate_text(n % 7, 60), n, 10)) for n in range(50)
] + make_edge_case_rows()


@pytest.mark.parametrize(("order", "fan_out"), [(1, 4096), (3, 2), (5, 4)])
def test_leave_one_out_scores_match_brute_force(frame, order, fan_out):
    scores_df = backoff_scores(frame(ROWS), order, layout=BlockLayout(20_000, fan_out))
    assert_same_records(
        collect_records(scores_df), brute_force_backoff(ROWS, order, lambda _: True)
    )


def test_counts_ngrams_from_trusted_rows_only(frame):
    scores_df = backoff_scores(frame(ROWS), trusted=col("doc_id") < 20)
    assert_same_records(
        collect_records(scores_df),
        brute_force_backoff(ROWS, 3, lambda n: n in range(20)),
    )


def test_matches_hand_computed_score(frame):
    scores_df = backoff_scores(frame([(1, "a b c a b d"), (2, "A b, c d!")])).filter(
        "doc_id = 2"
    )
    word_scores = [3 / 7, 2 / 2, 1 / 2, 0.4 * 0.4 * 2 / 7]
    assert values(scores_df, "n_backoffs", "log_score") == [
        (1, pytest.approx(math.log10(math.prod(word_scores))))
    ]


def test_handles_empty_input(frame):
    assert backoff_scores(frame([])).isEmpty()
