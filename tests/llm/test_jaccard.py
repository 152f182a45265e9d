"""Check the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from offertrail.llm.jaccard import (
    deduplicate_by_similarity,
    cluster_similar_documents,
    similarity_join,
)
from tests.llm.corpora import (
    VOCABULARY,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import values


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    rows: list[tuple], width: int, threshold: str
) -> dict[tuple[int, int], float]:
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    return {
        (min(a, b), max(a, b)): len(x & y) / len(x | y)
        for (a, x), (b, y) in itertools.combinations(shingle_sets, 2)
        if x & y and len(x & y) >= Fraction(threshold) * len(x | y)
    }


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Build edited copies of one text, a chain of edits, and heavily overlapping word sets."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(1, 120), seed, seed % 6) for seed in range(80)
    ]
    texts += itertools.accumulate(
        range(60),
        lambda text, n: apply_random_edits(text, n, 1),
        initial=generate_text(2, 90),
    )
    texts += [
        " ".join(rng.sample(VOCABULARY[:12], rng.randint(5, 10))) for _ in range(80)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.8")])
def test_clusters_are_connected_components_of_similar_pairs(frame, width, threshold):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for pair in brute_force_similar_pairs(rows, width, threshold):
        low, high = sorted(roots[vertex] for vertex in pair)
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }
    expected = Counter(
        (doc_id, len(shingles(text, width)), roots[doc_id]) for doc_id, text in rows
    )
    assert (
        Counter(values(cluster_similar_documents(frame(rows), width, float(threshold))))
        == expected
    )


def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(frame):
    rows = make_near_duplicate_rows()
    representatives = {
        shingles(text, 1): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    result = similarity_join(frame(rows), shingle_words=1, threshold=0.9, orders=4)
    members = dict(values(result.members, "doc_id", "representative"))
    assert members == {
        doc_id: representatives[shingles(text, 1)] for doc_id, text in rows
    }
    expected = brute_force_similar_pairs(
        [row for row in rows if row[0] in representatives.values()], 1, "0.9"
    )
    assert 0.9 in expected.values()
    assert {(a, b): similarity for a, b, similarity in values(result.pairs)} == expected


def test_deduplication_keeps_one_row_per_cluster(frame):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    expected = [
        (1, text),
        (4, other_text),
        (5, None),
        (6, None),
        (7, ""),
        (None, text),
        (None, text),
    ]
    docs_df = frame(
        [(3, text.replace("n", "N")), (2, f"{text} more"), (4, other_text), *expected]
    )
    deduplicated_df = deduplicate_by_similarity(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(expected)


def test_handles_empty_input(frame):
    assert deduplicate_by_similarity(frame([])).isEmpty()
