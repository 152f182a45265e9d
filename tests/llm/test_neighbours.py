"""Check the block matrix join against a brute-force nearest-neighbour search."""

import itertools
import math

import numpy as np
import pytest

from offertrail.llm.__main__ import main
from offertrail.llm.neighbours import nearest_neighbours
from tests.support import values

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(rows: list[tuple], k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in (row for row in rows if row[0] % 20 == 0):
        dot_products = {
            n: list(itertools.accumulate(map(math.prod, zip(query, v))))[-1]
            for n, v in rows
        }
        top_ids = sorted(
            dot_products.keys() - {query_id}, key=lambda n: (-dot_products[n], n)
        )[:k]
        neighbours += [
            (query_id, rank, n, dot_products[n])
            for rank, n in enumerate(top_ids, start=1)
        ]
    return sorted(neighbours)


def search_neighbours(frame, rows, k, **options) -> list[tuple]:
    vectors_df = frame(rows, VECTOR_SCHEMA)
    return sorted(
        values(
            nearest_neighbours(
                vectors_df.filter("vec_id % 20 = 0"), vectors_df, k, **options
            )
        )
    )


@pytest.mark.parametrize("options", [{}, {"block_rows": 25, "fan_in": 4}])
def test_full_recall_with_duplicates_near_duplicates_and_mixed_norms(frame, options):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 24)) * rng.lognormal(size=(600, 1))
    vectors[:200] = 9 * vectors[0] + rng.normal(size=(200, 24)) * 1e-3
    vectors[200:260] = vectors[200]
    rows = list(enumerate(vectors.astype(np.float32).tolist(), start=-100))
    assert search_neighbours(frame, rows, 7, **options) == brute_force_neighbours(
        rows, 7
    )


def test_ignores_invalid_vectors(frame):
    valid_rows = [(0, [1.0, 2.0]), (1, [-1.0, -1.0]), (2, [3.0]), (3, [0.0, 1.0, 9.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (None, [5.0, 5.0]),
        *zip(itertools.count(20, 20), invalid_vectors),
    ]
    assert search_neighbours(frame, rows, 20) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -3.0),
    ]


def test_empty_and_single_row_inputs_have_no_neighbours(frame):
    assert (
        search_neighbours(frame, [], 3)
        == search_neighbours(frame, [(0, [1.0])], 3)
        == []
    )


def test_cli_writes_full_result(sample, output):
    main(["embedding_neighbours", "--data", sample.folder, "--output", output.folder])
    query_count = sample.read("embeddings").filter("vec_id % 20 = 0").count()
    assert output.read("embedding_neighbours").count() == 20 * query_count
