"""Test that spaced seeds find exactly the same overlaps as a brute-force sliding-window search."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from offertrail.llm.decontamination import (
    SeedConfig,
    find_benchmark_overlaps,
    flag_contamination,
    decontaminate,
)
from tests.llm.corpora import apply_random_edits, make_edge_case_rows, generate_text
from tests.support import values

BENCHMARK_ITEMS = [
    (1, generate_text(101, 13)),
    (2, generate_text(102, 40)),
    (3, generate_text(103, 8)),
    (4, generate_text(104, 7)),
]
BENCHMARK_ITEMS += [(5, None), (6, ""), BENCHMARK_ITEMS[1]]
ITEM_SCHEMA = "item_id long, text string"


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def brute_force_overlaps(rows: list[tuple]) -> set[tuple]:
    def build_windows(text: str | None, length: int) -> np.ndarray:
        word_hashes = np.array(
            [hash(word) for word in re.findall(r"\w+", (text or "").lower())]
        )
        return word_hashes[
            np.arange(len(word_hashes) - length + 1)[:, None] + np.arange(length)
        ]

    spans: dict[tuple, list[int]] = {}
    for (doc_id, text), (item_id, item_text) in itertools.product(
        rows, BENCHMARK_ITEMS
    ):
        length = min(len((item_text or "").split()), 13)
        if length >= 8:
            mismatches = (
                build_windows(text, length)[:, None] != build_windows(item_text, length)
            ).sum(axis=2)
            for doc_pos, item_pos in np.argwhere(
                mismatches <= 2 * length // 13
            ).tolist():
                spans.setdefault((doc_id, item_id, doc_pos - item_pos), []).extend(
                    [doc_pos, doc_pos + length]
                )
    return {
        (d, i, min(bounds), max(bounds), min(bounds) - offset)
        for (d, i, offset), bounds in spans.items()
    }


def test_matches_brute_force_for_all_substitution_positions(frame):
    position_sets = [
        p for count in range(4) for p in itertools.combinations(range(13), count)
    ]
    texts = [
        replace_words(BENCHMARK_ITEMS[0][1], *positions) for positions in position_sets
    ]
    texts += [
        replace_words(BENCHMARK_ITEMS[2][1], *positions)
        for positions in position_sets[:40]
    ] + [BENCHMARK_ITEMS[3][1]]
    texts += [
        apply_random_edits(BENCHMARK_ITEMS[1][1], seed, seed % 12) for seed in range(60)
    ]
    rows = [
        (n, f"{generate_text(n, n % 3)} {text} {generate_text(n, n % 2)}")
        for n, text in enumerate(texts)
    ]
    rows += make_edge_case_rows()
    overlaps_df = find_benchmark_overlaps(
        frame(rows), frame(BENCHMARK_ITEMS, ITEM_SCHEMA)
    ).drop("text_hash")
    expected = brute_force_overlaps(rows)
    assert sum(item_id == 1 for _, item_id, *_ in expected) == 1 + 13 + 78
    assert set(values(overlaps_df)) == expected


def test_flags_rows_by_text_regardless_of_doc_id(frame):
    words = BENCHMARK_ITEMS[1][1].split()
    leaked_text = "“" + ",\n".join(words).upper() + "”"
    clean_text = generate_text(7, 50)
    clean_rows = [
        (1, clean_text),
        (None, clean_text),
        (3, None),
        (4, " ".join(words[:9])),
        (5, " ".join(words[9:18])),
    ]
    docs_df = frame(
        [
            *clean_rows,
            (1, leaked_text),
            (2, leaked_text),
            (2, leaked_text),
            (None, leaked_text),
        ]
    )
    items_df = frame(BENCHMARK_ITEMS, ITEM_SCHEMA)
    expected_flagged = [(doc_id, True, 1, 40) for doc_id in (1, 2, 2, None)]
    expected_clean = [(doc_id, False, 0, 0) for doc_id, _ in clean_rows]
    assert Counter(values(flag_contamination(docs_df, items_df))) == Counter(
        expected_flagged + expected_clean
    )
    clean_df = decontaminate(docs_df, items_df)
    assert clean_df.dtypes == docs_df.dtypes and Counter(
        values(clean_df, "doc_id", "text")
    ) == Counter(clean_rows)


def test_flags_overlap_with_null_item_id(frame):
    text = generate_text(1, 20)
    flags_df = flag_contamination(
        frame([(1, text)]), frame([(None, text)], ITEM_SCHEMA)
    )
    assert values(flags_df) == [(1, True, 0, 20)]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SeedConfig(masks=("#####",))


def test_handles_empty_inputs(frame):
    assert flag_contamination(frame([]), frame(BENCHMARK_ITEMS, ITEM_SCHEMA)).isEmpty()
    assert (
        decontaminate(
            frame([(1, generate_text(1, 20))]), frame([], ITEM_SCHEMA)
        ).count()
        == 1
    )
