"""Check suffix arrays and repeated-passage removal against brute-force implementations."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offertrail.llm.blocks import BlockLayout
from offertrail.llm.repeats import repeated_passages, remove_repeated_passages
from offertrail.llm.suffixes import build_permuted_lcp, build_suffix_array
from tests.llm.corpora import apply_random_edits, make_edge_case_rows, generate_text
from tests.support import values


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=60), st.integers(1, 6)
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols, repetitions):
    text = bytes(symbols) * repetitions
    data = np.frombuffer(text, np.uint8)
    suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(data).tolist() == suffix_order
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_order, suffix_order[1:])
    ]
    assert build_permuted_lcp(data, build_suffix_array(data))[
        suffix_order
    ].tolist() == [0, *lcp_lengths]


def brute_force_repeats(rows: list[tuple], width: int) -> Counter:
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window: dict[bytes, float] = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    result = Counter()
    for doc_id, rank, data in docs:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                repeat_mask[start : start + width] = b"\x01" * width
        spans = tuple(match.span() for match in re.finditer(b"\x01+", repeat_mask))
        result[
            doc_id,
            spans,
            bytes(byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat),
        ] += 1
    return result


def collect_repeats(docs_df, **options) -> Counter:
    rows = values(repeated_passages(docs_df, **options), "doc_id", "spans", "kept")
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


@pytest.mark.parametrize(
    "block_bytes", [4 << 20, 12_000], ids=["whole passages", "single windows"]
)
def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    frame, block_bytes
):
    original = generate_text(1, 200)
    passage = generate_text(2, 20)
    rows = [
        (doc_id, apply_random_edits(original, doc_id, doc_id % 4))
        for doc_id in range(1, 40)
    ]
    rows += [
        (-n, f"{generate_text(n, 5)} {passage} {generate_text(2 * n, 5)}")
        for n in range(100, 400)
    ]
    rows += [
        (500, "x" * 49),
        (501, "x" * 50),
        (502, "x" * 70_000),
        (503, generate_text(-1, 20_000)),
    ]
    rows += make_edge_case_rows()
    assert collect_repeats(
        frame(rows), layout=BlockLayout(block_bytes, fan_out=8)
    ) == brute_force_repeats(rows, 50)


@pytest.mark.parametrize("width", [2, 13, 17])
def test_custom_min_bytes_matches_brute_force_on_small_alphabet(frame, width):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("aaé", k=rng.randrange(120)))) for n in range(80)]
    assert collect_repeats(
        frame(rows), min_bytes=width, layout=BlockLayout(2000)
    ) == brute_force_repeats(rows, width)


def test_handles_long_periodic_text(frame):
    docs_df = frame([(1, "ha " * 20), (2, "x" + "ha " * 400_000), (3, "a" * 10**6)])
    repeats_df = repeated_passages(docs_df, layout=BlockLayout(block_bytes=1 << 19))
    assert sorted(values(repeats_df, "doc_id", "spans")) == [
        (1, []),
        (2, [(1, 1_200_001)]),
        (3, []),
    ]


def test_removal_preserves_character_boundaries_and_other_columns(frame):
    passage = generate_text(3, 30)
    texts = [f"é{passage}é", f"©{passage}è", f"é{passage}é", None, " ", "short"]
    docs_df = frame(
        [(n, text, 7) for n, text in enumerate(texts)],
        "doc_id long, text string, n_chars long",
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(
        values(deduplicated_df, "doc_id", "text", "n_chars", "row", "`a.b`")
    ) == [
        (0, texts[0], 7, "extra", "extra"),
        (1, "©è", 2, "extra", "extra"),
        (3, None, 7, "extra", "extra"),
        (4, " ", 7, "extra", "extra"),
        (5, "short", 7, "extra", "extra"),
    ]


def test_handles_empty_input(frame):
    assert remove_repeated_passages(frame([])).isEmpty()
