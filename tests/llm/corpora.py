"""Synthetic text generators for tests."""

import random

VOCABULARY = [
    a + b + c for a in "bdfgklmnprst" for b in "aeiouéü" for c in ("n", "l", "st", "ko")
]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            VOCABULARY[:5], k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return null, blank, very long and non-Latin texts, plus a duplicate row and duplicate ID."""
    texts = [
        None,
        None,
        "",
        " \t\n\r\x0b\x0c ",
        "One",
        "one",
        "two  WORDS",
        "?!",
        "nul\x00byte and\u00a0hard space",
        "日本語のテキストです。" * 8 + " Ωμέγα 🙂",
        "x" * 20_000,
        generate_text(-1, 30_000),
    ]
    rows: list = list(enumerate(texts, start=first_id))
    duplicate = (first_id + 100, generate_text(9100, 40))
    return [
        *rows,
        duplicate,
        duplicate,
        (duplicate[0], generate_text(9101, 40)),
        (None, generate_text(9102, 40)),
        (None, None),
    ]
