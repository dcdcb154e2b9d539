"""Synthetic text generators for tests."""

from __future__ import annotations

import random

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ña ré zü".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate ``num_words`` synthetic words, grouped into ten-word sentences."""
    tokens = words(seed, num_words)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{i}"
    return " ".join(tokens)
