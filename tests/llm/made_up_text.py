"""Invented words and texts for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "ban", "der") for b in ("", "na", "ri", "tu", "vel", "go", "pim")]


def prose(seed: int, n: int) -> list[str]:
    """Invented words."""
    return random.Random(seed).choices(WORDS, k=n)


def changed(words: list[str], seed: int, n: int) -> list[str]:
    """``words`` with ``n`` of them replaced."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words
