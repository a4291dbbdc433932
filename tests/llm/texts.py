"""Synthetic text generators and reference implementations of tokenization and shingling for operator tests."""

from __future__ import annotations

import random
import re

SYLLABLES = "ka lo mi ne ru ta vé so pa ßi du re an or".split()
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "One"),
    (904, "ÄB äb 😀 \x00 x"),
    (None, "no id here"),
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["changed", f"word{seed}"])
    return " ".join(words)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_shingles(words: list, width: int) -> set[tuple]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
