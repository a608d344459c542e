"""Texts made up for the tests from random syllables."""

from __future__ import annotations

import random

SYLLABLES = {
    "north": ["ska", "vik", "ost", "lund", "dra", "fjo", "hel", "mor"],
    "south": ["ela", "rio", "uma", "ino", "ase", "pao", "que", "zia"],
}


def words(n: int, seed: int, kind: str = "north") -> list[str]:
    rng = random.Random(f"{seed}-{kind}")
    return ["".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 4))) for _ in range(n)]


def text(n: int, seed: int, kind: str = "north") -> str:
    return " ".join(words(n, seed, kind))


#: Rows that any operator on texts must take: missing, blank, short and very long ones.
ODD_TEXTS = [None, "", "  \n\t", "one", "!!! ???", "é ß 漢字 🙂", text(30_000, 1)]
