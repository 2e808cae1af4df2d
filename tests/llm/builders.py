"""Small tables for the text operators, made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

WORDS = ["river", "stone", "cloud", "the", "of", "and", "lamp", "seven", "green", "walk", "north", "paper"]


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) if rng.random() < 0.3 else f"w{rng.randrange(vocabulary)}" for _ in range(words))


def odd_documents() -> list[tuple]:
    """Copies, near-copies, shared passages, nulls, empty and very long texts, repeated rows."""
    base, passage = prose(1, 120), prose(2, 40)
    edited = base.split()
    edited[60] = "changed"
    rows = [(i, prose(100 + i, 30 + 7 * i)) for i in range(20)]
    rows += [(30, base), (31, base), (32, base.replace(" ", "\n ")), (33, " ".join(edited)), (34, base.upper())]
    rows += [(40 + i, f"{prose(200 + i, 25)} {passage}\t{prose(300 + i, 9)}") for i in range(6)]
    rows += [(50, passage + " " + passage), (51, "a b c"), (52, "A b  c"), (53, "word"), (54, prose(3, 9000))]
    rows += [(60, None), (61, ""), (62, " \n\t"), (None, base), (None, "only here"), (30, base), (51, "other words")]
    return rows
