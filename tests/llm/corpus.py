"""Small made-up corpora for the operator tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, key string"


def sentence(rng: random.Random, words: int, letters: str = "aeiostnrml") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


def documents(seed: int = 3, count: int = 60) -> list[tuple]:
    """Rows with copies, near copies, shared passages, null and empty texts, a very long text and a column whose name operators use inside."""
    rng = random.Random(seed)
    passage = sentence(rng, 60)
    texts: list[str | None] = [sentence(rng, rng.randint(1, 80)) for _ in range(count)]
    texts += [texts[0], texts[0], texts[5] + " tail", f"Début {passage} fin", f"{sentence(rng, 12)} {passage}", passage.upper()]
    texts += [None, None, "", "  \n\t ", "12 34 !?", "ß É   \u0085 x", sentence(rng, 30_000)]
    return [(i, t, rng.choice(["a", "b", None]), rng.choice(["web", "web", "web", "books", None]), "k") for i, t in enumerate(texts)]
