"""Documents made up for the tests: prose, copies, near copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, _row int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgéü") for _ in range(rng.randint(1, 7))) for _ in range(words))


def odd_documents(seed: int = 3) -> list[tuple]:
    """Rows with null ids and texts, repeated rows, empty and very long texts, ties and clashing extra columns."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    shared = prose(rng, 60)
    texts += [f"{prose(rng, 5)} {shared} {prose(rng, 5)}" for _ in range(5)]
    texts += [texts[0], texts[0].upper(), texts[1], texts[1] + " x", texts[2][:-1], shared, shared]
    texts += ["", None, None, " \n\t ", "12 34", "\x00", "a", "A", prose(rng, 20_000)]
    texts.append(texts[-1] + "z")
    rows = [(i * 3, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "own", i) for i, t in enumerate(texts)]
    return [*rows, rows[4], rows[4], (None, texts[3], None, None, None, None, None), (None, None, None, None, None, None, None)]
