"""Small invented corpora for tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, lang string"


def text(seed: int, n: int) -> str:
    """``n`` invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeiklmnorstuü") for _ in range(rng.randint(2, 8))) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Null, empty, very long, repeated and near-equal texts; white space of every kind; a null source."""
    base = text(1, 300)
    words = base.split()
    near = " ".join([*words[:150], "changed", *words[151:]])
    return [
        (1, None, "a", "xx"),
        (2, "", "a", "xx"),
        (3, " \t\n\x0b\f\r ", None, None),
        (4, base, "a", "xx"),
        (5, base, "b", "xx"),
        (6, near, "b", "xx"),
        (7, text(2, 40) + "\n" + " ".join(words[20:60]) + "\n" + text(3, 9), "c", "xx"),
        (8, "one\u00a0word two\x1cwords \u2003 three", "c", "xx"),
        (9, text(4, 30_000), "c", "xx"),
        (10, "short text", None, "xx"),
        (11, text(5, 25) + " " + text(5, 25), "b", "xx"),
        (12, "a b c a b c a b c " * 30, "b", "xx"),
    ]
