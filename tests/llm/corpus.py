"""Small made-up tables for the tests of corpus operators."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, source string, severity string, id int"


def words(seed: int, n: int) -> list[str]:
    """Random made-up words."""
    r = random.Random(seed)
    return ["".join(r.choice("abdehilnorstu") for _ in range(r.randint(2, 8))) for _ in range(n)]


def documents(spark, texts):
    """A documents table with two columns whose names clash with those operators use inside."""
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


#: NULL, empty, blank, punctuation only, one character, repeated text, non-ASCII.
ODD_TEXTS = [None, "", " \t\n", "?!", "a", "a", "naïve Ärger ſK İ 漢字 🙂", None, ""]
