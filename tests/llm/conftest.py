"""Small document tables for the training-data operators, odd rows included."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed: int, words: int) -> str:
    """Invented words; no two seeds share a run of them."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeilmnorstu", k=pick.randint(2, 9))) for _ in range(words))


def documents(spark, rows, extra: str | None = None):
    """(doc_id, text, source) rows as a documents table; ``extra`` names a further column that must not matter."""
    table = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], DOCUMENTS)
    return table.selectExpr("*", f"'other' `{extra}`") if extra else table


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, wordless and very long texts, a repeated row, a repeated text and null keys."""
    long_text = made_up_text(1, 30_000)
    return [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, long_text, "a"), (5, "one", "b"), (5, "one", "b"),
            (6, long_text, "b"), (None, made_up_text(2, 80), None), (7, made_up_text(3, 80), None)]
