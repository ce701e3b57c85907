"""Small made-up documents with the oddities that real tables have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, score string, rank string"


def words(seed: int, n: int) -> str:
    """Invented words for the tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "ko", "ri", "tu", "es", "lan"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    base = words(1, 120)
    return [base, base, base.replace(" ", "  ", 3), base + " tail", None, "", " \n\t ", "One", "One", "two words", "Ça va\nbien 日本 😀",
            words(2, 60_000), words(3, 80) + "\n" + words(4, 80), "x" * 100_000, "a\x00b c\r\nd"]


@pytest.fixture
def odd_docs(spark, odd_texts):
    """Texts of every kind, with NULLs in every column, a repeated row and columns whose names operators might use."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "src", None, "own", None, "r") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[0], (None, odd_texts[0], None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def make_words():
    return words
