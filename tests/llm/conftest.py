"""Made-up documents for the corpus operators, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, common string"


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None]]:
    """Invented words: copies, near copies, shared passages, loops, very short, very long, empty and null texts."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    def text(n: int) -> str:
        return " ".join(rng.choice(words) + rng.choice(["", "", ".\n", ","]) for _ in range(n))

    base, passage = text(200), text(70)
    out = [text(rng.randint(1, 300)) for _ in range(40)]
    out += [base, base, base.replace(" ", " X ", 3), base.upper(), f"{text(30)} {passage} {text(40)}", f"{passage} {text(9)}"]
    out += [" ".join(words[:9] * 20), " ".join(words[:9] * 30), text(20_000), "a", "a", "a b c", "", None, None, " \n ", "中文 𝔸 é"]
    return list(enumerate(out, 3))


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows with other columns, two of which have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", 0, 1, "x") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
