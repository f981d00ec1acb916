from __future__ import annotations

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None, str | None]]:
    """Made-up documents (id, text, source): chance words, edited and exact copies, and odd rows."""
    draws = random.Random(4)
    vocabulary = ["".join(draws.choices("abcdeéü", k=draws.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draws.choices(vocabulary, k=n))
    rows = [(i, prose(draws.randint(6, 200)), f"s{i % 3}") for i in range(60)]
    base = prose(120).split()
    for i in range(60, 100):  # near copies of one text, some further away than others
        edited = base.copy()
        for _ in range(draws.randint(0, 4)):
            edited[draws.randrange(len(edited))] = draws.choice(vocabulary)
        rows.append((i, " ".join(edited), "s0"))
    odd = [None, "", " \n\t ", "one", "One", "two words", "a b c d e", prose(9000), "x" * 50_000, "%% ## \x0b same\nsame\nsame", rows[3][1], rows[3][1].upper()]
    return rows + [(100 + i, text, None if i % 2 else "s1") for i, text in enumerate(odd)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, source string").repartition(3)
