"""Small tables of made-up texts for the text operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    """Texts made up for the tests: null, empty, blank, very short, very long, repeated and nearly repeated."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdeéß", k=pick.randint(1, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, base = prose(70), prose(300)
    texts = [None, "", " \n\t", "one", "one", "ONE two three", base, base, shared, base.replace(" ", "\n")]
    texts += [prose(40) + " " + shared + "\r\n" + prose(n) for n in (0, 5, 200)]
    texts += [base.upper(), base + " " + prose(8), prose(20_000), "x " * 120, "\U0001f600 " * 60 + "end"]
    texts += [prose(pick.randint(1, 90)) for _ in range(12)]
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "kept") for i, t in odd_texts]
    fields = "doc_id long, text string, lang string, source string, n_chars long, key string"
    return spark.createDataFrame(rows, fields).repartition(5)
