"""Near words and forms against comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from streakscore.llm.spelling_variants import count_words, near_words, spelling_variants


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def misspelt_texts(odd_texts):
    """Texts made up for the test, with misspelt, repeated-letter, accented and very long words."""
    pick = random.Random(9)
    words = ["".join(pick.choices("abé", k=pick.randint(5, 12))) for _ in range(60)] + ["aaaaaaaa", "aaaaaaaaa", "Zürich÷weg", "x" * 300, "x" * 299]
    counts = {w: pick.choice([1, 2, 3, 40, 900]) for w in words}
    for w in words:
        for _ in range(3):
            i = pick.randrange(len(w))
            other = pick.choice([w[:i] + w[i + 1 :], w[:i] + "b" + w[i:], w[:i] + "é" + w[i + 1 :], w.upper()])
            counts[other] = counts.get(other, 0) + pick.choice([1, 2, 25])
    every = [w for w, n in counts.items() for _ in range(n if len(w) < 100 else min(n, 3))]
    pick.shuffle(every)
    return odd_texts + [(1000 + k, ", ".join(every[k::40])) for k in range(40)]


def test_equals_comparison_of_all_pairs(spark, misspelt_texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for _, t in misspelt_texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: sorted((v for v in counts if one_apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] if vs and counts[vs[0]] >= 10 * counts[w] else None for w, vs in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    docs = spark.createDataFrame(misspelt_texts, "doc_id long, text string").repartition(5)
    rows = spelling_variants(docs).collect()
    assert sum(x is not None for x in form.values()) > 20
    assert sorted(map(tuple, rows)) == sorted(
        (w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()
    )


def test_empty_table_and_null_texts(spark, odd_docs):
    assert spelling_variants(odd_docs.limit(0)).count() == 0
    assert count_words(odd_docs.where("text is null")).count() == 0
    assert near_words(spark.createDataFrame([("only", 3)], "word string, n long")).count() == 0
