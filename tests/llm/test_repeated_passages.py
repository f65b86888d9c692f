"""Repeated passages against direct comparison of all windows."""

from __future__ import annotations

import re

import pytest

from streakscore.llm.repeated_passages import remove_repeated_passages


def direct(rows, size):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    out = {}
    for i, w in words.items():
        starts = [k for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i]
        gone = {j for k in starts for j in range(k, k + size)}
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


@pytest.mark.parametrize("size", [50, 12, 3])
def test_matches_direct_comparison(odd_docs, odd_texts, size):
    found = remove_repeated_passages(odd_docs, size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == direct(odd_texts, size)
    for r in found:
        assert sum(b - a for a, b in r.removed) == r.n_removed


def test_empty_table(odd_docs):
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0
