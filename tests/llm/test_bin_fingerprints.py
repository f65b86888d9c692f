"""Fingerprints: edits, order, and likeness against the exact Jaccard similarity."""

from __future__ import annotations

import hashlib

from streakscore.llm.bin_fingerprints import SHINGLE, compare_with_edits, fingerprint_bins, likeness


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}


def test_edits_and_neighbours(odd_docs, odd_texts):
    rows = {r.doc_id: r for r in compare_with_edits(odd_docs).collect()}
    assert len(rows) == len(odd_texts)
    texts = [t or "" for _, t in odd_texts]
    for k, (i, _) in enumerate(odd_texts):
        text, after = texts[k], texts[(k + 1) % len(texts)]
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if len(text.split()) > 200:
            a, b = shingles(text), shingles(edited)
            assert abs(rows[i].near_edited - len(a & b) / len(a | b)) < 0.15
        if text == after:
            assert rows[i].near_next == 1
    assert rows[19].fingerprint == rows[22].fingerprint != ""


def test_likeness_of_changed_texts():
    words = [f"w{i}" for i in range(2000)]
    changed = words[:1000] + [f"v{i}" for i in range(1000)]
    bins = fingerprint_bins([" ".join(words), " ".join(changed), "a b", "a b", "", None])
    assert abs(likeness(bins[:1], bins[1:2])[0] - 1 / 3) < 0.12
    assert likeness(bins[2:3], bins[3:4])[0] == 1
    assert likeness(bins[4:5], bins[5:6])[0] == 1
    assert likeness(bins[3:4], bins[4:5])[0] == 0


def test_one_document_and_none(odd_docs):
    assert [r.near_next for r in compare_with_edits(odd_docs.where("doc_id = 19")).collect()] == [1.0]
    assert compare_with_edits(odd_docs.limit(0)).count() == 0
