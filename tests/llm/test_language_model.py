"""Language identification: held-out accuracy, code lengths and odd texts."""

from __future__ import annotations

import os

import numpy as np

from streakscore.llm.language_model import CLASSES, code_lengths, identify, learn
from streakscore.llm.queries import document_languages


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    true = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = document_languages(spark, folder).where("held_out and lang_pred <> 'und'").join(true, "doc_id").collect()
    assert len(rows) > 20
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_chances_add_up_to_one():
    triples = np.array([5, CLASSES * 3 + 7, CLASSES**2 * 9 + CLASSES * 3 + 7])
    bits = code_lengths(triples, np.array([4, 2, 9]))
    assert np.allclose(np.exp2(-bits.astype(float)).reshape(-1, CLASSES).sum(axis=1), 1, atol=1e-4)


def test_odd_texts(spark, odd_docs, odd_texts):
    rows = {r.doc_id: r for r in identify(odd_docs, learn(odd_docs)).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in odd_texts:
        assert (rows[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= rows[i].score <= 1
    nothing = identify(odd_docs, learn(odd_docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    assert identify(odd_docs.limit(0), learn(odd_docs)).count() == 0
