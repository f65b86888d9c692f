"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random
import tracemalloc

import pyarrow as pa
import pytest

from streakscore.llm.piece_tokens import _encode, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def hostile_texts(odd_texts):
    """Texts made up for the test: runs of spaces, control characters, rare scripts, model names and random letters."""
    pick = random.Random(3)
    texts = [text for _, text in odd_texts]
    texts += ["     x    y" + " " * 40, "▁▁ x▁", "ababababab" * 9, "日本語のテキスト", "\x00\x01\n\n\t", "<s></s><unk><0x41>", "﻿�", "12 345"]
    letters = ["a", "b", "e", "t", "h", " ", "  ", "\n", "1", "é", "日", "▁", "-", ".", "=", "😀", "th", "ing", "ﬁ"]
    texts += ["".join(pick.choices(letters, k=pick.randint(0, 60))) for _ in range(3000)]
    texts.append("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=60_000)))
    return list(enumerate(texts))


def test_ids_and_texts_equal_the_library(spark, hostile_texts, library):
    docs = spark.createDataFrame(hostile_texts, "doc_id long, text string").repartition(4)
    rows = decode_pieces(encode_pieces(docs, MODEL), MODEL).collect()
    assert len(rows) == len(hostile_texts)
    texts = dict(hostile_texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "")
        assert row.ids == expected
        assert row.text == library.decode(expected)


def test_decodes_bytes_that_are_no_text(spark, library):
    pick = random.Random(8)
    ids = [[pick.choice([pick.randrange(3, 32_000), pick.randrange(3, 259)]) for _ in range(pick.randint(0, 12))] for _ in range(2000)]
    tokens = spark.createDataFrame([(i, x) for i, x in enumerate([*ids, None])], "doc_id long, ids array<int>")
    found = {row.doc_id: row.text for row in decode_pieces(tokens, MODEL).collect()}
    assert found == {i: library.decode(x) for i, x in enumerate([*ids, []])}


def test_empty_table_and_extra_columns(odd_docs):
    assert decode_pieces(encode_pieces(odd_docs.limit(0), MODEL), MODEL).count() == 0
    assert encode_pieces(odd_docs.withColumnRenamed("key", "ids"), MODEL).columns == ["doc_id", "ids"]


def test_memory_does_not_follow_the_batch():
    """A batch of 12 MB, of texts made up for the test, takes little more room than a small one."""
    text = " ".join(random.Random(4).choices(["those", "words", "come", "again", "x1", "né"], k=1000))
    for n in (100, 2400):
        batch = pa.RecordBatch.from_pydict({"doc_id": list(range(n)), "text": [text] * n})
        tracemalloc.start()
        assert sum(len(rows) for rows in _encode(MODEL)([batch])) == n
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert peak < 50e6
