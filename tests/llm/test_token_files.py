"""Token files give back exactly the ids of the tokenizer, and damage is noticed."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from streakscore.llm.range_coder import decode, encode, shares
from streakscore.llm.token_files import WordEncoder, group_starts, read_token_files, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_come_back(spark, odd_docs, odd_texts, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(odd_docs, path, VOCABULARY)
    starts = {r.first_doc: r.group_start for r in group_starts(spark, path).collect()}
    rows = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    assert len(rows) == len(odd_texts)
    for i, text in odd_texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert starts[rows[i].first_doc] + rows[i].start_in_group == start
        start += len(ids)


def test_letters_and_punctuation_are_learnt_apart():
    """Texts made up for the test: contractions, marks, special tokens and their parts next to letters."""
    parts = ["a", "Bee", "'", "'s", "'T", "|", "<", ">", "<|endoftext|>", "<|ENDOFTEXT|>", "endoftext", "e\u0301", "é", "1", "...", "\x01", " "]
    pick = random.Random(6)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(5000)] + ["word word, word. word! (word) WORD"]
    raw = [text.encode() for text in texts]
    encoder, tokenizer = WordEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    data = lambda rows: (np.frombuffer(b"".join(rows), np.uint8), np.cumsum([0, *map(len, rows)]))
    ids, counts = encoder.encode(*data(raw), 1)
    expected = [[*x.ids, 1] for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert ids.tolist() == [i for row in expected for i in row]
    assert counts.tolist() == [len(row) for row in expected]
    encoder = WordEncoder(VOCABULARY)
    encoder.encode(*data([b"word word, word. word! (word)"]), 1)
    assert len(encoder.known) == 6


@pytest.mark.parametrize(("count", "kinds", "size"), [(0, 1, 8), (1, 1, 8), (9, 2, 8), (5000, 40, 64), (3000, 3000, 512)])
def test_coder_round_trip(count, kinds, size):
    ids = np.random.default_rng(count).integers(0, kinds, count) // 2
    ids[count // 2 : count // 2 + count // 4] = ids[: count // 4]
    share = shares(np.bincount(ids, minlength=kinds) + 1)
    assert np.array_equal(decode(encode(ids, size, share), count, size, share), ids)


def test_repeats_take_less_room():
    ids = np.tile(np.random.default_rng(3).integers(0, 1000, 50), 40)
    share = shares(np.bincount(ids, minlength=1000) + 1)
    assert sum(map(len, encode(ids, 2000, share))) * 8 / len(ids) < 1.5


def test_empty_table(spark, odd_docs, tmp_path):
    path = str(tmp_path / "none")
    write_token_files(odd_docs.limit(0), path, VOCABULARY)
    assert read_token_files(spark, path).count() == 0
