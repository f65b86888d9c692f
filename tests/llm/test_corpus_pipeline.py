"""Every stage of the corpus pipeline on made-up documents, and its token files read back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from streakscore.llm.token_files import read_token_files

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, bits double"
ITEM = "Which river runs through the old town before it meets the northern sea near the harbour?"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Texts made up for the test: 0 to 59 differ, 60 to 69 have no letter, 70 to 75 repeat others, 80 holds a benchmark item."""
    pick = random.Random(3)
    words = "the a small old river town house walks sees under over with green bright slowly children market morning and or".split()
    prose = {i: " ".join(pick.choices(words, k=60)) for i in range(60)}
    empty = {60 + i: t for i, t in enumerate([None, "", " \n", "12 34", "?!", None, "", "...", "0", "\t"])}
    copies = {70 + i: prose[i] + (" end" if i % 2 else "") for i in range(6)}
    return prose | empty | copies | {80: f"{prose[9][:80]}. {ITEM} {prose[8][:80]}"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 2}", None, None) for i, t in texts.items()]
    spark.createDataFrame(rows, FIELDS).repartition(3).write.parquet(f"{path}/documents.parquet")
    columns = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/benchmark.parquet").schema
    item = {f.name: ITEM if f.dataType.simpleString() == "string" else 1 for f in columns}
    spark.createDataFrame([tuple(item.values())], columns).write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(docs) -> set[int]:
    found = [r.doc_id for r in docs.select("doc_id").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_each_stage(spark, texts, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert ids(known) == set(texts) - set(range(60, 70))
    # The empty texts have nothing in common, so this stage keeps them all.
    assert ids(corpus_pipeline.keep_one_of_similar(spark, docs, folder)) == set(texts) - set(range(70, 76))
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == set(texts) - {80}
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert ids(mixed) <= set(texts)
    assert docs.columns == known.columns == mixed.columns


def test_token_files_lie_in_the_named_folder(spark, texts, folder, tmp_path):
    path = str(tmp_path / "ids")
    spark.conf.set(corpus_pipeline.TOKEN_FOLDER, path)
    try:
        placed = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    finally:
        spark.conf.unset(corpus_pipeline.TOKEN_FOLDER)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    read = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_token_files(spark, path).collect()}
    assert read and set(read) == set(placed) <= set(range(60))
    start = 0
    for i in sorted(read):
        assert read[i] == [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 1]
        assert (placed[i].start, placed[i].n_tokens) == (start, len(read[i]))
        start += len(read[i])


def test_empty_table(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
