"""Language identification by prediction by partial matching (PPM).

For every language a context tree over bytes counts which byte follows each pair of bytes.  A context that
never saw a byte escapes to the next shorter one, with the probability PPM's method C gives.  The trees are
frozen after learning, so a text's exact code length under each language is a sum of looked-up lengths, and the
language that codes the text shortest wins.

Bytes are first put into 128 classes: letters (A-Z as a-z), the bytes of letters beyond ASCII, and one class
for everything between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.llm.words import text_slices

CLASS_BITS = 7
CLASSES = 1 << CLASS_BITS
TRIPLES = CLASSES**3

byte_class = np.zeros(256, np.int32)
byte_class[ord("a") : ord("z") + 1] = byte_class[ord("A") : ord("Z") + 1] = np.arange(1, 27)
byte_class[0x80:0xC0] = np.arange(27, 91)
byte_class[0xC0:0xE4] = np.arange(91, 127)
byte_class[0xE4:] = 127


def _triples(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, its class after those of the two before it; a text starts as if after white space."""
    now = byte_class[data]
    one, two = np.zeros_like(now), np.zeros_like(now)
    one[1:], two[2:] = now[:-1], now[:-2]
    starts = offsets[:-1][np.diff(offsets) > 0]
    one[starts] = two[starts] = 0
    second = starts + 1
    two[second[second < len(now)]] = 0
    return (two << 2 * CLASS_BITS) | (one << CLASS_BITS) | now


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            chosen = batch.filter(pa.compute.equal(batch.column("lang"), lang))
            for _, _, data, offsets in text_slices(chosen):
                found = np.bincount(_triples(data, offsets), minlength=TRIPLES)
                counts[lang] = counts[lang] + found if lang in counts else found
    for lang, found in counts.items():
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen])], ["lang", "triple", "n"]
        )


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Context trees from every row of docs (lang, text); rows without lang or text are skipped.

    Returns the languages in order, the byte triples seen, and their counts by language.  That is all the
    driver receives; it is bounded by the different triples of classes, not by the documents.
    """
    rows = docs.select("lang", "text").where("lang is not null and text is not null")
    counts = rows.mapInArrow(_count, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))
    by_triple = counts.groupBy("triple").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n")).toArrow()
    found = by_triple.column("n").to_pylist()
    langs = sorted({lang for entry in found for lang, _ in entry})
    place = {lang: i for i, lang in enumerate(langs)}
    table = np.zeros((len(found), len(langs)), np.int64)
    for row, entry in zip(table, found, strict=True):
        for lang, n in entry:
            row[place[lang]] = n
    return langs, by_triple.column("triple").to_numpy(), table


def code_lengths(triples: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits that each byte class costs after each pair of classes, for one language."""
    full = np.zeros(TRIPLES)
    full[triples] = counts
    full = full.reshape(CLASSES, CLASSES, CLASSES)
    chance = np.full(CLASSES, 1 / CLASSES)
    for seen in (full.sum(axis=(0, 1)), full.sum(axis=0), full):
        total, kinds = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
        known = total > 0
        chance = np.where(known, (seen + kinds * chance) / np.maximum(total + kinds, 1), chance)
    return -np.log2(chance).astype(np.float32).reshape(-1)


def _has_letter(data: np.ndarray) -> bool:
    classes = byte_class[data]
    if ((classes > 0) & (classes < 27)).any():
        return True
    return bool(classes.any()) and any(map(str.isalpha, data.tobytes().decode()))


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: doc_id, lang_pred, score (0 to 1) and bits (code length per byte).

    The score is the winner's share of probability among the languages, given equal odds before.  A text that
    is null or has no letter is `und` with score 0 and no bits; so is every text if nothing was learnt.
    Languages that code a text equally well go by name.
    """
    langs, triples, counts = model
    shared = docs.sparkSession.sparkContext.broadcast((triples, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found = shared.value
        lengths = np.stack([code_lengths(seen, found[:, i]) for i in range(len(langs))], axis=1) if langs else None
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch):
                sizes = np.diff(offsets)
                letters = np.array([_has_letter(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
                name, score, bits = ["und"] * (hi - lo), np.zeros(hi - lo), np.full(hi - lo, np.nan)
                rows = np.flatnonzero(letters) if langs else []
                if len(rows):
                    full = np.flatnonzero(sizes)
                    cost = np.zeros((hi - lo, len(langs)))
                    cost[full] = np.add.reduceat(lengths[_triples(data, offsets)], offsets[full], axis=0, dtype=np.float64)
                    best = cost.argmin(axis=1)
                    least = cost.min(axis=1)
                    share = 1 / np.exp2(np.maximum(least[:, None] - cost, -1000)).sum(axis=1)
                    for i in rows:
                        name[i] = langs[best[i]]
                    score[rows], bits[rows] = share[rows], least[rows] / sizes[rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), pa.array(name), pa.array(score), pa.array(bits, from_pandas=True)],
                    ["doc_id", "lang_pred", "score", "bits"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, bits double")
