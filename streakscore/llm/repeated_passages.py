"""Removal of passages that an earlier document already holds.

Every window of `size` words gets a Rabin-Karp hash, and Spark finds the smallest document id of each hash.
A word goes when a window over it also starts in a document with a smaller id.  Overlapping windows merge
into maximal intervals.

Most windows occur once, and sending all of them through a shuffle would move more than the texts weigh.
Equal windows have equal minimizers (the smallest hash among their runs of `RUN` words), so a window whose
minimizer occurs in one document only cannot repeat and stays where it is.  A text whose whole word sequence
stands in an earlier document is settled by one hash.  Neither step loses a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.llm.tables import saved
from streakscore.llm.words import SEPARATOR, WORD_BASE, Words, mix, run_hashes, split_words, text_slices

RUN = 10
WHOLE = np.uint64(0x5851F42D4C957F2D)


def _minimizers(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window and the smallest hash among the shorter runs inside it."""
    run = min(RUN, size)
    at, _ = words.windows(size)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    every = np.arange(len(words.hashes) - run + 1)
    least, span, want = run_hashes(words.hashes, every, every + run, WORD_BASE), 1, size - run + 1
    while span < want:
        step = min(span, want - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return at, least[at]


def _document_of(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, at, "right") - 1


def _keys(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for lo, _, data, offsets in text_slices(batch):
                words = split_words(data, offsets)
                at, least = _minimizers(words, size)
                doc = _document_of(words, at)
                new = np.ones(len(at), bool)
                new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
                long = np.flatnonzero(np.diff(words.first) >= size)
                whole = mix(run_hashes(words.hashes, words.first[long], words.first[long + 1], WORD_BASE) ^ WHOLE)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate((least[new], whole)).view(np.int64)),
                        pa.array(ids[lo + np.concatenate((doc[new], long))]),
                        pa.array(np.arange(new.sum() + len(long)) >= new.sum()),
                    ],
                    ["key", "doc_id", "whole"],
                )

    return run


def _windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            keys = batch.column("keys")
            for lo, hi, data, offsets in text_slices(batch):
                words = split_words(data, offsets)
                at, least = _minimizers(words, size)
                hashes = words.windows(size)[1]
                doc = _document_of(words, at)
                shared = keys.slice(lo, hi - lo)
                owner = np.repeat(np.arange(hi - lo), shared.value_lengths().to_numpy()).astype(np.uint64)
                known = mix(shared.flatten().to_numpy().view(np.uint64) + owner)
                keep = np.isin(mix(least + doc.astype(np.uint64)), known)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[keep].view(np.int64)),
                        pa.array(ids[lo + doc[keep]]),
                        pa.array((at - words.first[doc])[keep].astype(np.int32)),
                    ],
                    ["window", "doc_id", "start"],
                )

    return run


def _removals(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch.column("copy").to_numpy(zero_copy_only=False)
            starts = batch.column("starts")
            for lo, hi, data, offsets in text_slices(batch):
                words = split_words(data, offsets)
                counts = np.diff(words.first)
                listed = starts.slice(lo, hi - lo)
                owner = np.repeat(np.arange(hi - lo), listed.value_lengths().to_numpy())
                at = words.first[owner] + listed.flatten().to_numpy()
                edge = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + size, -1)
                gone = (np.cumsum(edge[:-1]) > 0) | np.repeat(copies[lo:hi], counts)
                total = np.concatenate(([0], np.cumsum(gone)))
                texts, intervals = _kept(words, gone)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(lo, hi - lo),
                        pa.array(counts),
                        pa.array(total[words.first[1:]] - total[words.first[:-1]]),
                        pa.array(texts, pa.string()),
                        pa.array(intervals, pa.list_(pa.list_(pa.int32()))),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept_text", "removed"],
                )

    return run


def _kept(words: Words, gone: np.ndarray) -> tuple[list[bytes], list[list[list[int]]]]:
    """Each document's remaining words joined by single spaces, and its removed intervals of words."""
    texts, intervals = [], []
    spaced = np.where(SEPARATOR[words.data], np.uint8(0x20), words.data)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if a == b:
            texts.append(b"")
            intervals.append([])
            continue
        base, stop = words.starts[a], words.ends[b - 1]
        mark = np.zeros(stop - base + 2, np.int8)
        kept = ~gone[a:b]
        mark[words.starts[a:b][kept] - base] += 1
        mark[words.ends[a:b][kept] + 1 - base] -= 1
        texts.append(spaced[base:stop][np.cumsum(mark)[: stop - base] > 0].tobytes().removesuffix(b" "))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone[a:b], [0]))))
        intervals.append(edges.reshape(-1, 2).tolist())
    return texts, intervals


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Per document: n_words, n_removed, kept_text and removed ([first, end) intervals of word numbers).

    docs has doc_id (unique, not null) and text; other columns are ignored.  A null or empty text has no
    words.  A document shorter than `size` words keeps all of them.  Repeats inside one document stay.
    """
    docs = docs.select("doc_id", "text")
    seen = saved(docs.mapInArrow(_keys(size), "key long, doc_id long, whole boolean"))
    repeated = seen.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    per_document = saved(
        seen.join(repeated.drop("last"), "key")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(~F.col("whole"), F.col("key"))).alias("keys"),
            F.max(F.col("whole") & (F.col("first") < F.col("doc_id"))).alias("copy"),
        )
    )
    windows = saved(
        docs.join(per_document.where("not copy").drop("copy").hint("shuffle_hash"), "doc_id")
        .mapInArrow(_windows(size), "window long, doc_id long, start int")
    )
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    starts = (
        windows.join(first, "window")
        .where("first < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )
    marks = per_document.where("copy").select("doc_id", "copy", F.expr("cast(array() as array<int>)").alias("starts"))
    marks = marks.unionByName(starts.select("doc_id", F.lit(False).alias("copy"), "starts"))
    return (
        docs.join(marks.hint("shuffle_hash"), "doc_id", "left")
        .select(
            "doc_id",
            "text",
            F.coalesce("copy", F.lit(False)).alias("copy"),
            F.coalesce("starts", F.expr("cast(array() as array<int>)")).alias("starts"),
        )
        .mapInArrow(
            _removals(size),
            "doc_id long, n_words long, n_removed long, kept_text string, removed array<array<int>>",
        )
    )
