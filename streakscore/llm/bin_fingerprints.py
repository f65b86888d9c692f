"""Fixed-size fingerprints of documents by one-permutation MinHash.

Each distinct run of `SHINGLE` words is hashed once; the hash picks a bin and competes for the bin's minimum.
An empty bin borrows the minimum of another bin, chosen by a hash of its own number and the attempt, so any
two documents borrow alike (optimal densification).  A fingerprint keeps the low `BITS` bits of every bin.
Likeness is the share of equal bins, corrected for the 1 in 2**BITS that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakscore.llm.tables import saved
from streakscore.llm.words import WORD_BASE, mix, run_hashes, split_words, text_slices

SHINGLE, BINS, BITS = 5, 256, 4
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)

FIELDS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprint_bins(texts: list[str | None]) -> np.ndarray:
    """One row of BINS small numbers per text; a text without words has -1 in every bin.

    A text of fewer than SHINGLE words counts as one shingle of all its words.
    """
    out = np.full((len(texts), BINS), -1, np.int16)
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
    for lo, hi, data, offsets in text_slices(batch):
        words = split_words(data, offsets)
        at, hashes = words.windows(SHINGLE)
        doc = np.searchsorted(words.first, at, "right") - 1
        counts = np.diff(words.first)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
        whole = run_hashes(words.hashes, words.first[short], words.first[short + 1], WORD_BASE)
        hashes, doc = np.concatenate((hashes, whole)), np.concatenate((doc, short))
        least = np.full((hi - lo) * BINS, EMPTY)
        np.minimum.at(least, doc * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes & np.uint64((1 << 56) - 1))
        _fill_empty(least)
        bins = (least & np.uint64((1 << BITS) - 1)).astype(np.int16).reshape(-1, BINS)
        bins[counts == 0] = -1
        out[lo:hi] = bins
    return out


def _fill_empty(least: np.ndarray) -> None:
    full = least != EMPTY
    filled = np.repeat(full.reshape(-1, BINS).any(axis=1), BINS)
    empty = np.flatnonzero(~full & filled)
    attempt = 0
    while len(empty):
        own = (empty % BINS).astype(np.uint64)
        other = empty - empty % BINS + (mix(own * np.uint64(1 << 32) + np.uint64(attempt + 1)) >> np.uint64(56)).astype(np.int64)
        found = full[other]
        least[empty[found]] = least[other[found]]
        empty = empty[~found]
        attempt += 1


def pack(bins: np.ndarray) -> list[str]:
    """Hexadecimal text of each row's bins, BITS each; empty text for a document without words."""
    nibbles = np.maximum(bins, 0).astype(np.uint8)
    packed = (nibbles[:, 0::2] << 4) | nibbles[:, 1::2]
    return ["" if row[0] < 0 else line.tobytes().hex() for row, line in zip(bins, packed, strict=True)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingle sets, row by row; two empty documents are alike."""
    chance = 2.0**-BITS
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def with_borrowed_end(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many characters from the start of another text."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def _compared(ids: list[int], texts: list[str], following: list[str]) -> list[pa.Array]:
    edited = [with_borrowed_end(a, b) for a, b in zip(texts, following, strict=True)]
    chained = all(a is b for a, b in zip(texts[1:], following[:-1], strict=True))
    own = fingerprint_bins([*texts, following[-1]] if chained else [*texts, *following])
    after = own[1:] if chained else own[len(texts) :]
    own, changed = own[: len(texts)], fingerprint_bins(edited)
    return [
        pa.array(ids, pa.int64()),
        pa.array([len(x) for x in texts], pa.int64()),
        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
        pa.array(pack(own), pa.string()),
        pa.array(pack(changed), pa.string()),
        pa.array(likeness(own, changed)),
        pa.array(likeness(own, after)),
    ]


NAMES = [x.split()[0] for x in FIELDS.split(", ")]


def _along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in id order: all but a partition's last are compared; its first and last texts are handed on."""
    blank = lambda n, kind: pa.nulls(n, kind)
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    first, last = None, None
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        texts = [x or "" for x in batch.column("text").to_pylist()]
        if not ids:
            continue
        first = first or (ids[0], texts[0])
        if last:
            ids.insert(0, last[0])
            texts.insert(0, last[1])
        last = ids[-1], texts[-1]
        if len(ids) > 1:
            done = _compared(ids[:-1], texts[:-1], texts[1:])
            yield pa.RecordBatch.from_arrays([*done, blank(len(ids) - 1, pa.string()), blank(len(ids) - 1, pa.int64()), blank(len(ids) - 1, pa.string())], [*NAMES, "text", "first_id", "first_text"])
    if last:
        yield pa.RecordBatch.from_arrays(
            [pa.array([last[0]], pa.int64()), *(blank(1, t) for t in types[1:]), pa.array([last[1]]), pa.array([first[0]], pa.int64()), pa.array([first[1]])],
            [*NAMES, "text", "first_id", "first_text"],
        )


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            columns = _compared(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "following")))
            yield pa.RecordBatch.from_arrays(columns, NAMES)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint, that of an edited text, and likeness to the edit and to the next document.

    The edited text has its last quarter replaced from the start of the next document by doc_id; the last
    document takes the first as its next.  docs has doc_id (unique, not null) and text, null counting as
    empty.  The texts are shuffled once, by ranges of doc_id; only the two texts at each range's ends are
    handed on to a second step.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    rows = saved(ordered.mapInArrow(_along, f"{FIELDS}, text string, first_id long, first_text string"))
    ends = rows.where("first_id is not null").select("doc_id", "text", "first_id", "first_text")
    in_order = Window.orderBy("doc_id")
    from_start = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    joints = ends.select(
        "doc_id",
        "text",
        F.coalesce(F.lead("first_text").over(in_order), F.first("first_text").over(from_start)).alias("following"),
    )
    return rows.where("first_id is null").select(*NAMES).unionByName(joints.mapInArrow(_pairs, FIELDS))
