"""Token files: documents as compressed token ids, in ascending doc_id order.

A file is a Parquet table with one row for each group of neighbouring documents: their ids and lengths, the
group's id shares, and blocks of BLOCK ids, each coded from a fresh state and with its own CRC-32.  Spark's
commit protocol writes it, so a lost executor leaves no half-written group.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakscore.llm.range_coder import decode, encode, shares
from streakscore.llm.words import split_words, text_slices

BLOCK = 2048
GROUP_IDS = 8_000_000
KNOWN_WORDS = 1_500_000
WORDS_AT_ONCE = 500

FILE_FIELDS = (
    "first_doc long, n_docs long, n_ids long, doc_ids binary, doc_lengths binary, id_shares binary, "
    "blocks array<binary>, checks array<long>"
)


# A tokenizer with these rules lower-cases a run of ASCII letters and merges it alone, whatever stands around it.
LETTER_RUNS = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def _letter_cuts(tokenizer) -> np.ndarray | None:
    """For two neighbouring bytes a, b, at 256 * a + b, whether a text can be cut between them; None if the rules differ.

    It can between an ASCII letter and another ASCII character, but for an apostrophe before a letter and for what
    special tokens hold.
    """
    rules = json.loads(tokenizer.to_str())
    steps = [x["type"] for x in (rules["normalizer"] or {}).get("normalizers", [])]
    splits = [x.get("pattern") for x in (rules["pre_tokenizer"] or {}).get("pretokenizers", [])]
    if steps != NORMALIZERS or splits != [{"Regex": LETTER_RUNS}, None]:
        return None
    letter, other = np.zeros(256, bool), np.zeros(256, bool)
    other[0x21:0x7F] = True
    letter[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
    other &= ~letter
    cuts = letter[:, None] & other
    cuts |= cuts.T
    cuts[ord("'"), letter] = False
    for token in rules["added_tokens"]:
        raw = np.frombuffer(token["content"].encode(), np.uint8)
        cuts[raw[:-1], raw[1:]] = False
    return cuts.ravel()


class WordEncoder:
    """Ids of whole texts, looking up each different word once.

    Neither white space nor what stands beyond it changes how this kind of tokenizer (one that drops white
    space) splits a word, so a text's ids are those of its words in a row.  Where its rules allow, letters and
    punctuation count as words of their own, and the library's model gets words of ASCII letters directly.  Other new
    words are encoded many at a time, with a mark between them that has an id of its own.
    """

    MARK = "\x01"

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.mark = self._ids([self.MARK])[0]
        self.cuts = _letter_cuts(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        """Start without known words: their hashes in ascending order, and where their ids lie."""
        self.known = np.zeros(0, np.uint64)
        self.at, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _split(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each."""
        between = f" {self.MARK} ".encode()
        texts = [between.join([*words[i : i + WORDS_AT_ONCE], b""]).decode() for i in range(0, len(words), WORDS_AT_ONCE)]
        flat = np.concatenate(self._ids(texts))
        marks = np.flatnonzero(flat == self.mark[0])
        if len(self.mark) == 1 and len(marks) == len(words):
            return np.delete(flat, marks), np.diff(marks, prepend=-1) - 1
        # A word holds the mark itself.
        found = self._ids([x.decode() for x in words])
        return np.concatenate(found), np.array([len(x) for x in found])

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        plain = np.array([self.cuts is not None and x.isalpha() for x in words])
        model = self.tokenizer.model
        found = [[piece.id for piece in model.tokenize(words[i].decode().lower())] for i in np.flatnonzero(plain)]
        rest = np.flatnonzero(~plain)
        flat, lengths = self._split([words[i] for i in rest]) if len(rest) else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        keys = np.concatenate((keys[rest], keys[plain]))
        flat = np.concatenate((flat, np.fromiter(chain.from_iterable(found), np.int32)))
        lengths = np.concatenate((lengths, np.fromiter(map(len, found), np.int64)))
        order = np.argsort(keys)
        where = np.searchsorted(self.known, keys[order])
        self.at = np.insert(self.at, where, (len(self.ids) + np.cumsum(lengths) - lengths)[order])
        self.length = np.insert(self.length, where, lengths[order])
        self.known = np.insert(self.known, where, keys[order])
        self.ids = np.concatenate((self.ids, flat))

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in a row, end_id after each, and the number of ids of each."""
        cuts = None
        if self.cuts is not None:
            cuts = np.flatnonzero(self.cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]) + 1
        words = split_words(data, offsets, cuts=cuts)
        codes, different = pd.factorize(words.hashes)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        place = np.searchsorted(self.known, different)
        new = np.ones(len(different), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != different[inside]
        if new.any():
            where = np.zeros(len(different), np.int64)
            where[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            spans = zip(words.starts[where[new]].tolist(), words.ends[where[new]].tolist(), strict=True)
            self._learn(different[new], [raw[a:b] for a, b in spans])
            place = np.searchsorted(self.known, different)
        lengths = self.length[place][codes]
        sums = np.concatenate(([0], np.cumsum(lengths)))
        counts = sums[words.first[1:]] - sums[words.first[:-1]]
        flat = self.ids[np.repeat(self.at[place][codes] - sums[:-1], lengths) + np.arange(sums[-1])]
        return np.insert(flat, sums[words.first[1:]], end_id), counts + 1


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    """The Python worker's encoder, which keeps its known words from one task to the next."""
    return WordEncoder(vocabulary)


def _group(docs: list[np.ndarray], lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    every, number, length = np.concatenate(ids), np.concatenate(docs), np.concatenate(lengths)
    counts = np.bincount(every)
    present = np.flatnonzero(counts)
    rank = np.zeros(len(counts), np.int32)
    rank[present] = np.arange(len(present))
    blocks = encode(rank[every], BLOCK, share := shares(counts[present]))
    packed = lambda x, kind: zlib.compress(x.astype(kind).tobytes(), 6)
    values = [int(number[0]), len(number), len(every), packed(np.diff(number, prepend=0), "<i8"), packed(length, "<i8"),
              packed(np.stack((np.diff(present, prepend=0), share)), "<u4"), blocks, [zlib.crc32(x) for x in blocks]]
    kinds = [pa.int64()] * 3 + [pa.binary()] * 3 + [pa.list_(pa.binary()), pa.list_(pa.int64())]
    names = [x.split()[0] for x in FILE_FIELDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)


def _write(vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = 0
        docs, lengths, ids = [], [], []
        for batch in batches:
            numbers = batch.column("doc_id").to_numpy()
            for lo, hi, data, offsets in text_slices(batch):
                flat, counts = _encoder(vocabulary).encode(data, offsets, end_id)
                docs.append(numbers[lo:hi])
                lengths.append(counts)
                ids.append(flat)
                held += len(flat)
                if held >= GROUP_IDS:
                    yield _group(docs, lengths, ids)
                    docs, lengths, ids, held = [], [], [], 0
        if docs:
            yield _group(docs, lengths, ids)

    return run


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1) -> None:
    """Encode every text (null: empty) and write the ids, end_id after each document, to a new folder.

    docs has doc_id (unique, not null) and text; vocabulary is the path of a `tokenizers` file on every
    machine.  Groups follow doc_id.  A document is never split between groups.  Special-token strings in a
    text count as those tokens, as the tokenizer's file says.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write(vocabulary, end_id), FILE_FIELDS).write.option("compression", "none").parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacked = lambda x, kind: np.frombuffer(zlib.decompress(x), kind)
    for batch in batches:
        for i in range(batch.num_rows):
            row = {k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()}
            for k, (block, check) in enumerate(zip(row["blocks"], row["checks"], strict=True)):
                if zlib.crc32(block) != check:
                    raise ValueError(f"block {k} of the group from document {row['first_doc']} is damaged")
            gaps, share = unpacked(row["id_shares"], "<u4").astype(np.int64).reshape(2, -1)
            ids = np.cumsum(gaps).astype("<u4")[decode(row["blocks"], row["n_ids"], BLOCK, share)]
            lengths = unpacked(row["doc_lengths"], "<i8")
            ends = np.cumsum(lengths)
            data = pa.py_buffer(ids.tobytes())
            offsets = pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ends), row["first_doc"])),
                    pa.array(np.cumsum(unpacked(row["doc_ids"], "<i8"))),
                    pa.array(ends - lengths),
                    pa.array(lengths),
                    pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, data]),
                ],
                ["first_doc", "doc_id", "start_in_group", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: first_doc (its group), doc_id, start_in_group, n_tokens and ids.

    ids holds unsigned 32-bit little-endian numbers, the end id last.  A damaged block stops the read.
    """
    fields = "first_doc long, doc_id long, start_in_group long, n_tokens long, ids binary"
    return spark.read.parquet(path).mapInArrow(_read, fields)


def group_starts(spark: SparkSession, path: str) -> DataFrame:
    """For each group of a token file, the number of ids in all groups before it (one row per GROUP_IDS ids)."""
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    groups = spark.read.parquet(path).select("first_doc", "n_ids")
    return groups.select("first_doc", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("group_start"))
