"""Token ids of a SentencePiece BPE model and the texts they stand for.

A text is cut wherever no piece of the model crosses, so each different cut-out part is encoded once.  All new parts
lie in flat arrays of symbols.  In each round every part merges its best pair, the leftmost first, and the arrays
close up, until no pair is left that forms a piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.llm.words import run_hashes, text_slices

NONE = np.iinfo(np.int32).max
# These three bound what a Python worker holds beside its model and its batches.
KNOWN_PARTS = 500_000
BYTES_AT_ONCE = 1 << 19
IDS_AT_ONCE = 1 << 19
PART_BASE = 0xA0761D6478BD642F
SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _one_each(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


class PieceModel:
    """Pieces, merges and surfaces of a model file, and the ids of the parts met so far."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        kinds = {piece.type for piece in model.pieces}
        whole = model.trainer_spec.byte_fallback and not model.trainer_spec.treat_whitespace_as_suffix
        if rules.precompiled_charsmap or not plain or not whole or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"{path}: only models with byte fallback that leave characters and spaces as they are can be used")
        self.size = len(model.pieces)
        names = {p.piece.replace(SPACE, " "): i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.byte_ids = np.zeros(256, np.int32)
        surfaces = [b""] * self.size
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                surfaces[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == UNKNOWN:
                surfaces[i] = model.trainer_spec.unk_surface.encode()
        for name, i in names.items():
            surfaces[i] = name.encode()
        # The second half serves at the start of a text, where one space is left out.
        starts = [x[1:] if x[:1] == b" " and model.pieces[i].type == NORMAL else x for i, x in enumerate(surfaces)]
        self.surfaces = pa.array(surfaces + starts, pa.large_binary())
        self.visible = np.array([len(x) > 0 for x in surfaces])
        self.byte_piece = np.array([p.type == BYTE for p in model.pieces])
        self._set_merges(names, np.array([p.score for p in model.pieces]))
        self._forget()

    def _set_merges(self, names: dict[str, int], scores: np.ndarray) -> None:
        self.char_ids = np.full(0x110000, -1, np.int32)
        self.joined = np.zeros(1 << 16, bool)
        self.joined.reshape(256, 256)[:, 0x80:0xC0] = True
        merges = []
        for name, i in names.items():
            if len(name) == 1:
                self.char_ids[ord(name)] = i
            raw = np.frombuffer(name.encode(), np.uint8).astype(np.int64)
            self.joined[(raw[:-1] << 8) | raw[1:]] = True
            splits = ((names.get(name[:k]), names.get(name[k:])) for k in range(1, len(name)))
            merges += [(a * self.size + b, a, b, i) for a, b in splits if a is not None and b is not None]
        keys, left, right, whole = np.array(sorted(merges), np.int64).reshape(-1, 4).T
        self.pair_keys, self.pair_ids = np.append(keys, np.iinfo(np.int64).max), np.append(whole, 0).astype(np.int32)
        _, rank, shared = np.unique(-scores, return_inverse=True, return_counts=True)
        self.rank = rank.astype(np.int32)
        # Pieces that can grow into one at least as good: their next occurrence has to wait for that.
        self.one_at_a_time = shared[rank] > 1
        for part in (left, right):
            self.one_at_a_time[part[rank[whole] <= rank[part]]] = True

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair of symbols forms; NONE where it forms none."""
        keys = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        where = np.searchsorted(self.pair_keys, keys)
        ids = self.pair_ids[where]
        return np.where(self.pair_keys[where] == keys, self.rank[ids], NONE), ids

    def merge(self, symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left after all merges inside each part (numbers in ascending order), and where each began."""
        at, done = np.arange(len(symbols)), []
        rank, whole = np.full(len(symbols), NONE, np.int32), np.zeros(len(symbols), np.int32)
        inside = np.flatnonzero(part[1:] == part[:-1])
        rank[inside], whole[inside] = self._pairs(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(part)))
            active = best < NONE
            if not active.all():
                done.append((at[~active], symbols[~active]))
                symbols, part, at, rank, whole, best = (x[active] for x in (symbols, part, at, rank, whole, best))
            hit = np.flatnonzero(rank == best)
            if not len(hit):
                break
            # Of pairs that overlap, every other one merges, from the left.
            order = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, order, 0))
            first = np.concatenate(([True], part[hit[1:]] != part[hit[:-1]]))
            hit = hit[((order - run) % 2 == 0) & (first | ~self.one_at_a_time[whole[hit]])]
            symbols[hit] = whole[hit]
            left = np.ones(len(symbols), bool)
            left[hit + 1] = False
            symbols, part, at, rank, whole = (x[left] for x in (symbols, part, at, rank, whole))
            hit -= np.arange(len(hit))
            changed = np.concatenate((hit, hit[hit > 0] - 1))
            rank[changed] = NONE
            changed = changed[changed + 1 < len(part)]
            changed = changed[part[changed] == part[changed + 1]]
            rank[changed], whole[changed] = self._pairs(symbols[changed], symbols[changed + 1])
        if not done:
            return at, symbols
        at, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(at)
        return at[order], symbols[order]

    def _learn(self, keys: np.ndarray, parts: list[bytes]) -> None:
        raw = b"".join(parts)
        data = np.frombuffer(raw, np.uint8)
        begins = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        chars = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(x) for x in parts])
        at, symbols = self.merge(self.char_ids[chars], np.searchsorted(ends, begins[:-1], "right"))
        # A character without a piece is written as its bytes.
        sizes = np.where(symbols < 0, begins[at + 1] - begins[at], 1)
        sums = np.cumsum(sizes)
        byte = np.repeat(begins[at] - sums + sizes, sizes) + np.arange(sums[-1])
        flat = np.where(np.repeat(symbols < 0, sizes), self.byte_ids[data[byte]], np.repeat(symbols, sizes))
        lengths = np.bincount(np.searchsorted(ends, begins[at], "right"), sizes, len(parts)).astype(np.int64)
        order = np.argsort(keys)
        where = np.searchsorted(self.known, keys[order])
        self.at = np.insert(self.at, where, (len(self.ids) + np.cumsum(lengths) - lengths)[order])
        self.length = np.insert(self.length, where, lengths[order])
        self.known = np.insert(self.known, where, keys[order])
        self.ids = np.concatenate((self.ids, flat.astype(np.int32)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts data[offsets[i]:offsets[i + 1]] in a row, and where each text's ids begin."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joined[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        cut[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        different, where, codes = np.unique(
            run_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, PART_BASE), return_index=True, return_inverse=True
        )
        if len(self.known) > KNOWN_PARTS:
            self._forget()
        place = np.searchsorted(self.known, different)
        new = np.ones(len(different), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != different[inside]
        if new.any():
            raw, picked = data.tobytes(), where[new]
            self._learn(different[new], [raw[a:b] for a, b in zip(starts[picked].tolist(), ends[picked].tolist(), strict=True)])
        place = np.searchsorted(self.known, different)[codes]
        lengths = self.length[place]
        sums = np.concatenate(([0], np.cumsum(lengths)))
        flat = self.ids[np.repeat(self.at[place] - sums[:-1], lengths) + np.arange(sums[-1])]
        return flat, sums[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of the id rows ids[offsets[i]:offsets[i + 1]]; bytes that are no UTF-8 become U+FFFD each."""
        shown = np.append(np.flatnonzero(self.visible[ids]), len(ids))
        first = shown[np.searchsorted(shown, offsets[:-1])]
        at = ids.astype(np.int64)
        at[first[first < offsets[1:]]] += self.size
        joined = self.surfaces.take(pa.array(at))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        data = joined.buffers()[2] or pa.py_buffer(b"")
        texts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends[offsets].tobytes()), data])
        if self.byte_piece[ids].any():
            return pa.array([x.decode("utf-8", "sentencepiece") for x in texts.to_pylist()], pa.string())
        return texts.cast(pa.large_string()).cast(pa.string())


@lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    """The Python worker's model, which keeps its known parts from one task to the next."""
    import codecs

    codecs.register_error("sentencepiece", _one_each)
    return PieceModel(path)


def _encode(model_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch, size=BYTES_AT_ONCE):
                ids, starts = _model(model_path).encode(data, offsets)
                rows = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(lo, hi - lo), rows], ["doc_id", "ids"])

    return run


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: doc_id and ids, the token ids of its whole text as the model's own library gives them.

    No begin or end ids are added.  A null or empty text has no ids.  Columns of docs other than doc_id and text are
    ignored.  The model file must lie at model_path on every executor.
    """
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), F.replace("text", F.lit(SPACE), F.lit(" "))))
    return docs.select("doc_id", spaced.alias("text")).mapInArrow(_encode(model_path), "doc_id long, ids array<int>")


def decode_pieces(tokens: DataFrame, model_path: str) -> DataFrame:
    """tokens (doc_id, ids) with the column text added: what the ids stand for, by the model's own rules.

    Null ids count as none, and no ids give an empty text.  Begin and end ids have no text, and are left out before
    bytes are read as characters.  An id outside the model stops the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            sizes = np.concatenate(([0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
            lo = 0
            while lo < len(batch):
                hi = max(lo + 1, int(np.searchsorted(sizes, sizes[lo] + IDS_AT_ONCE, "right")) - 1)
                ids = column.slice(lo, hi - lo).flatten().to_numpy(zero_copy_only=False)
                text = _model(model_path).decode(ids, (sizes[lo : hi + 1] - sizes[lo]).astype(np.int64))
                rows = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("ids"), text], ["doc_id", "ids", "text"])
                lo = hi

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
