"""Words of UTF-8 texts and their hashes, computed on whole Arrow buffers.

A word is a run of bytes other than the space and 0x09 to 0x0D.  Hashes are polynomials modulo 2**64, so the
hash of any run of words comes from two prefix sums (the Rabin-Karp method) and costs the same for a window of
4 words as for one of 50.  Such polynomials are equal for some different long words with a regular pattern of two
letters, so long words can get a digest instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
SLICE_BYTES = 1 << 21
SPARE_POWERS = 1 << 18
LONG_WORD = 32

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_byte_value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_folded_value = _byte_value.copy()
_folded_value[ord("A") : ord("Z") + 1] = _byte_value[ord("a") : ord("z") + 1]


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        # Some room to spare, so that slices of about one size rarely start anew.
        have = np.full((n // SPARE_POWERS + 1) * SPARE_POWERS, base, np.uint64)
        have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for every pair; equal runs have equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    inverse = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of consecutive documents: byte bounds, hashes, and where each document's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of every window of `size` words inside one document, and the window's hash."""
        counts = np.maximum(np.diff(self.first) - size + 1, 0)
        at = np.repeat(self.first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        return at, run_hashes(self.hashes, at, at + size, WORD_BASE)


def split_words(
    data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, digest_long: bool = False, cuts: np.ndarray | None = None
) -> Words:
    """Words of the documents data[offsets[i]:offsets[i + 1]]; fold_case treats A-Z as a-z.

    cuts holds further places at which words end, none of them next to white space.
    With digest_long, the hash of a word of more than LONG_WORD bytes is a digest.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SEPARATOR[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = ~inside
    closes[0] = False
    closes[1:] &= inside[:-1]
    joints = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    joints = np.unique(joints)
    joints = joints[inside[joints] & inside[joints - 1]]
    for more in (joints,) if cuts is None else (joints, cuts):
        opens[more] = True
        closes[more] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    hashes = run_hashes((_folded_value if fold_case else _byte_value)[data], starts, ends, BASE)
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist() if digest_long else ():
        word = data[starts[i] : ends[i]].tobytes()
        hashes[i] = int.from_bytes(blake2b(word.lower() if fold_case else word, digest_size=8).digest(), "little")
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows lo:hi of a batch with their UTF-8 bytes and offsets, about `size` bytes at a time.

    A null text counts as an empty one.  A text longer than `size` comes alone and whole.
    """
    texts = batch.column(column).cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi
