"""Adaptive context-mixing range coder for token ids.

A block of ids is coded alone, from fresh models, so any block can be read without the others.  Three
predictions are mixed for every id: its share among all ids of the group (order 0), the id that last followed
the previous id (order 1), and the one that last followed the previous two (order 2).  How much room the last
two get follows how often they were right so far in the block.  The mixed shares drive a 64-bit carryless range
coder that puts out 32 bits at a time.

All blocks of a group advance together, one id of each at a step, so that the arithmetic runs on whole arrays.
"""

from __future__ import annotations

import numpy as np

TOTAL = 1 << 20
MOST_ODDS = 1 << 6
SLOT_BITS = (10, 11)
FACTOR = np.int64(0x2545F4914F6CDD1D)
LOW32 = np.uint64(0xFFFFFFFF)
S32 = np.uint64(32)


def shares(counts: np.ndarray) -> np.ndarray:
    """Whole-number shares of TOTAL in proportion to positive counts, none below 1."""
    spare = TOTAL - len(counts)
    if spare < 0:
        raise ValueError(f"a group has more than {TOTAL} different ids")
    out = 1 + counts.astype(np.uint64) * np.uint64(spare) // np.uint64(max(1, counts.sum()))
    out[np.argmax(counts)] += np.uint64(TOTAL) - out.sum()
    return out.astype(np.int64)


class _Order:
    """For every block, the id that last followed each context, and how far such predictions can be trusted.

    `last` holds that id times 4 plus how often in a row it was right, 3 at most.  `odds` is kept for each such
    streak from the `right` and `wrong` predictions made so far.  One division of whole numbers below 2**53 is exact
    to the last bit on every machine, so reader and writer agree.
    """

    def __init__(self, blocks: int, bits: int):
        self.bits = np.int64(64 - bits)
        self.mask = np.int64((1 << bits) - 1)
        self.first = np.arange(blocks, dtype=np.int64) << bits
        self.levels = np.arange(blocks, dtype=np.int64) * 4
        self.last = np.full(blocks << bits, -4, np.int32)
        self.right, self.wrong = np.ones(blocks * 4), np.ones(blocks * 4)

    def predict(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(context)
        slot = context * FACTOR
        slot >>= self.bits
        slot &= self.mask
        slot += self.first[:n]
        self.at, found = slot, self.last.take(slot)
        self.streak = found & 3
        self.level = self.levels[:n] + self.streak
        self.was_right, self.was_wrong = self.right.take(self.level), self.wrong.take(self.level)
        odds = self.was_right * TOTAL
        odds /= self.was_wrong
        np.maximum(odds, 1, out=odds)
        np.minimum(odds, TOTAL * MOST_ODDS, out=odds)
        odds *= found >= 0
        return found >> 2, odds.astype(np.int64)

    def learn(self, hit: np.ndarray, guess: np.ndarray, ids: np.ndarray) -> None:
        self.right[self.level] = self.was_right + 2 * hit
        self.wrong[self.level] = self.was_wrong + 2 * ((guess >= 0) & ~hit)
        self.last[self.at] = (ids << 2) + np.minimum(self.streak + 1, 3) * hit


class _Coder:
    def __init__(self, blocks: int, share: np.ndarray):
        self.share = share
        self.below = np.concatenate(([0], np.cumsum(share)))
        self.one, self.two = (_Order(blocks, bits) for bits in SLOT_BITS)
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)
        self.low = np.zeros(blocks, np.uint64)
        self.range = np.full(blocks, 0xFFFFFFFFFFFFFFFF, np.uint64)

    def guesses(self, n: int):
        a, odds_a = self.one.predict(self.last[:n] + 1)
        b, odds_b = self.two.predict((self.before[:n] << 21) + self.last[:n] + 7)
        self.step = self.range[:n] // (TOTAL + odds_a + odds_b).astype(np.uint64)
        return a, odds_a, b, odds_b

    def narrow(self, ids, a, odds_a, b, odds_b) -> np.ndarray:
        """Take up the ids; the blocks whose first 32 bits are settled."""
        n = len(ids)
        hit_a, hit_b = a == ids, b == ids
        start = self.below.take(ids) + odds_a * (a < ids) + odds_b * (b < ids)
        width = self.share.take(ids) + odds_a * hit_a + odds_b * hit_b
        low, size = self.low[:n], self.range[:n]
        low += self.step * start.astype(np.uint64)
        size[:] = self.step * width.astype(np.uint64)
        self.one.learn(hit_a, a, ids)
        self.two.learn(hit_b, b, ids)
        self.before[:n] = self.last[:n]
        self.last[:n] = ids
        done = np.flatnonzero(size <= LOW32)
        if len(done):
            x, r = low[done], size[done]
            split = (x >> S32) != ((x + (r - np.uint64(1))) >> S32)
            size[done] = np.where(split, (~x + np.uint64(1)) & LOW32, r)
        return done

    def shift(self, done: np.ndarray) -> None:
        self.low[done] <<= S32
        self.range[done] <<= S32


def encode(ids: np.ndarray, size: int, share: np.ndarray) -> list[bytes]:
    """Code ids in blocks of `size`; share[i] is the order-0 share of id i."""
    blocks = -(-len(ids) // size)
    grid = np.zeros(blocks * size, np.int32)
    grid[: len(ids)] = ids
    columns = np.ascontiguousarray(grid.reshape(blocks, size).T)
    tail = len(ids) - (blocks - 1) * size
    coder, used = _Coder(blocks, share), np.zeros(blocks, np.int64)
    out = np.zeros((blocks, size + 2), np.uint32)
    for t in range(min(size, len(ids))):
        now = columns[t, : blocks if t < tail else blocks - 1].astype(np.int64)
        done = coder.narrow(now, *coder.guesses(len(now)))
        if len(done):
            out[done, used[done]] = coder.low[done] >> S32
            used[done] += 1
            coder.shift(done)
    for _ in range(2):
        out[np.arange(blocks), used] = coder.low >> S32
        coder.low <<= S32
        used += 1
    return [row[:n].astype("<u4").tobytes() for row, n in zip(out, used, strict=True)]


def decode(parts: list[bytes], count: int, size: int, share: np.ndarray) -> np.ndarray:
    """The `count` ids that encode() turned into these blocks."""
    blocks = len(parts)
    words = np.zeros((blocks, max((len(x) // 4 for x in parts), default=0) + 1), np.uint64)
    for row, part in zip(words, parts, strict=True):
        row[: len(part) // 4] = np.frombuffer(part, "<u4")
    coder = _Coder(blocks, share)
    holder = np.repeat(np.arange(len(share)), share)
    code = (words[:, 0] << S32) | words[:, 1] if blocks else np.zeros(0, np.uint64)
    used = np.full(blocks, 2)
    columns = np.zeros((size, blocks), np.int32)
    tail = count - (blocks - 1) * size
    for t in range(min(size, count)):
        n = blocks if t < tail else blocks - 1
        a, odds_a, b, odds_b = coder.guesses(n)
        value = ((code[:n] - coder.low[:n]) // coder.step).astype(np.int64)
        first, second = np.minimum(a, b), np.maximum(a, b)
        swap = a > b
        room_1, room_2 = np.where(swap, odds_b, odds_a), np.where(swap, odds_a, odds_b)
        # What lies beyond the start of a guess is moved up by the room that the guess gets.
        past_1 = value - coder.below.take(first, mode="clip")
        past_2 = value - room_1 - coder.below.take(second, mode="clip")
        rest = value - np.clip(past_1, 0, room_1) - np.clip(past_2, 0, room_2)
        ids = holder.take(rest, mode="clip")
        columns[t, :n] = ids
        done = coder.narrow(ids, a, odds_a, b, odds_b)
        if len(done):
            coder.shift(done)
            code[done] = (code[done] << S32) | words[done, np.minimum(used[done], words.shape[1] - 1)]
            used[done] += 1
    return columns.T.reshape(-1)[:count]
