"""Arithmetic coding of token ids in independent blocks, many blocks at a time.

Three predictions share one distribution: how often ids occur in the segment (order 0), the id that last followed the
previous id in this block (order 1), and the one that last followed the previous two (order 2). A prediction's weight
follows its recent success. Everything but the counts of order 0 starts anew in each block, so blocks decode alone.
Step k codes the k-th id of every block with numpy, one lane for each block.
"""

from __future__ import annotations

import zlib

import numpy as np

COUNT_BITS, MIX_BITS = 18, 6
TOTAL_BITS = COUNT_BITS + MIX_BITS
SLOTS = 1024
I, U = np.int32, np.uint64
BOTTOM = U(1 << 32)


class Counts:
    """Order 0: the segment's distinct ids with counts that add up to 2**COUNT_BITS."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids, self.counts = ids, counts.astype(I)
        self.below = np.cumsum(self.counts, dtype=I) - self.counts

    @classmethod
    def of(cls, tokens: np.ndarray) -> Counts:
        seen = np.bincount(tokens)
        ids = np.flatnonzero(seen)
        if len(ids) > 1 << (COUNT_BITS - 1):
            raise ValueError(f"a segment may hold {1 << (COUNT_BITS - 1)} distinct ids, not {len(ids)}")
        counts = 1 + seen[ids] * ((1 << COUNT_BITS) - len(ids)) // len(tokens)
        counts[np.argmax(counts)] += (1 << COUNT_BITS) - counts.sum()
        return cls(ids.astype(np.uint32), counts)

    def packed(self) -> bytes:
        return zlib.compress(np.stack([self.ids, self.counts.astype(np.uint32)]).astype("<u4").tobytes())

    @classmethod
    def unpacked(cls, data: bytes) -> Counts:
        return cls(*np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1))


class Mixer:
    """Orders 1 and 2 of every lane, and the weights of all three orders.

    The tables of what followed are by far the largest arrays. They hold ids raised by one in as few bytes as do, and
    zero for none, so that slots never used take no memory.
    """

    def __init__(self, lanes: int, distinct: int):
        self.rows = np.arange(lanes) * SLOTS
        self.after = [np.zeros(lanes * SLOTS, np.uint16 if distinct < 1 << 16 else np.uint32) for _ in range(2)]
        self.success = [np.full(lanes, 64, I) for _ in range(2)]
        self.last = np.zeros(lanes, np.uint32)
        self.context = self.rows.copy(), self.rows.copy()

    def predict(self, lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids that orders 1 and 2 expect, and the weights of orders 0, 1 and 2."""
        self.expected = [after.take(slot[:lanes]).astype(I) - I(1) for after, slot in zip(self.after, self.context)]
        one, two = ((I(1) + (success[:lanes] * I(29) >> I(8))) * (expected >= 0) for success, expected in zip(self.success, self.expected))
        return *self.expected, I(1 << MIX_BITS) - one - two, one, two

    def learn(self, ids: np.ndarray) -> None:
        lanes = len(ids)
        for after, slot, success, expected in zip(self.after, self.context, self.success, self.expected):
            after[slot[:lanes]] = ids + I(1)
            own = success[:lanes]
            own += ((expected == ids) * I(255) - own) >> I(3)
        # Only low bits are kept, so the products may overflow.
        ids = ids.view(np.uint32)
        spread = ids * np.uint32(40503)
        for context, mixed in zip(self.context, (spread >> np.uint32(4), spread + self.last[:lanes] * np.uint32(30011) >> np.uint32(3))):
            np.add(self.rows[:lanes], mixed & np.uint32(SLOTS - 1), out=context[:lanes])
        self.last[:lanes] = ids


def narrowed(counts: Counts, ids: np.ndarray, low: np.ndarray, wide: np.ndarray, first: np.ndarray, second: np.ndarray,
             zero: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
    """Cut each lane's range down to the share of its next id."""
    below = zero * counts.below.take(ids) + ((one * (first < ids) + two * (second < ids)) << I(COUNT_BITS))
    share = zero * counts.counts.take(ids) + ((one * (first == ids) + two * (second == ids)) << I(COUNT_BITS))
    unit = wide >> U(TOTAL_BITS)
    low += unit * below.view(np.uint32)
    np.multiply(unit, share.view(np.uint32), out=wide)


def encode(tokens: np.ndarray, block: int) -> tuple[bytes, list[bytes], list[int]]:
    """The packed counts, and each block's code and crc32 of its ids as little-endian unsigned 32-bit integers."""
    counts = Counts.of(tokens)
    number = np.zeros(int(counts.ids[-1]) + 1, I)
    number[counts.ids] = np.arange(len(counts.ids))
    lanes = -(-len(tokens) // block)
    last = len(tokens) - block * (lanes - 1)
    steps = np.zeros((min(block, len(tokens)), lanes), I)
    steps[:, : lanes - 1] = number[tokens[: block * (lanes - 1)]].reshape(lanes - 1, -1).T if lanes > 1 else 0
    steps[:last, -1] = number[tokens[block * (lanes - 1) :]]
    mixer, low, wide = Mixer(lanes, len(counts.ids)), np.zeros(lanes, U), np.full(lanes, 2**64 - 1, U)
    out, begins = np.zeros(lanes * (block + 4), ">u4"), np.arange(lanes) * (block + 4)
    ends = begins.copy()
    for k, ids in enumerate(steps):
        live = lanes if k < last else lanes - 1
        ids = ids[:live]
        narrowed(counts, ids, low[:live], wide[:live], *mixer.predict(live))
        mixer.learn(ids)
        at = settled(low, wide, live)
        place, top = ends.take(at), low.take(at)
        out[place] = top >> U(32)
        ends[at] = place + 1
        low[at] = top << U(32)
    for _ in range(2):
        out[ends] = low >> U(32)
        ends += 1
        low <<= U(32)
    checks = [zlib.crc32(tokens[at : at + block].astype("<u4")) for at in range(0, len(tokens), block)]
    return counts.packed(), [out[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())], checks


def settled(low: np.ndarray, wide: np.ndarray, live: int) -> np.ndarray:
    """The lanes whose first 32 bits are to be passed on. A range across two values of these is cut to the first.

    Their ranges are widened for the bits that follow.
    """
    at = np.flatnonzero(wide[:live] < BOTTOM)
    a, b = low.take(at), wide.take(at)
    wide[at] = np.where((a ^ (a + b)) < BOTTOM, b, (~a + U(1)) & (BOTTOM - U(1))) << U(32)
    return at


def decode(packed: bytes, codes: list[bytes], checks: list[int], size: int, block: int) -> np.ndarray:
    """The `size` ids of a segment. Raises ValueError where a block's ids don't have its checksum."""
    counts = Counts.unpacked(packed)
    number = np.repeat(np.arange(len(counts.ids), dtype=I), counts.counts)
    lanes = len(codes)
    last = size - block * (lanes - 1)
    ends = np.cumsum([len(code) // 4 for code in codes])
    words = np.frombuffer(b"".join([*codes, bytes(4)]), ">u4").astype(np.uint32)
    at_word = np.concatenate([[0], ends[:-1]])
    mixer, low, wide, code = Mixer(lanes, len(counts.ids)), np.zeros(lanes, U), np.full(lanes, 2**64 - 1, U), np.zeros(lanes, U)
    for _ in range(2):
        code = code << U(32) | words[at_word]
        at_word += 1
    steps = np.zeros((min(size, block), lanes), I)
    for k, found in enumerate(steps):
        live = lanes if k < last else lanes - 1
        first, second, zero, one, two = guesses = mixer.predict(live)
        rest = np.minimum((code[:live] - low[:live]) // (wide[:live] >> U(TOTAL_BITS)), U((1 << TOTAL_BITS) - 1)).astype(I)
        swap = first > second
        # Taking out the weight of a prediction that lies below leaves a place among the counts.
        for guess, weight in ((np.minimum(first, second), np.where(swap, two, one)), (np.maximum(first, second), np.where(swap, one, two))):
            start = zero * counts.below.take(guess, mode="wrap")
            rest = np.minimum(rest, np.maximum(rest - (weight << I(COUNT_BITS)), start))
        ids = number.take((rest / zero).astype(np.int64))
        narrowed(counts, ids, low[:live], wide[:live], *guesses)
        found[:live] = ids
        mixer.learn(ids)
        at = settled(low, wide, live)
        place = at_word.take(at)
        code[at] = code.take(at) << U(32) | words.take(place)
        at_word[at] = place + 1
        low[at] <<= U(32)
    tokens = counts.ids[steps.T.reshape(-1)[:size]]
    for k, check in enumerate(checks):
        if zlib.crc32(tokens[k * block : (k + 1) * block].astype("<u4", copy=False)) != check:
            raise ValueError(f"block {k} is damaged: its ids don't have the stored checksum")
    return tokens
