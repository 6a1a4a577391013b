"""Adaptive range coder for blocks of token ids.

Three orders predict each id. The two ids before it, and the one before it, each
name the id that followed them last; order 0 tells ids only by how frequent they
are. A mix of the three, learnt while a block is coded and kept apart for each state
of confidence, says how much of the coder's range each prediction gets.

Every block starts from nothing, so it can be decoded by itself. Blocks of one length are
coded side by side, one step of all of them at a time, which is what makes numpy fast here.
"""

from __future__ import annotations

import numpy as np

#: Ids in a block, and slots for what followed a context.
BLOCK_IDS, SLOTS = 2048, 512

#: The mix is kept in shares of 2**SHARE_BITS, moves by 2**-RATE towards what came, and leaves each outcome a least share.
SHARE_BITS, RATE, LEAST = 14, 5, 8

#: Confidence of a prediction: how often running it was right, at most.
SURE = 3

_WORD = np.uint64(32)
_LOW_HALF, _FULL = np.uint64(0xFFFFFFFF), np.uint64(1 << 32)
_ONES, _TOP = np.uint64(0x0101010101010101), np.uint64(56)


class _Model:
    """What each block has learnt: predicted ids by context, and the mix by confidence.

    Outcomes are 0 (as order 2 says), 1 (as order 1 says) and 2 + c (a rank of c bits). A row of the
    mix holds the edges of their shares, filled up to whole words so that numpy moves and compares it at once.
    """

    def __init__(self, blocks: int, classes: int) -> None:
        n, whole, states = 2 + classes, 1 << SHARE_BITS, 2 * (SURE + 1) ** 2
        self.width = (n + 8) // 8 * 8
        self.blocks, self.row = blocks, np.arange(blocks) * self.width
        self.slots, self.states = np.arange(2 * blocks) * SLOTS, np.arange(blocks) * states
        self.followed = np.zeros(2 * blocks * SLOTS, np.int32)  #: rank * (SURE + 1) + confidence; order 2, then order 1
        self.contexts = np.zeros(2 * blocks, np.int64)
        self.last = np.zeros(blocks, np.int64)
        outcome, edge = np.arange(n)[:, None], np.minimum(np.arange(self.width), n)
        self.aims = self._rows(np.where(edge <= outcome, edge * LEAST, whole - (n - edge) * LEAST))
        self.mix = self._rows(np.tile(edge * whole // n, (blocks * states, 1)))

    def _rows(self, table: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(table, np.int16).view(f"V{2 * self.width}").ravel()

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Ranks named by order 2 and order 1."""
        self.at = self.slots + (self.contexts >> 3 & SLOTS - 1)
        self.seen = self.followed.take(self.at)
        self.named = self.seen >> 2
        (second, first), sure = self.named.reshape(2, -1), (self.seen & SURE).reshape(2, -1)
        self.state = self.states + (sure[0] * 8 + sure[1] * 2 + (second == first))
        self.edges = self.mix.take(self.state).view(np.int16)
        return second, first

    def share(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the outcome's share."""
        at = self.row + outcome
        start = self.edges.take(at)
        return start.astype(np.uint64), (self.edges.take(at + 1) - start).astype(np.uint64)

    def outcome(self, place: np.ndarray) -> np.ndarray:
        """The outcome whose share holds the place."""
        passed = (self.edges.reshape(self.blocks, -1) <= place[:, None]).view(np.uint64)
        return (sum(passed.T[1:], passed.T[0]) * _ONES >> _TOP).astype(np.int64) - 1  # adds up eight flags a word

    def learn(self, ranks: np.ndarray, outcome: np.ndarray) -> None:
        self.mix[self.state] = (self.edges + (self.aims.take(outcome).view(np.int16) - self.edges >> RATE)).view(self.mix.dtype)
        came = np.concatenate([ranks, ranks]).astype(np.int32)
        self.followed[self.at] = (came << 2) + (self.named == came) * np.minimum((self.seen & SURE) + 1, SURE)
        near = ranks * 40503
        self.contexts = np.concatenate([near + self.last * 30011, near])
        self.last = ranks


def _classes(ids: int) -> int:
    """Bit lengths that ranks below ``ids`` can have."""
    return max(0, ids - 1).bit_length() + 1


def encode_blocks(ranks: np.ndarray, distinct: int) -> list[bytes]:
    """Code each row of ``ranks`` (whole numbers below ``distinct``, the most frequent id first) as a block."""
    blocks, length = ranks.shape
    steps = np.ascontiguousarray(ranks.T, np.int64)
    model, row = _Model(blocks, _classes(distinct)), np.arange(blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    width = length + length // 2 + 4
    out, used = np.zeros(blocks * width, np.uint32), row * width
    for now in steps:
        second, first = model.predict()
        by_second, by_first = now == second, now == first
        outcome = (np.frexp(now)[1] + 2) * ~(by_second | by_first) + (by_first > by_second)
        start, part = model.share(outcome)
        share = span >> np.uint64(SHARE_BITS)
        low += share * start
        tail = np.maximum(outcome - 3, 0)  # bits of the rank below its first
        span = share * part >> tail.astype(np.uint64)
        low += span * (now & (1 << tail) - 1).astype(np.uint64)
        model.learn(now, outcome)
        short = np.flatnonzero(span < _FULL)
        base, left = low[short], span[short]
        out[used[short]] = base >> _WORD
        used[short] += 1
        span[short] = np.minimum(left, _FULL - (base & _LOW_HALF)) << _WORD  # never across a carry
        low[short] = base << _WORD
    out[used], out[used + 1] = low >> _WORD, low & _LOW_HALF
    return [out[a:b].astype("<u4").tobytes() for a, b in zip(row * width, used + 2)]


def decode_blocks(coded: list[bytes], length: int, distinct: int) -> np.ndarray:
    """The ranks that ``encode_blocks`` was given, one row per block."""
    blocks = len(coded)
    at = np.cumsum([0] + [len(c) // 4 for c in coded[:-1]])
    words = np.frombuffer(b"".join(coded) + bytes(8), "<u4").astype(np.uint64)
    model, steps = _Model(blocks, _classes(distinct)), np.zeros((length, blocks), np.int64)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    code, at = words[at] << _WORD | words[at + 1], at + 2
    for step in range(length):
        second, first = model.predict()
        share = span >> np.uint64(SHARE_BITS)
        outcome = model.outcome(((code - low) // share).astype(np.int16))
        start, part = model.share(outcome)
        low += share * start
        tail = np.maximum(outcome - 3, 0)
        span = share * part >> tail.astype(np.uint64)
        rest = (code - low) // span
        low += span * rest
        now = (outcome == 0) * second + (outcome == 1) * first + (outcome > 2) * (1 << tail) + rest.astype(np.int64)  # no rest if predicted
        steps[step] = now
        model.learn(now, outcome)
        short = np.flatnonzero(span < _FULL)
        base, left = low[short], span[short]
        span[short] = np.minimum(left, _FULL - (base & _LOW_HALF)) << _WORD
        low[short] = base << _WORD
        code[short] = code[short] << _WORD | words[at[short]]
        at[short] += 1
    return steps.T
