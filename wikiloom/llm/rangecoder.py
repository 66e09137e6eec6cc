"""An adaptive range coder for token ids, vectorised over lanes.

A block of ids is cut into lanes of equal length. One step codes the next id
of every lane, so that each operation works on thousands of ids at once. All
lanes share one model, which learns from a step's ids before the next step.

The model mixes three predictions of an id:

- order 2: the id that last followed the two ids before it,
- order 1: the id that last followed the id before it,
- order 0: the frequencies of the block's ids so far.

How much of the probability goes to the first two follows from how often they
were right in the same context. The mixed probability drives a range coder
with 64-bit state and 32-bit output words. A block resets the model, so it can
be read alone, and carries a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TID1"
MAX_LANES = 4096
_LANE_IDS = 256            # ids per lane aimed at, in blocks too small for all lanes
_TRUST_BITS = 12           # precision of the orders' trust
_ALL = 1 << _TRUST_BITS
_FLOOR = _ALL // 16        # order 0 keeps at least this share
_REFRESH = 16              # steps between updates of the order-0 table
_PAIR_BITS = 18
_U = np.uint64
_WORD = _U(0xFFFFFFFF)
_HEAD = "<4sIII"         # magic, ids, distinct ids, CRC-32 of the ids
_HEAD_SIZE = struct.calcsize(_HEAD)


class _Model:
    """Predictions for symbols 0..size-1, equal in coder and decoder."""

    def __init__(self, size: int, lanes: int, decodes: bool = False):
        self.size, self.decodes = size, decodes
        self.bits = max(14, (size - 1).bit_length() + 3)
        self.counts = np.ones(size, dtype=np.int64)
        self.recent: list[np.ndarray] = []
        # Per context, those of order 1 first: the id that followed last, and
        # how far it is trusted. Row 0 of the arrays below is order 1.
        self.kind = _kind(size)
        self.after = np.zeros(size + (1 << _PAIR_BITS), dtype=self.kind)
        self.at = np.empty((2, lanes), dtype=np.int64)
        self._table()

    def _table(self) -> None:
        total = 1 << self.bits
        share = self.counts * (total - self.size) // self.counts.sum() + 1
        share[np.argmax(share)] += total - share.sum()
        self.share = share.astype(_U)
        self.start = (np.cumsum(share) - share).astype(_U)
        if self.decodes:
            self.symbol = np.repeat(np.arange(self.size, dtype=np.int32), share)

    def predict(self, last: np.ndarray, before: np.ndarray) -> None:
        """Looks up the contexts of the next id of every lane: the guesses of
        both orders and their parts of the probability."""
        self.at[0] = last
        self.at[1] = ((before * 40503 + last * 30011) & ((1 << _PAIR_BITS) - 1)) + self.size
        was = self.after.take(self.at, mode="clip")
        self.guess, self.trust = was >> _TRUST_BITS, was & (_ALL - 1)
        self.guess1, self.guess2 = self.guess
        self.part2 = self.trust[1] * (_ALL - _FLOOR) >> _TRUST_BITS
        self.part1 = (_ALL - _FLOOR - self.part2) * self.trust[0] >> _TRUST_BITS
        self.part1 *= self.guess1 != self.guess2

    def learn(self, ids: np.ndarray) -> None:
        ids = ids.astype(self.kind)
        right = self.guess == ids
        # A wrong guess gives way unless it was mostly right so far.
        kept = np.where(right | (self.trust > _ALL // 4), self.guess, ids)
        self.after[self.at] = (kept << _TRUST_BITS) + self.trust + ((right * self.kind(_ALL - 1) - self.trust) >> 3)
        self.recent.append(ids)
        if len(self.recent) == _REFRESH:
            self.counts += 32 * np.bincount(np.concatenate(self.recent), minlength=self.size)
            self.recent.clear()
            self._table()


def _kind(size: int) -> type:
    """The smallest integers that hold a symbol and its trust."""
    return np.int32 if size <= 1 << (31 - _TRUST_BITS) else np.int64


def _shape(n: int) -> tuple[int, int]:
    lanes = min(MAX_LANES, max(1, n // _LANE_IDS))
    return lanes, -(-n // lanes)


def _choice(p1: np.ndarray, p2: np.ndarray, is1: np.ndarray, is2: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, share) of the part chosen: order 2, then 1, then the rest; and
    where it is the rest."""
    rest = ~(is1 | is2)
    start = p2 * ~is2 + p1 * rest
    share = p2 * is2 + p1 * is1 + (_ALL - p1 - p2) * rest
    return start.astype(_U), share.astype(_U), rest


def _alphabet(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct ids, the place of each id among them)."""
    if not len(ids) or ids.max() >= 1 << 22:
        return np.unique(ids, return_inverse=True)
    seen = np.zeros(int(ids.max()) + 1, dtype=bool)
    seen[ids] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[ids]


def encode(ids: np.ndarray) -> bytes:
    """A block holding ``ids`` (integers from 0 to 2^32 - 1)."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    n = len(ids)
    known, symbols = _alphabet(ids)
    head = struct.pack(_HEAD, MAGIC, n, len(known), zlib.crc32(ids)) + known.astype("<u4").tobytes()
    if len(known) < 2:
        return head
    lanes, steps = _shape(n)
    padded = np.zeros(lanes * steps, dtype=np.int64)
    padded[:n] = symbols
    columns = np.ascontiguousarray(padded.reshape(lanes, steps).T)
    model = _Model(len(known), lanes)
    low, size = np.zeros(lanes, _U), np.full(lanes, _U(2 ** 64 - 1))
    last = before = np.zeros(lanes, np.int64)
    words, owners = [], []
    for now in columns:
        model.predict(last, before)
        p1, p2 = model.part1, model.part2
        is2 = (now == model.guess2) & (p2 > 0)
        is1 = (now == model.guess1) & (p1 > 0) & ~is2
        start, share, missed = _choice(p1, p2, is1, is2)
        unit = size >> _U(_TRUST_BITS)
        low += unit * start
        size = unit * share
        # What both orders missed is coded by its frequency.
        unit = size >> _U(model.bits)
        low += unit * model.start.take(now, mode="clip") * missed
        size = np.where(missed, unit * model.share.take(now, mode="clip"), size)
        out = np.flatnonzero(size <= _WORD)
        if len(out):
            l, r = low[out], size[out]
            # A range across a word's boundary is cut there.
            size[out] = np.minimum(r, _WORD + _U(1) - (l & _WORD)) << _U(32)
            words.append((l >> _U(32)).astype("<u4"))
            owners.append(out)
            low[out] = l << _U(32)
        model.learn(now)
        last, before = now, last
    words.append(((low + _WORD) >> _U(32)).astype("<u4"))
    owners.append(np.arange(lanes))
    owner = np.concatenate(owners).astype(np.int16)
    stream = np.concatenate(words)[np.argsort(owner, kind="stable")]
    return head + np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + stream.tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block. Raises ValueError if the block is damaged."""
    if len(block) < _HEAD_SIZE or block[:4] != MAGIC:
        raise ValueError("not a block of token ids")
    _, n, n_known, checksum = struct.unpack_from(_HEAD, block)
    at = _HEAD_SIZE + 4 * n_known
    known = np.frombuffer(block, "<u4", n_known, _HEAD_SIZE)
    ids = known[_symbols(block, at, n, n_known)] if n_known > 1 else np.repeat(known, n)
    if len(ids) != n or zlib.crc32(np.ascontiguousarray(ids)) != checksum:
        raise ValueError("a block of token ids fails its checksum")
    return ids


def _symbols(block: bytes, at: int, n: int, n_known: int) -> np.ndarray:
    lanes, steps = _shape(n)
    sizes = np.frombuffer(block, "<u4", lanes, at).astype(np.int64)
    stream = np.append(np.frombuffer(block, "<u4", offset=at + 4 * lanes), [0, 0]).astype(_U)
    ends = np.cumsum(sizes)
    if ends[-1] != len(stream) - 2:
        raise ValueError("a block of token ids is cut off")
    place = ends - sizes

    def word(rows: np.ndarray | slice) -> np.ndarray:
        """The next word of each lane, zero after its last."""
        p = place[rows].copy()
        place[rows] = p + 1
        return np.where(p < ends[rows], stream[np.minimum(p, ends[rows])], _U(0))

    code = word(slice(None)) << _U(32)
    code |= word(slice(None))
    model = _Model(n_known, lanes, decodes=True)
    # ``code`` counts from the low end of the range; ``low`` follows the coder.
    low, size = np.zeros(lanes, _U), np.full(lanes, _U(2 ** 64 - 1))
    last = before = np.zeros(lanes, np.int64)
    columns = np.empty((steps, lanes), dtype=np.int64)
    for step in range(steps):
        model.predict(last, before)
        p1, p2 = model.part1, model.part2
        unit = size >> _U(_TRUST_BITS)
        slot = (code // unit).astype(np.int64)
        is2 = slot < p2
        is1 = (slot < p1 + p2) & ~is2
        start, share, missed = _choice(p1, p2, is1, is2)
        skip = unit * start
        size = unit * share
        rest = code - skip
        unit = size >> _U(model.bits)
        s = model.symbol.take((rest // unit).astype(np.int64), mode="clip")
        skip += unit * model.start.take(s, mode="clip") * missed
        size = np.where(missed, unit * model.share.take(s, mode="clip"), size)
        low += skip
        code -= skip
        now = np.where(missed, s, np.where(is2, model.guess2, model.guess1))
        out = np.flatnonzero(size <= _WORD)
        if len(out):
            l = low[out]
            size[out] = np.minimum(size[out], _WORD + _U(1) - (l & _WORD)) << _U(32)
            low[out] = l << _U(32)
            code[out] = code[out] << _U(32) | word(out)
        columns[step] = now
        model.learn(now)
        last, before = now, last
    return columns.T.reshape(-1)[:n]
