"""An adaptive range coder for token ids.

Ids are cut into blocks that start from the same fresh state, so any block can be decoded
alone.  Within a block three predictions are kept: the id that last followed the same two
ids, the one that last followed the same id, and the id that has prevailed so far.  What
happened, one of these hits or else the bit length of the id, is one symbol; the range
coder spends on it by a mix of two adaptive distributions, one chosen by how far the
predictions agree and one by how well they did lately.  The rest of a missed id follows as
plain bits.

Many blocks advance in step, one id of each at a time, as NumPy vectors.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
_LANES = 2048  # blocks that advance together, which bounds the memory
_SLOTS = 1 << 12
_SYMBOLS = 20  # three hits, then bit lengths 0 to 16
_ROW = 24  # a distribution's bounds, filled up to whole 64-bit words of flags
_HALF = 14  # precision of one distribution; the mix is the sum of two
_RATE = 5
_U = np.uint64
_WHOLE = f"V{2 * _ROW}"
_WORD, _TAIL, _LEAST = _U(32), _U(31), _U(1 << 31)
_EACH = _U(0x0101010101010101)


def _goals() -> np.ndarray:
    """Per symbol, the bounds that its distribution moves towards.  They differ by at least
    one, and so do all bounds on the way, which leaves every symbol a chance."""
    at = np.arange(_ROW)
    high = np.minimum((1 << _HALF) - _SYMBOLS + at, 1 << _HALF)
    return np.where((at > np.arange(_SYMBOLS)[:, None]) | (at >= _SYMBOLS), high, at).astype(np.int16)


_GOALS = _goals()
_EVEN = np.minimum(np.arange(_ROW) * ((1 << _HALF) // _SYMBOLS), 1 << _HALF).astype(np.int16)
_EVEN[_SYMBOLS:] = 1 << _HALF
_LENGTH = np.frexp(np.arange(1 << 16, dtype=np.float32))[1].astype(np.int64)


class _Model:
    """Predictions and distributions of ``n`` blocks.  Encoder and decoder call ``look`` and
    ``learn`` in turn and so hold the same state."""

    def __init__(self, n: int):
        lane = np.arange(n)
        self.slots, self.by_4, self.by_16, self.row = lane * _SLOTS, lane * 4, lane * 16, lane * _ROW
        self.after_two = np.zeros(n * _SLOTS, np.uint16)
        self.after_one = np.zeros(n * _SLOTS, np.uint16)
        self.prevailing = np.zeros(n, np.uint16)
        self.votes = np.zeros(n, np.int32)
        self.one, self.two = self.slots, self.slots  # places of the current contexts
        self.last = np.zeros(n, np.int64)
        self.recent = np.zeros(n, np.int64)
        self.by_agreement = np.tile(_EVEN, (n * 4, 1))
        self.by_record = np.tile(_EVEN, (n * 16, 1))

    def look(self) -> np.ndarray:
        """The bounds of all symbols, one row per block, as shares of 2**15."""
        self.second, self.first = self.after_two.take(self.two), self.after_one.take(self.one)
        self.a = self.by_4 + (self.second == self.first)
        self.a += (self.first == self.prevailing) * 2
        self.b = self.by_16 + self.recent
        self.bounds_a = self.by_agreement.take(self.a, axis=0)
        self.bounds_b = self.by_record.take(self.b, axis=0)
        return (self.bounds_a + self.bounds_b).view(np.uint16)

    def learn(self, symbol: np.ndarray, ids: np.ndarray) -> None:
        goal = _GOALS.take(symbol, axis=0)
        for table, at, bounds in ((self.by_agreement, self.a, self.bounds_a), (self.by_record, self.b, self.bounds_b)):
            change = goal - bounds
            change >>= _RATE
            change += bounds
            table.view(_WHOLE)[at, 0] = change.view(_WHOLE)[:, 0]  # rows move faster as one item
        self.after_two[self.two] = ids
        self.after_one[self.one] = ids
        self.votes += (self.prevailing == ids) * 2 - 1
        self.prevailing = np.where(self.votes < 0, ids, self.prevailing)
        np.abs(self.votes, out=self.votes)
        self.recent = ((self.recent & 3) << 2) | np.minimum(symbol, 3)
        mixed = ids * np.int64(40503)
        self.one = self.slots + ((mixed >> 4) & (_SLOTS - 1))
        self.two = self.slots + ((mixed + self.last >> 3) & (_SLOTS - 1))
        self.last = ids * np.int64(30011)


def _columns(ids: np.ndarray) -> tuple[np.ndarray, int]:
    """The blocks side by side, the last one filled up with zeros."""
    n = -(-len(ids) // BLOCK)
    table = np.zeros((n, min(BLOCK, len(ids))), np.uint16)
    table.reshape(-1)[: len(ids)] = ids
    return np.ascontiguousarray(table.T), n


def encode(ids: np.ndarray) -> list[bytes]:
    """The ids, each below 65536, as one byte string per block of ``BLOCK`` ids."""
    out = []
    for i in range(0, len(ids), BLOCK * _LANES):
        out += _encode(ids[i : i + BLOCK * _LANES])
    return out


def _encode(ids: np.ndarray) -> list[bytes]:
    columns, n = _columns(ids)
    steps = len(columns)
    words = np.zeros((n, steps + 2), _U)  # 32 bits each and a carry, which is added at the end
    flat, at = words.reshape(-1), np.arange(n) * (steps + 2)
    low, span = np.zeros(n, _U), np.full(n, (1 << 63) - 1, _U)
    model = _Model(n)
    for now in columns:
        bounds = model.look().reshape(-1)
        length = _LENGTH.take(now)
        symbol = np.where(model.prevailing == now, 2, length + 3)
        symbol[model.first == now] = 1
        symbol[model.second == now] = 0
        place = model.row + symbol
        start = bounds.take(place).astype(_U)
        width = bounds.take(place + 1) - start
        span >>= _U(_HALF + 1)
        low += start * span
        span *= width
        plain = np.where(symbol > 4, length - 1, 0).astype(_U)
        span >>= plain
        low += (now & ((_U(1) << plain) - _U(1))) * span
        # Write the leading word; it stays only where the span has become narrow.
        flat[at] = low >> _TAIL
        narrow = span < _LEAST
        at += narrow
        shift = narrow * _WORD
        span <<= shift
        low = np.where(narrow, (low & (_LEAST - _U(1))) << _WORD, low)
        model.learn(symbol, now)
    # A number with an empty tail lies within every final span.
    flat[at] = (low + (_LEAST - _U(1))) >> _TAIL
    used = at - np.arange(n) * (steps + 2) + 1
    return [_joined(words[k, : used[k]]) for k in range(n)]


def _joined(words: np.ndarray) -> bytes:
    """The words as one number, carries added, behind a zero bit."""
    carries = int.from_bytes((words >> _WORD).astype(">u4").tobytes(), "big") << 32
    number = int.from_bytes(words.astype(">u4").tobytes(), "big") + carries
    return (number << 31).to_bytes(4 * len(words) + 4, "big").rstrip(b"\0")


def decode(blocks: list[bytes], total: int) -> np.ndarray:
    """The ``total`` ids that ``encode`` turned into ``blocks``.  Damaged blocks give wrong
    ids, which the caller's checksums reveal."""
    parts = [np.zeros(0, np.uint16)]
    for i in range(0, len(blocks), _LANES):
        parts.append(_decode(blocks[i : i + _LANES], min(total - i * BLOCK, _LANES * BLOCK)))
    return np.concatenate(parts)


def _decode(blocks: list[bytes], total: int) -> np.ndarray:
    n, steps = len(blocks), min(BLOCK, total)
    # Zeros follow each block, as many as damaged ones and the filling of the last may ask for.
    words = np.zeros((n, steps + 3), ">u4")
    for row, b in zip(words.view(np.uint8), blocks):
        row[: len(b)] = np.frombuffer(b, np.uint8)[: len(row)]
    flat = words.astype(_U).reshape(-1)
    at = np.arange(n) * (steps + 3)
    code, span = (flat[at] << _WORD) | flat[at + 1], np.full(n, (1 << 63) - 1, _U)
    at += 2
    columns = np.zeros((steps, n), np.uint16)
    model = _Model(n)
    for t in range(steps):
        bounds = model.look()
        span >>= _U(_HALF + 1)
        value = np.minimum(code // span, _U((1 << _HALF + 1) - 1)).astype(np.uint16)
        # Flags of the bounds up to the value, added up eight at a time.
        flags = (bounds <= value[:, None]).view(_U)
        symbol = ((flags[:, 0] + flags[:, 1] + flags[:, 2]) * _EACH >> _U(56)).astype(np.int64) - 1
        place = model.row + symbol
        bounds = bounds.reshape(-1)
        start = bounds.take(place).astype(_U)
        width = bounds.take(place + 1) - start
        code -= start * span
        span *= width
        plain = np.maximum(symbol - 4, 0).astype(_U)
        span >>= plain
        rest = np.minimum(code // span, (_U(1) << plain) - _U(1))
        code -= rest * span
        now = np.where(symbol == 3, 0, (_U(1) << plain) + rest).astype(np.uint16)
        now = np.where(symbol == 2, model.prevailing, now)
        now = np.where(symbol == 1, model.first, now)
        now = np.where(symbol == 0, model.second, now)
        narrow = span < _LEAST
        shift = narrow * _WORD
        span <<= shift
        code = (code << shift) | (flat.take(at) * narrow)
        at += narrow
        columns[t] = now
        model.learn(symbol, now)
    return np.ascontiguousarray(columns.T).reshape(-1)[:total]
