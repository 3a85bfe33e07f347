"""Increasing numbers in little space, with vectorised access and search.

Elias-Fano coding: the low bits of each number are packed one after another, and
the rest is a vector of bits in which number i with the high part h sets bit
h + i. That takes about 2 + log2(universe / numbers) bits a number.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64


def _bits(width: int) -> np.uint64:
    return _U((1 << width) - 1)


def encode(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of an `EliasFano` for unsigned values that never decrease."""
    values = values.astype(_U)
    n = len(values)
    width = max(0, int(values[-1] // _U(n)).bit_length() - 1) if n else 0
    place = (values >> _U(width)).astype(np.int64) + np.arange(n)
    marks = np.zeros((int(place[-1]) // 64 + 2) * 64 if n else 64, bool)
    marks[place] = True
    high = np.packbits(marks, bitorder="little").view(_U)
    low = np.zeros(n * width // 64 + 2, _U)
    if width and n:
        word, shift = np.divmod(np.arange(n) * width, 64)
        part, shift = values & _bits(width), shift.astype(_U)
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        low[word[begins]] = np.bitwise_or.reduceat(part << shift, begins)
        over = np.flatnonzero(shift + _U(width) > 64)
        low[word[over] + 1] |= part[over] >> (_U(64) - shift[over])
    ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
    return {f"{name}_low": low, f"{name}_high": high, f"{name}_ones": ones, f"{name}_size": np.array([n, width])}


def _nth_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Place of the n-th set bit (from 0) of each word."""
    place = np.zeros(len(words), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        below = words & _bits(half)
        count = np.bitwise_count(below)
        above = n >= count
        n = n - count * above
        place += half * above
        words = np.where(above, words >> _U(half), below)
    return place


class EliasFano:
    """Reads the arrays that `encode` made, wherever they lie."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.low, self.high, self.ones = (arrays[f"{name}_{k}"] for k in ("low", "high", "ones"))
        self.size, self.width = map(int, arrays[f"{name}_size"])
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(i), _U)
        bit = i * self.width
        word, shift = bit >> 6, (bit & 63).astype(_U)
        # Shifting by 64 gives no defined result, so the next word is shifted in two steps.
        return ((self.low[word] >> shift) | (self.low[word + 1] << _U(1) << (_U(63) - shift))) & _bits(self.width)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at some places."""
        word = np.searchsorted(self.ones, i, "right") - 1
        high = word * 64 + _nth_bit(self.high[word], i - self.ones[word]) - i
        return (high.astype(_U) << _U(self.width)) | self._low(i)

    def _up_to(self, high: np.ndarray) -> np.ndarray:
        """How many values have at most this high part."""
        word = np.searchsorted(self.zeros, high, "right") - 1
        word = np.minimum(word, len(self.high) - 1)
        return word * 64 + _nth_bit(~self.high[word], high - self.zeros[word]) - high

    def _run(self, x: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places between `begin` and `end` whose values have the high part of x; both `end` beyond the last value."""
        high = x >> _U(self.width)
        most = self.zeros[-1] - 1
        inside = high <= _U(most)
        high = np.where(inside, high, _U(most)).astype(np.int64)
        a = np.where(high > 0, self._up_to(np.maximum(high - 1, 0)), 0)
        # The values with this high part are the set bits that follow one another from here.
        word, shift = (high + a) >> 6, (high + a) & 63
        bits = self.high[word] >> shift.astype(_U)
        length = np.bitwise_count(bits & ~(bits + _U(1))).astype(np.int64)
        b = a + length
        over = np.flatnonzero(length + shift == 64)
        b[over] = self._up_to(high[over])
        a = np.where(inside, np.clip(a, begin, end), end)
        return a, np.where(inside, np.clip(b, a, end), end)

    def _first_low(self, low: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The first place from `a` on, and before `b`, whose low bits are at least `low`; else `b`."""
        a, b = a.copy(), b.copy()
        open_ = np.flatnonzero(a < b)
        while len(open_):
            middle = (a[open_] + b[open_]) // 2
            less = self._low(middle) < low[open_]
            a[open_] = np.where(less, middle + 1, a[open_])
            b[open_] = np.where(less, b[open_], middle)
            open_ = open_[a[open_] < b[open_]]
        return a

    def successor(self, x: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The first place from `begin` on, and before `end`, whose value is at least x; `end` if there is none.

        The values between `begin` and `end` must increase.
        """
        return self._first_low(x & _bits(self.width), *self._run(x, begin, end))

    def find(self, x: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of x from `begin` on, and before `end`, where values must increase; -1 if it is not there."""
        low = x & _bits(self.width)
        a, b = self._run(x, begin, end)
        place = self._first_low(low, a, b)
        at = np.flatnonzero(place < b)
        at = at[self._low(place[at]) == low[at]]
        out = np.full(len(x), -1)
        out[at] = place[at]
        return out
