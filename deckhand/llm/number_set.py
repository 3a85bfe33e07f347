"""A set of numbers in little space, each found by a look into one short bucket.

Numbers below 2**bits are mixed one to one, so that they spread evenly over the same
range. The high bits of a mixed number tell its bucket, and only the others are
stored: no number is ever taken for another one.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)
_INVERSE = tuple(pow(f, -1, 1 << 64) for f in _FACTORS)
BUCKET = 4  # numbers in a bucket, at most on average


def _mixed(x: np.ndarray, bits: int, factors: tuple[int, int]) -> np.ndarray:
    most = _U((1 << bits) - 1)
    x = x * _U(factors[0]) & most
    return (x ^ (x >> _U((bits + 1) // 2))) * _U(factors[1]) & most


def spread(x: np.ndarray, bits: int) -> np.ndarray:
    """Other numbers below 2**bits (1 to 64) for unsigned ones, one to one and evenly spread."""
    return _mixed(x, bits, _FACTORS)


def unspread(x: np.ndarray, bits: int) -> np.ndarray:
    """The numbers that `spread` was given."""
    return _mixed(x, bits, _INVERSE[::-1])


def encode(values: np.ndarray, bits: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The arrays of a `NumberSet` for distinct unsigned values below 2**bits, and the order in which it holds them."""
    mixed = spread(values, bits)
    order = np.argsort(mixed)
    mixed = mixed[order]
    own = bits - min(bits, max(1, (len(values) // BUCKET).bit_length()))
    begin = np.searchsorted(mixed >> _U(own), np.arange((1 << bits - own) + 1, dtype=_U))
    rest = (mixed & _U((1 << own) - 1)).astype(np.uint32 if own <= 32 else _U)
    return {"set_begin": begin.astype(np.uint32), "set_rest": rest, "set_bits": np.array([bits, own])}, order


class NumberSet:
    """Reads the arrays that `encode` made, wherever they lie."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.begin, self.rest = arrays["set_begin"], arrays["set_rest"]
        self.bits, self.own = map(int, arrays["set_bits"])
        self.size = len(self.rest)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, -1 for one that is not in the set."""
        out = np.full(len(values), -1)
        mixed = spread(values, self.bits)
        bucket = (mixed >> _U(self.own)).astype(np.int64)
        wanted = (mixed & _U((1 << self.own) - 1)).astype(self.rest.dtype)
        place, end = self.begin[bucket].astype(np.int64), self.begin[bucket + 1]
        at = np.flatnonzero(place < end)
        place, end, wanted = place[at], end[at], wanted[at]
        while len(at):
            there = self.rest[place]
            hit = there == wanted
            out[at[hit]] = place[hit]
            place += 1
            on = np.flatnonzero((there < wanted) & (place < end))
            at, place, end, wanted = at[on], place[on], end[on], wanted[on]
        return out
