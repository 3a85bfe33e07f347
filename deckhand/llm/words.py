"""Words of a text column as NumPy arrays, for tasks that hash every word of whole texts.

A word is a run of bytes other than the ASCII white space characters
(0x20, 0x09-0x0D), unless a caller names other breaks. Hashes treat A-Z like a-z and leave every other byte as
it is, so they equal the hashes of the lower-cased text without building it.
Work goes through blocks of about `BLOCK_BYTES`; a text is never cut, only a
text longer than that makes its block larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_PIECE = 1 << 20
# Bytes that end a word: white space, or anything but letters and digits (all non-ASCII bytes count as letters).
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64))
_LETTER[65:91] = _LETTER[97:123]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, _PIECE + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        if size > _PIECE + 1:
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; starts and ends must not decrease."""
    out = np.empty(len(start), np.uint64)
    lo = 0
    while lo < len(start):
        hi = max(lo + 1, int(np.searchsorted(end, start[lo] + _PIECE, "right")))
        base = start[lo]
        piece = data[base : end[hi - 1]]
        up, down = _powers_to(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_LETTER[piece] * up[: len(piece)], out=total[1:])
        s = start[lo:hi] - base
        out[lo:hi] = (total[end[lo:hi] - base] - total[s]) * down[s]
        lo = hi
    return mix(out)


class Block(NamedTuple):
    """Some neighbouring texts of a column: rows `row` up to `row + len(first) - 1`."""

    row: int
    data: np.ndarray  # the UTF-8 bytes of all texts, one after another
    edges: np.ndarray  # text i holds the bytes edges[i]:edges[i + 1]
    start: np.ndarray  # of each word, in bytes
    end: np.ndarray
    first: np.ndarray  # text i holds the words first[i]:first[i + 1]

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def word_blocks(texts: pa.Array, breaks: np.ndarray = SPACES, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The words of every text of a column, as `breaks` parts them; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    values = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + block_bytes, "right")) - 1)
        data, edges = values[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        solid = ~breaks[data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        cut = edges[(edges > 0) & (edges < len(data))]
        begins[cut], ends[cut - 1] = solid[cut], solid[cut - 1]
        start = np.flatnonzero(begins)
        yield Block(lo, data, edges, start, np.flatnonzero(ends) + 1, np.searchsorted(start, edges))
        lo = hi


def word_shingles(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash of the run of `words` words that begins at each word of one text.

    A text with fewer words gives one hash, that of all its words; a text
    without words gives none.
    """
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    n = len(hashes) - width + 1
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    total = hashes[:n] * factors[0]
    for k in range(1, width):
        total += hashes[k : k + n] * factors[k]
    return mix(total + np.uint64(width))
