"""Words of many texts at once: numpy over the UTF-8 bytes of an Arrow column.

A word is a run of characters other than the space and U+0009 to U+000D. Words and runs of words are
told apart by 64-bit hashes, computed from prefix sums so that no Python loop touches a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xC2B2AE3D27D4EB4F | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits of a hash."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_FOLDED_CODE = _BYTE_CODE.copy()
_FOLDED_CODE[65:91] = _BYTE_CODE[97:123]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int) -> None:
        self.base = base
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = 1 << int(n).bit_length()
            self.up, self.down = (self._series(b, size) for b in (self.base, pow(self.base, -1, 1 << 64)))
        return self.up, self.down

    @staticmethod
    def _series(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers = _word_powers) -> np.ndarray:
    """Hashes of codes[start:end], equal for equal runs wherever they stand."""
    up, down = powers.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class TextBlock:
    """Some consecutive texts: their bytes and words.

    first: row number of the first text. bounds: where each text begins in data, and the end.
    starts, ends: where each word begins and ends in data. words: where each text's words begin
    among all words, and the end. codes: a hash for each word.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    codes: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        """For each word, the position of its text in this block."""
        return np.repeat(np.arange(len(self)), np.diff(self.words))


def byte_blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text bounds) of consecutive texts of about size bytes; a longer text stands alone. Null is empty."""
    for row, chunk in _chunks(texts):
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", dtype=np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield row + at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
            at = to


def _chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    row = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if len(chunk):
            yield row, chunk.cast(pa.large_string()).fill_null("")
        row += len(chunk)


def text_blocks(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of a column with their words; fold_case: A-Z count as a-z."""
    for first, data, bounds in byte_blocks(texts, size):
        inside = ~_SPACE[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < len(data)]
        opens[heads] = inside[heads]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        tails = bounds[1:][bounds[1:] > 0] - 1
        closes[tails] = inside[tails]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        codes = run_hashes((_FOLDED_CODE if fold_case else _BYTE_CODE)[data], starts, ends, _byte_powers)
        yield TextBlock(first, data, bounds, starts, ends, np.searchsorted(starts, bounds), codes)
