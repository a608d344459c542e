"""Words of many texts at once, as numpy arrays.

Arrow hands a task its texts as one buffer of UTF-8 bytes with offsets. The
functions here find and hash the words of such a buffer with array operations, so
that a task spends nanoseconds a byte and no Python object exists for a word.
Blocks are bounded in bytes (one text may exceed the bound, as it is never cut).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
FOLD = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Block:
    """Texts ``first`` to ``first + len(offsets) - 1`` of a batch and their bytes."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


@dataclass
class Words:
    """The words of a block: byte range, hash, and per text the index of its first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Consecutive texts of a string column in blocks of about ``limit`` bytes; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first : last + 1]
        yield Block(first, own - own[0], data[own[0] : own[-1]])
        first = last


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for 2**bits positions."""
    up, down = np.ones(1 << bits, dtype=np.uint64), np.ones(1 << bits, dtype=np.uint64)
    up[1:], down[1:] = BASE, INVERSE
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * FOLD
    h = (h ^ (h >> np.uint64(29))) * BASE
    return h ^ (h >> np.uint64(32))


def running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums from which ``range_hash`` gets the hash of any byte range."""
    up, down = _powers(max(18, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums, down


def range_hash(running: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end), equal for equal bytes."""
    sums, down = running
    return mixed((sums[end] - sums[start]) * down[start])


def find_words(block: Block, lower: bool = True, breaks: np.ndarray = IS_SPACE) -> Words:
    """Runs of bytes outside ``breaks``: space, tab, line feed, vertical tab, form feed and return.

    With ``lower``, A to Z are hashed as a to z. A word never crosses two texts.
    """
    data = LOWER[block.data] if lower else block.data
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~breaks[data]
    opens, closes = inside.copy(), np.zeros(len(data) + 1, dtype=bool)
    opens[1:] &= ~inside[:-1]
    closes[1:] = inside[:-1] & ~inside[1:]
    cuts = block.offsets[1:-1]
    opens[cuts] = inside[cuts]
    cuts = cuts[cuts > 0]
    closes[cuts] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(start, end, range_hash(running_hash(data), start, end), np.searchsorted(start, block.offsets))


def word_runs(words: Words, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each word on; runs past the last word of the block are missing."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words.hash[:n].copy()
    for k in range(1, size):
        out *= FOLD
        out += words.hash[k : k + n]
    return mixed(out)


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """Per text of the block, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words = find_words(block)
    runs = word_runs(words, size)
    for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if hi - lo >= size:
            own = np.sort(runs[lo : hi - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif hi > lo:
            short = Words(words.start[lo:hi], words.end[lo:hi], words.hash[lo:hi], words.bounds)
            yield word_runs(short, hi - lo) ^ np.uint64(hi - lo)
        else:
            yield np.zeros(0, dtype=np.uint64)
