"""Words of UTF-8 text as arrays: boundaries and 64-bit fingerprints of whole Arrow columns.

Texts are read as bytes, so the word classes here are sets of byte values;
every byte of a character above U+007F counts as a word character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled together; keeps the working arrays in the processor's cache.
CHUNK_BYTES = 1 << 19

# Word characters: anything but the space and U+0009 to U+000D.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Word characters: ASCII letters and digits, and everything above U+007F.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# ASCII capitals to small letters, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows that hold about ``size`` bytes each (a longer row stands alone)."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, end
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each row (rows + 1 values)."""
    inside = word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for one piece of text."""
    with np.errstate(over="ignore"):
        up = np.full(CHUNK_BYTES + 1, _BASE, np.uint64)
        down = np.full(CHUNK_BYTES + 1, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        return np.cumprod(up), np.cumprod(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def _long_word(data: np.ndarray) -> np.uint64:
    """The polynomial sum of one word of any length, piece by piece."""
    up, total = _powers()[0], 0
    for at in range(0, len(data), CHUNK_BYTES):
        piece = _BYTE_VALUES[data[at : at + CHUNK_BYTES]]
        total += int((piece * up[: len(piece)]).sum()) * pow(_BASE, at, 2**64)
    return np.uint64(total % 2**64)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word's bytes, from a running polynomial sum over the text.

    A long text is read in pieces of whole words, so that the working arrays
    don't grow with it.
    """
    up, down = _powers()
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(ends, begin + CHUNK_BYTES, side="right"))
        if last == first:
            out[first] = _long_word(data[begin : ends[first]])
            first += 1
            continue
        piece = data[begin : ends[last - 1]]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * up[: len(piece)], out=total[1:])
        at = starts[first:last] - begin
        out[first:last] = (total[ends[first:last] - begin] - total[at]) * down[at]
        first = last
    return mix(out + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, row_starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``length`` words within each row, and the runs before each row.

    A row with fewer words, but at least one, has its whole sequence as its only run.
    """
    counts = np.diff(row_starts)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    size = np.minimum(counts, length)
    out = np.empty(bounds[-1], np.uint64)
    for first in range(0, len(out), CHUNK_BYTES):
        runs_here = np.arange(first, min(first + CHUNK_BYTES, len(out)))
        row = np.searchsorted(bounds, runs_here, side="right") - 1
        at, words_here = runs_here - bounds[row] + row_starts[row], size[row]
        hashes = words_here.astype(np.uint64)
        for k in range(length):
            word = words[np.minimum(at + k, len(words) - 1)]
            hashes = mix(hashes * np.uint64(_BASE) + np.where(k < words_here, word, np.uint64(0)))
        out[runs_here] = hashes
    return out, bounds


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of every ``length`` consecutive words, whatever row they are in."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    up, down = _powers()
    out = np.empty(len(words) - length + 1, np.uint64)
    step = CHUNK_BYTES - length
    for first in range(0, len(out), step):
        piece = words[first : first + step + length - 1]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece * up[: len(piece)])])
        out[first : first + step] = (total[length:] - total[:-length]) * down[: len(piece) - length + 1]
    return mix(out)
