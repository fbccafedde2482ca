"""Words of whole texts as 64-bit hashes, found with array operations on UTF-8 bytes.

A set of word bytes says what a word is: the longest runs of those bytes.  A-Z count as
a-z.  Texts of any length are worked through in slices that end between words, so memory
follows the number of words, not eight bytes for every byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32

#: Anything but a space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    ALPHANUMERIC[_low:_high] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close ones no longer resemble each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(_FOLD + np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return up(_BASE), up(pow(_BASE, -1, 1 << 64))


def _slices(data: np.ndarray, word_bytes: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(data):
        end = min(start + SLICE, len(data))
        while end < len(data) and word_bytes[data[end - 1]]:
            gaps = np.flatnonzero(~word_bytes[data[end : end + SLICE]])
            end = end + int(gaps[0]) + 1 if len(gaps) else min(end + SLICE, len(data))
        yield start, end
        start = end


def words(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, byte after the last, and hash of every word in UTF-8 ``data``."""
    found = []
    for start, end in _slices(data, word_bytes):
        part = data[start:end]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = word_bytes[part]
        edges = np.flatnonzero(np.diff(inside))
        first, after = edges[::2], edges[1::2]
        up, down = _powers(1 << max(20, int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[: len(part)], out=sums[1:])
        found.append((first + start, after + start, mix((sums[after] - sums[first]) * down[first])))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def word_hashes(phrase: str, word_bytes: np.ndarray) -> np.ndarray:
    return words(np.frombuffer(phrase.encode(), np.uint8), word_bytes)[2]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole sequence if it is shorter."""
    size = min(size, len(hashes)) or 1
    last = len(hashes) - size + 1
    out = np.zeros(max(last, 0), np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + last]
    return mix(out)


def text_groups(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with about ``SLICE`` bytes of text each (a longer text stands
    alone), the joined UTF-8 texts with a line feed after each, and each text's start;
    one more start ends the last text.  Null texts count as empty."""
    for batch in batches:
        column = batch.column(text).cast(pa.large_string()).fill_null("")
        sizes = np.diff(np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1])
        row = 0
        while row < batch.num_rows:
            total, end = int(sizes[row]), row + 1
            while end < batch.num_rows and total + sizes[end] <= SLICE:
                total, end = total + int(sizes[end]), end + 1
            joined = "\n".join(column[row:end].to_pylist()) + "\n"
            starts = np.concatenate(([0], np.cumsum(sizes[row:end] + 1)))
            yield batch.slice(row, end - row), np.frombuffer(joined.encode(), np.uint8), starts
            row = end
