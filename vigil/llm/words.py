"""Words and hashes of whole text batches, computed with numpy inside Spark tasks.

A word is a run of bytes other than space and the control characters tab to
carriage return. Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {_STEP: np.ones(1, np.uint64), pow(_STEP, -1, 2**64): np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(1 << 16, 1 << n.bit_length()), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


class Runs:
    """Hashes of any run of consecutive values in constant time each."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_STEP, len(values)), dtype=np.uint64, out=self.sums[1:])

    def hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of values[begin:end] for each pair; equal runs hash alike wherever they stand."""
        back = _power(pow(_STEP, -1, 2**64), len(self.sums))[begin]
        return mix((self.sums[end] - self.sums[begin]) * back + (end - begin).astype(np.uint64))


class Words:
    """Words of several texts: byte bounds, hashes, and the first word of each text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        self.data = data
        solid = ~BLANK[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        before = np.concatenate(([False], solid))
        after = np.concatenate((solid, [False]))
        self.begin = np.flatnonzero(after & (~before | cut))
        self.end = np.flatnonzero(before & (~after | cut))
        self.codes = Runs(_BYTE_CODES[LOWER[data] if lower else data]).hash(self.begin, self.end)
        self.first = np.searchsorted(self.begin, bounds)

    def last(self) -> np.ndarray:
        """For each word, the position after the last word of its text."""
        return np.repeat(self.first[1:], np.diff(self.first))


def batches(texts: pa.Array, most_bytes: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into row ranges of about ``most_bytes``; a longer text comes alone and whole.

    Yields first row, row after the last, the bytes, and the bounds of the texts in them. Null counts as empty.
    Only one range at a time is converted, so a large batch takes little more memory than it has.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] - sizes[row] + most_bytes, "right")))
        part = texts.slice(row, end - row).cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset: part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        yield row, end, data[bounds[0]: bounds[-1]], bounds - bounds[0]
        row = end
