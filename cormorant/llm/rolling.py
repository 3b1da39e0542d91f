"""Vectorised hashing of text held in Arrow buffers.

A polynomial hash over running sums gives the hash of any byte range in constant time,
so words, shingles and fixed-length windows of a whole batch are hashed without a Python
loop over characters. Ranges are hashed modulo 2**64 over randomly mapped bytes and then
mixed; equal byte ranges always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

#: Text processed at once, in bytes; one longer text is processed alone.
BLOCK_BYTES = 1 << 19
#: Bytes in a piece, as many as fill one 64-bit number.
GRAM = 8

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of bounded size.

    Yields (first row, end row, UTF-8 bytes, row offsets into those bytes). Null rows are
    empty texts.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


@cache
def _byte_codes(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the seed's odd base and of its inverse, modulo 2**64."""
    known = _POWERS.get(seed)
    if known is None or len(known[0]) < n:
        base = int(np.random.default_rng(seed + 1).integers(2**62, 2**63)) | 5
        size = 1 << max(20, int(n - 1).bit_length())
        tables = []
        for step in (base, pow(base, -1, 2**64)):
            table = np.full(size, step, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        known = _POWERS[seed] = (tables[0], tables[1])
    return known[0][:n], known[1][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RangeHash:
    """Hashes of byte ranges of one block.

    Ranges of GRAM bytes or more are hashed by their overlapping pieces of GRAM bytes, each mixed before the sum. A plain
    sum over bytes modulo 2**64 would give the same hash to some regular strings, such as long ones in the Thue-Morse
    order and their complements.
    """

    def __init__(self, data: np.ndarray, seed: int = 11) -> None:
        self._data, self._seed = data, seed
        self._forward, self._back = _powers(seed, len(data) + 1)

    def _running(self, codes: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * self._forward[: len(codes)], out=sums[1:])
        return sums

    @cached_property
    def _byte_sums(self) -> np.ndarray:
        return self._running(_byte_codes(self._seed)[self._data])

    @cached_property
    def _gram_sums(self) -> np.ndarray:
        n = max(len(self._data) - GRAM + 1, 0)
        grams = np.zeros(n, dtype=np.uint64)
        for first in range(min(GRAM, n)):
            count = (len(self._data) - first) // GRAM
            grams[first::GRAM] = np.frombuffer(self._data[first : first + count * GRAM].tobytes(), dtype="<u8")
        return self._running(mix(grams + _byte_codes(self._seed)[0]))

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mixed hash of data[start:end] for each pair."""
        long = ends - starts >= GRAM
        sums = np.zeros(len(starts), dtype=np.uint64)
        if not long.all():
            sums[~long] = self._byte_sums[ends[~long]] - self._byte_sums[starts[~long]]
        if long.any():
            sums[long] = self._gram_sums[ends[long] - GRAM + 1] - self._gram_sums[starts[long]]
        return mix(sums * self._back[starts])

    def windows(self, size: int) -> np.ndarray:
        """Mixed hash of every range of ``size`` bytes, by start."""
        n = len(self._data) + 1 - size
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        sums, width = (self._gram_sums, size - GRAM + 1) if size >= GRAM else (self._byte_sums, size)
        return mix((sums[width : width + n] - sums[:n]) * self._back[:n])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z, leave every other byte."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the words: maximal runs without ASCII white space, within one row."""
    inside = ~_WHITE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    opens[firsts] = inside[firsts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    closes[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1
