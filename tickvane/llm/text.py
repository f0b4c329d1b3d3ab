"""Words and fingerprints of whole texts, computed on Arrow buffers with NumPy.

A word is a maximal run of bytes other than space and ``\\x09``-``\\x0d``. Equal words,
and equal sequences of words, have equal 64-bit fingerprints in every task; different
ones differ except with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
#: Longest word that is read in pieces of eight bytes.
_SHORT = 64
#: Masks that keep the first 0 to 8 bytes of a little-endian piece.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base & _MASK, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = SLICE_BYTES + 1
    while size < n + 1:
        size *= 2
    return _powers(size)


class ByteHashes:
    """Fingerprints of any byte range of ``data``: ``hashes(starts, ends)``."""

    def __init__(self, data: np.ndarray):
        self.power, self.inverse = _powers_for(len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(np.take(_BYTE_CODES, data) * self.power[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        """Fingerprints of every range of ``length`` bytes, by the place of the first."""
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


@dataclass
class Texts:
    """A slice of rows with the bytes of their texts end to end."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray  # row i has the bytes offsets[i] to offsets[i + 1]

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[Texts]:
    """Cuts Arrow batches into slices of about SLICE_BYTES of text; a null text is empty."""
    for batch in batches:
        text = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        _, offsets, data = text.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        at = 0
        while at < len(text):
            end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, at + 1), len(text))
            own = offsets[at : end + 1]
            yield Texts(batch.slice(at, end - at), data[own[0] : own[-1]], own - own[0])
            at = end


@dataclass
class Words:
    """Words of a slice: byte ranges, fingerprints, and the first word of each row."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray  # row i has the words offsets[i] to offsets[i + 1]


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    pieces = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # eight bytes from each place
    sizes = ends - starts
    hashes = mix((pieces[starts] & _FIRST[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * np.uint64(_BASE))
    for done in range(8, _SHORT, 8):
        more = np.flatnonzero((sizes > done) & (sizes <= _SHORT))
        if not len(more):
            break
        piece = pieces[starts[more] + done] & _FIRST[np.minimum(sizes[more] - done, 8)]
        hashes[more] = mix(hashes[more] ^ piece)
    long = np.flatnonzero(sizes > _SHORT)
    if len(long):
        hashes[long] = ByteHashes(data)(starts[long], ends[long])
    return hashes


def words(texts: Texts, lower: bool = False) -> Words:
    """Words of every row; ``lower`` compares A-Z as a-z."""
    data = texts.data
    if lower:
        data = data + ((data - np.uint8(65) < 26) * np.uint8(32))
    inside = (data != 0x20) & (data - np.uint8(9) > 4)
    filled = texts.offsets[:-1] < texts.offsets[1:]
    first, last = texts.offsets[:-1][filled], texts.offsets[1:][filled] - 1
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[first] = inside[first]
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, _word_hashes(data, starts, ends), np.searchsorted(starts, texts.offsets))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every ``length`` consecutive values, by the place of the first."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)


def whole_windows(offsets: np.ndarray, length: int) -> np.ndarray:
    """True where ``length`` consecutive items from a place lie in one row."""
    n = int(offsets[-1]) - length + 1
    ok = np.ones(max(n, 0), dtype=bool)
    if n > 0:
        crossing = (offsets[1:-1, None] - np.arange(1, length)[None, :]).ravel()
        ok[crossing[(crossing >= 0) & (crossing < n)]] = False
    return ok


def lists(values: np.ndarray, counts: np.ndarray, type_: pa.DataType) -> pa.Array:
    """An Arrow list column of consecutive runs of ``values``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=type_))


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """True for each of ``n`` places that lies in one of the ranges."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0
