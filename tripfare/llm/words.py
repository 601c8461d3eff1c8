"""Vectorised words of text columns: positions, 64-bit hashes and n-gram hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return (``[^\\x20\\x09-\\x0D]+``). These separators
are single bytes in UTF-8, so whole Arrow batches are split and hashed on
their raw bytes without making a Python string for each word.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: One fixed random number for each byte value.
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
#: Powers of the odd step are built for blocks of this many bytes.
_BLOCK = 1 << 16

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those from ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False, mapping: np.ndarray | None = None) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z first, ``mapping`` any byte into another."""
    data, bounds = text_bytes(column)
    if lower:
        data = LOWER[data]
    if mapping is not None:
        data = mapping[data]
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    # A text ends its last word even when the next text starts without a separator.
    change = inside[1:] != inside[:-1]
    joints = bounds[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]] if len(joints) else joints
    edges = np.flatnonzero(change)
    if len(joints):
        joints = np.unique(joints)
        edges = np.sort(np.concatenate([edges, joints, joints]))
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_FORWARD = _powers(_STEP, _BLOCK)
_INVERSE = _powers(np.uint64(pow(int(_STEP), -1, 2**64)), _BLOCK)
_JUMP = pow(int(_STEP), _BLOCK, 2**64)
_JUMP_BACK = pow(_JUMP, -1, 2**64)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes; the same in every batch."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    codes = _BYTE_CODES[words.data]
    blocks = -(-len(codes) // _BLOCK)
    jumps = _powers(np.uint64(_JUMP), max(blocks, 1) + 1)
    backs = _powers(np.uint64(_JUMP_BACK), max(blocks, 1) + 1)
    for b in range(blocks):
        part = codes[b * _BLOCK : (b + 1) * _BLOCK]
        part *= _FORWARD[: len(part)]
        part *= jumps[b]
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes, out=total[1:])
    value = total[words.ends] - total[words.starts]
    value *= _INVERSE[words.starts % _BLOCK] * backs[words.starts // _BLOCK]
    return mix(value + (words.ends - words.starts).astype(np.uint64) * _ODD)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive word hashes from each position on.

    The result is ``size - 1`` shorter than the input; runs that cross from
    one text into the next must be left out by the caller.
    """
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    count = len(hashes) - size + 1
    total, done, power, width = None, 0, hashes, 1
    while True:
        if size & width:
            part = power[done : done + count]
            total = part.copy() if total is None else mix(total * _ODD + part)
            done += width
        width *= 2
        if width > size:
            return mix(total + np.uint64(size))
        power = mix(power[: len(power) - width // 2] * _STEP + power[width // 2 :])


def return_memory() -> None:
    """Give memory that this process has freed back to the system, for the next step's workers."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def text_slices(batches, column: str, limit: int = 2 << 20):
    """Cut Arrow record batches into runs of rows with about ``limit`` text bytes.

    A run has one row at least, so a longer text makes a run of its own.  It
    keeps the memory of the vectorised steps small and in cache.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            done = ends[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(begin, stop - begin)
            begin = stop
        del batch, texts
    return_memory()
