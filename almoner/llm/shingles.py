"""Word shingles of many texts at once, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
FACTOR = 0x9E3779B97F4A7C13
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# One odd random number per byte value; capital letters count as small ones.
BYTE_VALUES = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP, DOWN = _powers(FACTOR, BLOCK), _powers(pow(FACTOR, -1, 1 << 64), BLOCK)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in ``data``, bytes that end in white space.

    A word's hash is a difference of prefix sums of byte values times powers of
    one factor, divided by the power at its start, so no word is handled singly.
    """
    starts, hashes, lo = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while lo < len(data):
        hi = min(lo + BLOCK, len(data))
        blank = np.flatnonzero(SPACE[data[lo:hi]])
        if len(blank):
            hi = lo + int(blank[-1]) + 1
        else:
            while not SPACE[data[hi - 1]]:
                hi += 1
        part = data[lo:hi]
        up, down = UP, DOWN
        if len(part) > BLOCK:
            up, down = _powers(FACTOR, len(part)), _powers(pow(FACTOR, -1, 1 << 64), len(part))
        edges = np.flatnonzero(np.diff(SPACE[part], prepend=True))
        first, end = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * up[: len(part)], out=sums[1:])
        starts.append(first + lo)
        hashes.append(_mix((sums[end] - sums[first]) * down[first]))
        lo = hi
    return np.concatenate(starts), np.concatenate(hashes)


def _join_words(words: np.ndarray, k: int) -> np.ndarray:
    out = np.full(max(len(words) - k + 1, 0), k, np.uint64)
    for i in range(k):
        out = out * np.uint64(FACTOR) + words[i : i + len(out)]
    return _mix(out)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its shingles of ``words`` words.

    Words are runs of bytes other than ASCII white space, without regard to
    ASCII case.  A text of fewer words is one shingle; one without words, or a
    null one, has none.
    """
    if not len(texts):
        return []
    binary = pa.large_binary()
    ended = pc.binary_join_element_wise(texts.cast(binary).fill_null(b""), pa.scalar(b"", binary), pa.scalar(b"\n", binary))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    starts, hashes = word_hashes(np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0] : offsets[-1]])
    bounds = np.searchsorted(starts, offsets - offsets[0])
    joined = _join_words(hashes, words)
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        own = joined[lo : hi - words + 1] if hi - lo >= words else _join_words(hashes[lo:hi], int(hi - lo))[: hi - lo]
        own = np.sort(own)
        out.append(own[np.diff(own, prepend=~own[:1]) != 0] if len(own) else own)
    return out
