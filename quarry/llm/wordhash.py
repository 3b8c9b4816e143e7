"""Hashes of words and word sequences over whole batches of texts, with numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 20
_GAP = re.compile(rb"[\x20\x09-\x0D]")
_IS_GAP = np.zeros(256, bool)
_IS_GAP[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = np.random.default_rng(20240).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15 | 3


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def powers(x: np.uint64) -> np.ndarray:
                out = np.full(2 * n, x)
                out[0] = 1
                return np.cumprod(out, dtype=np.uint64)

            self.up, self.down = powers(self.base), powers(self.inverse)
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(BASE), _Powers(0xD1342543DE82EF95)


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Polynomial hash of values[start:end] for every pair of starts and ends."""
    up, down = powers.to(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of ``data``. Long data are cut at gaps, so memory stays bounded."""
    hashes, firsts, begin = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while begin < len(data):
        cut = _GAP.search(data, begin + GROUP_BYTES)
        end = cut.start() if cut else len(data)
        piece = np.frombuffer(data, np.uint8, end - begin, begin)
        word = np.zeros(len(piece) + 2, bool)
        word[1:-1] = ~_IS_GAP[piece]
        edges = np.flatnonzero(word[1:] != word[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes.append(_spans(_BYTE_VALUE[piece], starts, ends, _BYTES))
        firsts.append(starts + begin)
        begin = end
    return np.concatenate(hashes), np.concatenate(firsts)


def hashed_texts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of all texts, a group of a few MB at a time.

    Yields (row of the group's first text, word offsets, hashes): the words of
    text k of the group are ``hashes[offsets[k]:offsets[k + 1]]``. Nulls have none.
    """
    binary = texts.cast(pa.binary())
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(binary), 0), np.int64)
    first = 0
    while first < len(sizes):
        last = first + 1 + int(np.searchsorted(np.cumsum(sizes[first + 1:]), GROUP_BYTES - sizes[first]))
        group = [x or b"" for x in binary[first:last].to_pylist()]
        hashes, at = hash_words(b"\n".join(group))
        begins = np.concatenate([[0], np.cumsum([len(x) + 1 for x in group])])
        yield first, np.searchsorted(at, begins), hashes
        first = min(last, len(sizes))


def grams(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and their first words' positions; runs never cross texts."""
    starts = np.arange(max(0, len(hashes) - width + 1))
    end_of_text = np.repeat(offsets[1:], np.diff(offsets))
    starts = starts[starts + width <= end_of_text[:len(starts)]]
    return _spans(hashes, starts, starts + width, _WORDS), starts
