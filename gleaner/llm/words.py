"""Word hashes of whole Arrow columns of text, without a Python loop per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

U64 = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, U64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


BYTE_CODES = np.where(SPACE, U64(0), mix(np.arange(1, 257, dtype=U64)))
BASE = 0x9E3779B97F4A7C15
SHORT_POWERS = powers(BASE, 64)


class Words(NamedTuple):
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text(self, i: int, j: int) -> bytes:
        """The bytes from word ``i`` up to and without word ``j``, as written."""
        return self.data[self.start[i] : self.end[j - 1]].tobytes()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column in a row, and where each text begins (nulls are empty)."""
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text is a range of its own."""
    _, at = text_bytes(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
        yield i, j
        i = j


def split_words(texts: pa.Array) -> Words:
    data, at = text_bytes(texts)
    blank = SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.ones(len(data), bool)
    before[1:] = blank[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = blank[1:]
    start = np.flatnonzero(~blank & (before | edge[:-1]))
    end = np.flatnonzero(~blank & (after | edge[1:])) + 1
    if not len(start):
        return Words(data, start, end, np.zeros(0, U64), np.zeros(len(at), np.int64))
    within = np.arange(start[0], len(data)) - np.repeat(start, np.diff(start, append=len(data)))
    within[blank[start[0] :]] = 0
    longest = int((end - start).max())
    power = SHORT_POWERS if longest <= len(SHORT_POWERS) else powers(BASE, longest)
    hashes = np.add.reduceat(BYTE_CODES[data[start[0] :]] * power[within], start - start[0])
    return Words(data, start, end, mix(hashes), np.searchsorted(start, at))


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Column sums of ``values`` (a row per word) for each text."""
    out = np.zeros((len(first) - 1, values.shape[1]), values.dtype)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[full], axis=0)
    return out


def vote(hashes: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SimHash: a bit is 1 where the weights of hashes with that bit outweigh the others."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    signed = (bits.astype(np.int32) * 2 - 1) * weights.astype(np.int32)[:, None]
    return np.packbits(sum_by_text(signed, first) > 0, axis=1).view(">u8").ravel().astype(U64)
