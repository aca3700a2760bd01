"""A minimal perfect hash: n keys to the numbers 0 to n - 1, with no gaps.

Keys go through levels of bit arrays. On each level a key that is alone at its
place sets the bit there and is done; the others go on to the next level. A
key's number is how many bits are set before its own. Any other string may land
on a set bit too, so the keys are stored in the order of their numbers and
compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gleaner.llm.words import U64, mix

#: Bits per key on a level.
ROOM = 2

#: Keys left after so many levels (with equal hashes, that is) are looked up by value.
LEVELS = 64

STEP = 0x9E3779B97F4A7C15


def hashes(keys: pa.Array) -> np.ndarray:
    """The XXH64 of each key, with the seed that Spark's xxhash64 has."""
    return np.fromiter((xxhash.xxh64_intdigest(k, 42) for k in keys.to_pylist()), U64, len(keys))


def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys + U64(level * STEP % 2**64)) % U64(size)


@dataclass
class PerfectHash:
    """``levels`` has the number of bits and the packed bits of each; ``equal`` keys come last."""

    levels: list[tuple[int, bytes]]
    keys: pa.Array
    equal: int

    @staticmethod
    def of(keys: pa.Array) -> PerfectHash:
        """A hash for a binary array of different strings."""
        found, rest, done, levels = hashes(keys), np.arange(len(keys)), [], []
        while len(rest) and len(levels) < LEVELS:
            size = ROOM * len(rest)
            at = places(found[rest], len(levels), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            single = alone[at]
            done.append(rest[single][np.argsort(at[single])])
            levels.append((size, np.packbits(alone).tobytes()))
            rest = rest[~single]
        order = pa.array(np.concatenate([*done, rest]).astype(np.int64))
        return PerfectHash(levels, keys.take(order), len(rest))

    @cached_property
    def ranks(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each level's bits, and the number of every set one."""
        out, before = [], 0
        for size, packed in self.levels:
            bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=size).astype(bool)
            out.append((bits, before + np.cumsum(bits, dtype=np.int32) - 1))
            before += int(bits.sum())
        return out

    def numbers(self, strings: pa.Array, found: np.ndarray) -> np.ndarray:
        """The number of each string, -1 for those that are no key. ``found`` are their hashes."""
        out, rest = np.full(len(strings), -1), np.arange(len(strings))
        for level, (bits, rank) in enumerate(self.ranks):
            at = places(found[rest], level, len(bits))
            hit = bits[at]
            out[rest[hit]] = rank[at[hit]]
            rest = rest[~hit]
        if self.equal and len(rest):
            first = len(self.keys) - self.equal
            at = pc.index_in(strings.take(pa.array(rest)), self.keys.slice(first)).fill_null(-1 - first)
            out[rest] = first + at.to_numpy()
        candidates = np.flatnonzero(out >= 0)
        same = pc.equal(self.keys.take(pa.array(out[candidates])), strings.take(pa.array(candidates)))
        out[candidates[~same.to_numpy(zero_copy_only=False)]] = -1
        return out
