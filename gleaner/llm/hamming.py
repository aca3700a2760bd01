"""Finding 64-bit fingerprints that differ in few bits among rows that share a key."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def hex64(value: Column) -> Column:
    """16 lowercase hexadecimal digits of a 64-bit number."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def whole_keys(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[list[np.ndarray]]:
    """Batches of rows sorted by their first column, cut only where its value changes."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        new = [batch.column(c).to_numpy(zero_copy_only=False) for c in columns]
        if not len(new[0]):
            continue
        cut = int(np.searchsorted(new[0], new[0][-1]))
        if cut or (held and held[-1][0][-1] != new[0][-1]):
            held.append([x[:cut] for x in new])
            yield [np.concatenate(x) for x in zip(*held, strict=True)]
            held = []
        held.append([x[cut:] for x in new])
    if held:
        yield [np.concatenate(x) for x in zip(*held, strict=True)]


def pairs_within(key: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs with one key and at most ``radius`` differing bits.

    Compares each row with the next, the one after it and so on, for all keys
    at once, so that memory grows with the rows and not with the pairs.
    """
    left, step, prints = np.arange(len(key)), 0, prints.view(np.uint64)
    while len(left):
        step += 1
        left = left[left + step < len(key)]
        left = left[key[left] == key[left + step]]
        close = np.bitwise_count(prints[left] ^ prints[left + step]) <= radius
        yield left[close], left[close] + step


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of ``a[i]`` and ``b[i]`` in the parent array ``root``, for all i."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def spanning_links(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that connect what all close pairs of a key would connect.

    Takes rows ``key, fingerprint`` sorted by key; returns ``a, b`` with at
    most one row per fingerprint and batch, never all pairs of a group.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, prints in whole_keys(batches, ["key", "fingerprint"]):
            shared = np.zeros(len(key), bool)
            same = key[1:] == key[:-1]
            shared[1:] |= same
            shared[:-1] |= same
            key, prints = key[shared], prints[shared]
            distinct, node = np.unique(prints, return_inverse=True)
            root = np.arange(len(distinct))
            for i, j in pairs_within(key, prints, radius):
                a, b = node[i], node[j]
                new = root[a] != root[b]
                merge(root, a[new], b[new])
            hung = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(distinct[hung]), pa.array(distinct[root[hung]])], ["a", "b"])

    return link
