"""Fingerprint values against a plain computation with Python's integers."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from gleaner.llm import fingerprints

WHOLE = (1 << 64) - 1


def mixed(x):
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ x >> 33) * factor & WHOLE
    return x ^ x >> 33


def fingerprint(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode())
    hashes = [mixed(sum(mixed(b + 1) * pow(0x9E3779B97F4A7C15, i, 1 << 64) for i, b in enumerate(w)) & WHOLE) for w in words]
    votes = [0] * 64
    for i, (word, own) in enumerate(zip(words, hashes, strict=True)):
        before = hashes[i - 1] if i else 0x5851F42D4C957F2D
        weight = min(64, len(word) + (len(words[i - 1]) if i else 0))
        term = mixed((own * 3 + before) & WHOLE)
        votes = [v + (weight if term >> bit & 1 else -weight) for bit, v in enumerate(votes)]
    return sum(1 << bit for bit, v in enumerate(votes) if v > 0)


def test_fingerprints_equal_a_plain_computation():
    rng = random.Random(9)
    texts = [None, "", " \n", "one", "é\x1c語 x", "w" * 300 + " a", "again again again"]
    texts += [" ".join("".join(rng.choices("abcé,", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    got = fingerprints.term_prints(pa.array([t and t.encode() for t in texts], pa.binary())).tolist()
    assert got == [fingerprint(t) for t in texts]
