"""The source audit equals a plain count over small corpora."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gleaner.llm import perfect_hash, source_audit
from gleaner.llm.perfect_hash import PerfectHash, hashes

SCHEMA = "lang string, source string, text string, n int, shard string, value double"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {a: a + 32 for a in range(65, 91)}


def brute(rows, least, top):
    documents, counts, out = Counter(), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c, *_ in rows):
        terms = TERM.findall(text.translate(LOWER))
        documents.update((lang, t) for t in set(terms))
        counts[lang, source].update(terms)
    for lang in {lang for lang, _ in counts}:
        kept = [t for (own, t), n in documents.items() if own == lang and n >= least]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        own = {s: c for (x, s), c in counts.items() if x == lang}
        whole = shares(sum(own.values(), Counter()))
        for source, count in own.items():
            p = shares(count)
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), s) for s, q in ((s, shares(c)) for s, c in own.items() if s != source)]
            terms = [(whole[t] - p[t], t) for t in kept if count[t] and p[t] > whole[t]]
            for part, found in ("pair", sorted(pairs, key=order)), ("term", sorted(terms, key=order)[:top]):
                out |= {(lang, source, part, item, -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def order(row):
    return row[0], row[1].encode()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [a + b for a in ("Ab", "é", "ſ", "KK", "zz", "ß", "语", "o") for b in ("", "x", "Q", "😀", "é")]
    made = [
        (rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None, "é"]), " 1,".join(rng.choices(words, range(len(words)), k=rng.randint(0, 30))))
        for _ in range(250)
    ]
    made += [("en", "a", "ab abx " * 40_000), ("en", "b", None), ("en", "only numbers", "1 2 3"), ("xx", "few", "rare"), ("xx", "other", "rare")]
    made += [made[0]] * 3
    return [(*r, 1, "clash", 0.5) for r in made]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counts(spark, rows, monkeypatch, small):
    if small:  # many shards, portions, slices, blocks and early emission
        for name, value in {"SHARD_TERMS": 5, "BROADCAST_BYTES": 60, "DENSE_BYTES": 100, "BLOCK_TERMS": 2, "BLOCK_SHARES": 8, "SLICE_BYTES": 500}.items():
            monkeypatch.setattr(source_audit, name, value)
    got = source_audit.audit(spark.createDataFrame(rows, SCHEMA), least=6, top=7).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute(rows, 6, 7)


def test_empty_table(spark):
    assert source_audit.audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_perfect_hash_is_minimal_and_exact():
    keys = pa.array([f"k{i}".encode() for i in range(5000)])
    others = pa.array([f"x{i}".encode() for i in range(5000)])
    table = PerfectHash.of(keys)
    assert sorted(table.numbers(keys, hashes(keys))) == list(range(5000))
    assert set(table.numbers(others, hashes(others))) == {-1}


def test_keys_with_equal_hashes(monkeypatch):
    monkeypatch.setattr(perfect_hash, "hashes", lambda keys: np.array([len(k) for k in keys.to_pylist()], np.uint64))
    keys = pa.array([b"aa", b"bb", b"c", b"dd"])
    table = PerfectHash.of(keys)
    found = table.numbers(pa.array([b"aa", b"bb", b"c", b"dd", b"ee", b"f"]), np.array([2, 2, 1, 2, 2, 1], np.uint64)).tolist()
    assert sorted(found[:4]) == [0, 1, 2, 3]
    assert found[4:] == [-1, -1]
