"""SimHash near-dedup, fingerprints and vector search against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from gleaner.llm import fingerprints, simhash_dedup, top_k
from gleaner.llm.components import components
from gleaner.llm.simhash_dedup import close_links, fingerprint, near_duplicates

TEXT = "doc_id long, text string, source string"


def groups_of(ids, linked):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in ids}


def test_fingerprint_bits():
    words = "One two  THREE\tfour five".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert fingerprint(b"One two  THREE\tfour five") == want
    assert fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(b" \n") == 0
    assert fingerprint("ÄB c".encode()) == xxhash.xxh64_intdigest("Äb c".encode(), 42)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_join_all_close_fingerprints(spark, radius):
    rng = random.Random(radius)
    prints = {0}
    for _ in range(12):  # chains and stars around random centres
        x = rng.getrandbits(64)
        for _ in range(12):
            x ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, radius + 1)))
            prints.add(x)
    signed = {int(np.uint64(x).view(np.int64)): x for x in prints}
    df = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    got = {r.node: r.component for r in components(close_links(df, radius)).collect()}
    want = groups_of(sorted(signed), lambda a, b: (signed[a] ^ signed[b]).bit_count() <= radius)
    assert {i: got.get(i, i) for i in signed} == want


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long, "a"), (3, long + " end", "a"), (9, None, None), (8, "", "b"), (7, "other words here now", "b")]
    rows += [(7, "other words here now", "b"), (None, "alone", "c"), (2, "x", "c")]
    df = spark.createDataFrame(rows, TEXT)
    got = {(r.doc_id, r.component_id) for r in near_duplicates(df).collect()}
    assert got == {(5, 3), (3, 3), (9, 8), (8, 8), (7, 7), (None, None), (2, 2)}
    kept = simhash_dedup.keep_one_of_each(spark, df, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["2", "3", "7", "7", "8", "None"]
    assert near_duplicates(df.limit(0)).count() == 0


def test_edited_and_next_documents(spark):
    rng = random.Random(4)
    rows = [(i * 3, " ".join(rng.choices("äb cde fghi jklmn opqrst".split(), k=rng.randint(0, 60))), "s") for i in range(40)]
    rows[7] = (21, None, None)
    df = spark.createDataFrame(rows, TEXT)
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(df).collect()}
    own = {i: t or "" for i, t, _ in rows}
    for k, (i, _, _) in enumerate(rows):
        following, cut = own[rows[(k + 1) % 40][0]], len(own[i]) // 4
        assert got[i].edited == own[i][: len(own[i]) - cut] + following[:cut]
        assert (got[i].n_chars, got[i].next_fingerprint) == (len(own[i]), got[rows[(k + 1) % 40][0]].fingerprint)
    assert fingerprints.edited_fingerprints(df.limit(0)).count() == 0


def test_neighbour_counts(spark):
    rng = random.Random(1)
    prints = set()
    for _ in range(5):
        x = rng.getrandbits(64)
        prints |= {x} | {x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(20)}
    signed = {int(np.uint64(x).view(np.int64)): x for x in prints}
    df = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    got = {r.fingerprint: r.near_fingerprints for r in fingerprints.neighbour_counts(df, 3).collect()}
    want = {a: sum((x ^ y).bit_count() <= 3 for y in prints) - 1 for a, x in signed.items()}
    assert got == {a: n for a, n in want.items() if n}


def test_nearest_vectors_with_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.3, 8).round(1).tolist(), 1) for i in range(300)]
    rows += [(i, rows[0][1], 1) for i in range(300, 380)]  # one vector many times
    rows += [(400, None, 1), (420, [1.0, None], 1), (440, [float("nan")] * 8, 1), (460, [float("inf")] * 8, 1), (480, [1.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {}
    for r in top_k.nearest(df, df.filter("vec_id % 20 = 0"), 7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    good = {i: v + [0.0] * (8 - len(v)) for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    grid = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in good.items()}
    for q in (i for i in grid if i % 20 == 0):
        best = sorted((-int(grid[q] @ v), i) for i, v in grid.items() if i != q)[:7]
        assert got.pop(q) == {n: (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert not got
    assert top_k.nearest(df.limit(0), df.limit(0)).count() == 0
    one = df.filter("vec_id in (20, 21)")
    assert [(r.query_id, r.vec_id) for r in top_k.nearest(one, one.filter("vec_id = 20")).collect()] == [(20, 21)]


