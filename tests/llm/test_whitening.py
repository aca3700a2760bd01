"""Whitened vectors equal those of a plain numpy decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from gleaner.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "clash") for i, v in vectors], SCHEMA)


def grid(vectors):
    return np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000


@pytest.mark.parametrize("task_entries", [whitening.TASK_ENTRIES, 50])
def test_equals_numpy(spark, monkeypatch, task_entries):
    monkeypatch.setattr(whitening, "TASK_ENTRIES", task_entries)
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(1)
    good = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, [4, 2, 1, 0.5, 3], (90, 5)))]
    good += [(0, good[0][1]), (None, good[1][1]), (7, [1.0, 2.0, 3.0, 4.0, -9.0])]
    bad = [(100, None), (101, [1.0, None, 1.0, 1.0, 1.0]), (102, [float("nan")] * 5), (103, [1.0, float("-inf"), 0.0, 0.0, 0.0])]
    got = whitening.whiten(table(spark, good + bad), components=3).collect()

    x = grid([v for _, v in good])
    n, apart = len(x), len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    white = (apart / n @ axes / np.sqrt(values))[:, ::-1]
    assert len(got) == 3 * n
    assert {r.n for r in got} == {n}
    assert max(r.identity_error for r in got) < 1e-9
    assert sorted((str(r.vec_id), int(r.deviation)) for r in got if r.component == 2) == sorted(
        (str(i), int(d)) for (i, _), d in zip(good, (apart**2).sum(axis=1), strict=True)
    )
    for k in range(3):
        own = {r.vec_id: r.whitened for r in got if r.component == k + 1}
        sign = np.sign(own[3] * white[3, k])
        assert [own[i] * sign for i in range(90) if i != 7] == pytest.approx([white[i, k] for i in range(90) if i != 7])
        share = values[::-1][k] / values.sum()
        assert [r.explained for r in got if r.component == k + 1] == pytest.approx([share] * n)


def test_dimensions_without_variance(spark):
    rows = whitening.whiten(table(spark, [(i, [float(i), 2.0 * i, 5.0]) for i in range(6)])).collect()
    assert {(r.component, r.whitened is None) for r in rows} == {(1, False), (2, True), (3, True)}
    alone = whitening.whiten(table(spark, [(1, [1.0, 2.0])])).collect()
    assert [(r.component, r.n, r.whitened, r.explained) for r in sorted(alone)] == [(1, 1, None, 0.0), (2, 1, None, 0.0)]


def test_shorter_vectors_go_on_with_zeros(spark):
    short = whitening.whiten(table(spark, [(1, [1.0]), (2, [2.0, 3.0]), (3, [])])).collect()
    full = whitening.whiten(table(spark, [(1, [1.0, 0.0]), (2, [2.0, 3.0]), (3, [0.0, 0.0])])).collect()
    assert {(r.vec_id, r.deviation) for r in short} == {(r.vec_id, r.deviation) for r in full}


def test_deviations_beyond_a_long(spark, scratch):
    spark.createDataFrame([(1, [1e9]), (2, [-1e9])], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    exact = whitening.whiten(spark.read.parquet(f"{scratch}/embeddings.parquet")).first().deviation
    assert exact == int(64 * 2e9) ** 2
    assert whitening.whitened_embeddings(spark, scratch).first().deviation is None


def test_no_vectors(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, None)])).count() == 0
