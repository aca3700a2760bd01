"""Removal of repeated passages against a plain search of all windows."""

from __future__ import annotations

import hashlib
import random

import pytest

from gleaner.llm import substring_dedup


def removed_words(rows):
    """Per doc_id: the words left when every window of an earlier document is gone."""
    first, out = {}, {}
    texts = {i: (t or "").encode().split() for i, t, _ in rows}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][k : k + 50]), i)
    for i, words in texts.items():
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("hot", [substring_dedup.HOT_DOCUMENTS, 3])
def test_against_all_windows(spark, monkeypatch, hot):
    monkeypatch.setattr(substring_dedup, "HOT_DOCUMENTS", hot)
    rng = random.Random(6)

    def words(n, vocabulary=900):
        return [f"w{rng.randrange(vocabulary)}é" for _ in range(n)]

    passages = [words(n) for n in (49, 50, 51, 70, 130, 400)]
    texts = []
    for _ in range(120):
        text = words(rng.randint(0, 120))
        for _ in range(rng.randint(0, 3)):
            at, passage = rng.randint(0, len(text)), rng.choice(passages)
            a, b = sorted(rng.choices(range(len(passage) + 1), k=2)) if rng.random() < 0.5 else (0, len(passage))
            text[at:at] = passage[a:b]
        texts.append(text)
    base = words(600)
    for _ in range(40):  # near copies
        text = list(base)
        for _ in range(rng.randint(0, 6)):
            text[rng.randrange(600)] = rng.choice(["x", "y\x1cz"])
        texts.append(text)
    texts += [["to"] * 300, ["to"] * 80 + ["be"] * 90, ["be"] * 60, ["a", "b"] * 70, ["b", "a"] * 60, texts[3], texts[130], []]
    rows = [(i * 7 % 1009, " \n".join(t), "s") for i, t in enumerate(texts)] + [(5000, None, None), (5001, " ".join(base * 40), "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, anchors string")
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    want = removed_words(rows)
    assert got.keys() == want.keys()
    for i, (n, removed, kept) in want.items():
        assert (got[i].n_words, got[i].n_removed) == (n, removed), i
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert got[i].kept == (kept.decode() if removed else None)
    assert sum(r for _, r, _ in want.values()) > 10_000
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0
