"""All stages in turn over a small corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from gleaner.llm.tables import read_table

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"aa": "kalo mitu lomi tuka molo kami", "bb": "schein ungsch einung üsch ungein schung"}


def corpus():
    rng, rows = random.Random(6), []
    for i in range(300):
        lang = rng.choice(list(WORDS))
        text = " ".join(w + rng.choice(WORDS[lang].split()) for w in rng.choices(WORDS[lang].split(), k=rng.randint(40, 90)))
        rows.append((i, text, lang, rng.choice(["x", "x", "y", None])))
    copies = [(1000 + i, rows[0][1], rows[0][2], "x") for i in range(40)]
    # The password is made up for the test.
    odd = [(2000, None, None, None), (2001, "", "aa", "x"), (2002, "12 + 3!", None, "y"), (2003, rows[1][1] + " password=abcdefgh12", "aa", "x"), (2004, rows[2][1] * 300, None, "y")]
    return [(*r, len(r[1] or "")) for r in rows + copies + odd]


def test_every_stage_keeps_its_promise(spark, scratch):
    spark.createDataFrame(corpus(), COLUMNS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    docs, seen = read_table(spark, scratch, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), name.replace(" ", "_"))
        seen[name] = {r.doc_id: r for r in docs.collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
            assert docs.count() == len(seen[name])
    assert not seen["language"].keys() & {2000, 2001, 2002}
    assert len(seen["language"]) > 330
    assert len(seen["near copies"].keys() & {0, *range(1000, 1040)}) == 1
    assert not any("abcdefgh12" in r.text for r in seen["secrets"].values())
    assert seen["secrets"].keys() == seen["near copies"].keys()
    assert seen["mixture"].keys() < seen["secrets"].keys()
    assert seen["packing"].keys() == seen["mixture"].keys()


def test_no_documents(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
