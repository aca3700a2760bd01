"""Token files and packed sequences hold exactly what the tokenizer gives."""

from __future__ import annotations

import glob
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gleaner.llm import packing, token_files, tokens
from gleaner.llm.tables import new_folder

ROWS = [
    (7, "Two  spaces, a tab\tand\n\n lines \n", "a"),
    (3, None, None),
    (5, "", "b"),
    (4, "  It's 3 o'clock  é é \x1c ΑΣ  <|endoftext|> x", "b"),
    (9, "word " * 9000, "c"),
    (8, "the same", "c"),
    (6, "the same", "c"),
    (20, " 'll 　 a", "c"),
]


def ids_of(name, text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, part string")


def test_token_files_round_trip(spark, docs):
    path = new_folder(spark, "tokens")
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = token_files.read_tokens(spark, path)
    crc = {r.doc_id: r.ids_crc32 for r in token_files.list_crc32(tokens).collect()}
    start = 0
    for row, (doc_id, text, _) in zip(sorted(tokens.collect()), sorted(ROWS, key=lambda r: r[0]), strict=True):
        want = ids_of("byte_bpe_50k.json", text, 2)
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(want), want)
        assert crc[doc_id] == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)


def test_empty_token_files(spark, docs):
    path = new_folder(spark, "tokens")
    token_files.write_tokens(docs.limit(0), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_files.read_tokens(spark, path).count() == 0


def test_pieces_fill_sequences(docs):
    rows = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_doc.keys() == {r[0] for r in ROWS}
    for doc_id, text, _ in ROWS:
        pieces = sorted(by_doc[doc_id], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == ids_of("word_bpe_49k.json", text, 1)
        assert [r.start for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces)][:-1]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048
    assert packing.pack(docs.limit(0), "unused").count() == 0


@pytest.mark.parametrize("axes", [2, 3])
def test_hilbert_keys_are_a_path(axes):
    points = np.array(list(itertools.product(range(8), repeat=axes)))
    keys = packing.hilbert_key(points, 3)
    assert sorted(keys.tolist()) == list(range(8**axes))
    path = points[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("name", "keeps_space"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_encoder_equals_the_library(name, keeps_space):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng, library = random.Random(8), Tokenizer.from_file(path)
    parts = [*"aZé9.,'-\n\t \x1c\x85\xa0 　 ”€×語ΣSß", "The", "ing", "don't", " U.S.", " été.", "×.", "  ", "İ", "é", "<|x", "😀", " “Q"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    encode = tokens.PieceEncoder(path, keeps_space).encode
    for i in range(0, len(texts), 500):
        some = texts[i : i + 500]
        ids, counts = encode(pa.array([x.encode() for x in some], pa.binary()), 7)
        want = [[*e.ids, 7] for e in library.encode_batch(some, add_special_tokens=False)]
        assert counts.tolist() == [len(x) for x in want]
        assert ids.tolist() == [x for row in want for x in row]


def test_few_documents_are_read_selectively(spark, scratch):
    """Page indexes and column choice let a reader skip what it does not need."""
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 300) AS text").coalesce(1)
    token_files.write_tokens(docs, f"{scratch}/tokens", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    some = token_files.read_tokens(spark, f"{scratch}/tokens").where("doc_id = 1234").select("doc_id", "n_tokens")
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,1234)" in plan
    assert "ids" not in re.search(r"ReadSchema: (\S+)", plan)[1]
    assert some.count() == 1
    for name in glob.glob(f"{scratch}/tokens/*.parquet"):
        column = pq.ParquetFile(name).metadata.row_group(0).column(0)
        assert column.has_offset_index
        assert column.has_column_index
