"""Language identification by a convolutional network on bytes.

Filters of several widths slide over the bytes of a window, each filter keeps
its strongest response, and a softmax layer turns these into probabilities. The
network is trained in numpy on a bounded sample of labelled windows. It is
applied to all consecutive windows of a text; their probabilities are averaged
by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.tables import read_table, stored
from gleaner.llm.words import text_bytes

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 12
SAMPLE_ROWS = 12_000
EPOCHS = 12
BATCH = 128
WINDOWS_AT_ONCE = 512
UNKNOWN = "und"

#: A text with less than this share for its likeliest language has none.
LEAST_SCORE = 0.4


class Model(NamedTuple):
    """``filters[k]`` has a weight for each byte position, byte and filter of width k."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: list[bytes], labels: list[str], seed: int = 0) -> Model:
    """Fit the network with Adam. Rare languages weigh as much as common ones."""
    rng = np.random.default_rng(seed)
    languages, y = np.unique(labels, return_inverse=True)
    data = np.zeros((len(windows), WINDOW), np.uint8)
    for row, text in zip(data, windows, strict=True):
        row[: len(text[:WINDOW])] = np.frombuffer(text[:WINDOW], np.uint8)
    weight = len(y) / len(languages) / np.bincount(y)[y]

    def scale(*shape: int) -> np.ndarray:
        return rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)

    p = {"embed": rng.normal(0, 1, (256, EMBEDDING)).astype(np.float32)}
    for w in WIDTHS:
        p[f"w{w}"], p[f"b{w}"] = scale(w * EMBEDDING, FILTERS), np.zeros(FILTERS, np.float32)
    p["out"], p["out_bias"] = scale(len(WIDTHS) * FILTERS, len(languages)), np.zeros(len(languages), np.float32)
    mean, square, steps = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}, 0
    for epoch in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(data)), -(-len(data) // BATCH)):
            batch, n = data[rows], len(rows)
            embedded, pooled, used = p["embed"][batch], [], []
            for w in WIDTHS:
                patches = np.concatenate([embedded[:, i : WINDOW - w + 1 + i] for i in range(w)], axis=2)
                response = patches @ p[f"w{w}"] + p[f"b{w}"]
                at = response.argmax(axis=1)
                used.append((at, patches[np.arange(n)[:, None], at]))
                pooled.append(np.maximum(np.take_along_axis(response, at[:, None], 1)[:, 0], 0))
            hidden = np.concatenate(pooled, axis=1)
            error = softmax(hidden @ p["out"] + p["out_bias"])
            error[np.arange(n), y[rows]] -= 1
            error *= weight[rows, None] / n
            grad = {"out": hidden.T @ error, "out_bias": error.sum(axis=0), "embed": np.zeros_like(p["embed"])}
            back = (error @ p["out"].T) * (hidden > 0)
            for k, w in enumerate(WIDTHS):
                at, patch = used[k]
                own = back[:, k * FILTERS : (k + 1) * FILTERS]
                grad[f"b{w}"] = own.sum(axis=0)
                grad[f"w{w}"] = np.einsum("nf,nfd->df", own, patch)
                to_bytes = (own[:, :, None] * p[f"w{w}"].T).reshape(n, FILTERS, w, EMBEDDING)
                for i in range(w):
                    np.add.at(grad["embed"], batch[np.arange(n)[:, None], at + i], to_bytes[:, :, i])
            steps += 1
            rate = 0.01 * 0.5 ** (epoch / 3) * (1 - 0.999**steps) ** 0.5 / (1 - 0.9**steps)
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                p[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    filters = [np.stack([p["embed"] @ part for part in np.split(p[f"w{w}"], w)]) for w in WIDTHS]
    return Model(languages.tolist(), filters, [p[f"b{w}"] for w in WIDTHS], p["out"], p["out_bias"])


def byte_pair_tables(model: Model) -> list[list[tuple[int, np.ndarray]]]:
    """Each width's filters as tables from two bytes to responses, with their offsets.

    A filter's response is a sum over its bytes. Summing two bytes in advance
    halves the work for each position.
    """
    tables = []
    for weights, bias in zip(model.filters, model.bias, strict=True):
        own, w = [], len(weights)
        for i in range(0, w, 2):
            after = weights[i + 1] if i + 1 < w else np.zeros_like(weights[i])
            pair = (weights[i][:, None] + after[None]).reshape(1 << 16, -1)
            own.append((i, pair + bias if i == 0 else pair))
        tables.append(own)
    return tables


def classify(model: Model, tables: list, texts: pa.Array) -> np.ndarray:
    """Probabilities of each language for each text of a binary column."""
    data, at = text_bytes(texts)
    count = -(-np.diff(at) // WINDOW)
    text = np.repeat(np.arange(len(texts)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    begin = at[text] + nth * WINDOW
    size = np.minimum(at[text + 1] - begin, WINDOW)
    total = np.zeros((len(texts), len(model.languages)))
    for i in range(0, len(text), WINDOWS_AT_ONCE):
        rows = slice(i, i + WINDOWS_AT_ONCE)
        place = begin[rows, None] + np.arange(WINDOW)
        window = np.where(np.arange(WINDOW) < size[rows, None], data[np.minimum(place, len(data) - 1)], 0)
        pair = window.astype(np.int32) << 8
        pair[:, :-1] |= window[:, 1:]
        pooled = []
        for w, own in zip(WIDTHS, tables, strict=True):
            n = WINDOW - w + 1
            response = np.take(own[0][1], pair[:, :n], axis=0)
            for offset, table in own[1:]:
                response += np.take(table, pair[:, offset : offset + n], axis=0)
            pooled.append(np.maximum(response.max(axis=1), 0))
        chance = softmax(np.concatenate(pooled, axis=1) @ model.out + model.out_bias)
        np.add.at(total, text[rows], chance * size[rows, None])
    return total / np.maximum(1, np.diff(at))[:, None]


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> Model | None:
    """Train on one window of each of at most ``rows`` documents with ``doc_id, text, lang``.

    The sample and the place of the window follow from a hash of the doc_id.
    Windows begin at a character and one in four is short. None if no document
    has a label and a letter.
    """
    length = F.length("text")
    draw = F.xxhash64("doc_id", F.lit("window"))
    begin = F.pmod(draw, F.greatest(length - WINDOW, F.lit(1))).cast("int") + 1
    size = F.when(F.pmod(draw, F.lit(4)) == 0, F.pmod(F.shiftright(draw, 8), F.lit(WINDOW)) + 16).otherwise(WINDOW)
    window = F.substr("text", begin, size.cast("int")).alias("window")
    sample = labelled.filter(has_letter("text") & F.col("lang").isNotNull()).select("doc_id", window, "lang")
    found = smallest_hashes(sample, labelled.filter("lang is not null").count(), rows)
    return train([r["window"].encode() for r in found], [r["lang"] for r in found]) if found else None


def smallest_hashes(sample: DataFrame, count: int, rows: int) -> list[Row]:
    """The first ``rows`` rows of about ``count`` in the order of their doc_id's hash.

    Each task passes on only hashes so small that little more than the result
    is left of all, so the driver gets as much from a large table as from a small one.
    """
    key, share = F.xxhash64("doc_id"), 1.2 * rows / max(1, count)
    while True:
        few = sample.filter(key < F.lit(int(share * 2**64) - 2**63)) if share < 1 else sample
        found = few.orderBy(key, "doc_id", "lang", "window").limit(rows).collect()
        if len(found) == rows or share >= 1:
            return found
        share *= 2


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score`` from the whole text of every document.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, byte_pair_tables(model) if model else None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tables = shared.value
        for batch in batches:
            known = batch.column(2).to_numpy(zero_copy_only=False)
            names, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if model and known.any():
                chance = classify(model, tables, batch.column(1).filter(batch.column(2)))
                names[known] = np.array(model.languages, object)[chance.argmax(axis=1)]
                score[known] = np.minimum(chance.max(axis=1), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), has_letter("text").alias("known"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """A third of the documents, by a checksum of their id, that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs.filter(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those in which no language prevails.

    The network learns from all labelled documents. If there are none, only
    documents without a letter are dropped. Rows without a doc_id stay.
    """
    model = fit(docs)
    if model:
        rejected = predict(docs, model).filter((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_SCORE))
    else:
        rejected = docs.filter(~has_letter("text"))
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)
