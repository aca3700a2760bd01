"""SentencePiece BPE encoding by prefix tables, and its decoding.

The encoding of every prefix of a word ends in exactly one token. The table of
these last tokens is filled from left to right: an automaton reports all
vocabulary pieces that end at a place, and of these the one fits that merging
would keep apart from the last token before it. The ids are then read off from
the end of the word backwards. No merge queue is needed, and each place looks
only at the pieces that end there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.tables import read_table
from gleaner.llm.tokens import ID, tokenizer_path

BATCH_ROWS = 256

#: Stands for a space in pieces.
MARK = "▁"

#: A worker forgets the words that it has encoded, and the pairs of tokens that
#: it has compared, when it knows so many.
KEPT_WORDS = 400_000
KEPT_PAIRS = 800_000


class PieceCodec:
    """Encodes and decodes like the sentencepiece library with the same model file.

    The model must be BPE with byte fallback. Its pieces must have scores of
    their own; only runs of spaces may share one, if it is the lowest. Models
    with user-defined or unused pieces are refused.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = self.model = SentencePieceProcessor(model_file=path)
        self.begin, self.end = model.bos_id(), model.eos_id()
        ids = range(model.vocab_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.names = [model.id_to_piece(i) for i in ids]
        self.byte_ids = {int(self.names[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        scores = {i: model.get_score(i) for i in ids if i not in special}
        runs = {i for i in scores if set(self.names[i]) == {MARK}}
        merged = sorted((i for i in scores if len(self.names[i]) > 1 and i not in runs), key=lambda i: -scores[i])
        levels = [scores[i] for i in merged]
        lowest = levels[-1] if levels else 0.0
        if (
            len(self.byte_ids) < 256
            or any(model.is_unused(i) for i in ids)
            or len(set(levels)) < len(levels)
            or any(len(self.names[i]) > 1 and scores[i] >= lowest for i in runs)
            or any(MARK in self.names[i].lstrip(MARK) or self.names[i].startswith(MARK * 2) for i in merged)
        ):
            raise ValueError(f"{path} is not a BPE model of the supported kind")

        self.runs = {len(self.names[i]): i for i in runs}
        #: When a token is made: 0 for single characters, else the place of its merge.
        self.made = [0] * len(self.names)
        #: The two tokens that a token was merged from, and the reverse.
        self.halves: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        known = {self.names[i]: i for i in scores if len(self.names[i]) == 1}
        for at, token in enumerate(merged, 1):
            name = self.names[token]
            for cut in range(1, len(name)):
                pair = known.get(name[:cut]), known.get(name[cut:])
                if None not in pair and self.stay_apart(*pair):
                    self.made[token], self.halves[token], self.joined[pair] = at, pair, token
                    known[name] = token
                    break
        self.apart.clear()  # answers given before all merges were known
        for name, token in known.items():
            self.automaton.add_word(name, (len(name), token))
        self.automaton.make_automaton()
        self.words: dict[str, bytes] = {}
        self.surface = [b"" if i in special else x.replace(MARK, " ").encode() for i, x in enumerate(self.names)]
        for value, i in self.byte_ids.items():
            self.surface[i] = bytes([value])

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these neighbours as they are.

        Undoes the merges of both, latest first. At each moment the two parts
        that meet must not be a pair that merges before the part undone last.
        Of equal merges the left one comes first.
        """
        key = left, right
        if key in self.apart:
            return self.apart[key]
        limit, made = float("inf"), self.made
        while True:
            whole = self.joined.get((left, right))
            if whole is not None and made[whole] < limit:
                break
            if made[left] > made[right]:
                limit, left = made[left], self.halves[left][1]
            elif made[right]:
                limit, right = made[right] + 0.5, self.halves[right][0]
            else:
                whole = None
                break
        self.apart[key] = whole is None
        return whole is None

    def encode_word(self, word: str) -> list[int]:
        """The ids of a word that has no run of spaces, by its prefix table."""
        last: list[tuple[int, int] | None] = [None] * len(word)
        apart = self.apart
        for place, found in self.automaton.iter(word):
            if last[place]:
                continue
            size, token = found
            before = last[place - size] if place >= size else None
            if before:
                fits = apart.get((before[1], token))
                if fits is None:
                    fits = self.stay_apart(before[1], token)
                if not fits:
                    continue
            last[place] = found
        ids, place = [], len(word) - 1
        while place >= 0:
            if last[place]:
                size, token = last[place]
                ids.append(token)
                place -= size
            else:  # no piece has this character
                ids += [self.byte_ids[b] for b in reversed(word[place].encode())]
                place -= 1
        return ids[::-1]

    @lru_cache(1000)
    def encode_run(self, size: int) -> list[int]:
        """The ids of a run of marks. All their merges are equal, so the leftmost comes first."""
        done: list[int] = []
        for _ in range(size):
            done.append(1)
            while len(done) > 1 and done[-2] + done[-1] in self.runs:
                done[-2:] = [done[-2] + done[-1]]
        return [self.runs[n] for n in done]

    def encode(self, text: str) -> bytes:
        """The ids of a text, with those of its begin and end, as little-endian numbers."""
        first, *rest = self.model.normalize(text).split(MARK)
        parts, spaces = [np.array([self.begin], ID).tobytes()], 0
        if first:
            parts.append(np.array(self.encode_word(first), ID).tobytes())
        words = self.words
        if len(words) > KEPT_WORDS:
            words.clear()
        if len(self.apart) > KEPT_PAIRS:
            self.apart.clear()
        for word in rest:
            if not word:
                spaces += 1
                continue
            ids = words.get(word)
            if ids is None:
                ids = words[word] = np.array(self.encode_word(MARK + word), ID).tobytes()
            if spaces:
                ids = self.after_spaces(spaces, ids)
                spaces = 0
            parts.append(ids)
        if spaces:
            parts.append(np.array(self.encode_run(spaces), ID).tobytes())
        parts.append(np.array([self.end], ID).tobytes())
        return b"".join(parts)

    def after_spaces(self, spaces: int, word: bytes) -> bytes:
        """Put more spaces before an encoded word. Its own one joins them if no letter took it."""
        alone = int.from_bytes(word[: ID.itemsize], "little") == self.runs[1]
        run = np.array(self.encode_run(spaces + alone), ID).tobytes()
        return run + word[alone * ID.itemsize :]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian ids; bytes that are no character become U+FFFD."""
        raw = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, ID).tolist()))
        return raw.removeprefix(b" ").decode(errors="replace")


@cache
def codec(path: str) -> PieceCodec:
    """This process's codec for a model file."""
    return PieceCodec(path)


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` of every document; ``ids`` has little-endian 32-bit numbers.

    A null text counts as empty: it has the ids of begin and end only. Rows may
    repeat a doc_id or lack it; each is encoded by itself. Other columns are
    not read.
    """
    names = ["doc_id", "n_tokens", "ids", "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in batches:
            for i in range(0, len(batch), BATCH_ROWS):
                doc_ids, texts = batch.slice(i, BATCH_ROWS).columns
                ids = [pieces.encode(text.as_py() or "") for text in texts]
                columns = [
                    pa.array([len(x) // ID.itemsize for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([pieces.decode(x) for x in ids], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays([doc_ids, *columns], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded texts."""
    done = round_trip(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    digests = [F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")]
    return done.select("doc_id", "n_tokens", *digests)
