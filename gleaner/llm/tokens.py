"""Token ids of texts by a public tokenizer, each distinct word encoded once.

Both supported tokenizers split text at white space before they merge, so the
ids of a text are those of its pieces in order. A space that something visible
follows always begins a new piece. A worker keeps the ids of the pieces it has
met lately, twice ``KEPT_PIECES`` at most, and encodes only others.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from gleaner.llm.words import SPACE, text_bytes

KEPT_PIECES = 400_000

#: New pieces are encoded so many at a time; one by one costs half as much again.
JOINED_PIECES = 128

#: Ids are stored as little-endian unsigned 32-bit numbers.
ID = np.dtype("<u4")

#: The lower case of each byte (A-Z only), and which bytes are ASCII letters.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])

_encoders: dict[tuple[str, bool], PieceEncoder] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder`` or else in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    def __init__(self, path: str, keeps_space: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_space = keeps_space
        vocabulary = self.tokenizer.get_vocab()
        #: Ids that begin with a space (byte-level) or end a word: one to a plain piece.
        self.bounds = np.zeros(max(vocabulary.values()) + 1, bool)
        self.bounds[[i for token, i in vocabulary.items() if (token[0] == "\u0120" if keeps_space else token.endswith("</w>"))]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def cuts(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece of several texts begins and ends; texts begin at ``at``.

        A full stop or comma that ends a word is a piece of its own. The
        tokenizers part it from a letter too, and most words occur without it.
        """
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True
        if self.keeps_space:
            begins = edge.copy()
            spaces = np.flatnonzero(data == 32)
            begins[spaces[self.shown(data, spaces + 1)]] = True
            ends = begins[1:]
        else:
            blank = np.concatenate([[True], SPACE[data], [True]])
            begins = np.append(~blank[1:-1] & (blank[:-2] | edge[:-1]), False)
            ends = ~blank[1:-1] & (blank[2:] | edge[1:])
        last = np.flatnonzero(ends)
        last = last[last > 0]
        last = last[((data[last] == 44) | (data[last] == 46)) & ~begins[last]]
        before, lead = data[last - 1], data[np.maximum(last - 2, 0)]
        accented = (lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
        signs = last[LETTER[before] | accented]
        begins[signs], ends[signs - 1] = True, True
        return np.flatnonzero(begins[:-1]), np.flatnonzero(ends) + 1

    def shown(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether a character that is no white space begins at each place.

        Where that takes more than a look at three bytes the answer is no. The
        text is then cut less often, which changes no id.
        """
        after = [np.append(data, np.zeros(3, np.uint8))[at + i] for i in range(3)]
        one, two, three = after
        blank = (one <= 32) | ((one == 0xC2) & ((two == 0x85) | (two == 0xA0))) | (one == 0xE1) & (two == 0x9A) | (one == 0xE3) & (two == 0x80)
        general = (one == 0xE2) & ((two == 0x80) & ((three <= 0x8A) | (three == 0xA8) | (three == 0xA9) | (three == 0xAF)) | (two == 0x81))
        return ~(blank | general)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a binary column in a row, each ended by ``end_id``, and how many each has.

        Pieces are numbered in Arrow, and only different ones are looked up.
        """
        if len(self.known) > KEPT_PIECES:
            self.older, self.known = self.known, {}
        data, at = text_bytes(texts)
        start, end = self.cuts(data, at)
        first = np.searchsorted(start, at)
        offsets = np.append(0, np.cumsum(end - start)).astype(np.int32)
        used = data if self.keeps_space else data[~SPACE[data]]
        if not self.keeps_space and b"<|" not in used.tobytes():  # it ignores case but for special tokens
            used = LOWER[used]
        column = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(used))])
        numbered = column.dictionary_encode()
        pieces = numbered.dictionary.to_pylist()
        found = list(map(self.known.get, pieces))
        if None in found:
            self.learn([x for x, ids in zip(pieces, found, strict=True) if ids is None])
            found = list(map(self.known.__getitem__, pieces))
        found.append(np.array([end_id], ID).tobytes())

        size = np.fromiter(map(len, found), np.int64, len(found)) // ID.itemsize
        begin = np.cumsum(size) - size
        codes = np.insert(numbered.indices.to_numpy(), first[1:], len(pieces))
        sizes = size[codes]
        ends = np.cumsum(sizes)
        moved = (begin[codes] - (ends - sizes)).astype(np.int32)
        ids = np.frombuffer(b"".join(found), ID)[np.repeat(moved, sizes) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)]
        text_ends = ends[first[1:] + np.arange(len(texts))]
        return ids, np.diff(text_ends, prepend=0)

    def learn(self, pieces: list[bytes]) -> None:
        """Find the ids of pieces that are not known."""
        new = []
        for x in pieces:
            ids = self.older.get(x)
            if ids is None:
                new.append(x)
            else:
                self.known[x] = ids
        self.known.update(zip(new, self.encode_pieces([x.decode() for x in new]), strict=True))

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece. Plain ones are joined, and their ids cut apart at the bounds.

        Every joined piece has a bound at least, so if there are as many bounds
        as pieces, each has one. Otherwise the pieces are encoded singly.
        """
        plain = [(x[:1] == " " and x.count(" ") == 1) if self.keeps_space else x.isalpha() for x in pieces]
        joined = [i for i, is_plain in enumerate(plain) if is_plain]
        single = [i for i, is_plain in enumerate(plain) if not is_plain]
        groups = [joined[i : i + JOINED_PIECES] for i in range(0, len(joined), JOINED_PIECES)]
        found = [b""] * len(pieces)
        for group, ids in zip(groups, self.ids([("" if self.keeps_space else " ").join(pieces[i] for i in g) for g in groups]), strict=True):
            at = np.flatnonzero(self.bounds[ids])
            if len(at) != len(group):
                single += group
                continue
            edges = [*at, len(ids)] if self.keeps_space else [0, *(at + 1)]
            raw, edges = ids.tobytes(), (np.array(edges) * ID.itemsize).tolist()
            for i, a, b in zip(group, edges, edges[1:], strict=False):
                found[i] = raw[a:b]
        for i, ids in zip(single, self.ids([pieces[i] for i in single]), strict=True):
            found[i] = ids.tobytes()
        return found

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, ID) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def encoder(path: str, keeps_space: bool) -> PieceEncoder:
    """This process's encoder for a tokenizer file.

    ``keeps_space``: the tokenizer encodes white space (byte-level) rather than
    dropping it.
    """
    key = path, keeps_space
    if key not in _encoders:
        _encoders[key] = PieceEncoder(path, keeps_space)
    return _encoders[key]
