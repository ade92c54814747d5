"""SentencePiece ids of whole texts and back, with work shared between words that begin alike.

Distinct marked words are sorted, so each shares its longest possible prefix with the one before, and are walked like a trie in
depth-first order. For every prefix one thing is kept: the last piece of its encoding. Pair merging leaves exactly one piece that can
end a prefix and stand behind the last piece of what precedes it, so a longer word starts from its prefix's answers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CACHED_WORDS = 1_000_000
MARK = "▁"

_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class Pieces:
    """A pair-merging SentencePiece model: its pieces, how they are merged, and what may stand side by side."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        named = [(i, model.id_to_piece(i)) for i in range(count) if not (model.is_control(i) or model.is_unknown(i))]
        self.byte_ids = {int(p[3:5], 16): i for i, p in named if model.is_byte(i)}
        self.ids = {p: i for i, p in named if not model.is_byte(i)}
        order = sorted(self.ids, key=lambda p: (-model.get_score(self.ids[p]), self.ids[p]))
        self.rank = {p: k for k, p in enumerate(order)}
        self.rank |= {p: count for p in order if len(p) > 1 and not p.strip(MARK)}  # runs of marks merge last, from the left
        self.bytes = {i: p.replace(MARK, " ").encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.reach: dict[str, int] = {}  # the longest piece that ends so
        for p in self.ids:
            self.reach[p[-2:]] = max(len(p), self.reach.get(p[-2:], 1))
        self.ends: dict[str, tuple[list[tuple[str, float]], list[tuple[str, float]]]] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.whole = {p for p in self.ids if self.merge(p) == [p]}
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[str]:
        """Merges the best neighbours, the first of equal ones, until none are left."""
        parts = list(word)
        last = []
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) if len(a + b) > 1 else np.inf for a, b in pairwise(parts)]
            k = ranks.index(min(ranks))
            if ranks[k] == np.inf:
                break
            last = parts[k : k + 2]
            parts[k : k + 2] = ["".join(last)]
        if len(parts) == 1:
            rank = self.rank.get(word, np.inf)
            left, right = (self.ends[last[0]][0], self.ends[last[1]][1]) if last and all(x in self.ends or self.merge(x) for x in last) else ([], [])
            until = lambda spine: [(p, min(t, rank)) for p, t in spine]
            self.ends[word] = ([(word, np.inf), *until(left)], [(word, np.inf), *until(right)])
        return parts

    def merge_marks(self, count: int) -> list[str]:
        """The same as ``merge`` for a run of marks. All its merges rank alike, so the first neighbours that can merge always do."""
        parts: list[str] = []
        for _ in range(count):
            parts.append(MARK)
            while len(parts) > 1 and parts[-2] + parts[-1] in self.rank:
                last = parts.pop()
                parts[-1] += last
        return parts

    def side_by_side(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces as they are: no part at the seam is merged across before it is merged within its piece."""
        key = (left, right)
        if key not in self.fits:
            tails, heads = self.ends[left][1], self.ends[right][0]
            self.fits[key] = not any((rank := self.rank.get(a + b)) is not None and rank < s and rank <= t for a, s in tails for b, t in heads)
        return self.fits[key]

    def walk(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Each of the sorted words with its pieces."""
        whole, ends, reach, fits = self.whole, self.ends, self.reach, self.fits
        before, last = "", [""]  # last[i]: the piece that ends the prefix of i characters
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(before, word, strict=False)) if a != b), min(len(before), len(word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - reach.get(word[max(end - 2, 0) : end], 1)), end):
                    piece = word[start:end]
                    if piece in whole:
                        left = last[start]
                        fit = fits.get((left, piece))
                        if fit or (fit is None and (start == 0 or left not in ends or self.side_by_side(left, piece))):
                            break
                last.append(piece)
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            before = word
            yield word, pieces[::-1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts: a mark before each text and for each space, pieces per marked word, bytes for unknown characters."""
        rows = [_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if len(self.fits) > CACHED_WORDS:
            self.fits.clear()
        new = {w for row in rows for w in row}.difference(self.known)
        cores = {w: w.lstrip(MARK) and w[max(len(w) - len(w.lstrip(MARK)) - 1, 0) :] for w in new}  # with one mark at most
        split = dict(self.walk(sorted(set(cores.values()) - {""})))
        for word, core in cores.items():
            pieces = split[core] if core else []
            if len(word) > len(core):  # further marks merge among themselves, with the core's own if that stands alone
                alone = pieces[:1] == [MARK]
                pieces = self.merge_marks(len(word) - len(core) + alone) + pieces[alone:]
            ids = [i for p in pieces for i in ((self.ids[p],) if p in self.ids else (self.byte_ids[b] for b in p.encode()))]
            self.known[word] = np.array(ids, dtype=np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, row)), dtype=np.int32) for row in rows]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; marks become spaces, and the one before the text goes."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


_models: dict[str, Pieces] = {}


def _model(path: str) -> Pieces:
    if path not in _models:
        _models[path] = Pieces(path)
    return _models[path]


def encode_texts(documents: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids): SentencePiece ids of every whole text; none for a null or empty one. ``model`` is a path that every executor has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                ids = pieces.encode([t or "" for t in part.column(1).to_pylist()])
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids). A mark that a text held itself comes back as a space; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                texts = [None if ids is None else pieces.decode(ids) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
