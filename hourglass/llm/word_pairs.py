"""Byte-pair encoding of whole texts with a word-end vocabulary, and back, doing the work of common word beginnings once.

The distinct words of many texts form a trie. It is walked depth first, in sorted order of the words, and every node keeps one thing:
the last token of its prefix's encoding. That token is the only one that ends the prefix and may stand behind the last token of what
precedes it, so a node is settled from its ancestors alone, and a word's tokens are read back from its leaf.

Whether two tokens may stand side by side follows from how each was merged: a token's outer parts exist until the merge that takes them
in. Merging crosses the seam between two tokens if a pair of outer parts merges while both still exist.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CACHED_CHUNKS = 600_000
ROWS_TOGETHER = 256
WORD_END = "</w>"
NEVER = float("inf")
WINDOW = 4  # symbols that tell which tokens can end with them

_CLOSED = 0x1000  # added to a word's last character, so that a word end is part of a symbol, as in the vocabulary


def _closed(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _CLOSED)


class WordPairs:
    """A pair-merging tokenizer of the ``tokenizers`` library whose words end in ``</w>``.

    The library's own rules normalise and split a text; merging is done here. Added tokens are those that a text may hold anywhere.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        rules = Tokenizer.from_file(path)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        inner = lambda token: _closed(token[: -len(WORD_END)]) if token.endswith(WORD_END) else token
        vocabulary = settings["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.find_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.names = np.full(max([*vocabulary.values(), *self.added.values()]) + 1, "", dtype=object)
        for token, i in [*vocabulary.items(), *self.added.items()]:
            self.names[i] = token

        ids = {inner(token): i for token, i in vocabulary.items()}
        self.ranks = {(ids[inner(a)], ids[inner(b)]): rank for rank, (a, b) in enumerate(settings["model"]["merges"])}
        # Outer parts of each token that merging can yield, with the rank of the merge that ends them.
        self.tokens = {token: i for token, i in ids.items() if len(token) == 1}
        self.heads = {i: [(i, NEVER)] for i in self.tokens.values()}
        self.tails = dict(self.heads)
        for a, b in settings["model"]["merges"]:
            left, right, whole = ids[inner(a)], ids[inner(b)], ids[inner(a + b)]
            rank = self.ranks[left, right]
            if left in self.heads and right in self.heads and self.first_crossing(left, right) == rank:
                self.tokens[inner(a + b)] = whole
                self.heads[whole] = [(whole, NEVER), (left, rank), *self.heads[left][1:]]
                self.tails[whole] = [(whole, NEVER), (right, rank), *self.tails[right][1:]]
        self.long_tokens: dict[str, set[int]] = {}
        for token in self.tokens:
            if len(token) >= WINDOW:
                self.long_tokens.setdefault(token[-WINDOW:], set()).add(len(token))
        self.sizes = {i: len(token) for token, i in self.tokens.items()}
        self.lengths: dict[str, list[int]] = {}
        self.meets: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def token_lengths(self, window: str) -> list[int]:
        """Lengths, longest first, that a token can have where these symbols end a prefix."""
        short = {n for n in range(1, min(len(window), WINDOW - 1) + 1) if window[-n:] in self.tokens}
        found = self.lengths[window] = sorted(short | self.long_tokens.get(window, set()), reverse=True)
        return found

    def first_crossing(self, left: int, right: int) -> float:
        """Rank of the first merge across the seam of two tokens. Of equal merges, the one further left comes first."""
        first = NEVER
        for a, gone_left in self.tails[left]:
            for b, gone_right in self.heads[right]:
                rank = self.ranks.get((a, b), NEVER)
                if rank < first and rank < gone_left and rank <= gone_right:
                    first = rank
        return first

    def walk(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each of the words, in sorted order, with its token ids."""
        tokens, sizes, lengths, meets = self.tokens, self.sizes, self.lengths, self.meets
        before, last = "", [0]  # last[n]: the last token of the current path's first n symbols
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                window = word[end - WINDOW : end] if end > WINDOW else word[:end]
                for length in lengths.get(window) or self.token_lengths(window):
                    start = end - length
                    if start < 0:
                        continue
                    token = tokens.get(word[start:end])
                    if token is None:
                        continue
                    if start == 0:
                        break
                    pair = last[start] << 32 | token
                    fits = meets.get(pair)
                    if fits is None:
                        fits = meets[pair] = self.first_crossing(last[start], token) == NEVER
                    if fits:
                        break
                last.append(token)
            found, end = [], len(word)
            while end:
                found.append(last[end])
                end -= sizes[last[end]]
            before = word
            yield word, found[::-1]

    def chunks(self, text: str) -> list[str]:
        """The text cut at added tokens, spaces and line ends, none of which a word can hold."""
        if self.find_added and self.find_added.search(text):
            return [c for part in self.find_added.split(text) for c in ([part] if part in self.added else part.replace("\n", " ").split(" "))]
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        for cache in (self.meets, self.lengths):
            if len(cache) > CACHED_CHUNKS:
                cache.clear()
        rows = [self.chunks(t) for t in texts]
        new = {c for row in rows for c in row}.difference(self.known)
        ids = {chunk: b"" for chunk in new}
        words = self.words(new.difference(self.added))
        found = {word: np.array(tokens, dtype=np.int32).tobytes() for word, tokens in self.walk({word for _, word in words})}
        for chunk, word in words:
            ids[chunk] += found[word]
        self.known |= ids | {token: np.int32(i).tobytes() for token, i in self.added.items()}
        return [np.frombuffer(b"".join(map(self.known.__getitem__, row)), dtype=np.int32) for row in rows]

    def words(self, chunks: Iterable[str]) -> list[tuple[str, str]]:
        """(chunk, word) for the words of each chunk in order, as the library's rules normalise and split them."""
        plain, found = [], []
        for chunk in chunks:
            if chunk.isprintable():  # without white space, so many can go through the rules at once
                plain.append(chunk)
            else:
                found += [(chunk, _closed(word)) for word, _ in self.split(self.normalize(chunk))]
        together = self.normalize(" ".join(plain))
        ends = np.cumsum([len(c) + 1 for c in together.split(" ")]).tolist()
        k = 0
        for word, (start, _) in self.split(together):
            while start >= ends[k]:
                k += 1
            found.append((plain[k], _closed(word)))
        return found


_loaded: dict[str, WordPairs] = {}


def _tokenizer(path: str) -> WordPairs:
    if path not in _loaded:
        _loaded[path] = WordPairs(path)
    return _loaded[path]


def encode_words(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text. ``tokenizer`` is a path that every executor has.

    A null, empty or white text has no ids. Repeated rows give a row each, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _tokenizer(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), ROWS_TOGETHER):
                part = batch.slice(first, ROWS_TOGETHER)
                ids = pairs.encode([t or "" for t in part.column(1).to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_words(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text) from (doc_id, ids): the tokens' names, word ends included, joined by spaces. Null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(_tokenizer(tokenizer).names, pa.string())
        for batch in batches:
            for first in range(0, len(batch), ROWS_TOGETHER):
                part = batch.slice(first, ROWS_TOGETHER)
                ids = part.column(1)
                offsets = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), names.take(ids.flatten()))
                texts = pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), pc.binary_join(tokens, " "))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
