"""The language of whole texts, from a linear-chain conditional random field over their words.

A word's features are its ends, its character triples and the word itself, all with learned weights. Learned transitions
tie neighbouring words together, so a text may switch between languages and each word is still judged in its context.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 1500
SPANS, SPAN = 3, 16
SWITCHES = 3
BUCKETS = 1 << 17
EPOCHS = 3
BLOCK = 128
CACHED_WORDS = 1_000_000
TOGETHER = 500_000

_LETTER = re.compile(r"[^\W\d_]")


def features(word: str) -> list[int]:
    """Hashed features of a word, in lower case."""
    word = f"<{word.lower()}>"
    parts = [word, "a" + word[:3], "z" + word[-3:], "z" + word[-4:], *(word[i : i + 3] for i in range(len(word) - 2))]
    return [crc32(p.encode("utf-8", "replace")) % BUCKETS for p in parts]


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The summed weights of each word's features, per language, over the root of their number."""
    found = [features(w) for w in words]
    sizes = np.array([len(f) for f in found])
    flat = np.fromiter((x for f in found for x in f), dtype=np.int64, count=sizes.sum())
    return np.add.reduceat(weights[flat], np.cumsum(sizes) - sizes) / np.sqrt(sizes)[:, None]


def forward_backward(seen: np.ndarray, move: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward weights, scaled per word, of sequences laid end to end.

    Sequences are cut into blocks whose products of steps are built side by side and then chained, which is exact: the number of
    steps depends on the block and not on the longest text.
    """
    n = seen.shape[1]
    counts = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(lengths)), counts)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = (np.cumsum(lengths) - lengths)[owner] + turn * BLOCK
    sizes = np.minimum(lengths[owner] - turn * BLOCK, BLOCK)
    ahead, behind = np.empty((len(seen), n, n)), np.empty((len(seen), n, n))
    scaled = lambda x: x / x.sum(axis=(1, 2), keepdims=True)
    whole = np.tile(np.eye(n), (len(owner), 1, 1))
    for t in range(int(sizes.max())):
        on = np.flatnonzero(sizes > t)
        whole[on] = scaled((whole[on].reshape(-1, n) @ move).reshape(-1, n, n) * seen[begins[on] + t][:, None, :])
        ahead[begins[on] + t] = whole[on]
    back = np.tile(np.eye(n), (len(owner), 1, 1))
    for t in range(int(sizes.max()) - 1, -1, -1):
        on = np.flatnonzero(sizes > t)
        behind[begins[on] + t] = back[on]
        back[on] = scaled(np.einsum("ij,bjk->bik", move, seen[begins[on] + t][:, :, None] * back[on]))
    enter, leave = np.ones((len(owner), n)) / n, np.ones((len(owner), n)) / n
    last = int(turn.max())
    for k in range(1, last + 1):
        at = np.flatnonzero(turn == k)
        x = np.einsum("bi,bij->bj", enter[at - 1], whole[at - 1])
        enter[at] = x / x.sum(axis=1, keepdims=True)
    for k in range(last, 0, -1):
        at = np.flatnonzero(turn == k)
        x = np.einsum("bij,bj->bi", back[at], leave[at])
        leave[at - 1] = x / x.sum(axis=1, keepdims=True)
    of = np.repeat(np.arange(len(owner)), sizes)
    return np.einsum("bi,bij->bj", enter[of], ahead), np.einsum("bij,bj->bi", behind, leave[of])


def train(spans: pd.DataFrame, languages: list[str], seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(feature weights, transition scores) from (lang, words) spans, chained at random into texts that switch language."""
    random = np.random.default_rng(seed)
    label = spans.lang.map({x: i for i, x in enumerate(languages)}).to_numpy()
    parsed = [[features(w) for w in words] for words in spans.words]
    weights, move = np.zeros((BUCKETS, len(languages))), np.zeros((len(languages), len(languages)))
    power_w, power_m = np.full(BUCKETS, 1e-8), np.full(move.shape, 1e-8)
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(len(spans)), max(1, len(spans) // 300)):
            words = [f for i in batch for f in parsed[i]]
            gold = np.repeat(label[batch], [len(parsed[i]) for i in batch])
            texts = np.array([sum(len(parsed[i]) for i in batch[k : k + SWITCHES]) for k in range(0, len(batch), SWITCHES)])
            sizes = np.array([len(f) for f in words])
            flat, owner = np.concatenate(words), np.repeat(np.arange(len(words)), sizes)
            score = np.add.reduceat(weights[flat], np.cumsum(sizes) - sizes) / np.sqrt(sizes)[:, None]
            seen, step = np.exp(score - score.max(axis=1, keepdims=True)), np.exp(move)
            forward, backward = forward_backward(seen, step, texts)
            both = forward * backward
            error = both / both.sum(axis=1, keepdims=True)
            error[np.arange(len(gold)), gold] -= 1
            inner = np.setdiff1d(np.arange(1, len(gold)), np.cumsum(texts))
            pair = forward[inner - 1][:, :, None] * step * (seen * backward)[inner][:, None, :]
            pair = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            np.subtract.at(pair, (gold[inner - 1], gold[inner]), 1)
            spread = (error / np.sqrt(sizes)[:, None])[owner]
            slope = np.stack([np.bincount(flat, spread[:, k], minlength=BUCKETS) for k in range(len(languages))], axis=1)
            power_w += (slope**2).sum(axis=1)
            power_m += pair**2
            weights -= 0.5 * slope / np.sqrt(power_w)[:, None]
            move -= 0.2 * pair / np.sqrt(power_m)
    return weights.astype(np.float32), move


class Labeller:
    """Languages of texts, with the scores of words seen before kept at hand."""

    def __init__(self, weights: np.ndarray, move: np.ndarray, languages: list[str]) -> None:
        self.weights, self.step, self.languages = weights, np.exp(move - move.max()), languages
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.seen, self.letters = np.zeros((0, len(self.languages))), np.zeros(0)

    def learn(self, words: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.clear()
        if new := [w for w in words if w not in self.known]:
            score = word_scores(new, self.weights)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.seen = np.concatenate([self.seen, np.exp(score - score.max(axis=1, keepdims=True))])
            self.letters = np.append(self.letters, [_LETTER.search(w) is not None for w in new])

    def label(self, texts: list[str]) -> tuple[list[str], list[float]]:
        words = [text.split() for text in texts]
        self.learn({w for row in words for w in row})
        lengths = np.array([len(row) for row in words])
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        if not lengths.any():
            return names, scores
        ids = np.fromiter((self.known[w] for row in words for w in row), dtype=np.int64, count=lengths.sum())
        some = np.flatnonzero(lengths)
        forward, backward = forward_backward(self.seen[ids], self.step, lengths[some])
        both = forward * backward
        both *= (self.letters[ids] / both.sum(axis=1))[:, None]
        sums = np.add.reduceat(both, np.cumsum(lengths[some]) - lengths[some])
        for i, row in zip(some.tolist(), sums, strict=True):
            if row.sum() > 0:
                names[i], scores[i] = self.languages[int(row.argmax())], float(min(row.max() / row.sum(), 1.0))
        return names, scores


def detect_languages(documents: DataFrame, training: Column, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, lang_pred, score): the language with most of a text's words, by their probabilities in context, and its share.

    Learns from ``sample`` documents of each language (those with the smallest hashes of doc_id) among rows where
    ``training`` holds and lang is not null, and of each from ``SPANS`` stretches of ``SPAN`` words; the bound is for fitting alone. Every text is read
    whole. ``und`` with score 0 is returned for a null text, one without a letter, and where there is nothing to learn from.
    """
    labelled = documents.filter(training & F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    if not languages:
        return documents.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    chosen = [labelled.filter(F.col("lang") == x).select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for x in languages]
    chosen = reduce(DataFrame.unionByName, chosen).select("doc_id").distinct()

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            rows = []
            for doc_id, lang, text in zip(x.doc_id, x.lang, x.text, strict=True):
                words = [w for w in text.split() if _LETTER.search(w)]
                for k in range(SPANS if words else 0):
                    first = crc32(f"{doc_id}/{k}".encode()) % max(len(words) - SPAN + 1, 1)
                    rows.append((lang, words[first : first + SPAN]))
            yield pd.DataFrame(rows, columns=["lang", "words"])

    bounded = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "lang", "text")
    spans = bounded.mapInPandas(stretches, "lang string, words array<string>").toPandas()
    if spans.empty:
        return documents.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    spans = spans.iloc[np.argsort([crc32(" ".join(w).encode("utf-8", "replace")) for w in spans.words], kind="stable")]
    model = documents.sparkSession.sparkContext.broadcast((*train(spans, languages), languages))  # features times languages

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(*model.value)
        for x in batches:
            texts = x.text.fillna("")
            part = texts.str.len().cumsum() // (6 * TOGETHER)
            for _, rows in texts.groupby(part):
                names, scores = labeller.label(rows.tolist())
                yield pd.DataFrame({"doc_id": x.doc_id[rows.index], "lang_pred": names, "score": scores})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")
