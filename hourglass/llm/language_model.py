"""Scoring of documents by a trigram language model that is counted over the whole corpus.

Texts are taken in batches of some hundred thousand words. A batch sends each of its different n-grams once, with its own count, to the shard
that the n-gram's hash names; the shard adds up all batches and answers each. So every n-gram counts, however rare, no process holds the
whole model, and a frequent n-gram costs its shard no more than one entry per batch. Shards count in several passes, which bounds the disk that
the n-grams take on their way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.textbytes import mix, text_slices, word_hashes
from hourglass.session import drop_shuffles, fresh_folder

DISCOUNT = 0.75
BATCH_TOKENS = 500_000
LEAST_SHARDS = 256
PASSES = 2

_U = np.uint64
_END = mix(np.array([3], dtype=np.uint64))[0]
_BEFORE, _SECOND_BEFORE = _U(0x9E3779B97F4A7C15), _U(0xD6E8FEB86659FD93)
_FIRST, _ALONE = 1, 2  # marks of a reply: the batch is the first that counted the n-gram, or the only one that has it
_ORDER = _U(3)  # the bits of a key that tell words (0), pairs (1) and triples (2) apart

_BATCH = "batch long, doc_ids array<long>, sizes binary, trained binary, listed binary, words binary, tokens long"
_REQUEST = "shard int, batch long, keys binary, counts binary"
_REPLY = "batch long, shard int, reply binary, total long, distinct long, once long, twice long"


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers of one type in few bytes: first the lowest byte of each, then the next, as the high ones are mostly zero."""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unsqueeze(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd")
    return np.frombuffer(planes, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _steps(rising: np.ndarray) -> np.ndarray:
    """The first number and each one's distance from the one before it; their running sum gives the numbers back."""
    return np.diff(rising, prepend=rising.dtype.type(0))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the place of each key among them.

    Plain numbers sort several times faster than their places do, so the places are sorted as the low bits of the keys. Should two keys
    differ in those bits alone and come out in the wrong order, the places are sorted after all.
    """
    low = _U((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    rising = keys[order]
    if (rising[1:] < rising[:-1]).any():
        order = np.argsort(keys)
        rising = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = rising[1:] != rising[:-1]
    places = np.empty(len(keys), dtype=np.int64)
    places[order] = np.cumsum(new) - 1
    return rising[new], places


def _batches(documents: DataFrame) -> DataFrame:
    """Documents by batches: their sizes in tokens, which are for training, and their words as places in the batch's list of hashes."""

    def pack(number: int, held: list[tuple]) -> pa.RecordBatch:
        ids, sizes, trained, words = zip(*held, strict=True)
        listed, places = distinct(np.concatenate(words))
        common = np.argsort(-np.bincount(places), kind="stable")  # common words get small numbers, which take fewer bytes
        listed, places = listed[common], np.argsort(common)[places]
        row = {"batch": number, "doc_ids": [i for x in ids for i in x], "sizes": np.concatenate(sizes).astype(np.int64).tobytes()}
        row |= {"trained": np.concatenate(trained).tobytes(), "listed": squeeze(_steps(listed)), "words": squeeze(places.astype(np.int32)), "tokens": len(places)}
        return pa.RecordBatch.from_pylist([row], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            trained = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for first, data, offsets in text_slices(batch.column(1)):
                words, starts = word_hashes(data, offsets)
                rows = slice(first, first + len(starts) - 1)
                held.append((batch.column(0)[rows].to_pylist(), np.diff(starts) + 1, trained[rows], np.insert(words, starts[1:], _END)))
                size += len(held[-1][3])
                if size >= BATCH_TOKENS:
                    yield pack(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield pack(number, held)

    kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4, pa.int64()]
    schema = pa.schema(list(zip((f.split()[0] for f in _BATCH.split(", ")), kinds, strict=True)))
    return documents.mapInArrow(run, _BATCH)


def _ngrams(row: dict, sizes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Where the words, pairs and triples of a batch end, and their keys in that order."""
    words = np.cumsum(unsqueeze(row["listed"], np.uint64))[unsqueeze(row["words"], np.int32)]
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = [np.arange(len(words)), np.flatnonzero(place >= 1), np.flatnonzero(place >= 2)]
    pairs = words[ends[1]] + words[ends[1] - 1] * _BEFORE
    triples = words[ends[2]] + words[ends[2] - 1] * _BEFORE + words[ends[2] - 2] * _SECOND_BEFORE
    return ends, np.concatenate([mix(x + _U(k)) & ~_ORDER | _U(k) for k, x in enumerate((words, pairs, triples))])


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of keys, so replies in order of shards are in order of keys."""
    return (keys >> _U(32)) * _U(shards) >> _U(32)


def _counts(row: dict, shards: int, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of a batch in this pass's shards, and how often each stands in the batch's training texts."""
    sizes = np.frombuffer(row["sizes"], dtype=np.int64)
    ends, keys = _ngrams(row, sizes)
    trained = np.repeat(np.frombuffer(row["trained"], dtype=bool), sizes)
    inside = _shard(keys, shards) % _U(PASSES) == turn
    others, n = np.unique(keys[inside & ~np.concatenate([trained[e] for e in ends])], return_counts=True)
    keys, counts = np.unique(keys[inside], return_counts=True)
    counts[np.searchsorted(keys, others)] -= n
    return keys, counts


class _Grams:
    """The different n-grams of a batch by rising key, and which of them end at each token (-1: the text is too short there)."""

    def __init__(self, row: dict) -> None:
        self.sizes = np.frombuffer(row["sizes"], dtype=np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.ends, keys = _ngrams(row, self.sizes)
        self.keys, found = distinct(keys)
        self.at = np.full((3, len(self.ends[0])), -1)
        for k, part in enumerate(np.split(found, np.cumsum([len(e) for e in self.ends])[:-1])):
            self.at[k, self.ends[k]] = part

    def contexts(self, k: int) -> np.ndarray:
        """The n-gram before the last word of each pair (k = 1) or triple (k = 2)."""
        return self.at[k - 1, self.ends[k] - 1]

    def followers(self, owned: np.ndarray) -> np.ndarray:
        """How many of the ``owned`` n-grams continue each n-gram."""
        out = np.zeros(len(self.keys), dtype=np.int64)
        for k in (1, 2):
            context = np.full(len(self.keys), -1)
            context[self.at[k, self.ends[k]]] = self.contexts(k)
            out += np.bincount(context[owned & (context >= 0)], minlength=len(out))
        return out

    def continued(self, reply: np.ndarray) -> np.ndarray:
        """Places of the n-grams with a count of two or more that a word follows in this batch, where other batches have the n-gram too."""
        found = np.zeros(len(self.keys), dtype=bool)
        found[self.contexts(1)] = found[self.contexts(2)] = True
        return np.flatnonzero(found & (reply >> 2 > 1) & (reply & _ALONE == 0))


def _requests(batch: int, keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row per shard."""
    edges = np.searchsorted(_shard(keys, shards), np.arange(shards + 1, dtype=np.uint64))
    some = np.flatnonzero(np.diff(edges))
    cut = lambda x: [x[edges[i] : edges[i + 1]] for i in some]
    columns = [pa.array(some.astype(np.int32)), pa.array(np.full(len(some), batch))]
    columns += [pa.array([squeeze(_steps(x)) for x in cut(keys)], pa.binary()), pa.array([squeeze(x) for x in cut(counts.astype(np.int32))], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in _REQUEST.split(", ")])


def _add_up(x: pd.DataFrame) -> pd.DataFrame:
    """A shard's replies: four times the total of each key, and its marks.

    The first row also has the sum of all word counts, and how many words there are, are there once and are there twice.
    """
    counts = [unsqueeze(c, np.int32) for c in x["counts"]]
    sizes, counts = [len(c) for c in counts], np.concatenate(counts)
    keys, found = distinct(np.concatenate([np.cumsum(unsqueeze(k, np.uint64)) for k in x["keys"]]))
    totals = np.bincount(found, counts, minlength=len(keys)).astype(np.int64)
    counted = np.flatnonzero(counts)[::-1]
    owner = np.full(len(keys), -1)
    owner[found[counted]] = counted
    reply = 4 * totals[found] + _ALONE * (np.bincount(found, minlength=len(keys)) == 1)[found]
    reply[owner[owner >= 0]] += _FIRST
    out = pd.DataFrame({"batch": x.batch, "shard": x.shard, "reply": [squeeze(r) for r in np.split(reply, np.cumsum(sizes)[:-1])]})
    words = totals[(keys & _ORDER == 0) & (totals > 0)]
    for name, n in {"total": words.sum(), "distinct": len(words), "once": (words == 1).sum(), "twice": (words == 2).sum()}.items():
        out[name] = np.append(n, np.zeros(len(out) - 1, dtype=np.int64))
    return out


def _replies(requests: DataFrame) -> DataFrame:
    spark = requests.sparkSession
    folder = fresh_folder(spark, "ngram-counts")
    with drop_shuffles(spark):
        requests.groupBy("shard").applyInPandas(_add_up, _REPLY).write.parquet(folder)
    return spark.read.schema(_REPLY).parquet(folder)


def _by_batch(replies: DataFrame, name: str) -> DataFrame:
    return replies.groupBy("batch").agg(F.array_sort(F.collect_list(F.struct("shard", "reply"))).alias(name))


def _numbers(replies: list[dict] | None) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.int64), *(unsqueeze(r["reply"], np.int64) for r in replies or [])])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document, by a model of those where ``training`` holds.

    Tokens are words by ASCII white space with A-Z as a-z, and one end per text; a null text has its end alone. All words, pairs and triples of
    the training texts count. ``base_score`` is an add-0.1 unigram score; ``score`` is the log10 probability by a trigram model with absolute
    discounting, where all unknown words share the weight that discounting takes from known ones.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "word-batches")
    _batches(documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("trained"))).write.parquet(folder)
    batches = spark.read.schema(_BATCH).parquet(folder)
    shards = LEAST_SHARDS + (batches.agg(F.sum("tokens")).first()[0] or 0) // BATCH_TOKENS

    def count(turn: int) -> DataFrame:
        def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(rows):
                yield _requests(row["batch"], *_counts(row, shards, turn), shards)

        return _replies(batches.mapInArrow(run, _REQUEST))

    def count_followers(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(rows):
            grams, reply = _Grams(row), _numbers(row["counted"])
            asked = grams.continued(reply)
            yield _requests(row["batch"], grams.keys[asked], grams.followers(reply & _FIRST > 0)[asked], shards)

    counted = reduce(DataFrame.unionByName, [count(turn) for turn in range(PASSES)])
    total, distinct, once, twice = (n or 0 for n in counted.agg(*(F.sum(c) for c in ("total", "distinct", "once", "twice"))).first())
    known = batches.join(_by_batch(counted, "counted"), "batch")
    followed = _replies(known.mapInArrow(count_followers, _REQUEST))
    off = (once + 1) / (once + 2 * twice + 2)
    spare = off * distinct / total if total else 1.0

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(rows):
            grams, reply = _Grams(row), _numbers(row["counted"])
            n, followers = reply >> 2, grams.followers(reply & _FIRST > 0)  # complete for n-grams of this batch alone
            followers[n == 1] = 1
            followers[grams.continued(reply)] = _numbers(row["followed"]) >> 2
            words = n[grams.at[0]]
            chance = np.where(words > 0, (words - off) / max(total, 1), spare)
            for k in (1, 2):
                context, end = grams.contexts(k), grams.ends[k]
                seen = n[context] > 0
                context, end = context[seen], end[seen]
                own = np.maximum(n[grams.at[k, end]] - DISCOUNT, 0)
                chance[end] = (own + DISCOUNT * followers[context] * chance[end]) / n[context]
            base = np.log10((words + 0.1) / (total + 0.1 * (distinct + 1)))
            sums = [np.add.reduceat(x, grams.begins) for x in ((words > 0).astype(np.int64), base, np.log10(chance))]
            columns = [pa.array(row["doc_ids"], pa.int64()), grams.sizes, sums[0], np.full(len(grams.sizes), total, dtype=np.int64), *sums[1:]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answered = known.join(_by_batch(followed, "followed"), "batch", "left")
    return answered.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
