"""Packing of tokenised documents into sequences of fixed length.

The plan is made on the histogram of piece lengths, which has at most as many entries as a sequence has tokens, so its cost
does not depend on the number of documents. Large lengths are rounded up within groups of equally many pieces; a
linear program over ways to fill a sequence with few sizes gives the sequences to use; real pieces take the rounded places, and sequences
that come out nearly full stay; all other pieces, the small ones among them, go where they fit best. Documents then look up their places by length and rank.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 64
SMALL = 4
SLACK = 256

#: How texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space that the split pattern can't take, as it tries every length of them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")

END_OF_TEXT = "<|endoftext|>"


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of byte-pair ranks, read once per worker. Its one special token has the number after the last rank."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text. A long run of white space is merged by itself; its last character goes with the word after it, as the pattern has it."""
    found, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += [tokenizer.encode_to_numpy(text[start : run.start()], allowed_special="all"), tokenizer._encode_single_piece(text[run.start() : end])]
        start = end
    return np.concatenate([*found, tokenizer.encode_to_numpy(text[start:], allowed_special="all")])


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, task, rank): every document's tokens and ``end_id``, cut where longer than a sequence.

    Pieces have ``capacity`` tokens but the first, which takes what is over. ``rank`` counts the pieces of a length within a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ranks = encoder(tokenizer)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 256):
                part, rows = batch.slice(first, 256), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encode(ranks, text or "").astype("<u4").tobytes() + end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), task, int(seen[b - a])))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=names), schema=schema, preserve_index=False)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
    schema = pa.schema([(n, pa.int32() if n in ("piece", "task") else pa.int64()) for n in names])
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long")


def fill_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Ways to fill a sequence, as numbers of each size, and how often to use each: a linear program's answer, rounded down.

    Columns are made as needed: the best new way to fill a sequence at the current value of each size.
    """
    m, least = len(sizes), int(sizes.min())
    basis = np.diag(capacity // sizes).astype(float)
    while True:
        inverse = np.linalg.inv(basis)
        used, worth = inverse @ counts, np.ones(m) @ inverse
        best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for low in range(least, capacity + 1, least):  # within ``least`` places, none depends on another
            rooms = np.arange(low, min(low + least, capacity + 1))
            value = np.where(sizes <= rooms[:, None], best[np.maximum(rooms[:, None] - sizes, 0)] + worth, -1)
            choice[rooms] = value.argmax(axis=1)
            best[rooms] = value.max(axis=1)
        if best[capacity] <= 1 + 1e-7:
            return [(basis[:, j].astype(int), int(used[j] + 1e-7)) for j in range(m) if used[j] >= 1 - 1e-7]
        new, room = np.zeros(m), capacity
        while room >= least and choice[room] >= 0:
            new[choice[room]] += 1
            room -= sizes[choice[room]]
        step = inverse @ new
        ratio = np.where(step > 1e-9, np.maximum(used, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = new


@dataclass
class Plan:
    """Runs of equal sequences and where pieces go: of each length, ranks from ``rank`` on go to sequences from ``sequence`` on."""

    left: np.ndarray
    places: list[tuple[int, int, int, int, int, int]] = field(default_factory=list)
    taken: dict[int, int] = field(default_factory=dict)
    sequences: int = 0

    def put(self, length: int, runs: int, first: int, per: int, offset: int) -> None:
        """``per`` pieces of a length, one behind the other, into each of ``runs`` sequences."""
        rank = self.taken.get(length, 0)
        self.places.append((length, rank, first, per, offset, runs * per))
        self.taken[length] = rank + runs * per
        self.left[length] -= runs * per


def plan_packing(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """(length, rank, sequence, per, offset, n): places for all pieces of a histogram of lengths.

    The ``n`` pieces of a length from ``rank`` on lie in sequences from ``sequence`` on, ``per`` of them in each from ``offset`` on.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan, open_ = Plan(left), []  # open_: (room, sequences, first sequence)
    lengths = np.arange(capacity, capacity // SMALL, -1)
    lengths = lengths[left[lengths] > 0]
    if len(lengths):
        reached = np.cumsum(left[lengths])
        group = np.minimum((reached - left[lengths]) * GROUPS // reached[-1], GROUPS - 1)
        heads = np.unique(group, return_index=True)[1]
        members = np.split(lengths, heads[1:])
        counts = np.array([left[m].sum() for m in members], dtype=float)
        for pattern, times in fill_patterns(lengths[heads], counts, capacity):
            alike = [((), times)]  # pieces in a sequence, and how many sequences have them
            for g in np.repeat(np.arange(len(heads)), pattern):
                filled = []
                for pieces, runs in alike:
                    for length in members[g].tolist():
                        if n := int(min(runs, left[length])):
                            left[length] -= n
                            filled.append(((*pieces, length), n))
                            runs -= n
                    filled.append((pieces, runs))
                alike = [x for x in filled if x[1]]
            for pieces, runs in alike:
                np.add.at(left, list(pieces), runs)
                room = capacity - sum(pieces)
                if room <= capacity // SLACK:
                    for k, length in enumerate(pieces):
                        plan.put(length, runs, plan.sequences, 1, sum(pieces[:k]))
                    open_.append((room, runs, plan.sequences))
                    plan.sequences += runs
    for length in range(capacity, 0, -1):
        open_.sort()
        kept = []
        for room, runs, first in open_:
            per = room // length
            full = min(runs, int(left[length]) // per) if per else 0
            if full:
                plan.put(length, full, first, per, capacity - room)
                kept.append((room - per * length, full, first))
                runs, first = runs - full, first + full
            if runs and per and left[length]:
                some = int(left[length])
                plan.put(length, 1, first, some, capacity - room)
                kept.append((room - some * length, 1, first))
                runs, first = runs - 1, first + 1
            if runs:
                kept.append((room, runs, first))
        while left[length]:
            per = min(capacity // length, int(left[length]))
            runs = int(left[length]) // per
            kept.append((capacity - per * length, runs, plan.sequences))
            plan.put(length, runs, plan.sequences, per, 0)
            plan.sequences += runs
        open_ = [x for x in kept if x[0]]
    return pd.DataFrame(plan.places, columns=["length", "rank", "sequence", "per", "offset", "n"]).sort_values(["length", "rank"])


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): every token of every document in sequences of at most ``capacity``.

    ``tokenizer`` is the path of a file of byte-pair ranks that every executor has. A null text is empty and has its end token alone. Only documents longer
    than a sequence are cut. Equal rows are packed each for itself; an empty table gives no rows.
    """
    pieces = token_pieces(documents, tokenizer, capacity).checkpoint()
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    histogram = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``capacity`` rows
    plan = plan_packing(histogram, capacity)
    table = {c: plan[c].to_numpy(dtype=np.int64) for c in plan}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = np.int64(1) << 48
        keys = table["length"] * step + table["rank"]
        for x in batches:
            rank = x["rank"].to_numpy() + x["before"].to_numpy()
            at = np.searchsorted(keys, x["length"].to_numpy() * step + rank, side="right") - 1
            turn, within = np.divmod(rank - table["rank"][at], table["per"][at])
            x["sequence_id"] = table["sequence"][at] + turn
            x["offset"] = table["offset"][at] + within * x["length"]
            yield x[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    return pieces.join(starts, ["length", "task"]).mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
