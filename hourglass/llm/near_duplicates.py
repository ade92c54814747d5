"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets confirm them.

A sketch holds, per register, the smallest of exponentially distributed hash values of a document's
shingles, kept as a whole number on an exponential scale. Registers of a union are the larger ones of its
parts, and two sets agree in a register more often the more they share. Runs of registers serve as bucket keys;
a likelihood over all registers drops hopeless candidates; shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.components import link_in_blocks, link_through_buckets, shared_counts
from hourglass.llm.textbytes import mix, shingle_sets, text_slices

REGISTERS = 256
BASE = 1.1
RATE = 20.0
TOP = 254
BAND = 6
BANDS = REGISTERS // BAND

_U = np.uint64
_VISITS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set (uint8; all zero for an empty set).

    Each element visits every register once, with values that rise from visit to visit, so a set is done once
    all of its registers have been visited: large sets need few visits per element.
    """
    out = np.zeros((len(sets), REGISTERS), dtype=np.uint8)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    if len(row) == 0:
        return out
    element = np.concatenate(sets)
    flat = out.reshape(-1)
    for visit in range(REGISTERS):
        register = ((element >> _U(8)) + _U(visit) * (element | _U(1))) & _U(REGISTERS - 1)
        part = (mix(element + _VISITS[visit]) >> _U(11)).astype(np.float64) / 2.0**53
        value = -np.log1p(-np.minimum((visit + part) / REGISTERS, 1 - 1e-12)) / RATE
        level = np.clip(np.floor(1 - np.log(np.maximum(value, 1e-300)) / np.log(BASE)), 1, TOP).astype(np.uint8)
        np.maximum.at(flat, row * REGISTERS + register.astype(np.int64), level)
        still = (out == 0).any(axis=1)[row]
        if not still.any():
            break
        element, row = element[still], row[still]
    return out


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sketched sets of known sizes, on a grid of hundredths."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    grid = np.arange(0, 1.001, 0.01)[None, :]
    step = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    p, q = step(share - (1 - share) * grid), step(1 - share - share * grid)
    score = above * np.log(p) + below * np.log(q) + (a.shape[1] - above - below) * np.log(np.maximum(1 - p - q, 1e-9))
    possible = grid <= np.minimum(share / (1 - share), (1 - share) / share) + 0.01
    return np.where(possible, score, -np.inf).argmax(axis=1) / 100


def _sketched(documents: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                        pa.array([x.tobytes() for x in sketches(sets)], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "digest", "sketch"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest long, sketch binary")


def _band_keys(sketch: DataFrame) -> DataFrame:
    """(bucket, node): a document's registers, ``BAND`` at a time, hashed with the band's number."""
    keys = [F.xxhash64(F.lit(k), F.substring("sketch", 1 + k * BAND, BAND)) for k in range(BANDS)]
    return sketch.select(F.explode(F.array(*keys)).alias("bucket"), F.col("doc_id").alias("node")).distinct()


def _sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles): the full shingle sets of the wanted documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"]
                )

    return documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(run, "doc_id long, shingles binary")


def _confirm(documents: DataFrame, sketch: DataFrame, words: int, percent: int) -> Callable[[DataFrame], DataFrame]:
    """Keeps the pairs that link: likely ones by their sketches, then by their full sets."""

    def hopeful(batches):
        for x in batches:
            if len(x):
                a, b = (np.frombuffer(b"".join(x[c]), dtype=np.uint8).reshape(len(x), -1) for c in ("sketch_a", "sketch_b"))
                similarity = likely_similarity(a, b, x.size_a.to_numpy(float), x.size_b.to_numpy(float))
                yield x.loc[similarity >= percent / 100 - 0.17, ["a", "b"]]

    def compared(batches):
        for x in batches:
            keep = []
            for a, b in zip(x.shingles_a, x.shingles_b, strict=True):
                a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield x.loc[keep, ["a", "b"]]

    def confirm(pairs: DataFrame) -> DataFrame:
        of = lambda s: sketch.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"size_{s}"), F.col("sketch").alias(f"sketch_{s}"))
        fit = F.expr(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
        likely = pairs.join(of("a"), "a").join(of("b"), "b").filter(fit).mapInPandas(hopeful, "a long, b long").checkpoint()
        wanted = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = _sets(documents, wanted, words).checkpoint()
        side = lambda s: sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"shingles_{s}"))
        return likely.join(side("a"), "a").join(side("b"), "b").mapInPandas(compared, "a long, b long")

    return confirm


def _settle(documents: DataFrame, words: int, percent: int) -> Callable[[DataFrame], DataFrame]:
    """Links across components of a bucket, by full sets, block by block."""

    def compare(members: pd.DataFrame, probes: pd.DataFrame) -> list[tuple[int, int]]:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in members.shingles]
        sizes = np.array([len(s) for s in sets])
        shared = shared_counts(sets)
        nodes, components = members.node.to_numpy(), members.component.to_numpy()
        found = []
        for node, component, s in zip(probes.node, probes.component, probes.shingles, strict=True):
            s = np.frombuffer(s, dtype=np.uint64)
            both = shared(s)
            linked = np.flatnonzero((100 * both >= percent * (sizes + len(s) - both)) & (components != component))
            found += [(node, other) for other in nodes[linked[np.unique(components[linked], return_index=True)[1]]].tolist()]
        return found

    def settle(mixed: DataFrame) -> DataFrame:
        sets = _sets(documents, mixed.select(F.col("node").alias("doc_id")).distinct(), words).withColumnRenamed("doc_id", "node")
        return link_in_blocks(mixed, sets, compare)

    return settle


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of documents linked by near-equal shingle sets.

    A document's set is its distinct runs of ``words`` words (words by ASCII white space, A-Z as a-z); with fewer
    words, the whole sequence; without words or text, nothing, and then it links with nothing. Two documents link
    where 100 * shared >= ``percent`` * united shingles. ``component_id`` is the smallest doc_id reachable and
    ``kept`` marks that document. Documents with equal sets are one node, so copies cost one row each. Rows with a
    null doc_id are left out; columns other than doc_id and text are not read.
    """
    sketched = _sketched(documents.filter("doc_id is not null"), words).checkpoint()
    full = sketched.filter("n_shingles > 0")
    nodes = full.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    distinct = full.join(nodes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).checkpoint()
    groups = link_through_buckets(_band_keys(distinct), _confirm(documents, distinct, words, percent), _settle(documents, words, percent))
    placed = nodes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return sketched.drop("sketch").join(placed, ["digest", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
