"""Exact top-k inner products over whole-number vectors, pruned by vector length.

Candidates lie in buckets of neighbouring lengths. A query's score to beat turns into a cosine to beat in each
bucket: above 1, the bucket is skipped; near 1, only candidates whose leading coordinates can still reach it are
multiplied out; low, only those that are long enough.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.positions import with_positions
from hourglass.llm.vectors import best_of_blocks, finite, matrix, same_width, top_rows

BUCKET = 8192
SEEDS = 1024
FOCUS = 3
COORDINATES_FROM = 0.5
EXACT = 2.0**53


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T of whole numbers, exact; values beyond 64 bits stop at their ends."""
    width = max(a.shape[1], 1)
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = whole(a) @ whole(b).T if a.shape[1] else np.zeros((len(a), len(b)), dtype=object)
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def search_bucket(query: np.ndarray, bucket: np.ndarray, lengths: np.ndarray, beat: float) -> np.ndarray:
    """Rows of the bucket that may reach the score ``beat``: length pruning, or coordinate pruning where the cosine to beat is high."""
    length = np.sqrt(query @ query)
    longest = lengths.max()
    if not np.isfinite(beat) or beat <= 0 or length == 0 or longest == 0:
        return np.arange(len(bucket)) if beat <= 0 else np.zeros(0, dtype=int)
    cosine = beat / (length * longest) * (1 - 1e-9)
    if cosine > 1:
        return np.zeros(0, dtype=int)
    rows = np.flatnonzero(lengths * length >= beat * (1 - 1e-9))
    if cosine >= COORDINATES_FROM:
        unit = query / length
        for f in np.argsort(-np.abs(unit))[:FOCUS]:
            # The rest of two unit vectors multiplies to at most the product of their rests' lengths.
            part = bucket[rows, f] / lengths[rows]
            reach = part * unit[f] + np.sqrt(np.maximum(1 - part**2, 0) * max(1 - unit[f] ** 2, 0))
            rows = rows[reach >= beat / (length * lengths[rows]) - 1e-9]
    return rows


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products of floor(scale * component), ties to the smaller vec_id.

    ``queries`` are rows of the same form (vec_id, embedding); candidates with the query's own vec_id are left out. Vectors that
    are null or hold null or non-finite components take no part; an empty vector is a zero vector. The score to beat
    at the start comes from the ``SEEDS`` longest vectors, which are real candidates, so nothing is lost by it.
    """
    whole = lambda df: finite(df).withColumn("embedding", F.transform("embedding", lambda v: F.floor(v * scale).cast("double"))).dropDuplicates(["vec_id"])
    candidates = whole(vectors).withColumn("length", F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v)))
    seeds = candidates.orderBy(F.desc("length"), "vec_id").limit(SEEDS).toPandas()
    seed_ids, seed_matrix = seeds.vec_id.to_numpy(), matrix(seeds.embedding)

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        ids, query_ids = c.vec_id.to_numpy(), q.vec_id.to_numpy()
        a, b = same_width(matrix(q.embedding), matrix(c.embedding))
        seeded = products(*same_width(a, seed_matrix)).astype(float)
        seeded[query_ids[:, None] == seed_ids] = -np.inf
        beat = np.sort(seeded, axis=1)[:, -k] if seeded.shape[1] >= k else np.full(len(a), -np.inf)
        lengths, found = np.sqrt((b * b).sum(axis=1)), []
        for i, least in enumerate(beat.tolist()):
            rows = search_bucket(a[i], b, lengths, least)
            rows = rows[ids[rows] != query_ids[i]]
            scores = products(a[i : i + 1], b[rows])[0]
            good = np.lexsort((ids[rows], -scores))[:k]
            found.append((np.full(len(good), i), ids[rows[good]], scores[good]))
        return top_rows(query_ids, *(np.concatenate(x) for x in zip(*found, strict=True)), k)

    ordered = with_positions(candidates, [F.desc("length"), F.col("vec_id")])
    buckets = ordered.select(F.floor(F.col("position") / BUCKET).alias("block"), "vec_id", "embedding")
    return best_of_blocks(whole(queries), buckets, search, k, "long")
