"""Nearest neighbours by one-bit codes with error bounds.

A vector, less the centre of its block, is turned at random and kept as the signs of its components, with its length and the
cosine between it and its code. From these the inner product with a query is estimated with a known error; only
vectors whose upper bound reaches the best lower bounds are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.vectors import best_of_blocks, finite, matrix, same_width, top_rows

BLOCK = 8192
ERROR = 1.5  # deviations; one vector in some 80 true neighbours was beyond in a test with 64 components
FIRST = 4
TOGETHER = 64  # queries estimated at once


def rotation(width: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    turn, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return turn * np.sign(np.diag(upper))


class Codes:
    """Packed sign bits and correction scalars of the rows of a matrix."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.width = max(vectors.shape[1], 1)
        self.turn = rotation(vectors.shape[1])
        self.centre = vectors.mean(axis=0)
        turned = (vectors - self.centre) @ self.turn
        self.lengths = np.sqrt((turned**2).sum(axis=1))
        self.bits = np.packbits(turned > 0, axis=1)
        aligned = np.abs(turned).sum(axis=1) / np.sqrt(self.width)
        self.cosines = np.where(self.lengths > 0, aligned / np.where(self.lengths > 0, self.lengths, 1), 1)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of each query with all rows, and how far they may be off."""
        signs = np.unpackbits(self.bits, axis=1, count=self.turn.shape[1]).astype(np.float32) * 2 - 1
        code = (queries @ self.turn).astype(np.float32) @ signs.T / np.sqrt(self.width)
        scale = (self.lengths / self.cosines).astype(np.float32)
        spread = scale * np.sqrt(np.maximum(1 - self.cosines**2, 0) / max(self.width - 1, 1)) * ERROR + 1e-5 * scale
        lengths = np.sqrt((queries**2).sum(axis=1))
        return (queries @ self.centre)[:, None] + scale * code, lengths[:, None] * spread


def _kth(scores: np.ndarray, k: int) -> float:
    """The k-th highest score; without so many, the lowest bound that keeps all but excluded rows."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else np.finfo(np.float64).min


def nearest_by_codes(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products found, ties to the smaller vec_id.

    ``queries`` are rows of the same form (vec_id, embedding); candidates with the query's own vec_id are left out. Scores are exact inner
    products of the original vectors. Vectors that are null, zero or empty, or hold null or non-finite components, take no part.
    Every vector has a code; one is missed only where an estimate is off by more than its bound of ``ERROR`` deviations.
    """

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        ids, query_ids = c.vec_id.to_numpy(), q.vec_id.to_numpy()
        a, b = same_width(matrix(q.embedding), matrix(c.embedding))
        codes, found = Codes(b), []
        for first in range(0, len(a), TOGETHER):
            part = a[first : first + TOGETHER]
            estimates, errors = codes.bounds(part)
            for i, (estimate, error) in enumerate(zip(estimates, errors, strict=True), start=first):
                estimate[ids == query_ids[i]] = -np.inf
                # The best by estimate are multiplied out first. Others need a bound that reaches the k-th best of them.
                likely = np.argpartition(estimate, -FIRST * k)[-FIRST * k :] if len(ids) > FIRST * k else np.arange(len(ids))
                rows = np.flatnonzero(estimate + error >= _kth(b[likely[estimate[likely] > -np.inf]] @ a[i], k))
                products = b[rows] @ a[i]
                rows = rows[products >= _kth(products, k) - 1e-9 * (1 + np.abs(products).max(initial=0))]
                scores = (b[rows] * a[i]).sum(axis=1)  # equal vectors get equal scores, as ties need
                good = np.lexsort((ids[rows], -scores))[:k]
                found.append((np.full(len(good), i), ids[rows[good]], scores[good]))
        return top_rows(query_ids, *(np.concatenate(x) for x in zip(*found, strict=True)), k)

    proper = lambda df: finite(df).filter(F.exists("embedding", lambda v: v != 0)).dropDuplicates(["vec_id"])
    candidates = proper(vectors)
    blocks = max(1, -(-candidates.count() // BLOCK))
    dealt = candidates.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "embedding")
    return best_of_blocks(proper(queries), dealt, search, k, "double")
