"""Vectors in blocks: matrices from array columns, and each query's best candidates over all blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048


def finite(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are null or hold null or non-finite components."""
    x = F.col("embedding").cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return vectors.select("vec_id", x.alias("embedding")).filter(F.col("vec_id").isNotNull() & x.isNotNull() & good)


def matrix(column: pd.Series) -> np.ndarray:
    """One row per vector; shorter ones are filled with zeros."""
    widths = column.map(len).to_numpy(dtype=int)
    out = np.zeros((len(column), widths.max(initial=0)))
    out[np.arange(out.shape[1]) < widths[:, None]] = np.concatenate([*column, []])
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def best_of_blocks(queries: DataFrame, blocks: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], k: int, score: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest scores of each query over all blocks, ties to the smaller vec_id.

    ``blocks`` has (block, vec_id, embedding), with blocks numbered from 0 and of bounded size. Each task holds one block of queries
    against one block of candidates; ``search`` returns up to ``k`` (query_id, vec_id, score) per query. What is
    merged afterwards is those few rows per query and block.
    """
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    n_queries = max(1, -(-queries.count() // QUERY_BLOCK))
    queries = queries.toDF(*queries.columns)  # new columns, as both sides may come from one table
    q = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(n_queries)).cast("int"))
    q = q.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    c = blocks.withColumn("block", F.col("block").cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    found = (
        q.groupBy("block", "part")
        .cogroup(c.groupBy("block", "part"))
        .applyInPandas(lambda a, b: search(a, b) if len(a) and len(b) else empty, f"query_id long, vec_id long, score {score}")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_rows(query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` per query of found (query row, vec_id, score) triples."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    keep = place < k
    return pd.DataFrame({"query_id": query_ids[rows[keep]], "vec_id": ids[keep], "score": scores[keep]})
