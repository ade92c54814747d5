"""Groups of linked records: connected components, and links found through shared bucket keys."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HUBS = 4
BLOCK = 512


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node over the links (a, b).

    Every turn hangs each node's larger neighbours, then its smaller ones, on the smallest node that
    it sees, until each node hangs directly on its component's smallest. Each turn is checkpointed to the
    shared folder, so a lost executor costs at most one turn. Nodes without a link to another are absent.
    """
    hung = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = hung.unionByName(hung.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(least.filter("least < a").select("a", F.col("least").alias("b"))).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        hung = (
            large.join(small, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
            .select("x.*")
            .filter("a <> b")
            .distinct()
            .checkpoint()
        )
        now = hung.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = hung.select(F.col("b").alias("node")).distinct()
    return hung.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def shared_counts(sets: list[np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """A function that tells how many elements a set has in common with each of ``sets``."""
    value, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]

    def count(s: np.ndarray) -> np.ndarray:
        low, high = np.searchsorted(value, s, "left"), np.searchsorted(value, s, "right")
        hits = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
        return np.bincount(owner[hits], minlength=len(sets))

    return count


def link_in_blocks(mixed: DataFrame, contents: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) that join the components of each bucket, without listing the pairs.

    ``mixed`` has (bucket, node, component) and ``contents`` what to compare of each node. A node outside the largest
    component of its bucket is held against that component, once for all their common buckets, and against the bucket's
    other such nodes. Both go block by block, so a task has a few blocks of contents at most, however large a component or
    bucket is. Most groups are far smaller than a block, and many of those are compared together. ``compare`` takes members
    and probes, and returns for each probe a link to every other component among the members that it has one to.
    """

    def run(x: pd.DataFrame) -> pd.DataFrame:
        role = x.probe.astype("boolean")
        members, probes = x[~role.fillna(False).astype(bool)], x[role.fillna(True).astype(bool)]
        found = [] if members.empty or probes.empty else compare(members, probes)
        return pd.DataFrame([(min(p), max(p)) for p in found], columns=["a", "b"], dtype="int64")

    counts = mixed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    outside = mixed.join(largest, "bucket").filter("component <> largest")
    several = outside.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).filter("low < high")
    among = outside.join(several.select("bucket", "n"), "bucket").select(F.concat_ws("/", F.lit("bucket"), "bucket").alias("group"), "node", "component", "n")
    against = outside.select(F.concat_ws("/", F.lit("component"), "largest").alias("group"), "node", "component").distinct()
    inside = mixed.select(F.concat_ws("/", F.lit("component"), "component").alias("group"), "node", "component").distinct()
    inside = inside.join(against.select("group").distinct(), "group", "left_semi")
    rows = inside.withColumn("probe", F.lit(False)).unionByName(against.withColumn("probe", F.lit(True)))
    # Where one block holds them all, a row without a role serves as both.
    roles = F.when(F.col("n") <= BLOCK, F.array(F.lit(None).cast("boolean"))).otherwise(F.array(F.lit(False), F.lit(True)))
    rows = rows.unionByName(among.withColumn("probe", F.explode(roles)).drop("n"))

    shape = rows.groupBy("group").agg(
        F.greatest(F.ceil(F.count_if(~F.col("probe")) / BLOCK), F.lit(1)).cast("int").alias("blocks"),
        F.greatest(F.ceil(F.count_if("probe") / BLOCK), F.lit(1)).cast("int").alias("probe_blocks"),
        (F.count("*") <= BLOCK // 8).alias("small"),
    )
    count = mixed.count()
    together = count // BLOCK + 1
    block = F.when(F.col("small"), F.pmod(F.xxhash64("group"), F.lit(together))).otherwise(F.xxhash64("group", "i", "j"))
    place = F.xxhash64("node")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    one = lambda n: F.array(F.pmod(place, F.col(n)).cast("int"))
    dealt = (
        rows.join(shape, "group")
        .withColumn("i", F.explode(F.when(F.col("probe"), every("blocks")).otherwise(one("blocks"))))
        .withColumn("j", F.explode(F.when(F.col("probe"), one("probe_blocks")).otherwise(every("probe_blocks"))))
        .select(block.alias("block"), "probe", "node", "component")
    )
    # The rows are few bytes but much work, so their number of tasks doesn't follow from their size.
    tasks = min(together, max(mixed.sparkSession.sparkContext.defaultParallelism, count // (64 * BLOCK)))
    return dealt.join(contents, "node").repartition(tasks, "block").groupBy("block").applyInPandas(run, "a long, b long").distinct()


def link_through_buckets(
    members: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    settle: Callable[[DataFrame], DataFrame],
    pairs: DataFrame | None = None,
) -> DataFrame:
    """(node, component) over every confirmed link between nodes that share a bucket.

    ``members`` has (bucket, node), each pair once; ``confirm`` keeps those of the pairs (a, b), a < b, that
    are links. First each bucket's nodes are held against one of them, by one of ``HUBS`` orders of all nodes, so buckets
    often share it: few pairs per node, however large a bucket is. What that joins needs no more comparing, so
    only buckets whose nodes are still in different components go on to ``settle``, as (bucket, node, component);
    it returns links (a, b) that join all components linked there. Buckets with the same members go there once.
    ``pairs`` (a, b), a < b, are pairs to confirm besides those of the buckets.
    """
    bucket = Window.partitionBy("bucket")
    shared = (
        members.withColumn("hub", F.min(F.struct(F.xxhash64(F.pmod("bucket", F.lit(HUBS)), "node").alias("h"), "node")).over(bucket)["node"])
        .withColumn("n", F.count("*").over(bucket))
        .filter("n > 1")
        .select("bucket", "node", "hub")
        .checkpoint()
    )
    tried = shared.filter("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    links = confirm((tried if pairs is None else tried.unionByName(pairs)).distinct()).select("a", "b").checkpoint()
    first = connected_components(links)
    placed = shared.join(first, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = (
        placed.groupBy("bucket")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.count("*").alias("n"),
            F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"),
        )
        .filter("low < high and n > 2")  # two nodes have been held against each other
        .groupBy("n", "who")
        .agg(F.min("bucket").alias("bucket"))
    )
    left = placed.join(mixed.select("bucket"), "bucket").checkpoint()
    if left.isEmpty():
        return first
    more = settle(left).select("a", "b").checkpoint()
    return first if more.isEmpty() else connected_components(links.unionByName(more))
