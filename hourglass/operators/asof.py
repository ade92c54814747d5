"""Nearest as-of join of hourly targets to probed block headers.

Targets and headers are unioned and partitioned by (chain, day), so no task holds
more than a day of one chain. Within a day two running windows find the last
header at or before each target and the first header after it; a small per-day
summary supplies the neighbours of targets whose day has no header before or
after them (including days with no probe at all).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.calendar import hours


def target_hours(headers: DataFrame, start: dt.datetime) -> DataFrame:
    """Every whole hour from ``start`` to the hour of each chain's latest block time."""
    heads = headers.groupBy("blockchain").agg(F.max("block_time").alias("head_time"))
    last = F.date_trunc("hour", "head_time")
    return heads.where(last >= F.lit(start)).select(
        "blockchain", F.explode(F.sequence(F.lit(start), last, hours(1))).alias("target_time")
    )


BOUNDS = ["block_before", "block_after", "seconds_between"]


def nearest_blocks(headers: DataFrame, targets: DataFrame, tolerance_sec: int = 6) -> DataFrame:
    """Per (blockchain, target_time): the header nearest in time, ties to the lower block.

    ``avg_block_time`` is the time between the last header at or before the target
    and the first after it, over their block difference.
    """
    return nearest_blocks_with_bounds(headers, targets, tolerance_sec).drop(*BOUNDS)


def nearest_blocks_with_bounds(headers: DataFrame, targets: DataFrame, tolerance_sec: int = 6) -> DataFrame:
    """:func:`nearest_blocks` with the last known block at or before the target, the first after it, and the time between them."""
    per_time = headers.select("blockchain", "block", "block_time").distinct().groupBy(
        "blockchain", "block_time"
    ).agg(F.min("block").alias("bmin"), F.max("block").alias("bmax"))
    h = per_time.select(
        "blockchain", F.col("block_time").alias("t"), F.to_date("block_time").alias("day"),
        F.lit(0).alias("kind"), "bmin", "bmax",
    )
    tg = targets.select(
        "blockchain", F.col("target_time").alias("t"), F.to_date("target_time").alias("day"),
        F.lit(1).alias("kind"), F.lit(None).cast("long").alias("bmin"), F.lit(None).cast("long").alias("bmax"),
    )
    rows = h.unionByName(tg)
    hdr = F.when(F.col("kind") == 0, F.struct(F.col("t").alias("t"), "bmin", "bmax"))
    up = Window.partitionBy("blockchain", "day").orderBy(F.col("t").asc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy("blockchain", "day").orderBy(F.col("t").desc(), F.col("kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    marked = rows.select(
        "blockchain", "t", "day", "kind",
        F.last(hdr, ignorenulls=True).over(up).alias("prev"),
        F.last(hdr, ignorenulls=True).over(down).alias("next"),
    ).where(F.col("kind") == 1)

    # Neighbours across days, from one summary row per (chain, day).
    summary = per_time.groupBy("blockchain", F.to_date("block_time").alias("day")).agg(
        F.max(F.struct(F.col("block_time").alias("t"), F.col("bmin"), F.col("bmax"))).alias("last_h"),
        F.min(F.struct(F.col("block_time").alias("t"), F.col("bmin"), F.col("bmax"))).alias("first_h"),
    )
    days = tg.select("blockchain", "day").distinct().unionByName(summary.select("blockchain", "day")).distinct()
    by_day = Window.partitionBy("blockchain").orderBy("day")
    edges = days.join(summary, ["blockchain", "day"], "left").select(
        "blockchain", "day",
        F.last("last_h", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_day"),
        F.first("first_h", ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("next_day"),
    )
    m = marked.join(edges, ["blockchain", "day"], "left")
    prev = F.coalesce("prev", "prev_day")
    nxt = F.coalesce("next", "next_day")
    m = m.select("blockchain", "t", "day", prev.alias("p"), nxt.alias("n"))
    dp = F.unix_seconds("t") - F.unix_seconds("p.t")
    dn = F.unix_seconds("n.t") - F.unix_seconds("t")
    use_prev = F.col("n").isNull() | (F.col("p").isNotNull() & (dp <= dn))
    block = F.when(use_prev, F.col("p.bmin")).otherwise(F.col("n.bmin"))
    when_ = F.when(use_prev, F.col("p.t")).otherwise(F.col("n.t"))
    diff = (F.unix_seconds(when_) - F.unix_seconds("t")).cast("long")
    between = F.unix_seconds("n.t") - F.unix_seconds("p.t")
    rate = F.try_divide(between.cast("double"), (F.col("n.bmin") - F.col("p.bmax")).cast("double"))
    return m.select(
        "blockchain", F.col("t").alias("target_time"), F.col("day").alias("target_date"),
        block.alias("attempt_block"), when_.alias("attempt_time"), diff.alias("diff_sec"),
        (diff / F.lit(60.0)).alias("diff_min"), rate.alias("avg_block_time"),
        (F.abs(diff) <= F.lit(tolerance_sec)).alias("within_tolerance"),
        F.col("p.bmax").alias("block_before"), F.col("n.bmin").alias("block_after"), between.alias("seconds_between"),
    )
