"""Searches on a chain: the first block at which a contract has code, and the block nearest to each hour.

A node answers only for single blocks, so both are found by asking again and again. The plans here name the next block to ask for, for
all contracts or hours at once; the searches repeat them with the node's answers until nothing is left to ask.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.keys import chain_key, norm_address
from hourglass.operators.asof import nearest_blocks_with_bounds, target_hours
from hourglass.plans.chain import SPAN_START, has_code
from hourglass.sources import remote
from hourglass.sources.fetch import block_requests, code_requests, parse_block_headers, parse_code
from hourglass.sources.rounds import ask_in_rounds
from hourglass.sources.tables import read_table

# Seconds that a block is taken to last where no known block comes before an hour.
GUESSED_BLOCK_SECONDS = 2


def next_code_probes(probes: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """The next block to probe for each contract whose first block with code is not yet exact.

    It halves the range between the last block known to be without code and the first known to have it, or the chain's head.
    Contracts are those probed before and all tokens and pools of ``products``.
    """
    key = ["blockchain", "address"]
    seen = probes.select("blockchain", norm_address("address").alias("address"), "block", has_code("code").alias("has_code"))
    tracked = products.where(F.col("product_type").isin("HRC20", "LP")).select(
        chain_key("network").alias("blockchain"), norm_address("address").alias("address"))
    heads = probes.select("blockchain", "block").unionByName(headers.select("blockchain", "block")).groupBy("blockchain").agg(
        F.max("block").alias("head"))
    first = seen.where("has_code").groupBy(*key).agg(F.min("block").alias("first_block"))
    empty = seen.where("not has_code").join(first, key, "left").where(
        F.col("first_block").isNull() | (F.col("block") < F.col("first_block"))).groupBy(*key).agg(F.max("block").alias("last_empty"))
    contracts = seen.select(*key).unionByName(tracked).where(F.col("address").isNotNull()).distinct()
    ranges = contracts.join(heads, "blockchain").join(first, key, "left").join(empty, key, "left").select(
        *key, F.coalesce("last_empty", F.lit(0)).alias("low_block"), F.coalesce("first_block", F.col("head") + 1).alias("high_block"),
        F.col("first_block").isNotNull().alias("code_seen"))
    middle = F.expr("(low_block + high_block) div 2")
    return ranges.where("high_block - low_block > 1").select(*key, "low_block", "high_block", middle.alias("next_block"), "code_seen")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact whole-number division that rounds down, for b > 0."""
    return F.call_function("div", a - F.pmod(a, b), b)


def next_block_probes(headers: DataFrame, start: dt.datetime = SPAN_START) -> DataFrame:
    """The next block to probe for each hour whose nearest known block is too far off.

    It is where the hour would be if blocks came evenly between the known ones around it. Hours between two blocks in a row are settled.
    """
    a, b = F.col("block_before"), F.col("block_after")
    attempt, diff = F.col("attempt_block"), F.col("diff_sec")
    even = attempt - _floor_div(diff * (b - a), F.col("seconds_between"))
    guess = F.greatest(F.lit(0), attempt - _floor_div(diff, F.lit(GUESSED_BLOCK_SECONDS).cast("long")))
    off = nearest_blocks_with_bounds(headers, target_hours(headers, start)).where(~F.col("within_tolerance"))
    return off.where(F.when(a.isNull(), attempt > 0).otherwise(b > a + 1)).select(
        "blockchain", "target_time", "attempt_block", "diff_sec",
        F.when(a.isNull(), guess).otherwise(F.greatest(a + 1, F.least(b - 1, even))).alias("next_block"))


def search_first_code(spark: SparkSession, landed: str, probes: DataFrame, headers: DataFrame, products: DataFrame,
                      transport: remote.Transport, node_url: str, **options) -> DataFrame:
    """Probe a node until the first block with code of every contract is exact; returns all probes, landed in ``landed``."""
    def plan(known: DataFrame) -> DataFrame:
        asked = next_code_probes(known, headers, products).withColumnRenamed("next_block", "block")
        return code_requests(asked, node_url)

    return ask_in_rounds(spark, landed, probes, plan, parse_code, transport, **options)


def search_hour_blocks(spark: SparkSession, landed: str, headers: DataFrame, transport: remote.Transport, node_url: str,
                       start: dt.datetime = SPAN_START, **options) -> DataFrame:
    """Probe a node until every hour has its nearest block; returns all known headers, landed in ``landed``."""
    def plan(known: DataFrame) -> DataFrame:
        asked = next_block_probes(known, start).select("blockchain", F.col("next_block").alias("block")).distinct()
        return block_requests(asked, node_url)

    return ask_in_rounds(spark, landed, headers, plan, parse_block_headers, transport, **options)


# ---- jobs over a folder of landed tables ----------------------------------------------

def plan_code_probes(spark: SparkSession, root: str) -> DataFrame:
    """The next block to probe for each contract, until its first block with code is exact."""
    return next_code_probes(*(read_table(spark, root, name) for name in ("code_probes", "block_headers", "products")))


def plan_block_probes(spark: SparkSession, root: str) -> DataFrame:
    """The next block to probe for each hour whose nearest known block is over six seconds off."""
    return next_block_probes(read_table(spark, root, "block_headers"))
