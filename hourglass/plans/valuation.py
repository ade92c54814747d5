"""What holdings, farm rewards and stakes are worth in dollars: on-chain facts met with the hourly price of their tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.calendar import hours
from hourglass.functions.keys import chain_key, norm_address
from hourglass.plans.chain import (
    block_clock, farm_snapshots, fact_balances, landed_readings, snapshot_balances, snapshot_supply,
)
from hourglass.plans.dimensions import dim_asset
from hourglass.plans.prices import dollar_prices
from hourglass.session import fresh_folder, landed
from hourglass.sources.sinks import read_saved, write_partitioned
from hourglass.sources.tables import clean_accounts, read_table

# Most accounts hold the same few tokens, so the holdings of a token and hour are dealt into slices, each with a copy of the price.
PRICE_SLICES = 8

HOURS_A_YEAR = 8760

VALUE_COLUMNS = ["dim_account_id", "target_time", "date", "value", "tokens", "priced_tokens"]


def holder_values(balances: DataFrame, assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Hourly dollar worth of each account over its holdings; those without a price add nothing and are told by ``priced_tokens``."""
    symbols = assets.select("dim_asset_id", F.col("asset_short_name").alias("symbol"))
    slices = F.sequence(F.lit(0), F.lit(PRICE_SLICES - 1)).cast("array<long>")
    held = balances.join(symbols, "dim_asset_id", "left").withColumn("slice", F.pmod(F.xxhash64("dim_account_id"), F.lit(PRICE_SLICES)))
    worth = held.join(prices.withColumn("slice", F.explode(slices)), ["symbol", "target_time", "slice"], "left")
    return worth.groupBy("dim_account_id", "target_time").agg(
        F.sum(F.col("amount") * F.col("price")).alias("value"), F.count(F.lit(1)).alias("tokens"), F.count("price").alias("priced_tokens")
    ).withColumn("date", F.to_date("target_time")).select(*VALUE_COLUMNS)


def token_symbols(assets: DataFrame) -> DataFrame:
    """(address, symbol) of every on-chain asset; the smallest name if an address has several."""
    return assets.where((F.col("asset_type_l1") == "On-chain") & F.col("onchain_address").isNotNull()).groupBy(
        norm_address("onchain_address").alias("address")).agg(F.min("asset_short_name").alias("symbol"))


def hourly_rewards(farm_rows: DataFrame, clock_rows: DataFrame, masterchefs: DataFrame, assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Reward tokens that each pool earned in each hour, with their symbol and price.

    A pool earns its share of the emission of every block up to the next hour's. Each hour meets the next one by its time, so the last
    hour of a chain, which has no next one, has no reward.
    """
    own = clock_rows.select("blockchain", "target_time", "attempt_block")
    after = clock_rows.select("blockchain", (F.col("target_time") - hours(1)).alias("target_time"), F.col("attempt_block").alias("next_block"))
    passed = own.join(after, ["blockchain", "target_time"]).select(
        "blockchain", "target_time", (F.col("next_block") - F.col("attempt_block")).alias("blocks"))
    paid = masterchefs.select(norm_address("masterchef_address").alias("masterchef_address"), norm_address("emission_token_address").alias("address"))
    paid = paid.join(token_symbols(assets), "address").groupBy("masterchef_address").agg(F.min("symbol").alias("symbol"))
    share = F.col("emission") * F.col("alloc_points") / F.col("total_alloc_points") * F.col("blocks")
    return farm_rows.where(F.col("total_alloc_points") != 0).withColumn("blockchain", chain_key("network")).join(
        passed, ["blockchain", "target_time"]).join(paid, "masterchef_address", "left").join(
        prices, ["symbol", "target_time"], "left").select(
        "address", "masterchef_address", "target_time", "symbol", share.alias("reward"), "price")


def daily_rewards(hourly: DataFrame) -> DataFrame:
    """Reward tokens and their dollar value per pool and day; the value is null if no hour of the day has a price."""
    return hourly.groupBy("address", "masterchef_address", F.to_date("target_time").alias("date")).agg(
        F.min("symbol").alias("reward_symbol"), F.sum("reward").alias("reward"), F.sum(F.col("reward") * F.col("price")).alias("value"),
        F.count(F.lit(1)).alias("hours"))


def hourly_stakes(accounts: DataFrame, balances: DataFrame, supply: DataFrame, assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Dollars staked in each farm by holders of each pool's token, per hour; hours in which any part of that is unknown are left out.

    A pool is worth what it holds of all of its tokens, and the farm's stake is the share of the pool's token that it holds.
    """
    listed = clean_accounts(accounts)
    tokens = listed.where(F.col("account_type") == "LP").select(
        F.col("account_address").alias("address"), "product_address").distinct()
    held = balances.select("account_address", "account_type", "product_address", "target_time", "amount").distinct()
    symbols = token_symbols(assets).withColumnRenamed("address", "product_address")
    parts = held.where(F.col("account_type") == "LP").withColumnRenamed("account_address", "address").join(
        tokens, ["address", "product_address"], "left_semi").join(symbols, "product_address").join(prices, ["symbol", "target_time"])
    worth = parts.groupBy("address", "target_time").agg(
        F.sum(F.col("amount") * F.col("price")).alias("worth"), F.count(F.lit(1)).alias("known"))
    worth = worth.join(tokens.groupBy("address").agg(F.count(F.lit(1)).alias("known")), ["address", "known"])
    farms = held.where(F.col("account_type") == "Masterchef").select(
        F.col("account_address").alias("masterchef_address"), F.col("product_address").alias("address"), "target_time",
        F.col("amount").alias("staked_tokens"))
    whole = supply.where(F.col("supply") != 0).select("address", "target_time", "supply")
    return worth.join(farms, ["address", "target_time"]).join(whole, ["address", "target_time"]).select(
        "address", "masterchef_address", "target_time", (F.col("worth") * F.col("staked_tokens") / F.col("supply")).alias("staked"))


def daily_yields(rewards: DataFrame, stakes: DataFrame) -> DataFrame:
    """Yearly yield of each pool and day with rewards, from the hours in which both the stake and the reward's worth are known."""
    key = ["address", "masterchef_address", "target_time"]
    both = rewards.join(stakes, key, "full").groupBy(*key[:2], F.to_date("target_time").alias("date"))
    known = F.col("staked").isNotNull() & F.col("reward").isNotNull() & F.col("price").isNotNull()
    earned, staked = F.sum(F.when(known, F.col("reward") * F.col("price"))), F.sum(F.when(known, F.col("staked")))
    return both.agg(F.avg("staked").alias("staked_value"), (F.try_divide(earned, staked) * HOURS_A_YEAR).alias("apr"),
                    F.count_if(known).alias("hours"), F.count("reward").alias("rewarded")).where("rewarded > 0").drop("rewarded")


# ---- jobs over a folder of landed tables ----------------------------------------------

def _assets(spark: SparkSession, root: str) -> DataFrame:
    return dim_asset(read_table(spark, root, "tickers"), read_table(spark, root, "products"))


def account_values(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Hourly dollar worth of every holder, tracked or 'Other', written by day and read back."""
    path = target or fresh_folder(spark, "account-values")
    write_partitioned(holder_values(fact_balances(spark, root), _assets(spark, root), dollar_prices(spark, root)), path, ["date"])
    return read_saved(spark, path).select(*VALUE_COLUMNS)


def _hourly_rewards(spark: SparkSession, root: str, readings: DataFrame, prices: DataFrame) -> DataFrame:
    return hourly_rewards(farm_snapshots(spark, root, readings), block_clock(spark, root), read_table(spark, root, "masterchefs"),
                          _assets(spark, root), prices)


def farm_rewards(spark: SparkSession, root: str) -> DataFrame:
    """Reward tokens that each farmed pool earned per day, and their dollar value."""
    return daily_rewards(_hourly_rewards(spark, root, landed_readings(spark, root), dollar_prices(spark, root)))


def farm_yields(spark: SparkSession, root: str) -> DataFrame:
    """Yearly yield of staking in each farmed pool, day by day."""
    readings, prices = landed_readings(spark, root), landed(dollar_prices(spark, root), "prices")
    stakes = hourly_stakes(read_table(spark, root, "accounts"), snapshot_balances(spark, root, readings),
                           snapshot_supply(spark, root, readings), _assets(spark, root), prices)
    return daily_yields(_hourly_rewards(spark, root, readings, prices), stakes)
