"""Native-coin balances against the transactions that should explain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.keys import norm_address
from hourglass.plans.fetching import native_balance_plan, transaction_rows
from hourglass.sources.fetch import NATIVE_DECIMALS, latest_replies, transactions_on_page
from hourglass.sources.tables import read_table

UNITS = "decimal(38,0)"  # whole numbers of 1e-18 coin, often beyond 64 bits

# Days and transactions of an account meet by block range within spans of this many blocks, about a day's worth.
SPAN_BLOCKS = 50_000


def midnight_balances(accounts: DataFrame, headers: DataFrame, replies: DataFrame) -> DataFrame:
    """(blockchain, address, date, block, units): each tracked address's exact balance at 00:00 of every day that has a good reply."""
    key = ["blockchain", "account_address", "block"]
    units = F.get_json_object("body", "$.result").try_cast(UNITS)
    good = replies.withColumn("account_address", norm_address("address")).where(units.isNotNull())
    midnights = native_balance_plan(accounts, headers).where(F.date_trunc("day", "target_time") == F.col("target_time"))
    return midnights.join(latest_replies(good, key), key).select(
        "blockchain", F.col("account_address").alias("address"), F.col("target_date").alias("date"), "block", units.alias("units"))


def complete_histories(pages: DataFrame) -> DataFrame:
    """(blockchain, address) of the histories that were read from the first page to one that is not full."""
    n = transactions_on_page("body")
    read = pages.withColumn("address", norm_address("address")).where(n.isNotNull()).select(
        "blockchain", "address", "page_index", (n < F.col("page_size")).alias("short"))
    ends = read.where("short").groupBy("blockchain", "address").agg(F.min("page_index").alias("end"))
    return read.join(ends, ["blockchain", "address"]).where("page_index <= end").groupBy("blockchain", "address", "end").agg(
        F.countDistinct("page_index").alias("pages")).where("pages = end + 1").select("blockchain", "address")


def explain_changes(midnights: DataFrame, transactions: DataFrame, complete: DataFrame) -> DataFrame:
    """Per account and day between two known balances: what came in and went out, and the change that this leaves unexplained.

    ``transactions`` are (blockchain, address, block, from, to, value). A day's are those above the opening balance's block, up to the
    closing one's. Fees are not subtracted, so they stay unexplained.
    """
    key = ["blockchain", "address"]
    after = midnights.select(*key, F.date_sub("date", 1).alias("date"), F.col("block").alias("last_block"), F.col("units").alias("closing"))
    days = midnights.withColumnRenamed("units", "opening").join(after, [*key, "date"])
    span = lambda block: F.floor(block / SPAN_BLOCKS)
    # A day between two balances at one block holds no transaction, so its sequence of spans may be any.
    spans = days.withColumn("span", F.explode(F.sequence(span(F.col("block")), F.greatest(span(F.col("block")), span(F.col("last_block"))))))
    t = transactions.select(*key, F.col("block").alias("at"), F.lower("from").alias("from"), F.lower("to").alias("to"),
                            F.col("value").try_cast(UNITS).alias("value")).withColumn("span", span(F.col("at")))
    moved = spans.join(t, [*key, "span"]).where("at > block and at <= last_block")

    def total(side: str) -> Column:
        return F.sum(F.when(F.col(side) == F.col("address"), F.col("value"))).cast(UNITS).alias(side)

    sums = moved.groupBy(*key, "date").agg(total("to"), total("from"), F.count(F.lit(1)).alias("transactions"))
    zero = F.lit(0).cast(UNITS)
    received, sent = F.coalesce("to", zero), F.coalesce("from", zero)
    coins = lambda units: units.cast("double") / 10.0**NATIVE_DECIMALS
    return days.join(sums, [*key, "date"], "left").join(complete.withColumn("complete", F.lit(True)), key, "left").select(
        *key, "date", coins(F.col("opening")).alias("opening"), coins(received).alias("received"), coins(sent).alias("sent"),
        coins(F.col("closing")).alias("closing"), coins(F.col("closing") - F.col("opening") - received + sent).alias("unexplained"),
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"), F.coalesce("complete", F.lit(False)).alias("history_complete"))


def reconcile_native_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each day's change in a tracked account's native-coin balance, explained by its transactions."""
    accounts, headers, replies, pages = (read_table(spark, root, n) for n in ("accounts", "block_headers", "native_replies", "history_pages"))
    transactions = transaction_rows(accounts, pages).withColumnsRenamed({"account_address": "address", "blockNumber": "block"})
    return explain_changes(midnight_balances(accounts, headers, replies), transactions, complete_histories(pages))
