"""The fetch step of a raw load: price windows, contract reads, native balances and transaction histories.

The ``land_`` jobs ask exchanges and nodes for what the landed tables lack and append the replies there, so a load can start from empty
folders and a stopped one goes on where it was. Without a transport, the same plans are answered from recorded replies, which also shows
what has no reply yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.keys import chain_key, norm_address
from hourglass.plans.chain import (
    DECIMALS, REWARD_MULTIPLIER, TOTAL_BORROWS, balance_requests, clock, decode_calls, first_code, merged_ranges, supply_farm_requests,
)
from hourglass.plans.prices import AS_OF, plan_windows
from hourglass.session import spread
from hourglass.sources import remote
from hourglass.sources.fetch import (
    contract_call_requests, history_page_requests, latest_replies, native_balance_requests, parse_history, parse_native_balances,
    price_window_requests, replay_contract_calls, replay_price_windows, transactions_on_page,
)
from hourglass.sources.rounds import ask_in_rounds
from hourglass.sources.tables import SCHEMAS, clean_accounts, read_table

# Transactions per explorer history page.
HISTORY_PAGE_SIZE = 1000

REPLY_COLUMNS = ["request_kind", "entity", "request_time", "request_end", "attempts", "reply", "recorded"]
CALL_COLUMNS = ["contract", "method", "data", "arg", "target_time", "block"]


def contract_calls(accounts: DataFrame, products: DataFrame, farm_functions: DataFrame, headers: DataFrame,
                   probes: DataFrame) -> DataFrame:
    """Every planned contract read of a load: balances, borrows, supplies, decimals and farms, each once."""
    hours = clock(headers)
    balances = balance_requests(accounts, hours).withColumn(
        "arg", F.when(F.col("method") != TOTAL_BORROWS, F.col("account_address")))
    supplies = supply_farm_requests(products, farm_functions, hours, first_code(probes))
    calls = balances.select(*CALL_COLUMNS).unionByName(supplies.select(*CALL_COLUMNS))
    most = (accounts.count() + products.count()) * hours.select("target_time").distinct().count()
    return spread(calls, most, "contract", "target_time").dropDuplicates(["contract", "data", "target_time"])


def fetch_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every planned price window and contract read with its recorded reply; a reply is one row, and so is a request without any."""
    table = lambda name: read_table(spark, root, name)
    windows = replay_price_windows(plan_windows(table("tickers")), table("cex_responses"), table("dex_responses"))
    prices = windows.select(F.col("kind").alias("request_kind"), "entity", F.col("window_start").alias("request_time"),
                            F.col("window_end").alias("request_end"), "attempts", F.col("body").alias("reply"), "recorded")
    calls = contract_calls(*(table(n) for n in ("accounts", "products", "farm_functions", "block_headers", "code_probes")))
    log = table("call_log")
    readings = decode_calls(log)
    # A token's decimals and an epoch's multiplier stay, so one reading answers every hour.
    stays = F.col("method").isin(DECIMALS, REWARD_MULTIPLIER)
    lasting = readings.where(stays & F.col("result_hex").isNotNull()).groupBy("contract", "method", "arg").agg(
        F.max_by("result_hex", "block").alias("result_hex"))
    answered = replay_contract_calls(calls.where(~stays), readings, log.count()).unionByName(replay_contract_calls(calls.where(stays), lasting))
    reads = answered.select(
        F.lit("contract_read").alias("request_kind"), F.concat_ws("|", "contract", "method", "arg").alias("entity"),
        F.col("target_time").alias("request_time"), F.col("target_time").alias("request_end"),
        F.lit(None).cast("int").alias("attempts"), F.col("result_hex").alias("reply"), "recorded")
    return prices.unionByName(reads).select(*REPLY_COLUMNS)


# ---- landing live replies ---------------------------------------------------------------

def _landed_rows(replies: DataFrame, table: str) -> DataFrame:
    """Replies with a body as rows of a landed table; the number of a request follows from its address, text and time."""
    number = F.xxhash64("url", "payload", "fetched_at")
    key = SCHEMAS[table].names[0]
    return replies.where(F.col("body").isNotNull()).withColumn(key, number).select(*SCHEMAS[table].names)


def land_price_windows(spark: SparkSession, root: str, category: str, tickers: DataFrame, transport: remote.Transport, url: str,
                       as_of: dt.datetime = AS_OF, **options) -> DataFrame:
    """Fetch every planned price window of a category ('cex' or 'dex') that has no reply yet into its response table."""
    table, entity = f"{category}_responses", "ticker" if category == "cex" else "pool_address"
    members = tickers.where(F.col("ticker_src_cat") == category)
    sources = members.select("id", F.lower("ticker_src_network").alias("network"), "data_src")

    def plan(landed: DataFrame) -> DataFrame:
        windows = price_window_requests(plan_windows(members, as_of), tickers, url, url).join(sources, "id").withColumnRenamed(
            "ticker_name", entity).withColumn("interval", F.lit("1h"))
        return windows.join(landed.where(F.col("body").isNotNull()), [entity, "window_start"], "left_anti").dropDuplicates(["url"])

    first = spark.createDataFrame([], SCHEMAS[table])
    return ask_in_rounds(spark, f"{root}/{table}.parquet", first, plan, lambda r: _landed_rows(r, table), transport, **options)


def land_contract_calls(spark: SparkSession, root: str, calls: DataFrame, blockchain: str, transport: remote.Transport, node_url: str,
                        **options) -> DataFrame:
    """Send every planned contract read that has no result yet to a chain's node, into the call log."""
    def plan(landed: DataFrame) -> DataFrame:
        done = landed.select("contract", "method", F.coalesce("arg", F.lit("")).alias("__arg"), "target_time")
        left = calls.withColumn("__arg", F.coalesce("arg", F.lit(""))).join(done, done.columns, "left_anti").drop("__arg")
        return contract_call_requests(left.withColumn("blockchain", F.lit(blockchain)), node_url)

    def answers(replies: DataFrame) -> DataFrame:
        result = F.get_json_object("body", "$.result")
        return _landed_rows(replies.withColumn("result_hex", result).where(result.isNotNull()), "call_log")

    first = spark.createDataFrame([], SCHEMAS["call_log"])
    return ask_in_rounds(spark, f"{root}/call_log.parquet", first, plan, answers, transport, **options)


def next_history_pages(addresses: DataFrame, pages: DataFrame) -> DataFrame:
    """The page to read next of each (``blockchain, address``) history: the first one missing, unless a page before it was not full."""
    key = ["blockchain", "address"]
    n = transactions_on_page("body")
    read = pages.where(n.isNotNull()).groupBy(*key, "page_index").agg(F.max(F.struct("fetched_at", (n < F.col("page_size")).alias("last"))).alias("p"))
    read = read.select(*key, "page_index", F.col("p.last").alias("last"))
    before = read.select(*key, (F.col("page_index") + 1).alias("page_index"))
    # Pages that could come next: the first, and each one behind a page that was read.
    open_pages = addresses.select(*key).distinct().withColumn("page_index", F.lit(0)).unionByName(before).join(
        read, [*key, "page_index"], "left_anti").groupBy(*key).agg(F.min("page_index").alias("page_index"))
    ends = read.where("last").groupBy(*key).agg(F.min("page_index").alias("end"))
    return open_pages.join(addresses.select(*key).distinct(), key, "left_semi").join(ends, key, "left").where(
        F.col("end").isNull() | (F.col("end") > F.col("page_index"))).select(*key, "page_index")


def land_histories(spark: SparkSession, root: str, accounts: DataFrame, transport: remote.Transport, node_url: str,
                   page_size: int = HISTORY_PAGE_SIZE, **options) -> DataFrame:
    """Page through the transaction history of every tracked address, into ``history_pages``."""
    tracked = tracked_addresses(accounts).select("blockchain", F.col("account_address").alias("address")).distinct()
    plan = lambda landed: history_page_requests(next_history_pages(tracked, landed), node_url, page_size)
    answers = lambda replies: _landed_rows(replies.where(transactions_on_page("body").isNotNull()), "history_pages")
    first = spark.createDataFrame([], SCHEMAS["history_pages"])
    return ask_in_rounds(spark, f"{root}/history_pages.parquet", first, plan, answers, transport, **options)


def land_native_balances(spark: SparkSession, root: str, accounts: DataFrame, headers: DataFrame, transport: remote.Transport,
                         node_url: str, **options) -> DataFrame:
    """Read the native-coin balance of every tracked address at each hour's block, into ``native_replies``."""
    def plan(landed: DataFrame) -> DataFrame:
        asked = native_balance_plan(accounts, headers, node_url).withColumnRenamed("account_address", "address")
        return asked.dropDuplicates(["blockchain", "address", "block"]).join(landed, ["blockchain", "address", "block"], "left_anti")

    answers = lambda replies: _landed_rows(replies.where(F.get_json_object("body", "$.result").isNotNull()), "native_replies")
    first = spark.createDataFrame([], SCHEMAS["native_replies"])
    return ask_in_rounds(spark, f"{root}/native_replies.parquet", first, plan, answers, transport, **options)


# ---- balances and histories from landed replies -------------------------------------------

def tracked_addresses(accounts: DataFrame) -> DataFrame:
    """Each tracked account address per chain, with the disjoint day ranges in which any holding tracks it."""
    acc = clean_accounts(accounts).where(F.col("min_day").isNotNull())
    open_end = F.lit(dt.date(9999, 12, 31))
    spans = acc.select(chain_key("network").alias("blockchain"), "account_address", "min_day",
                       F.coalesce("max_day", open_end).alias("max_day"))
    return merged_ranges(spans, ["blockchain", "account_address"], "min_day", "max_day")


def native_balance_plan(accounts: DataFrame, headers: DataFrame, node_url: str | None = None) -> DataFrame:
    """One balance-by-block read per tracked address and hour, at the block chosen for that hour."""
    return native_balance_requests(tracked_addresses(accounts), clock(headers), node_url)


def native_balance_rows(accounts: DataFrame, headers: DataFrame, replies: DataFrame) -> DataFrame:
    """Planned reads answered by landed node replies of the same chain, address and block.

    Every planned read gives one row; one without a good reply has a null balance and ``answered`` false, so it is fetched again and not
    taken as zero.
    """
    key = ["blockchain", "account_address", "block"]
    good = replies.where(F.get_json_object("body", "$.result").isNotNull()).withColumn("account_address", norm_address("address"))
    return parse_native_balances(native_balance_plan(accounts, headers).join(latest_replies(good, key), key, "left"))


def transaction_rows(accounts: DataFrame, pages: DataFrame) -> DataFrame:
    """Every transaction in the good history pages of tracked addresses, one row per chain, address and transaction.

    Of repeated requests for a page the latest good one counts. A transaction that moved on to the next page while an address was being
    read is in both, and is landed once. A payment between two tracked accounts has a row for each.
    """
    key = ["blockchain", "address"]
    tracked = tracked_addresses(accounts).select("blockchain", F.col("account_address").alias("address")).distinct()
    good = pages.withColumn("address", norm_address("address")).where(transactions_on_page("body").isNotNull()).join(tracked, key, "left_semi")
    rows = parse_history(latest_replies(good, [*key, "page_index"]))
    return rows.select("blockchain", F.col("address").alias("account_address"), "tx.*").dropDuplicates(["blockchain", "account_address", "hash"])


def native_balances(spark: SparkSession, root: str) -> DataFrame:
    """Hourly native-coin balance of each tracked address, from the recorded node replies."""
    return native_balance_rows(*(read_table(spark, root, n) for n in ("accounts", "block_headers", "native_replies")))


def transaction_history(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction of each tracked address, from the recorded history pages."""
    return transaction_rows(read_table(spark, root, "accounts"), read_table(spark, root, "history_pages"))
