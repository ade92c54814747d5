"""On-chain jobs: block clock, decoded contract reads, supply, balances, farms and their facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions import hexword
from hourglass.functions.keys import chain_key, hex_arg, norm_address
from hourglass.operators.asof import nearest_blocks, target_hours
from hourglass.plans.dimensions import dim_account, dim_asset
from hourglass.session import landed, spread
from hourglass.sources.tables import clean_accounts, clean_products, read_table

UTC = dt.timezone.utc
SPAN_START = dt.datetime(2022, 1, 1, tzinfo=UTC)

# Contract method selectors (4-byte function ids) read by the snapshots.
TOTAL_SUPPLY = "0x18160ddd"
BALANCE_OF = "0x70a08231"
TOTAL_BORROWS = "0x47bd3718"
DECIMALS = "0x313ce567"
POOL_INFO = "0x1526fe27"
REWARD_MULTIPLIER = "0x2fda7735"

# Emission epochs of multiplier farms: first epoch block and epoch length in blocks.
EPOCH_START = 16350367
EPOCH_LENGTH = 302400
DEFAULT_DECIMALS = 18

ORDINARY_TYPES = ("LP", "Treasury", "Masterchef")
LENDING_TYPES = ("MM Supply", "MM Borrow")
FARM_ROLES = {
    "pool_info": "Pool Info",
    "total_alloc": "Total Farming Allocation",
    "emission": "Total Emission Volume",
    "multiplier": "Emission Multiplier",
}

READING_KEY = ["blockchain", "contract", "method", "arg", "target_time"]


# ---- block clock ---------------------------------------------------------------------

def clock(headers: DataFrame, start: dt.datetime = SPAN_START) -> DataFrame:
    """Each hour of the span mapped to the nearest probed block of its chain."""
    return nearest_blocks(headers, target_hours(headers, start))


def head(headers: DataFrame) -> DataFrame:
    return headers.groupBy("blockchain").agg(
        F.max("block").alias("head_block"),
        F.max_by("block_time", "block").alias("head_time"),
        F.countDistinct("block").alias("n_blocks"),
    )


def has_code(code: str) -> F.Column:
    """A contract is deployed where its code is more than the bare '0x'."""
    return F.lower(F.trim(code)) != "0x"


def first_code(probes: DataFrame) -> DataFrame:
    """First probed block with code per contract, and the last empty probe below it."""
    p = probes.select("blockchain", norm_address("address").alias("address"), "block",
                      has_code("code").alias("has_code"))
    first = p.where("has_code").groupBy("blockchain", "address").agg(F.min("block").alias("first_block"))
    empty = p.where(~F.col("has_code")).join(first, ["blockchain", "address"], "inner").where(
        F.col("block") < F.col("first_block")
    ).groupBy("blockchain", "address").agg(F.max("block").alias("last_empty_block"))
    return first.join(empty, ["blockchain", "address"], "left").select(
        "blockchain", "address", "first_block", "last_empty_block")


# ---- decoded reads -------------------------------------------------------------------

def decode_calls(call_log: DataFrame) -> DataFrame:
    """One typed reading per (blockchain, contract, method, arg, hour).

    Retried reads collapse to the largest call id with a result; the value is the
    unsigned integer of word 2 for poolInfo and word 1 otherwise.
    """
    c = call_log.select(
        "blockchain", norm_address("contract").alias("contract"), "method", norm_address("arg").alias("arg"),
        "target_time", "call_id", "block", "result_hex",
    )
    pick = F.max(F.struct(F.col("result_hex").isNotNull().alias("ok"), "call_id", "block", "result_hex"))
    if not call_log.isStreaming:  # nearly every read has a key of its own, so grouping before the shuffle would only sort
        c = spread(c, call_log.count(), *READING_KEY[:4])  # a read's hours stay together and pack well
    g = c.groupBy(*READING_KEY).agg(pick.alias("p"))
    hexcol = F.col("p.result_hex")
    word = F.when(F.col("method") == POOL_INFO, F.lit(2)).otherwise(F.lit(1))
    return g.select(
        *READING_KEY[:4], F.col("p.block").alias("block"), "target_time", hexcol.alias("result_hex"),
        hexword.word_value(hexcol, word).alias("raw_value"), hexword.has_data(hexcol).alias("has_data"),
    )


def token_decimals(readings: DataFrame) -> DataFrame:
    """Decimals per contract: the value read at the largest block."""
    return readings.where((F.col("method") == DECIMALS) & F.col("raw_value").isNotNull()).groupBy(
        "blockchain", "contract"
    ).agg(F.max_by("raw_value", "block").alias("decimals"))


def _scale(raw: str = "raw_value") -> F.Column:
    return F.col(raw) / F.pow(F.lit(10.0), F.coalesce(F.col("decimals"), F.lit(float(DEFAULT_DECIMALS))))


def supply(readings: DataFrame, products: DataFrame) -> DataFrame:
    """Hourly total supply of each tracked token and pool token, in whole-token units."""
    tokens = clean_products(products).where(F.col("product_type").isin("HRC20", "LP")).groupBy(
        F.col("address").alias("contract")).agg(F.min("product_name").alias("name"))
    r = readings.where((F.col("method") == TOTAL_SUPPLY) & F.col("raw_value").isNotNull())
    return r.join(tokens, "contract", "inner").join(token_decimals(readings), ["blockchain", "contract"], "left").select(
        "blockchain", F.col("contract").alias("address"), "target_time", F.to_date("target_time").alias("target_date"),
        "block", _scale().alias("supply"), "name",
    )


def merged_ranges(df: DataFrame, key: list[str], lo: str, hi: str) -> DataFrame:
    """Union of the day ranges [lo, hi] of each key as disjoint ranges (touching ranges join).

    Meant for registry-sized tables: the window runs over one key's rows.
    """
    w = Window.partitionBy(*key).orderBy(F.col(lo).asc(), F.col(hi).asc())
    reach = F.max(hi).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = df.withColumn("__new", F.when(reach.isNull() | (F.col(lo) > F.date_add(reach, 1)), 1).otherwise(0))
    islands = starts.withColumn("__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*key, "__island").agg(F.min(lo).alias(lo), F.max(hi).alias(hi)).drop("__island")


def _holdings(accounts: DataFrame) -> DataFrame:
    """Tracked holdings, one row per (account, type, token, network) and disjoint tracked day range.

    A holding listed more than once keeps the union of its ranges, so no hour is
    read twice and no hour between two ranges is read at all.
    """
    acc = clean_accounts(accounts).where(F.col("min_day").isNotNull())
    key = ["account_address", "account_type", "product_address", "network"]
    open_end = F.lit(dt.date(9999, 12, 31))
    ranges = merged_ranges(acc.select(*key, "min_day", F.coalesce("max_day", open_end).alias("max_day")),
                           key, "min_day", "max_day")
    names = acc.groupBy(*key).agg(F.min(F.struct("platform", "account_name")).alias("p"))
    return ranges.join(names, key, "inner").select(
        "account_address", "account_type", "product_address", "network", chain_key("network").alias("blockchain"),
        "min_day", "max_day", F.col("p.platform").alias("platform"), F.col("p.account_name").alias("account_name"))


BALANCE_COLUMNS = ["account_address", "account_type", "product_address", "target_time", "target_date",
                   "block", "amount", "platform", "account_name"]


def balances(accounts: DataFrame, readings: DataFrame) -> DataFrame:
    """Hourly balances, routed by account type only: ordinary holdings and lending supply/borrow."""
    hold = _holdings(accounts)
    dec = token_decimals(readings).select("blockchain", F.col("contract").alias("product_address"), "decimals")
    in_range = (F.to_date("target_time") >= F.col("min_day")) & (F.to_date("target_time") <= F.col("max_day"))
    bal = readings.where(F.col("method") == BALANCE_OF).select(
        "blockchain", F.col("contract").alias("product_address"), F.col("arg").alias("account_address"),
        "target_time", "block", "raw_value")
    ordinary = hold.where(F.col("account_type").isin(*ORDINARY_TYPES)).join(
        bal, ["blockchain", "product_address", "account_address"], "inner").where(in_range).join(
        dec, ["blockchain", "product_address"], "left").withColumn("amount", _scale()).where(
        F.col("amount").isNotNull() & (F.col("amount") > 0))

    borrows = readings.where(F.col("method") == TOTAL_BORROWS).select(
        "blockchain", F.col("contract").alias("account_address"), "target_time",
        F.col("block").alias("borrow_block"), F.col("raw_value").alias("borrow_raw"))
    lend = hold.where(F.col("account_type").isin(*LENDING_TYPES))
    borrow_rows = lend.where(F.col("account_type") == "MM Borrow").join(
        borrows, ["blockchain", "account_address"], "inner").where(in_range).join(
        dec, ["blockchain", "product_address"], "left").select(
        "*", F.col("borrow_block").alias("block"), (-_scale("borrow_raw")).alias("amount"))
    supply_rows = lend.where(F.col("account_type") == "MM Supply").join(
        bal, ["blockchain", "product_address", "account_address"], "inner").where(in_range).join(
        borrows, ["blockchain", "account_address", "target_time"], "left").join(
        dec, ["blockchain", "product_address"], "left").withColumn(
        "amount", _scale() + _scale("borrow_raw"))
    cols = [*BALANCE_COLUMNS, "network", "blockchain"]
    out = ordinary.withColumn("target_date", F.to_date("target_time")).select(*cols)
    for part in (borrow_rows, supply_rows):
        out = out.unionByName(part.where(F.col("amount").isNotNull()).withColumn(
            "target_date", F.to_date("target_time")).select(*cols))
    return out


def farm_methods(products: DataFrame, farm_functions: DataFrame) -> DataFrame:
    """Per farmed pool: its masterchef and the selector for each farm role. The pool index is null if no product row has one."""
    lp = clean_products(products).where(
        (F.col("product_type") == "LP") & F.col("masterchef_address").isNotNull())
    fns = farm_functions.select(norm_address("masterchef_address").alias("masterchef_address"),
                                             "network", "fn_desc", "fn_abi")
    roles = fns.groupBy("masterchef_address", "network").agg(
        *[F.max(F.when(F.col("fn_desc") == desc, F.col("fn_abi"))).alias(name) for name, desc in FARM_ROLES.items()])
    return lp.join(roles, ["masterchef_address", "network"], "inner").groupBy("address", "masterchef_address").agg(
        F.min(F.struct(F.col("pid").isNull().alias("unnumbered"), "pid", "network", "lp_end_day", *FARM_ROLES)).alias("p")
    ).select("address", "masterchef_address", F.col("p.pid").alias("pid"), F.col("p.network").alias("network"),
             F.col("p.lp_end_day").alias("lp_end_day"), *[F.col(f"p.{n}").alias(n) for n in FARM_ROLES])


def epoch_of(block: F.Column, start: int = EPOCH_START, length: int = EPOCH_LENGTH) -> F.Column:
    """Zero-based emission epoch of a block."""
    return F.floor(F.greatest(F.lit(0), block - F.lit(start)) / F.lit(length)).cast("long")


def multipliers(readings: DataFrame) -> DataFrame:
    """Epoch multiplier per (masterchef, epoch argument): the value read at the largest block."""
    return readings.where((F.col("method") == REWARD_MULTIPLIER) & F.col("raw_value").isNotNull()).groupBy(
        "blockchain", F.col("contract").alias("masterchef_address"), "arg"
    ).agg(F.max_by("raw_value", "block").alias("multiplier"))


def farms(products: DataFrame, farm_functions: DataFrame, readings: DataFrame,
          start: int = EPOCH_START, length: int = EPOCH_LENGTH) -> DataFrame:
    """Hourly allocation points, farm-wide total points and emission per block for each pool."""
    methods = farm_methods(products, farm_functions).where(F.col("pid").isNotNull()).withColumn("blockchain", chain_key("network")).withColumn(
        "pid_arg", hex_arg("pid")).withColumnRenamed("multiplier", "multiplier_fn")
    r = readings.select("blockchain", F.col("contract").alias("masterchef_address"), "method", "arg",
                        "target_time", "block", "raw_value")
    pool = methods.join(
        r.withColumnRenamed("method", "pool_info").withColumnRenamed("arg", "pid_arg")
        .withColumnRenamed("raw_value", "alloc_points"),
        ["blockchain", "masterchef_address", "pool_info", "pid_arg"], "inner")
    total = r.where(F.col("arg").isNull()).select(
        "blockchain", "masterchef_address", F.col("method").alias("total_alloc"), "target_time",
        F.col("raw_value").alias("total_alloc_points"))
    emis = r.where(F.col("arg").isNull()).select(
        "blockchain", "masterchef_address", F.col("method").alias("emission"), "target_time",
        F.col("raw_value").alias("emission_raw"))
    mult = multipliers(readings)
    j = pool.join(total, ["blockchain", "masterchef_address", "total_alloc", "target_time"], "left").join(
        emis, ["blockchain", "masterchef_address", "emission", "target_time"], "left").withColumn(
        "arg", hex_arg(epoch_of(F.col("block"), start, length))).join(
        mult, ["blockchain", "masterchef_address", "arg"], "left")
    # Farms without an epoch multiplier pay the plain emission; the others scale it.
    scale = F.when(F.col("multiplier_sel").isNull(), F.lit(1.0)).otherwise(F.col("multiplier"))
    j = j.withColumn("multiplier_sel", F.col("multiplier_fn"))
    out = j.select(
        "address", "masterchef_address", "network", "target_time", F.to_date("target_time").alias("target_date"),
        "block", "alloc_points", "total_alloc_points",
        (F.col("emission_raw") / F.lit(1e18) * scale).alias("emission"), "lp_end_day",
    )
    keep = (F.col("alloc_points").isNotNull() & F.col("total_alloc_points").isNotNull()
            & F.col("emission").isNotNull()
            & (F.col("lp_end_day").isNull() | (F.col("target_date") <= F.col("lp_end_day"))))
    return out.where(keep)


def farm_pool_checks(products: DataFrame, readings: DataFrame) -> DataFrame:
    """Each pool index of the registry or of a farm's own reports, with the pool address that either has for it.

    The farm's latest report counts. ``status`` is 'ok' where both agree, 'mismatch' where they don't, 'unread' for an index that the
    farm was not asked for, and 'unregistered' for one that only the farm knows.
    """
    listed = clean_products(products).where(
        (F.col("product_type") == "LP") & F.col("masterchef_address").isNotNull() & F.col("pid").isNotNull()).select(
        "masterchef_address", F.col("pid").cast("long").alias("pid"), F.col("address").alias("registry_address")).distinct()
    reported = readings.where((F.col("method") == POOL_INFO) & F.col("has_data") & F.col("arg").isNotNull()).select(
        F.col("contract").alias("masterchef_address"), F.conv(F.regexp_replace("arg", "^0x", ""), 16, 10).cast("long").alias("pid"),
        "block", "target_time", hexword.word_address(F.col("result_hex"), 1).alias("reported_address"))
    latest = reported.groupBy("masterchef_address", "pid").agg(
        F.max(F.struct("block", "target_time", "reported_address")).alias("r")).select(
        "masterchef_address", "pid", "r.reported_address", "r.block")
    status = F.when(F.col("block").isNull(), "unread").when(F.col("registry_address").isNull(), "unregistered").when(
        F.col("registry_address").eqNullSafe(F.col("reported_address")), "ok").otherwise("mismatch")
    return listed.join(latest, ["masterchef_address", "pid"], "full").select(
        "masterchef_address", "pid", "registry_address", "reported_address", "block", status.alias("status"))


def farm_epoch_table(call_log: DataFrame, farm_functions: DataFrame, readings: DataFrame,
                     start: int = EPOCH_START, length: int = EPOCH_LENGTH) -> DataFrame:
    """Epoch and multiplier in force at every snapshot block of each multiplier farm."""
    chefs = F.broadcast(farm_functions.where(F.col("fn_desc") == FARM_ROLES["multiplier"]).select(
        norm_address("masterchef_address").alias("masterchef_address"),
        chain_key("network").alias("blockchain")).distinct())
    blocks = call_log.select("blockchain", "block").distinct()
    e = blocks.join(chefs, "blockchain", "inner").withColumn("epoch", epoch_of(F.col("block"), start, length))
    m = multipliers(readings)
    return e.withColumn("arg", hex_arg("epoch")).join(m, ["blockchain", "masterchef_address", "arg"], "left").select(
        "masterchef_address", "block", "epoch", (F.col("epoch") + 1).alias("friendly_epoch"), "multiplier")


def first_supply_days(accounts: DataFrame, supply_rows: DataFrame) -> DataFrame:
    """First day to snapshot each held token: earliest supply day, else the registry start."""
    acc = clean_accounts(accounts)
    tokens = acc.select(F.col("product_address").alias("address")).distinct()
    first = supply_rows.groupBy("address").agg(F.min("target_date").alias("supply_day"))
    reg = acc.groupBy(F.col("account_address").alias("address")).agg(F.min("min_day").alias("reg_day"))
    j = tokens.join(first, "address", "left").join(reg, "address", "left")
    return j.select(F.col("address").alias("product_address"),
                    F.coalesce("supply_day", "reg_day").alias("first_date"),
                    F.col("supply_day").isNotNull().alias("from_supply"))


def balance_requests(accounts: DataFrame, clock_rows: DataFrame) -> DataFrame:
    """balanceOf / totalBorrows requests per tracked holding and hour, at the hour's block.

    Holdings are expanded to their days first and joined to the clock on
    (chain, day), so the work spreads over days instead of one chain key.
    """
    hold = _holdings(accounts).where(F.col("account_type").isin(*ORDINARY_TYPES, "MM Supply", "MM Borrow"))
    bounds = clock_rows.groupBy("blockchain").agg(F.min("target_date").alias("lo"), F.max("target_date").alias("hi"))
    h = hold.join(bounds, "blockchain", "inner")
    first = F.greatest("min_day", "lo")
    last = F.least("max_day", "hi")
    days = h.where(first <= last).select(
        "account_address", "account_type", "product_address", "blockchain",
        F.explode(F.sequence(first, last)).alias("target_date"))
    c = clock_rows.select("blockchain", "target_date", "target_time", F.col("attempt_block").alias("block"))
    j = days.join(c, ["blockchain", "target_date"], "inner")
    borrow = F.col("account_type") == "MM Borrow"
    method = F.when(borrow, F.lit(TOTAL_BORROWS)).otherwise(F.lit(BALANCE_OF))
    data = F.when(borrow, method).otherwise(
        F.concat(method, F.lpad(F.regexp_replace("account_address", "^0x", ""), 64, "0")))
    return j.select(
        "account_address", "account_type",
        F.when(borrow, F.col("account_address")).otherwise(F.col("product_address")).alias("contract"),
        method.alias("method"), data.alias("data"), "target_time", "block",
    )


def _word(number: F.Column) -> F.Column:
    """A non-negative whole number as the 64 hex digits of a call argument."""
    return F.lpad(F.lower(F.hex(number.cast("long"))), hexword.WORD_DIGITS, "0")


def _days_from_code(clock_rows: DataFrame, contracts: DataFrame, first_blocks: DataFrame) -> DataFrame:
    """(blockchain, address, target_date): each contract's days from the first one that reaches its first block with code.

    Contracts without such a block have all days. The range join meets one row per chain and day, and every pair it forms is a result.
    """
    day = Window.partitionBy("blockchain").orderBy("target_date")
    days = clock_rows.groupBy("blockchain", "target_date").agg(F.max("attempt_block").alias("reached")).withColumn(
        "reached", F.max("reached").over(day))
    starts = contracts.select("blockchain", "address").distinct().join(
        first_blocks.select("blockchain", "address", "first_block"), ["blockchain", "address"], "left")
    c, d = starts.alias("c"), days.alias("d")
    on = (F.col("c.blockchain") == F.col("d.blockchain")) & (F.col("d.reached") >= F.coalesce("c.first_block", "d.reached"))
    return c.join(d, on).select("c.blockchain", "c.address", "d.target_date")


def supply_farm_requests(products: DataFrame, farm_functions: DataFrame, clock_rows: DataFrame, first_blocks: DataFrame) -> DataFrame:
    """Supply, decimals and farm reads with encoded call data, one row per (contract, data, target_time).

    Every token and pool has its supply read each hour, and a token its decimals at the last one. A farm is read each hour that one of
    its pools runs, up to the pool's last day: the pool's points, all points, the emission, and the multiplier of the hour's epoch.
    """
    open_end = F.lit(dt.date(9999, 12, 31))
    clean = clean_products(products).withColumn("blockchain", chain_key("network"))
    hours = F.broadcast(clock_rows.select("blockchain", "target_date", "target_time", F.col("attempt_block").alias("block")))
    tokens = clean.where(F.col("product_type").isin("HRC20", "LP") & F.col("address").isNotNull()
                         & ~F.coalesce(F.col("friendly_alias") == "tricrypto", F.lit(False)))
    pools = farm_methods(products, farm_functions).where(F.col("pid").isNotNull()).drop("lp_end_day").withColumn(
        "blockchain", chain_key("network"))
    ends = clean.where(F.col("product_type") == "LP").groupBy("address", "masterchef_address").agg(
        F.max(F.coalesce("lp_end_day", open_end)).alias("last_day"))
    days = _days_from_code(clock_rows, tokens.select("blockchain", "address").unionByName(pools.select("blockchain", "address")), first_blocks)
    # A few rows per contract become one or more an hour.
    most = products.count() * clock_rows.select("target_time").distinct().count()
    days = spread(days, most, "blockchain", "address", "target_date")

    token_days = tokens.groupBy("blockchain", "address").agg(F.max((F.col("product_type") == "HRC20").cast("int")).alias("is_token")).join(
        days, ["blockchain", "address"])
    last = clock_rows.groupBy("blockchain").agg(F.max("target_time").alias("last_hour"))
    none = F.lit(None).cast("long")
    call = lambda method, number: F.struct(method.alias("method"), number.cast("long").alias("number"))
    supply_calls = F.array_compact(F.array(
        call(F.lit(TOTAL_SUPPLY), none),
        F.when((F.col("is_token") == 1) & (F.col("target_time") == F.col("last_hour")), call(F.lit(DECIMALS), none))))
    reads = token_days.join(hours, ["blockchain", "target_date"]).join(last, "blockchain").select(
        F.col("address").alias("contract"), "target_time", "block", F.explode(supply_calls).alias("call"))

    pool_hours = pools.join(ends, ["address", "masterchef_address"]).join(days, ["blockchain", "address"]).where(
        F.col("target_date") <= F.col("last_day")).join(hours, ["blockchain", "target_date"])
    farm_calls = F.array(call(F.col("pool_info"), F.col("pid")), call(F.col("total_alloc"), none), call(F.col("emission"), none),
                         call(F.col("multiplier"), epoch_of(F.col("block"))))
    reads = reads.unionByName(pool_hours.select(
        F.col("masterchef_address").alias("contract"), "target_time", "block", F.explode(farm_calls).alias("call")))
    number = F.col("call.number")
    data = F.concat("call.method", F.coalesce(_word(number), F.lit("")))
    reads = spread(reads.where(F.col("call.method").isNotNull()), most, "contract", "target_time")
    return reads.groupBy("contract", "target_time", data.alias("data")).agg(
        F.min("call.method").alias("method"), F.min(hex_arg(number)).alias("arg"), F.min("block").alias("block"))


# ---- curated on-chain facts -------------------------------------------------------------

def supply_facts(supply_rows: DataFrame, assets: DataFrame) -> DataFrame:
    a = assets.where(F.col("asset_type_l1") == "On-chain").select(
        "dim_asset_id", F.col("onchain_address").alias("address"))
    return supply_rows.join(a, "address", "inner").select(
        "blockchain", "dim_asset_id", "target_time", "block", "supply", F.col("target_date").alias("date"))


def balance_facts(supply_fact: DataFrame, balance_rows: DataFrame, accounts_dim: DataFrame,
                  assets: DataFrame) -> DataFrame:
    """Per token-hour with supply: tracked holdings plus the network's 'Other' remainder.

    The remainder is supply minus all tracked amounts (borrows negative), not
    clamped, so the amounts of every token-hour sum to its supply.
    """
    tokens = assets.where(
        (F.col("asset_type_l1") == "On-chain") & ~F.col("asset_type_l2").isin("LP", "CEX ticker")
    ).select("dim_asset_id", F.col("onchain_address").alias("product_address"),
             F.col("onchain_network").alias("network"))
    sup = supply_fact.join(tokens, "dim_asset_id", "inner")
    acc = accounts_dim.select("dim_account_id", "account_address", "network", "account_type")
    tracked = balance_rows.join(acc, ["account_address", "network", "account_type"], "inner").join(
        sup.select("dim_asset_id", "product_address", "network", "target_time"),
        ["product_address", "network", "target_time"], "inner",
    ).select("dim_asset_id", "dim_account_id", "target_time", "block", "amount")
    accounted = tracked.groupBy("dim_asset_id", "target_time").agg(F.sum("amount").alias("accounted"))
    other = acc.where(F.col("account_type") == "Other").select("dim_account_id", "network")
    rest = sup.join(accounted, ["dim_asset_id", "target_time"], "left").join(other, "network", "inner").select(
        "dim_asset_id", "dim_account_id", "target_time", "block",
        (F.col("supply") - F.coalesce("accounted", F.lit(0.0))).alias("amount"))
    return tracked.unionByName(rest).withColumn("date", F.to_date("target_time")).select(
        "dim_asset_id", "dim_account_id", "target_time", "block", "amount", "date")


def balance_gaps(balance_fact: DataFrame, supply_fact: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Token-hours whose amounts do not sum to supply (empty when the fact is whole)."""
    sums = balance_fact.groupBy("dim_asset_id", "target_time").agg(F.sum("amount").alias("total"))
    s = supply_fact.select("dim_asset_id", "target_time", "supply")
    j = sums.join(s, ["dim_asset_id", "target_time"], "inner")
    return j.where(F.abs(F.col("total") - F.col("supply")) > F.lit(rel_tol) * F.greatest(F.abs("supply"), F.lit(1.0)))


def lp_facts(farm_rows: DataFrame, accounts_dim: DataFrame) -> DataFrame:
    lp = accounts_dim.where(F.col("account_type") == "LP").select(
        "dim_account_id", F.col("account_address").alias("address"), "network")
    return farm_rows.join(lp, ["address", "network"], "inner").select(
        F.col("target_time").alias("datetime"), F.col("target_date").alias("date"),
        F.col("block").alias("attempt_block"), "dim_account_id", "alloc_points", "total_alloc_points", "emission")


# ---- jobs over a folder of landed tables ----------------------------------------------

def _readings(spark: SparkSession, root: str) -> DataFrame:
    return decode_calls(read_table(spark, root, "call_log"))


def landed_readings(spark: SparkSession, root: str) -> DataFrame:
    """The decoded reads without their hex text, landed once: snapshots pick other methods for each of their joins."""
    return landed(_readings(spark, root).drop("result_hex"), "readings")


def block_clock(spark: SparkSession, root: str) -> DataFrame:
    """Hour -> nearest probed block per chain; also the curated block-dates dimension."""
    return clock(read_table(spark, root, "block_headers"))


def chain_head(spark: SparkSession, root: str) -> DataFrame:
    return head(read_table(spark, root, "block_headers"))


def first_code_block(spark: SparkSession, root: str) -> DataFrame:
    return first_code(read_table(spark, root, "code_probes"))


def decode_contract_calls(spark: SparkSession, root: str) -> DataFrame:
    return _readings(spark, root)


def _supply(spark: SparkSession, root: str, readings: DataFrame | None = None) -> DataFrame:
    return supply(readings or landed_readings(spark, root), read_table(spark, root, "products"))


def snapshot_supply(spark: SparkSession, root: str, readings: DataFrame | None = None) -> DataFrame:
    return _supply(spark, root, readings).drop("blockchain")


def _balances(spark: SparkSession, root: str, readings: DataFrame | None = None) -> DataFrame:
    return balances(read_table(spark, root, "accounts"), readings or landed_readings(spark, root))


def snapshot_balances(spark: SparkSession, root: str, readings: DataFrame | None = None) -> DataFrame:
    return _balances(spark, root, readings).select(*BALANCE_COLUMNS)


def farm_snapshots(spark: SparkSession, root: str, readings: DataFrame | None = None) -> DataFrame:
    """Hourly farm readings with each pool's network and last day."""
    return farms(read_table(spark, root, "products"), read_table(spark, root, "farm_functions"),
                 readings or landed_readings(spark, root))


FARM_COLUMNS = ["address", "masterchef_address", "target_time", "target_date", "block",
                "alloc_points", "total_alloc_points", "emission"]


def snapshot_farms(spark: SparkSession, root: str) -> DataFrame:
    return farm_snapshots(spark, root).select(*FARM_COLUMNS)


def check_farm_pools(spark: SparkSession, root: str) -> DataFrame:
    """The registry's pool indexes against the pool address that each farm contract reports."""
    return farm_pool_checks(read_table(spark, root, "products"), _readings(spark, root))


def farm_epochs(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "call_log")
    return farm_epoch_table(log, read_table(spark, root, "farm_functions"), decode_calls(log))


def first_supply_dates(spark: SparkSession, root: str) -> DataFrame:
    return first_supply_days(read_table(spark, root, "accounts"), _supply(spark, root))


def plan_contract_calls(spark: SparkSession, root: str) -> DataFrame:
    return balance_requests(read_table(spark, root, "accounts"), block_clock(spark, root))


def plan_supply_farm_calls(spark: SparkSession, root: str) -> DataFrame:
    """Supply, decimals and farm reads, one per contract, call and hour, from each contract's first day with code."""
    planned = supply_farm_requests(read_table(spark, root, "products"), read_table(spark, root, "farm_functions"),
                                   block_clock(spark, root), first_code_block(spark, root))
    return planned.select("contract", "method", "data", "target_time", "block")


def resolve_farm_methods(spark: SparkSession, root: str) -> DataFrame:
    return farm_methods(read_table(spark, root, "products"), read_table(spark, root, "farm_functions")).select(
        "address", "masterchef_address", "pid", *FARM_ROLES)


def _assets(spark: SparkSession, root: str) -> DataFrame:
    return dim_asset(read_table(spark, root, "tickers"), read_table(spark, root, "products"))


def fact_supply(spark: SparkSession, root: str) -> DataFrame:
    return supply_facts(_supply(spark, root), _assets(spark, root))


def fact_balances(spark: SparkSession, root: str) -> DataFrame:
    assets = _assets(spark, root)
    accounts = read_table(spark, root, "accounts")
    readings = landed_readings(spark, root)
    return balance_facts(supply_facts(_supply(spark, root, readings), assets), _balances(spark, root, readings),
                         dim_account(accounts, assets), assets)


def fact_lp(spark: SparkSession, root: str) -> DataFrame:
    accounts = read_table(spark, root, "accounts")
    return lp_facts(farm_snapshots(spark, root), dim_account(accounts, _assets(spark, root)))
