"""Price facts: landed bars, curated exchange and pool prices, cross-venue VWAP and roll-ups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions import calendar as cal
from hourglass.functions.finance import impermanent_loss as il_expr
from hourglass.functions.keys import chain_key, norm_address
from hourglass.operators.vwap import weighted_prices
from hourglass.plans.dimensions import dim_asset, dim_interval
from hourglass.session import fresh_folder
from hourglass.sources import bars as landing
from hourglass.sources.sinks import write_snapshot
from hourglass.sources.tables import clean_accounts, read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2022, 4, 10, 23, tzinfo=UTC)
CEX_START = dt.datetime(2017, 9, 1, tzinfo=UTC)
DEX_START = dt.datetime(2021, 7, 1, tzinfo=UTC)
WINDOW_DAYS = 14

FACT_COLUMNS = [
    "datetime", "date", "dim_asset_id", "dim_interval_id", "quote_type", "data_src",
    "source_ticker", "source_network", "o", "h", "l", "c", "v", "qav", "num_trades",
]
VWAP_COLUMNS = [
    "datetime", "date", "asset_short_name", "dim_asset_id", "dim_interval_id", "quote_type",
    "data_src", "o", "h", "l", "c", "v", "qav", "num_trades",
]
ROLLUP_INTERVALS = ("4h", "1d", "1w", "1M")


# ---- fetch planning and resume points --------------------------------------------------

def plan_windows(tickers: DataFrame, as_of: dt.datetime = AS_OF, cex_start: dt.datetime = CEX_START,
                 dex_start: dt.datetime = DEX_START, days: int = WINDOW_DAYS) -> DataFrame:
    """One request per ticker id and window of ``days`` days from its feed start to ``as_of``."""
    cat = F.col("ticker_src_cat")
    start = F.when(cat == "cex", F.lit(cex_start)).when(cat == "dex", F.lit(dex_start))
    end = F.lit(as_of)
    step = F.make_dt_interval(F.lit(days))
    t = tickers.select("id", "ticker_name", "ticker_src_cat", start.alias("s")).where(
        F.col("s").isNotNull() & (F.col("s") <= end)
    )
    w = t.select("id", "ticker_name", "ticker_src_cat", F.explode(F.sequence("s", end, step)).alias("window_start"))
    w = w.withColumn("window_end", F.least(end, F.col("window_start") + step - cal.hours(1)))
    return w.select(
        "id", "ticker_name", "ticker_src_cat", "window_start", "window_end",
        F.unix_millis("window_start").alias("start_ms"),
        F.unix_millis("window_end").alias("end_ms"),
        ((F.unix_seconds("window_end") - F.unix_seconds("window_start")) / 3600 + 1).cast("long").alias("cb"),
    )


def resume_points(tickers: DataFrame, bars: DataFrame, default: dt.date = CEX_START.date(),
                  backfill_from: dt.date | None = None) -> DataFrame:
    """Per exchange ticker, the day to fetch from again: the latest landed day, else the feed default.

    With ``backfill_from``, tickers that have data restart from that day instead.
    """
    names = tickers.where(F.col("ticker_src_cat") == "cex").select("ticker_name").distinct()
    landed = bars.groupBy(F.col("ticker").alias("ticker_name")).agg(F.max("open_date").alias("last_day"))
    joined = names.join(landed, "ticker_name", "left")
    has = F.col("last_day").isNotNull()
    resume = F.when(has, F.lit(backfill_from) if backfill_from else F.col("last_day")).otherwise(F.lit(default))
    return joined.select("ticker_name", resume.cast("date").alias("resume_date"), has.alias("has_data"))


# ---- curated facts -------------------------------------------------------------------

def cex_facts(bars: DataFrame, assets: DataFrame, intervals: DataFrame) -> DataFrame:
    """Exchange bars keyed by asset and interval; every bar is labelled USD-quoted."""
    # One asset per (ticker, network), the smallest id, so each bar gives one row.
    a = assets.groupBy(F.lower("ticker_name").alias("__t"), F.lower("ticker_src_network").alias("__n")).agg(
        F.min("dim_asset_id").alias("dim_asset_id"))
    b = bars.withColumn("__t", F.lower("ticker")).withColumn("__n", F.lower("network"))
    # The interval dimension has seven members by construction, so it is always broadcast.
    i = F.broadcast(intervals.select("dim_interval_id", F.col("interval_shortname").alias("interval")))
    joined = b.join(a, ["__t", "__n"], "inner").join(i, "interval", "inner")
    return joined.select(
        F.col("open_time").alias("datetime"), F.to_date("open_time").alias("date"), "dim_asset_id",
        "dim_interval_id", F.lit("USD").alias("quote_type"), "data_src",
        F.col("__t").alias("source_ticker"), F.col("network").alias("source_network"),
        "o", "h", "l", "c", "v", "qav", "num_trades",
    )


def _day_mean(cols: list[Column], w: Window) -> Column:
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols[1:]), F.coalesce(cols[0], F.lit(0.0)))
    count = sum((c.isNotNull().cast("int") for c in cols[1:]), cols[0].isNotNull().cast("int"))
    return F.try_divide(F.sum(total).over(w), F.sum(count).over(w).cast("double"))


def dex_leg_assets(tickers: DataFrame, assets: DataFrame) -> DataFrame:
    """Registry-sized map from (pool, leg) to the assets that leg is keyed by.

    The base leg is the pool's first token and the quote leg its second, both
    matched by exact asset name within the pool's network; the pool leg is the
    pool's own address. The map is distinct, so a pool listed twice still gives
    each bar one row per leg and asset.
    """
    pools = tickers.where(F.col("ticker_src_cat") == "dex").select(
        F.lower("ticker_name").alias("pool_address"), "asset1", "asset2",
        chain_key("ticker_src_network").alias("__chain"))
    wanted = pools.select("pool_address", "__chain", F.explode(F.array(
        F.struct(F.lit("base").alias("leg"), F.lit("name").alias("kind"), F.col("asset1").alias("key")),
        F.struct(F.lit("quote").alias("leg"), F.lit("name").alias("kind"), F.col("asset2").alias("key")),
        F.struct(F.lit("pool").alias("leg"), F.lit("address").alias("kind"), F.col("pool_address").alias("key")),
    )).alias("x")).select("pool_address", "__chain", "x.leg", "x.kind", "x.key")
    keys = assets.select("dim_asset_id", F.lit("name").alias("kind"), F.col("asset_name").alias("key"),
                         chain_key("onchain_network").alias("__chain")).unionByName(
        assets.select("dim_asset_id", F.lit("address").alias("kind"), F.col("onchain_address").alias("key"),
                      chain_key("onchain_network").alias("__chain")))
    return wanted.join(keys, ["kind", "key", "__chain"], "inner").select("pool_address", "leg", "dim_asset_id").distinct()


def dex_facts(bars: DataFrame, tickers: DataFrame, assets: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each pool bar becomes a base-token, a quote-token and a pool row.

    Base prices are the USD prices; quote prices are USD over native, so a quote
    high can sit below its low. Base volume is ``qav / m`` with ``m`` the mean of
    all non-null prices of that leg over the pool's UTC day; whole pool-days are
    therefore always recomputed together. Bars meet only registry-sized maps, so
    the one shuffle on the fact is the (pool, day) window.
    """
    usd = [F.col(f"{x}_usd") for x in ("open", "high", "low", "close")]
    quote = [F.try_divide(F.col(f"{x}_usd"), F.col(x)) for x in ("open", "high", "low", "close")]
    w = Window.partitionBy("pool_address", "open_date")
    b = bars.select(
        "pool_address", "open_time", "open_date", "network", "interval", "data_src", "volume_usd",
        *[c.alias(f"b_{i}") for i, c in enumerate(usd)],
        *[c.alias(f"q_{i}") for i, c in enumerate(quote)],
    )
    b = b.withColumn("m_base", _day_mean([F.col(f"b_{i}") for i in range(4)], w)).withColumn(
        "m_quote", _day_mean([F.col(f"q_{i}") for i in range(4)], w)
    )
    qav = F.col("volume_usd")
    none = F.lit(None).cast("double")

    def leg(name: str, prices: list[Column], v: Column) -> Column:
        return F.struct(F.lit(name).alias("leg"), *[p.alias(x) for p, x in zip(prices, ("o", "h", "l", "c"))],
                        v.alias("v"))

    legs = b.select(
        "pool_address", "open_time", "open_date", "network", "interval", "data_src", qav.alias("qav"),
        F.explode(F.array(
            leg("base", [F.col(f"b_{i}") for i in range(4)], F.try_divide(qav, F.col("m_base"))),
            leg("quote", [F.col(f"q_{i}") for i in range(4)], F.try_divide(qav, F.col("m_quote"))),
            leg("pool", [none] * 4, none),
        )).alias("x"),
    ).select("*", F.col("x.leg").alias("leg"))
    # The interval dimension has seven members by construction, so it is always broadcast.
    i = F.broadcast(intervals.select("dim_interval_id", F.col("interval_shortname").alias("interval")))
    out = legs.join(dex_leg_assets(tickers, assets), ["pool_address", "leg"], "inner").join(i, "interval", "inner")
    return out.select(
        F.col("open_time").alias("datetime"), F.col("open_date").alias("date"), "dim_asset_id",
        "dim_interval_id", F.lit("USD").alias("quote_type"), "data_src",
        F.col("pool_address").alias("source_ticker"), F.col("network").alias("source_network"),
        F.col("x.o").alias("o"), F.col("x.h").alias("h"), F.col("x.l").alias("l"), F.col("x.c").alias("c"),
        F.col("x.v").alias("v"), "qav", F.lit(None).cast("long").alias("num_trades"), "leg",
    )


def symbol_sources(assets: DataFrame, accounts_dim: DataFrame, bridge: DataFrame) -> DataFrame:
    """Venues feeding each symbol: its exchange tickers and the LP accounts holding its token."""
    plain = ~F.col("asset_short_name").contains("/")
    cex = assets.where((F.col("asset_type_l2") == "CEX ticker") & plain).select(
        F.col("asset_short_name").alias("symbol"), F.col("dim_asset_id").alias("source_asset_id"),
        F.col("ticker_name").alias("source_ticker"), F.lit("cex").alias("source_kind"),
    )
    lp = accounts_dim.where(F.col("account_type") == "LP").select("dim_account_id", "account_address")
    tokens = assets.where((F.col("asset_type_l1") == "On-chain") & plain).select(
        F.col("dim_asset_id").alias("product_dim_asset_id"), "asset_short_name"
    )
    pool = lp.join(bridge, "dim_account_id", "inner").join(tokens, "product_dim_asset_id", "inner").select(
        F.col("asset_short_name").alias("symbol"), F.col("product_dim_asset_id").alias("source_asset_id"),
        F.col("account_address").alias("source_ticker"), F.lit("pool").alias("source_kind"),
    )
    return cex.unionByName(pool).distinct()


def vwap_inputs(cex: DataFrame, dex: DataFrame, assets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Price rows per symbol that feed its VWAP.

    Sources: exchange-ticker rows, and base or quote legs of pools that have an
    'LP' account in the registry. Pool legs never count.
    """
    plain = ~F.col("asset_short_name").contains("/")
    cex_assets = assets.where((F.col("asset_type_l2") == "CEX ticker") & plain).select(
        "dim_asset_id", "asset_short_name")
    leg_assets = assets.where(plain).select("dim_asset_id", "asset_short_name")
    lp_pools = clean_accounts(accounts).where(F.col("account_type") == "LP").select(
        F.col("account_address").alias("source_ticker")).distinct()
    cols = ["datetime", "asset_short_name", "dim_interval_id", "quote_type", "source_ticker",
            "o", "h", "l", "c", "v", "qav", "num_trades"]
    return cex.join(cex_assets, "dim_asset_id", "inner").select(*cols).unionByName(
        dex.where(F.col("leg").isin("base", "quote"))
        .join(lp_pools, "source_ticker", "left_semi")
        .join(leg_assets, "dim_asset_id", "inner").select(*cols)
    )


def vwap(cex: DataFrame, dex: DataFrame, assets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cross-venue hourly VWAP per symbol, keyed to the symbol's calculated asset."""
    agg = weighted_prices(vwap_inputs(cex, dex, assets, accounts), ["datetime", "asset_short_name", "dim_interval_id", "quote_type"])
    calc = assets.where(F.col("asset_type_l1") == "Calculated").groupBy(
        F.col("asset_name").alias("asset_short_name")).agg(F.min("dim_asset_id").alias("dim_asset_id"))
    return agg.join(calc, "asset_short_name", "inner").select(
        "datetime", F.to_date("datetime").alias("date"), "asset_short_name", "dim_asset_id",
        "dim_interval_id", "quote_type", F.lit("calculated").alias("data_src"),
        "o", "h", "l", "c", "v", "qav", "num_trades",
    )


def spreads(rows: DataFrame) -> DataFrame:
    """Lowest and highest close of each hour and symbol that at least two venues priced; the first venue by name where several tie."""
    priced = rows.where(F.col("c") > 0).groupBy("datetime", "asset_short_name", "source_ticker").agg(
        F.min("c").alias("lo"), F.max("c").alias("hi"))
    low = F.min(F.struct(F.col("lo").alias("c"), "source_ticker"))
    # The least of the negated prices is the highest price, with the same rule for ties.
    high = F.min(F.struct((-F.col("hi")).alias("c"), "source_ticker"))
    return priced.groupBy("datetime", "asset_short_name").agg(
        low.alias("low"), high.alias("high"), F.count(F.lit(1)).alias("venues")).where("venues > 1").select(
        "datetime", "asset_short_name", F.col("low.c").alias("low"), F.col("low.source_ticker").alias("low_ticker"),
        (-F.col("high.c")).alias("high"), F.col("high.source_ticker").alias("high_ticker"),
        (-F.col("high.c") / F.col("low.c") - 1).alias("spread"), "venues")


def last_bars(prices: DataFrame) -> DataFrame:
    """Rows at the latest bar time of each day and asset; ties (several sources) all kept."""
    w = Window.partitionBy("date", "dim_asset_id").orderBy(F.col("datetime").desc())
    return prices.withColumn("__r", F.rank().over(w)).where(F.col("__r") == 1).select(
        "date", "dim_asset_id", "source_ticker", "datetime", "c")


def rollup(hourly: DataFrame, intervals: tuple[str, ...] = ROLLUP_INTERVALS) -> DataFrame:
    """Hourly symbol prices rolled up to calendar buckets in one shuffle.

    Open is the earliest non-null open, close the latest non-null close, high the
    maximum and low the minimum; volumes and trades are summed. Buckets still
    open at the last hour carry what they have.
    """
    t = F.col("datetime")
    tagged = hourly.select(
        "asset_short_name", "datetime", "o", "h", "l", "c", "v", "qav", "num_trades",
        F.explode(F.array(*[
            F.struct(F.lit(x).alias("interval"), cal.bucket_start(t, x).alias("bucket_start")) for x in intervals
        ])).alias("b"),
    )
    first_o = F.min(F.when(F.col("o").isNotNull(), F.struct(t.alias("t"), F.col("o").alias("x"))))
    last_c = F.max(F.when(F.col("c").isNotNull(), F.struct(t.alias("t"), F.col("c").alias("x"))))
    return tagged.groupBy("asset_short_name", F.col("b.interval").alias("interval"),
                          F.col("b.bucket_start").alias("bucket_start")).agg(
        first_o["x"].alias("o"), F.max("h").alias("h"), F.min("l").alias("l"), last_c["x"].alias("c"),
        F.sum("v").alias("v"), F.sum("qav").alias("qav"), F.sum("num_trades").cast("long").alias("num_trades"),
        F.count(F.lit(1)).alias("n_hours"),
    )


def pool_impermanent_loss(bars: DataFrame) -> DataFrame:
    """Loss against holding since each pool's first bar with a positive native close."""
    pos = bars.where(F.col("close") > 0).select("pool_address", "timestamp", "close")
    first = pos.groupBy("pool_address").agg(F.min(F.struct("timestamp", "close"))["close"].alias("c0"))
    k = F.col("close") / F.col("c0")
    return pos.join(first, "pool_address", "inner").select(
        "pool_address", "timestamp", k.alias("k"), il_expr(k).alias("il"))


# ---- jobs over a folder of landed tables ----------------------------------------------

def load_raw_cex_bars(spark: SparkSession, root: str) -> DataFrame:
    """Raw exchange bars from landed bodies, one per ticker and open time, latest fetch winning."""
    return landing.cex_bars(read_table(spark, root, "cex_responses"))


def load_raw_dex_bars(spark: SparkSession, root: str) -> DataFrame:
    """Raw pool bars from landed bodies, bars before the window dropped, latest fetch winning."""
    return landing.dex_bars(read_table(spark, root, "dex_responses"))


def failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Requests that delivered no usable bars, with the reason, for retry."""
    return landing.failed_fetches(read_table(spark, root, "cex_responses"), read_table(spark, root, "dex_responses"))


def latest_bar_time(spark: SparkSession, root: str) -> DataFrame:
    return landing.latest_bar_time(load_raw_cex_bars(spark, root))


def plan_fetch_windows(spark: SparkSession, root: str) -> DataFrame:
    return plan_windows(read_table(spark, root, "tickers"))


def resume_fetch_points(spark: SparkSession, root: str) -> DataFrame:
    return resume_points(read_table(spark, root, "tickers"), load_raw_cex_bars(spark, root))


def _dims(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    assets = dim_asset(read_table(spark, root, "tickers"), read_table(spark, root, "products"))
    return assets, dim_interval(spark=spark)


def _hourly(prices: DataFrame, intervals: DataFrame) -> DataFrame:
    """Rows of one-hour bars only."""
    hour = intervals.where(F.col("interval_shortname") == "1h").select("dim_interval_id")
    return prices.join(hour, "dim_interval_id", "left_semi")


def fact_cex_prices(spark: SparkSession, root: str) -> DataFrame:
    assets, intervals = _dims(spark, root)
    return cex_facts(load_raw_cex_bars(spark, root), assets, intervals)


def fact_dex_prices(spark: SparkSession, root: str) -> DataFrame:
    assets, intervals = _dims(spark, root)
    return dex_facts(load_raw_dex_bars(spark, root), read_table(spark, root, "tickers"), assets, intervals)


def _price_facts(spark: SparkSession, root: str, stable_only: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exchange and pool facts and the asset dimension; ``stable_only`` leaves out tickers quoted in anything but a dollar stable."""
    assets, intervals = _dims(spark, root)
    tickers = read_table(spark, root, "tickers")
    bars = load_raw_cex_bars(spark, root)
    if stable_only:
        other = tickers.where((F.col("ticker_src_cat") == "cex") & (F.col("direct_to_stable") == 0))
        other = other.select(F.lower("ticker_name").alias("__t")).distinct()
        bars = bars.join(other, F.lower("ticker") == F.col("__t"), "left_anti")
    return cex_facts(bars, assets, intervals), dex_facts(load_raw_dex_bars(spark, root), tickers, assets, intervals), assets


def vwap_prices(spark: SparkSession, root: str, stable_only: bool = False) -> DataFrame:
    """Cross-venue hourly VWAP per symbol; ``stable_only`` leaves out tickers quoted in anything but a dollar stable."""
    cex, dex, assets = _price_facts(spark, root, stable_only)
    return vwap(cex, dex, assets, read_table(spark, root, "accounts"))


def venue_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and symbol with several venues, where it was cheapest and dearest in dollars, and how far apart."""
    cex, dex, assets = _price_facts(spark, root, stable_only=True)
    return spreads(_hourly(vwap_inputs(cex, dex, assets, read_table(spark, root, "accounts")), _dims(spark, root)[1]))


def dollar_prices(spark: SparkSession, root: str) -> DataFrame:
    """(symbol, target_time, price): hourly dollar price per symbol, from dollar-quoted tickers and pools; hours without one left out."""
    hourly = _hourly(vwap_prices(spark, root, stable_only=True), _dims(spark, root)[1])
    return hourly.where(F.col("c").isNotNull()).select(
        F.col("asset_short_name").alias("symbol"), F.col("datetime").alias("target_time"), F.col("c").alias("price"))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily simple return of every priced symbol, from its last hourly dollar close of each day.

    A day without a close has no row, and the day after it has no return.
    """
    hourly = _hourly(vwap_prices(spark, root, stable_only=True), _dims(spark, root)[1])
    days = hourly.where(F.col("c").isNotNull()).groupBy(F.col("asset_short_name").alias("asset"), "date").agg(
        F.max_by("c", "datetime").alias("close"))
    before = days.select("asset", F.date_add("date", 1).alias("date"), F.col("close").alias("__before"))
    return days.join(before, ["asset", "date"], "left").select(
        "asset", "date", "close", (F.try_divide(F.col("close"), F.col("__before")) - 1).alias("rtn"))


def curated_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write all calculated prices as one snapshot, which replaces the former one whole, and read it back."""
    return spark.read.parquet(write_snapshot(vwap_prices(spark, root), target or fresh_folder(spark, "export")))


def vwap_sources(spark: SparkSession, root: str) -> DataFrame:
    from hourglass.plans.dimensions import bridge_account_product, dim_account

    assets, _ = _dims(spark, root)
    accounts = read_table(spark, root, "accounts")
    acc_dim = dim_account(accounts, assets)
    return symbol_sources(assets, acc_dim, bridge_account_product(accounts, acc_dim, assets))


def last_bar_of_day(spark: SparkSession, root: str) -> DataFrame:
    return last_bars(fact_cex_prices(spark, root))


def interval_price_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollup(_hourly(vwap_prices(spark, root), _dims(spark, root)[1]))


def impermanent_loss(spark: SparkSession, root: str) -> DataFrame:
    return pool_impermanent_loss(load_raw_dex_bars(spark, root))
