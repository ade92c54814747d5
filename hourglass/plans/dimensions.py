"""Dimension and bridge tables of the star schema.

Each builder is DataFrame in, DataFrame out; ``old`` (a stored dimension) makes
the build a merge that keeps stored ids. The ``(spark, root)`` jobs read the
registries from ``root`` and build the first load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions import calendar as cal
from hourglass.functions.keys import norm_address
from hourglass.operators.keys import merge_dimension
from hourglass.sources.bars import cex_bars
from hourglass.sources.tables import clean_accounts, clean_products, read_table

ASSET_KEY = ["asset_name", "ticker_name", "ticker_src_network", "data_src"]
ASSET_COLUMNS = [
    "asset_name", "ticker_name", "ticker_src_network", "data_src", "asset_short_name",
    "asset_alias", "asset_type_l1", "asset_type_l2", "ticker_alias", "ticker_src_cat",
    "asset_to", "asset_from", "exchange_name", "onchain_network", "onchain_address",
    "is_native", "is_external_liquidity",
]

# The seven bar intervals: name, short name and rank. There is no 12-hour member.
INTERVALS = [
    ("1 Hour", "1h", 1),
    ("2 Hour", "2h", 2),
    ("4 Hour", "4h", 3),
    ("6 Hour", "6h", 4),
    ("1 Day", "1d", 5),
    ("1 Week", "1w", 6),
    ("1 Month", "1M", 7),
]

CALENDAR_START = dt.date(2017, 1, 1)
DAYS_AHEAD = 100


def _s(v=None):
    return F.lit(v).cast("string")


def asset_members(tickers: DataFrame, products: DataFrame) -> DataFrame:
    """Asset members without ids: tickers, unlisted products, one calculated member per symbol."""
    cat = F.col("ticker_src_cat")
    from_tickers = tickers.select(
        F.col("ticker_alias").alias("asset_name"),
        F.lower("ticker_name").alias("ticker_name"),
        "ticker_src_network",
        "data_src",
        F.col("short_name").alias("asset_short_name"),
        F.col("short_name").alias("asset_alias"),
        F.when(cat == "cex", "CEX").when(cat == "dex", "On-chain").alias("asset_type_l1"),
        F.when(cat == "cex", "CEX ticker").when(cat == "dex", "LP").otherwise("Other").alias("asset_type_l2"),
        "ticker_alias",
        "ticker_src_cat",
        F.col("asset1").alias("asset_to"),
        F.col("asset2").alias("asset_from"),
        "exchange_name",
        F.col("ticker_src_network").alias("onchain_network"),
        F.lower("ticker_name").alias("onchain_address"),
        F.lit(1).alias("is_native"),
        F.lit(1).alias("is_external_liquidity"),
        F.lit(0).alias("__src"),
        F.col("id").alias("__id"),
    )
    listed = from_tickers.select(F.col("onchain_address").alias("address")).distinct()
    prod = products.withColumn("address", norm_address("address"))
    unlisted = prod.join(listed, "address", "left_anti")
    ptype = F.col("product_type")
    from_products = unlisted.select(
        F.col("product_name").alias("asset_name"),
        F.col("address").alias("ticker_name"),
        F.col("network").alias("ticker_src_network"),
        _s("On-chain").alias("data_src"),
        F.col("product_short_name").alias("asset_short_name"),
        F.col("friendly_alias").alias("asset_alias"),
        _s("On-chain").alias("asset_type_l1"),
        F.col("product_type").alias("asset_type_l2"),
        F.col("product_name").alias("ticker_alias"),
        F.when(ptype == "LP", "dex").when(ptype == "HRC20", "address").otherwise("Other").alias("ticker_src_cat"),
        _s().alias("asset_to"),
        _s().alias("asset_from"),
        F.col("dex_platform").alias("exchange_name"),
        F.col("network").alias("onchain_network"),
        F.col("address").alias("onchain_address"),
        F.col("is_native").cast("int"),
        F.col("is_external_liquidity").cast("int"),
        F.lit(1).alias("__src"),
        F.lit(None).cast("long").alias("__id"),
    )
    listed_members = from_tickers.unionByName(from_products)
    symbols = listed_members.select("asset_short_name").distinct()
    s = F.col("asset_short_name")
    calculated = symbols.select(
        s.alias("asset_name"), s.alias("ticker_name"), _s("Calculated").alias("ticker_src_network"),
        _s("Calculated").alias("data_src"), s, s.alias("asset_alias"),
        _s("Calculated").alias("asset_type_l1"), _s("VWAP").alias("asset_type_l2"),
        s.alias("ticker_alias"), _s("calculated").alias("ticker_src_cat"), s.alias("asset_to"),
        _s("USD").alias("asset_from"), _s("Calculated").alias("exchange_name"),
        _s("Calculated").alias("onchain_network"), _s("Calculated").alias("onchain_address"),
        F.lit(None).cast("int").alias("is_native"), F.lit(None).cast("int").alias("is_external_liquidity"),
        F.lit(2).alias("__src"), F.lit(None).cast("long").alias("__id"),
    )
    members = listed_members.unionByName(calculated)
    # One row per natural key: tickers before products before calculated, then smallest id.
    rest = [c for c in ASSET_COLUMNS if c not in ASSET_KEY]
    pick = F.min(F.struct("__src", F.coalesce("__id", F.lit(2**62)).alias("__id"), *rest))
    return members.groupBy(*ASSET_KEY).agg(pick.alias("__p")).select(
        *ASSET_KEY, *[F.col(f"__p.{c}").alias(c) for c in rest]
    ).select(*ASSET_COLUMNS)


def dim_asset(tickers: DataFrame, products: DataFrame, old: DataFrame | None = None) -> DataFrame:
    return merge_dimension(asset_members(tickers, products), old, ASSET_KEY, "dim_asset_id")


def dim_interval(old: DataFrame | None = None, spark: SparkSession | None = None) -> DataFrame:
    spark = spark or SparkSession.active()
    rows = spark.createDataFrame(INTERVALS, "interval_name string, interval_shortname string, rank int")
    return merge_dimension(rows, old, ["interval_name"], "dim_interval_id", order_by=["rank"])


def uncovered_intervals(dim: DataFrame, *responses: DataFrame) -> DataFrame:
    """Landed intervals that are no member of the interval dimension (case matters)."""
    landed = None
    for r in responses:
        part = r.select("interval").where(F.col("interval").isNotNull()).distinct()
        landed = part if landed is None else landed.unionByName(part)
    names = dim.select(F.col("interval_shortname").alias("interval"))
    return landed.distinct().join(names, "interval", "left_anti")


def _require_empty(df: DataFrame, what: str) -> None:
    bad = df.limit(5).collect()
    if bad:
        raise ValueError(f"{what}: {[tuple(r) for r in bad]}")


def _day_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    n = (end - start).days + 1
    return spark.range(0, n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))


def dim_date(spark: SparkSession, as_of: dt.date, start: dt.date = CALENDAR_START, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """One row per day from ``start`` to ``as_of + days_ahead``; fiscal year runs 1 July to 30 June."""
    d = F.col("d")
    fy_start = F.when(F.month(d) >= 7, F.make_date(F.year(d), F.lit(7), F.lit(1))).otherwise(
        F.make_date(F.year(d) - 1, F.lit(7), F.lit(1))
    )
    ts = F.to_timestamp(d)
    return _day_spine(spark, start, as_of + dt.timedelta(days=days_ahead)).select(
        d.alias("dim_date_id"),
        F.trunc(d, "year").alias("cy_start"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("cy_end"),
        fy_start.alias("fy_start"),
        F.date_sub(F.add_months(fy_start, 12), 1).alias("fy_end"),
        cal.bucket_start(ts, "1M").alias("start_1M"),
        cal.bucket_end(ts, "1M").alias("end_1M"),
        cal.bucket_start(ts, "1w").alias("start_1w"),
        cal.bucket_end(ts, "1w").alias("end_1w"),
        cal.date_int(d).alias("dim_date_int"),
        F.dayofweek(d).alias("day_in_week"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """24 rows, one per hour of the day."""
    h = F.col("id").cast("int")
    hh = F.lpad(h.cast("string"), 2, "0")
    return spark.range(0, 24, numPartitions=1).select(
        F.concat(hh, F.lit("00")).alias("hour_bucket"),
        (h * 100).alias("dim_time_id"),
        F.concat(hh, F.lit(":00")).alias("time_start"),
        F.concat(hh, F.lit(":59")).alias("time_end"),
    )


def dim_datetime(spark: SparkSession, last_day: dt.date, latest: dt.datetime | None,
                 start: dt.date = CALENDAR_START) -> DataFrame:
    """Hourly spine from ``start`` 00:00 to ``last_day`` 00:00 with bucket keys and flags.

    ``latest`` is the latest landed bar; every end flag is also set at that hour,
    closing the buckets still open.
    """
    n_hours = (last_day - start).days * 24 + 1
    t0 = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)
    base = spark.range(0, n_hours).select(
        F.timestamp_seconds(F.lit(int(t0.timestamp())) + F.col("id") * 3600).alias("t")
    )
    t = F.col("t")
    is_latest = (t == F.lit(latest)) if latest is not None else F.lit(False)
    cols = [
        t.alias("dim_date_time_id"),
        (F.hour(t) * 100).cast("int").alias("dim_time_id"),
        cal.date_int(t).alias("dim_date_int"),
        cal.datetime_int(t).alias("dim_date_time_int"),
        F.dayofweek(t).alias("day_in_week"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.date_format(t, "EEEE").alias("day_name"),
        F.date_format(t, "MMMM").alias("month_name"),
        F.dayofweek(t).isin(1, 7).alias("is_weekend"),
    ]
    for x in cal.ALL_BUCKETS:
        cols.append(cal.datetime_int(cal.bucket_start(t, x)).alias(f"start_{x}"))
        cols.append(cal.datetime_int(cal.bucket_end(t, x)).alias(f"end_{x}"))
    for x in cal.ALL_BUCKETS:
        cols.append((t == cal.bucket_start(t, x)).alias(f"bit_start_{x}"))
        cols.append(((t == cal.bucket_end(t, x)) | is_latest).alias(f"bit_end_{x}"))
    return base.select(*cols)


ACCOUNT_KEY = ["account_address", "network", "account_type"]
# New account ids follow network, then type, then address (nulls first).
ACCOUNT_ORDER = ["network", "account_type", "account_address"]


def dim_account(accounts: DataFrame, assets: DataFrame, old: DataFrame | None = None) -> DataFrame:
    """Distinct tracked accounts per type plus one 'Other' account per network."""
    acc = clean_accounts(accounts)
    members = acc.groupBy(*ACCOUNT_KEY).agg(
        F.min(F.struct("product_address", "platform", "account_name")).alias("p")
    ).select(*ACCOUNT_KEY, F.col("p.platform").alias("platform"), F.col("p.account_name").alias("account_name"))
    others = acc.select("network").distinct().select(
        _s().alias("account_address"), "network", _s("Other").alias("account_type"),
        _s("Other").alias("platform"), _s("Other").alias("account_name"),
    )
    own_asset = assets.groupBy(
        F.col("onchain_address").alias("account_address"), F.col("onchain_network").alias("network")
    ).agg(F.min("dim_asset_id").alias("account_dim_asset_id"))
    members = members.join(own_asset, ["account_address", "network"], "left")
    others = others.withColumn("account_dim_asset_id", F.lit(None).cast("long"))
    return merge_dimension(members.unionByName(others), old, ACCOUNT_KEY, "dim_account_id", order_by=ACCOUNT_ORDER)


def bridge_account_product(accounts: DataFrame, accounts_dim: DataFrame, assets: DataFrame) -> DataFrame:
    """Account -> held asset pairs; each network's 'Other' account holds every on-chain asset there."""
    acc = clean_accounts(accounts).select(*ACCOUNT_KEY, "product_address")
    keyed = acc.join(accounts_dim.select("dim_account_id", *ACCOUNT_KEY), ACCOUNT_KEY, "inner")
    held = assets.select(
        F.col("dim_asset_id").alias("product_dim_asset_id"),
        F.col("onchain_address").alias("product_address"),
        F.col("onchain_network").alias("network"),
    )
    registered = keyed.join(held, ["product_address", "network"], "inner").select(
        "dim_account_id", "product_dim_asset_id", "network"
    )
    other = accounts_dim.where(F.col("account_type") == "Other").select("dim_account_id", "network")
    onchain = assets.where(F.col("asset_type_l1") == "On-chain").select(
        F.col("dim_asset_id").alias("product_dim_asset_id"), F.col("onchain_network").alias("network")
    )
    rest = other.join(onchain, "network", "inner").select("dim_account_id", "product_dim_asset_id", "network")
    return registered.unionByName(rest).distinct()


MASTERCHEF_KEY = ["masterchef_address", "platform", "category", "network"]


def dim_masterchef(masterchefs: DataFrame, old: DataFrame | None = None) -> DataFrame:
    m = masterchefs.select(norm_address("masterchef_address").alias("masterchef_address"),
                           "platform", "category", "network").distinct()
    return merge_dimension(m, old, MASTERCHEF_KEY, "dim_masterchef_id")


def dim_lp(products: DataFrame, assets: DataFrame, masterchefs_dim: DataFrame, old: DataFrame | None = None) -> DataFrame:
    """Farmed pools: LP products with a known asset and masterchef, and their pool index."""
    lp = clean_products(products).where(F.col("product_type") == "LP")
    pool_asset = assets.groupBy(
        F.col("onchain_address").alias("address"), F.col("onchain_network").alias("network")
    ).agg(F.min("dim_asset_id").alias("lp_dim_asset_id"))
    chef = masterchefs_dim.select("dim_masterchef_id", "masterchef_address", "network")
    rows = lp.join(pool_asset, ["address", "network"], "inner").join(chef, ["masterchef_address", "network"], "inner")
    members = rows.groupBy("lp_dim_asset_id", "dim_masterchef_id").agg(
        F.min(F.struct("pid", "network")).alias("p")
    ).select("lp_dim_asset_id", "dim_masterchef_id", F.col("p.pid").alias("pid"), F.col("p.network").alias("network"))
    return merge_dimension(members, old, ["lp_dim_asset_id", "dim_masterchef_id"], "dim_lp_id")


def bridge_masterchef_emission(masterchefs: DataFrame, masterchefs_dim: DataFrame, assets: DataFrame) -> DataFrame:
    m = masterchefs.select(
        norm_address("masterchef_address").alias("masterchef_address"), "platform", "category", "network",
        norm_address("emission_token_address").alias("onchain_address"),
    )
    keyed = m.join(masterchefs_dim, MASTERCHEF_KEY, "inner")
    reward = assets.select("dim_asset_id", "onchain_address", F.col("onchain_network").alias("network"))
    return keyed.join(reward, ["onchain_address", "network"], "inner").select(
        "dim_masterchef_id", "dim_asset_id"
    ).distinct()


# ---- jobs over a folder of landed tables -------------------------------------------------

AS_OF = dt.date(2022, 4, 10)


def load_assets(spark: SparkSession, root: str) -> DataFrame:
    return dim_asset(read_table(spark, root, "tickers"), read_table(spark, root, "products"))


def build_dim_asset(spark: SparkSession, root: str) -> DataFrame:
    """Asset dimension: tickers, products not already listed as tickers, calculated symbols."""
    return load_assets(spark, root)


def build_dim_interval(spark: SparkSession, root: str) -> DataFrame:
    """Seven ranked bar intervals; fails if a landed interval is no member."""
    dim = dim_interval(spark=spark)
    _require_empty(
        uncovered_intervals(dim, read_table(spark, root, "cex_responses"), read_table(spark, root, "dex_responses")),
        "landed intervals missing from the interval dimension",
    )
    return dim


def build_dim_date(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily calendar; fails if a landed window date falls outside it."""
    dates = dim_date(spark, as_of)
    resp = read_table(spark, root, "cex_responses")
    landed = resp.select(F.to_date("window_start").alias("dim_date_id")).unionByName(
        resp.select(F.to_date("window_end").alias("dim_date_id"))
    ).distinct()
    _require_empty(landed.join(dates.select("dim_date_id"), "dim_date_id", "left_anti"),
                   "landed window dates missing from the calendar")
    return dates


def build_dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Hour-of-day dimension; fails if a landed window hour has no row."""
    times = dim_time(spark)
    resp = read_table(spark, root, "cex_responses")
    landed = resp.select((F.hour("window_start") * 100).alias("dim_time_id")).unionByName(
        resp.select((F.hour("window_end") * 100).alias("dim_time_id"))
    ).distinct()
    _require_empty(landed.join(times.select("dim_time_id"), "dim_time_id", "left_anti"),
                   "landed window hours missing from the hour dimension")
    return times


def build_dim_datetime(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Hourly calendar whose open buckets close at the latest landed exchange bar."""
    latest = cex_bars(read_table(spark, root, "cex_responses")).agg(F.max("open_time")).first()[0]
    return dim_datetime(spark, as_of + dt.timedelta(days=DAYS_AHEAD), latest)


def build_dim_account(spark: SparkSession, root: str) -> DataFrame:
    return dim_account(read_table(spark, root, "accounts"), load_assets(spark, root))


def build_bridge_account_product(spark: SparkSession, root: str) -> DataFrame:
    assets = load_assets(spark, root)
    accounts = read_table(spark, root, "accounts")
    return bridge_account_product(accounts, dim_account(accounts, assets), assets)


def build_dim_masterchef(spark: SparkSession, root: str) -> DataFrame:
    return dim_masterchef(read_table(spark, root, "masterchefs"))


def build_dim_lp(spark: SparkSession, root: str) -> DataFrame:
    return dim_lp(read_table(spark, root, "products"), load_assets(spark, root),
                  dim_masterchef(read_table(spark, root, "masterchefs")))


def build_bridge_masterchef_emission(spark: SparkSession, root: str) -> DataFrame:
    chefs = read_table(spark, root, "masterchefs")
    return bridge_masterchef_emission(chefs, dim_masterchef(chefs), load_assets(spark, root))
