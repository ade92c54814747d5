"""Landing of price bars from fetched response bodies.

Exchange bodies are JSON arrays of 12-element arrays; pool bodies are
``{schemaVersion, bars: [...]}``. Bodies are parsed with a declared schema, so a
failed or malformed body parses to null and yields no bars. When a window was
fetched more than once, the bar of the latest fetch wins (ties to the larger
request id); the choice is a keyed ``max`` over a struct, which Spark aggregates
partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.keys import norm_address

CEX_BODY = T.ArrayType(T.ArrayType(T.StringType()))

DEX_BAR = T.StructType(
    [T.StructField("timestamp", T.LongType())]
    + [
        T.StructField(n, T.StringType())
        for n in ("open", "openUsd", "high", "highUsd", "low", "lowUsd", "close", "closeUsd", "volumeUsd")
    ]
)
DEX_BODY = T.StructType(
    [T.StructField("schemaVersion", T.StringType()), T.StructField("bars", T.ArrayType(DEX_BAR))]
)

# Positions of the fields in an exchange bar array.
CEX_FIELDS = (
    "open_time_ms", "o", "h", "l", "c", "v", "close_time_ms", "qav", "num_trades",
    "taker_base_vol", "taker_quote_vol", "ignore",
)

CEX_BAR_COLUMNS = (
    "ticker", "open_time", "close_time", "o", "h", "l", "c", "v", "qav", "num_trades",
    "taker_base_vol", "taker_quote_vol", "ignore", "open_date", "interval", "network", "data_src",
)

DEX_BAR_COLUMNS = (
    "pool_address", "timestamp", "open_time", "open_date", "schema_version", "open", "open_usd",
    "high", "high_usd", "low", "low_usd", "close", "close_usd", "volume_usd", "network",
    "interval", "data_src",
)


def _num(c: Column) -> Column:
    return c.try_cast("double")


def latest_fetch(df: DataFrame, key: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the payload of the latest ``fetched_at``, ties to larger ``request_id``."""
    order = [F.col("fetched_at").alias("__f"), F.col("request_id").alias("__r")]
    pick = F.max(F.struct(*order, *[F.col(c) for c in payload]))
    return df.groupBy(*key).agg(pick.alias("__p")).select(*key, *[F.col(f"__p.{c}").alias(c) for c in payload])


def explode_cex_bars(responses: DataFrame) -> DataFrame:
    """Every bar of every parsable exchange body, before de-duplication."""
    bars = responses.select(
        "request_id", "ticker", "interval", "network", "data_src", "fetched_at",
        F.explode(F.from_json("body", CEX_BODY)).alias("bar"),
    ).where(F.size("bar") == len(CEX_FIELDS))
    fields = {name: F.col("bar")[i] for i, name in enumerate(CEX_FIELDS)}
    return bars.select(
        "request_id", "fetched_at", "ticker",
        F.timestamp_millis(fields["open_time_ms"].try_cast("long")).alias("open_time"),
        F.timestamp_millis(fields["close_time_ms"].try_cast("long")).alias("close_time"),
        *[_num(fields[n]).alias(n) for n in ("o", "h", "l", "c", "v", "qav")],
        fields["num_trades"].try_cast("double").cast("long").alias("num_trades"),
        *[_num(fields[n]).alias(n) for n in ("taker_base_vol", "taker_quote_vol", "ignore")],
        "interval", "network", "data_src",
    ).where(F.col("open_time").isNotNull())


def cex_bars(responses: DataFrame) -> DataFrame:
    """Raw exchange bar table: one row per (ticker, open_time), latest fetch winning."""
    bars = explode_cex_bars(responses)
    payload = [c for c in CEX_BAR_COLUMNS if c not in ("ticker", "open_time", "open_date")]
    return latest_fetch(bars, ["ticker", "open_time"], payload).withColumn(
        "open_date", F.to_date("open_time")
    ).select(*CEX_BAR_COLUMNS)


def explode_dex_bars(responses: DataFrame) -> DataFrame:
    """Every pool bar at or after its request's window start, before de-duplication."""
    parsed = responses.select(
        "request_id", "fetched_at", norm_address("pool_address").alias("pool_address"),
        "network", "interval", "data_src", "window_start",
        F.from_json("body", DEX_BODY).alias("p"),
    )
    bars = parsed.select(
        "*", F.col("p.schemaVersion").alias("schema_version"), F.explode("p.bars").alias("b")
    ).where(
        F.col("b.timestamp").isNotNull()
        & (F.col("b.timestamp") >= F.unix_millis("window_start"))
    )
    b = F.col("b")
    return bars.select(
        "request_id", "fetched_at", "pool_address",
        b["timestamp"].alias("timestamp"),
        F.timestamp_millis(b["timestamp"]).alias("open_time"),
        "schema_version",
        _num(b["open"]).alias("open"), _num(b["openUsd"]).alias("open_usd"),
        _num(b["high"]).alias("high"), _num(b["highUsd"]).alias("high_usd"),
        _num(b["low"]).alias("low"), _num(b["lowUsd"]).alias("low_usd"),
        _num(b["close"]).alias("close"), _num(b["closeUsd"]).alias("close_usd"),
        _num(b["volumeUsd"]).alias("volume_usd"),
        "network", "interval", "data_src",
    )


def dex_bars(responses: DataFrame) -> DataFrame:
    """Raw pool bar table: one row per (pool_address, timestamp), latest fetch winning.

    Bars are clustered by pool and UTC day before the de-duplication, so the one
    shuffle also serves the per-pool-day work downstream (the base-volume mean)
    and the day-partitioned write; a pool-day holds at most 24 hourly bars per fetch.
    """
    bars = explode_dex_bars(responses).withColumn("open_date", F.to_date("open_time"))
    payload = [c for c in DEX_BAR_COLUMNS if c not in ("pool_address", "timestamp", "open_date")]
    clustered = bars.repartition("pool_address", "open_date")
    return latest_fetch(clustered, ["pool_address", "open_date", "timestamp"], payload).select(*DEX_BAR_COLUMNS)


def _has_cex_bar(parsed: Column) -> Column:
    return F.exists(parsed, lambda b: (F.size(b) == len(CEX_FIELDS)) & b[0].try_cast("long").isNotNull())


def _has_dex_bar(parsed: Column) -> Column:
    start_ms = F.unix_millis("window_start")
    return F.exists(parsed["bars"], lambda b: b["timestamp"].isNotNull() & (b["timestamp"] >= start_ms))


FAILED_COLUMNS = ("source", "request_id", "entity", "window_start", "window_end", "reason", "error", "attempts")


def failed_fetches(cex_responses: DataFrame, dex_responses: DataFrame) -> DataFrame:
    """Requests that delivered no usable bars, with reason 'error' or 'empty'.

    'error': no body, a body that is not JSON of the expected shape, or (exchange)
    an array none of whose elements is a 12-field bar. 'empty': an exchange array
    with no elements, or pool bars that are null, empty or all before the
    requested window. Usability is tested row by row, so no shuffle is needed.
    These rows are kept apart from the bars so that a failed window is retried
    rather than silently skipped.
    """
    cex = cex_responses.select(
        F.lit("cex").alias("source"), "request_id", F.col("ticker").alias("entity"),
        "window_start", "window_end", "error", "attempts",
        F.from_json("body", CEX_BODY).alias("parsed"),
    )
    cex = cex.withColumn(
        "reason",
        F.when(F.col("parsed").isNull(), "error").when(F.size("parsed") == 0, "empty")
        .when(~_has_cex_bar(F.col("parsed")), "error"),
    )
    dex = dex_responses.select(
        F.lit("dex").alias("source"), "request_id", F.col("pool_address").alias("entity"),
        "window_start", "window_end", "error", "attempts",
        # A body that is no JSON at all parses to a struct of nulls, so it is told apart here.
        F.when(F.get_json_object("body", "$").isNotNull(), F.from_json("body", DEX_BODY)).alias("parsed"),
    )
    dex = dex.withColumn(
        "reason",
        F.when(F.col("parsed").isNull(), "error").when(~F.coalesce(_has_dex_bar(F.col("parsed")), F.lit(False)), "empty"),
    )
    cols = list(FAILED_COLUMNS)
    return cex.select(*cols).unionByName(dex.select(*cols)).where(F.col("reason").isNotNull())


def covered_days(responses: DataFrame, entity: str) -> DataFrame:
    """(entity, open_date) of every day in the window of a reply that gave usable bars; no other reply may replace stored days."""
    cex = entity == "ticker"
    good = _has_cex_bar(F.from_json("body", CEX_BODY)) if cex else _has_dex_bar(F.from_json("body", DEX_BODY))
    days = F.sequence(F.to_date("window_start"), F.to_date("window_end"))
    return responses.where(good).select((F.col(entity) if cex else norm_address(entity)).alias(entity), F.explode(days).alias("open_date")).distinct()


def latest_bar_time(bars: DataFrame) -> DataFrame:
    """Per ticker with bars: the latest open time and the number of bars landed."""
    return bars.groupBy("ticker").agg(
        F.max("open_time").alias("latest_open_time"), F.count(F.lit(1)).alias("n_bars")
    )
