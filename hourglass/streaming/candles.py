"""Daily and weekly candles of every exchange ticker and pool, kept current from a stream of fetched bars.

The stream keeps the bars of each bucket as state, with every version that was fetched, so bars and revisions may arrive in any order and
batching. A changed bucket is worked out anew from its bars and replaces the stored candle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import calendar as cal
from hourglass.sources import bars as landing
from hourglass.sources.sinks import read_saved
from hourglass.streaming.landing import merge_by_key, response_stream, run_until_caught_up, stream_folder

INTERVALS = ("1d", "1w")
BUCKET = ["source", "entity", "interval", "bucket_start"]
BAR = ["open_time", "fetched_at", "request_id", "o", "h", "l", "c", "volume"]
CANDLE_COLUMNS = [*BUCKET, "o", "h", "l", "c", "volume", "n_bars"]


def market_bars(cex_responses: DataFrame, dex_responses: DataFrame) -> DataFrame:
    """Every version of every bar of both sources, pools in dollars."""
    cex = landing.explode_cex_bars(cex_responses).select(
        F.lit("cex").alias("source"), F.col("ticker").alias("entity"), *BAR[:3], "o", "h", "l", "c", F.col("qav").alias("volume"))
    dex = landing.explode_dex_bars(dex_responses).select(
        F.lit("dex").alias("source"), F.col("pool_address").alias("entity"), *BAR[:3], F.col("open_usd").alias("o"), F.col("high_usd").alias("h"),
        F.col("low_usd").alias("l"), F.col("close_usd").alias("c"), F.col("volume_usd").alias("volume"))
    return cex.unionByName(dex)


def in_buckets(bars: DataFrame) -> DataFrame:
    """Each bar once per interval, with its bucket's first instant and last hour."""
    t = F.col("open_time")
    buckets = F.array(*[F.struct(F.lit(x).alias("interval"), cal.bucket_start(t, x).alias("bucket_start"), cal.bucket_end(t, x).alias("bucket_end"))
                        for x in INTERVALS])
    return bars.select("*", F.explode(buckets).alias("b")).select(*bars.columns, "b.*")


def candles(bars: DataFrame) -> DataFrame:
    """Candles of bars in buckets, from the latest fetch of each bar."""
    latest = landing.latest_fetch(bars, [*BUCKET, "open_time"], BAR[3:])

    def edge(pick, price: str) -> Column:
        return pick(F.when(F.col(price).isNotNull(), F.struct("open_time", price)))[price].alias(price)

    return latest.groupBy(*BUCKET).agg(
        edge(F.min, "o"), F.max("h").alias("h"), F.min("l").alias("l"), edge(F.max, "c"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"))


def keep_candles_current(spark: SparkSession, cex_stream: DataFrame, dex_stream: DataFrame, folder: dict[str, str], late: str | None = None) -> None:
    """Take in all that has arrived and update the candles of the buckets it touches.

    With ``late``, such as '60 days', a bucket's state is dropped that long after its end by the newest bar, and still later bars are
    ignored. Without it, any bar counts whenever it comes, and the state grows with the bars.
    """
    bars = in_buckets(market_bars(cex_stream, dex_stream))
    if late:
        bars = bars.withWatermark("bucket_end", late)
    state = bars.groupBy(*BUCKET, "bucket_end").agg(F.collect_list(F.struct(*BAR)).alias("bars"))

    def on_batch(changed: DataFrame, epoch: int) -> None:
        changed = changed.persist()
        versions = changed.select(*BUCKET, F.size("bars").alias("versions"))
        fresh = candles(changed.select(*BUCKET, F.inline("bars"))).join(versions, BUCKET)
        # More versions are a later state, so a batch that is repeated after a failure changes nothing.
        merge_by_key(spark, folder["table"], fresh.withColumn("day", F.to_date("bucket_start")), BUCKET, ["versions"], "day")
        changed.unpersist()

    run_until_caught_up(state, on_batch, folder["checkpoint"], mode="update")


def stream_market_candles(spark: SparkSession, root: str, folder: str | None = None, late: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily and weekly candles of all bars that have arrived; a later call with the same ``folder`` goes on from there."""
    f = stream_folder(spark, "market-candles", folder)
    cex, dex = (response_stream(spark, f"{root}/{name}.parquet", name, max_files) for name in ("cex_responses", "dex_responses"))
    keep_candles_current(spark, cex, dex, f, late)
    return read_saved(spark, f["table"]).select(*CANDLE_COLUMNS)
