"""Continuous landing of responses and contract reads with Structured Streaming.

Each micro-batch is merged into a day-partitioned Parquet table by key: the rows
already stored for the days the batch touches are read back, unioned with the
batch, reduced to the winning row per key, staged, and swapped into those days.
The merge is idempotent, so a batch replayed after a failure changes nothing,
and the stream's checkpoint makes a restart resume without loss or duplicates.
No watermark is used: a late row for an old day simply touches that day again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.session import ensure_utc, fresh_folder
from hourglass.sources import bars as landing
from hourglass.sources.sinks import overwrite_partitions, path_exists, read_saved, write_partitioned
from hourglass.sources.tables import SCHEMAS


def exact_glob(path: str) -> str:
    """A glob matching exactly one file, since file streams read folders or globs."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def response_stream(spark: SparkSession, path: str, kind: str, max_files: int | None = None) -> DataFrame:
    """Stream of landed rows of table ``kind`` from a folder (or one file) of Parquet."""
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[kind])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    src = path if not path.endswith(".parquet") else exact_glob(path)
    return reader.parquet(src)


def merge_by_key(spark: SparkSession, target: str, rows: DataFrame, key: list[str], rank: list[str],
                 day: str) -> list:
    """Upsert ``rows`` into ``target``: per key the row with the largest ``rank`` struct wins.

    Returns the days that were rewritten.
    """
    days = [r[0] for r in rows.select(day).distinct().collect()]
    if not days:
        if not path_exists(spark, target):
            write_partitioned(rows.limit(0), target, [day])
        return []
    if path_exists(spark, target):
        stored = read_saved(spark, target).where(F.col(day).isin(days))
        rows = stored.unionByName(rows.select(*stored.columns))
    payload = [c for c in rows.columns if c not in key]
    best = F.max(F.struct(*[F.col(c) for c in rank], *[F.col(c) for c in payload if c not in rank]))
    merged = rows.groupBy(*key).agg(best.alias("__b")).select(
        *key, *[F.col(f"__b.{c}").alias(c) for c in payload])
    overwrite_partitions(spark, merged.select(*rows.columns), target, [day])
    return days


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop."""
    q = stream.writeStream.outputMode(mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    q.awaitTermination()


def land_cex_stream(spark: SparkSession, stream: DataFrame, target: str, failures: str, checkpoint: str) -> None:
    """Exchange bars upserted by (ticker, open_time); failed requests landed as rows of their own."""
    def on_batch(batch: DataFrame, epoch: int) -> None:
        bars = landing.explode_cex_bars(batch).withColumn("open_date", F.to_date("open_time"))
        merge_by_key(spark, target, bars, ["ticker", "open_time"], ["fetched_at", "request_id"], "open_date")
        failed = landing.failed_fetches(batch, spark.createDataFrame([], SCHEMAS["dex_responses"])).withColumn(
            "day", F.to_date("window_start"))
        merge_by_key(spark, failures, failed, ["source", "request_id"], ["attempts"], "day")

    run_until_caught_up(stream, on_batch, checkpoint)


def land_dex_stream(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> None:
    """Pool bars upserted by (pool_address, timestamp), bars before each window dropped."""
    def on_batch(batch: DataFrame, epoch: int) -> None:
        bars = landing.explode_dex_bars(batch).withColumn("open_date", F.to_date("open_time"))
        merge_by_key(spark, target, bars, ["pool_address", "timestamp"], ["fetched_at", "request_id"], "open_date")

    run_until_caught_up(stream, on_batch, checkpoint)


def land_call_stream(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> None:
    """Contract reads upserted by reading key: the largest call id with a result wins."""
    from hourglass.functions.keys import norm_address

    def on_batch(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(
            "blockchain", norm_address("contract").alias("contract"), "method", norm_address("arg").alias("arg"),
            "target_time", F.col("result_hex").isNotNull().alias("ok"), "call_id", "block", "result_hex",
            F.to_date("target_time").alias("target_date"))
        merge_by_key(spark, target, rows, ["blockchain", "contract", "method", "arg", "target_time"],
                     ["ok", "call_id"], "target_date")

    run_until_caught_up(stream, on_batch, checkpoint)


def stream_folder(spark: SparkSession, name: str, folder: str | None = None) -> dict[str, str]:
    """Places of a stream's table and progress. A given folder is resumed; without one, the stream starts anew in the shared folder."""
    root = folder.rstrip("/") if folder else fresh_folder(spark, name)
    return {"table": f"{root}/table", "checkpoint": f"{root}/checkpoint", "aux": f"{root}/aux"}
