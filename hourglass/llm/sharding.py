"""Contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.positions import with_positions


def byte_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): documents cut into ``shards`` runs of nearly equal bytes.

    ``size`` is a text's UTF-8 bytes plus 1 (null text: 1). Documents lie in the order of their text's hash, so copies of a text
    are neighbours and share a shard unless a cut falls between them, and sources are spread evenly. The cuts are at
    equal targets of the running byte sum; a document belongs where its middle falls, so a shard misses its target by at most
    half a document at each end. ``slot`` counts a shard's documents from 0. A null text counts as an empty one.
    """
    sized = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"),
        F.xxhash64("text").alias("_text"),
    )
    placed = with_positions(sized, ["_text", "doc_id"], F.col("size"))
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = F.col("before") + F.col("size") / 2
    cut = placed.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    first = cut.groupBy("shard").agg(F.min("position").alias("_first"))
    return cut.join(F.broadcast(first), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("_first")).alias("slot")
    )
