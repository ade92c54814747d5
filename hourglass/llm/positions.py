"""Places of rows in one global order, from totals per partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(rows: DataFrame, order: Sequence[Column | str], size: Column | None = None) -> DataFrame:
    """``rows`` with ``position`` (its place in ``order``, from 0) and ``before`` (the sum of ``size`` of earlier rows).

    Rows are range-partitioned by ``order``, which should tell all rows apart, and numbered within their partition. Only
    one pair of totals per partition is summed in one place. The partitioned rows are checkpointed, as both steps must see the same.
    """
    part = Window.partitionBy("_part").orderBy(*order)
    ranged = (
        rows.withColumn("_size", size if size is not None else F.lit(0).cast("long"))
        .repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.row_number().over(part) - 1)
        .withColumn("_sum", F.sum("_size").over(part) - F.col("_size"))
        .checkpoint()
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part").agg(F.count("*").alias("_n"), F.sum("_size").alias("_s"))
    starts = totals.select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows"), F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_sums")
    )
    return (
        ranged.join(F.broadcast(starts), "_part")  # one row per partition
        .withColumn("position", F.col("_rows") + F.col("_row"))
        .withColumn("before", F.col("_sums") + F.col("_sum"))
        .drop("_part", "_row", "_sum", "_size", "_rows", "_sums")
    )
