"""Volume-weighted aggregation of price rows.

Each price is ``sum(x * qav) / sum(qav)``: the numerator skips rows where the
price or the volume is null, the denominator skips null volumes, an empty sum is
0 and a zero denominator gives null. Volumes and trade counts are plain sums.
High and low are weighted means like open and close, not extremes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_COLS = ("o", "h", "l", "c")


def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def weighted_price_aggs() -> list[Column]:
    den = _zero_sum(F.col("qav"))
    aggs = [F.try_divide(_zero_sum(F.col(x) * F.col("qav")), den).alias(x) for x in PRICE_COLS]
    aggs += [
        _zero_sum(F.col("v")).cast("double").alias("v"),
        _zero_sum(F.col("qav")).cast("double").alias("qav"),
        _zero_sum(F.col("num_trades")).cast("long").alias("num_trades"),
    ]
    return aggs


def weighted_prices(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Group price rows by ``keys`` into one volume-weighted bar per group."""
    return rows.groupBy(*keys).agg(*weighted_price_aggs())
