"""Calendar keys and bucket bounds shared by the calendar dimensions and price roll-ups.

All buckets are UTC. Hour buckets of 2, 4, 6 and 12 hours are aligned to midnight,
weeks start on Monday, months on the first day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Interval short names and their length in hours; 1w and 1M are calendar buckets.
HOUR_BUCKETS = {"1h": 1, "2h": 2, "4h": 4, "6h": 6, "12h": 12}
CALENDAR_BUCKETS = ("1d", "1w", "1M")
ALL_BUCKETS = ("1h", "2h", "4h", "6h", "12h", "1d", "1w", "1M")


def hours(n: int | Column) -> Column:
    c = n if isinstance(n, Column) else F.lit(n)
    return F.make_dt_interval(F.lit(0), c)


def date_int(col: Column) -> Column:
    """yyyyMMdd as an int."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def datetime_int(col: Column) -> Column:
    """yyyyMMddHH as an int."""
    return (date_int(col) * 100 + F.hour(col)).cast("int")


def bucket_start(ts: Column, interval: str) -> Column:
    """First hour of the bucket of ``interval`` holding ``ts``."""
    if interval in HOUR_BUCKETS:
        size = HOUR_BUCKETS[interval] * 3600
        return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(size)) * F.lit(size))
    if interval == "1d":
        return F.date_trunc("day", ts)
    if interval == "1w":
        return F.date_trunc("week", ts)
    if interval == "1M":
        return F.date_trunc("month", ts)
    raise ValueError(f"unknown interval {interval!r}")


def bucket_end(ts: Column, interval: str) -> Column:
    """Last hour (inclusive) of the bucket of ``interval`` holding ``ts``."""
    start = bucket_start(ts, interval)
    if interval in HOUR_BUCKETS:
        return start + hours(HOUR_BUCKETS[interval] - 1)
    if interval == "1d":
        return start + hours(23)
    if interval == "1w":
        return start + hours(7 * 24 - 1)
    if interval == "1M":
        return F.to_timestamp(F.add_months(F.to_date(start), 1)) - hours(1)
    raise ValueError(f"unknown interval {interval!r}")
