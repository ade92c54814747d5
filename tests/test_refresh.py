"""Incremental price loads against full ones."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from hourglass.plans.dimensions import dim_asset, dim_interval
from hourglass.sources.bars import covered_days

TABLES = {"raw/raw_cex_bars": "open_date", "raw/raw_dex_bars": "open_date", "curated/fact/fact_cex_prices": "date",
          "curated/fact/fact_dex_prices": "date", "curated/fact/fact_calculated_prices": "date"}


def files(folder: Path) -> dict[str, set[str]]:
    """Data files per day and table."""
    found: dict[str, set[str]] = {}
    for name in TABLES:
        for file in (folder / name).glob("*/*.parquet"):
            found.setdefault(f"{name}/{file.parent.name}", set()).add(file.name)
    return found


@pytest.mark.parametrize(("entity", "body", "days"), [
    ("ticker", "[[1,2,3]]", 0), ("ticker", "[]", 0), ("ticker", "Internal Server Error", 0), ("ticker", '[[1640995200000,"1","1","1","1","1",1,"1",1,"1","1","0"]]', 2),
    ("pool_address", '{"bars": []}', 0), ("pool_address", '{"bars": [{"timestamp": 1}]}', 0), ("pool_address", '{"bars": [{"timestamp": 1640995200000}]}', 2)])
def test_only_replies_with_usable_bars_replace_stored_days(spark, entity, body, days):
    replies = spark.sql("select 'X' as " + entity + ", timestamp '2022-01-01' as window_start, timestamp '2022-01-02' as window_end").withColumn("body", F.lit(body))
    assert covered_days(replies, entity).count() == days
