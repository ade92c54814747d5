"""Offline parts of the remote feeds: reply parsing, paging and request plans."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hourglass.plans.chain import BALANCE_OF, DECIMALS, TOTAL_BORROWS, TOTAL_SUPPLY
from hourglass.plans.fetching import fetch_responses
from hourglass.sources.fetch import native_balance_requests, rpc_amount

UTC = dt.timezone.utc


def test_every_kind_of_contract_read_is_planned_and_answered(spark, sf001):
    reads = fetch_responses(spark, sf001).where("request_kind = 'contract_read'").withColumn(
        "method", F.split("entity", "\\|")[1])
    found = {r.method: r for r in reads.groupBy("method").agg(
        F.count("*").alias("n"), F.count_if("recorded").alias("answered"),
        F.countDistinct("entity", "request_time").alias("different")).collect()}
    # Both pools are in a farm with a plain emission. One has code on days 5 to 76 of its registry range, the other on the last 33 of 100.
    farm = {"0x1526fe27": (72 + 33) * 24, "0x17caf6f1": 96 * 24, "0x4198709a": 96 * 24}
    assert {TOTAL_SUPPLY, DECIMALS, BALANCE_OF, TOTAL_BORROWS, *farm} == set(found)
    assert all(r.answered for r in found.values()) and {m: found[m].n for m in farm} == farm
    assert all(r.n == r.different for m, r in found.items() if m not in (BALANCE_OF, TOTAL_BORROWS))
    assert found[DECIMALS].n == 5 and found[TOTAL_SUPPLY].n == 5 * 2400 + (96 + 33) * 24


def test_rpc_amount_reads_hex_of_any_width_and_decimals(spark):
    big = 2**200
    bodies = [json.dumps({"result": hex(5 * 10**18)}), json.dumps({"result": 1500000000000000000}),
              json.dumps({"result": hex(big)}), json.dumps({"error": "gone"}), None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.x for r in df.select(rpc_amount(F.col("body")).alias("x")).collect()]
    assert got[0] == pytest.approx(5.0) and got[1] == pytest.approx(1.5)
    assert got[2] == pytest.approx(big / 1e18, rel=1e-12) and got[3] is None and got[4] is None


def test_native_balance_requests_cover_each_tracked_hour_once(spark):
    t0 = dt.datetime(2022, 1, 1, tzinfo=UTC)
    clock = spark.createDataFrame(
        [("harmony", (t0 + dt.timedelta(hours=h)).date(), t0 + dt.timedelta(hours=h), 100 + h) for h in range(72)],
        "blockchain string, target_date date, target_time timestamp, attempt_block long")
    addrs = spark.createDataFrame(
        [("harmony", "0xa", dt.date(2022, 1, 2), dt.date(9999, 12, 31)),
         ("harmony", "0xb", dt.date(2021, 12, 1), dt.date(2022, 1, 1)),
         ("other", "0xc", dt.date(2022, 1, 1), dt.date(2022, 1, 3))],
        "blockchain string, account_address string, min_day date, max_day date")
    got = native_balance_requests(addrs, clock, "node").collect()
    expected = {("0xa", 100 + h) for h in range(24, 72)} | {("0xb", 100 + h) for h in range(24)}
    assert {(r.account_address, r.block) for r in got} == expected and len(got) == len(expected)
    assert all(json.loads(r.payload)["params"] == [r.account_address, r.block] for r in got)


def test_block_header_replies_parse_hex_and_decimal(spark):
    from hourglass.sources.fetch import parse_block_headers

    t = int(dt.datetime(2022, 1, 1, 0, 0, 2, tzinfo=UTC).timestamp())
    rows = [("harmony", 10, json.dumps({"result": {"number": hex(10), "timestamp": hex(t)}})),
            ("harmony", 11, json.dumps({"result": {"number": 11, "timestamp": t + 2}})),
            ("harmony", 12, json.dumps({"error": {"code": -32000}})), ("harmony", 13, None)]
    df = spark.createDataFrame(rows, "blockchain string, block long, body string")
    got = sorted((r.block, r.block_time.replace(tzinfo=None)) for r in parse_block_headers(df).collect())
    t0 = dt.datetime(2022, 1, 1, 0, 0, 2)
    assert got == [(10, t0), (11, t0 + dt.timedelta(seconds=2))]
