"""Steps over contract reads deal their rows by number, so that no task's share grows with the table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourglass import session
from hourglass.plans import chain, fetching
from hourglass.sources.fetch import replay_contract_calls
from hourglass.sources.tables import SCHEMAS


@pytest.fixture
def few_rows_a_task(monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 50)


def largest_task(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def reads(spark, count):
    word, day = "0x" + "1".rjust(64, "0"), dt.datetime(2022, 1, 1)
    return spark.createDataFrame([(i, "x", f"0x{i:040x}", chain.TOTAL_SUPPLY, None, day, i, word) for i in range(count)],
                                 "call_id long, blockchain string, contract string, method string, arg string, target_time timestamp, block long, result_hex string")


def test_decoded_reads(spark, few_rows_a_task):
    decoded = chain.decode_calls(reads(spark, 1000))
    assert decoded.count() == 1000
    assert largest_task(decoded) < 200


def test_answers_of_planned_reads(spark, few_rows_a_task):
    log = reads(spark, 1000)
    answered = replay_contract_calls(log.drop("result_hex"), log, 1000)
    assert answered.where("recorded").count() == 1000
    assert largest_task(answered) < 200


def planning_tables(spark, tokens):
    """One token row each, and a day of hourly blocks."""
    rows = lambda name, values: spark.createDataFrame([tuple(v.get(f) for f in SCHEMAS[name].names) for v in values], SCHEMAS[name])
    products = rows("products", [dict(address=f"0x{i:040x}", product_name=f"T{i}", product_short_name=f"T{i}", product_type="HRC20", network="x") for i in range(tokens)])
    start = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    headers = rows("block_headers", [dict(blockchain="x", block=i, block_time=start + dt.timedelta(hours=i)) for i in range(24)])
    return products, headers, *(rows(n, []) for n in ("accounts", "farm_functions", "code_probes"))


def test_planned_supply_reads(spark, few_rows_a_task):
    products, headers, _, functions, probes = planning_tables(spark, 40)
    planned = chain.supply_farm_requests(products, functions, chain.clock(headers), chain.first_code(probes))
    assert planned.count() == 40 * 25
    assert largest_task(planned) < 300


def test_all_planned_reads(spark, few_rows_a_task):
    products, headers, accounts, functions, probes = planning_tables(spark, 40)
    planned = fetching.contract_calls(accounts, products, functions, headers, probes)
    assert planned.count() == 40 * 25
    assert largest_task(planned) < 300
