"""Balance changes against made-up transactions, with amounts beyond 64 bits."""

import datetime as dt
import json

import pytest

from hourglass.plans.reconciliation import complete_histories, explain_changes

COIN = 10**18


def test_changes_are_explained_exactly(spark):
    day = lambda k: dt.date(2022, 1, k)
    units = lambda coins: int(coins * 10) * COIN // 10
    midnights = [("h", "0xa", day(1), 100, units(10)), ("h", "0xa", day(2), 60_000, units(7.9)), ("h", "0xa", day(3), 200_000, units(7.9) + 1),
                 ("h", "0xb", day(1), 100, 5), ("h", "0xb", day(3), 300, 5), ("other", "0xa", day(1), 1, 10**37), ("other", "0xa", day(2), 1, 10**37)]
    balances = spark.createDataFrame([(*m[:4], str(m[4])) for m in midnights], "blockchain string, address string, date date, block long, units string")
    moves = [(100, "0xz", "0xa", 50 * COIN), (101, "0xz", "0xA", 3 * COIN), (59_999, "0xa", "0xz", 4 * COIN), (60_000, "0xa", None, COIN),
             (60_001, "0xa", "0xa", 30 * COIN), (150_000, "0xz", "0xa", None), (200_001, "0xz", "0xa", COIN)]
    transactions = spark.createDataFrame([("h", "0xa", b, f, t, None if v is None else str(v)) for b, f, t, v in moves],
                                         "blockchain string, address string, block long, from string, to string, value string")
    complete = spark.createDataFrame([("h", "0xa")], "blockchain string, address string")
    got = {(r.blockchain, r.date.day): tuple(r)[3:] for r in explain_changes(
        balances.withColumn("units", balances.units.cast("decimal(38,0)")), transactions, complete).collect()}
    assert got.keys() == {("h", 1), ("h", 2), ("other", 1)}
    assert got["h", 1] == (10.0, 3.0, 5.0, 7.9, pytest.approx(-0.1), 3, True)
    assert got["h", 2] == (7.9, 30.0, 30.0, 7.9, 1e-18, 2, True)
    assert got["other", 1] == (1e19, 0.0, 0.0, 1e19, 0.0, 0, False)


def test_a_history_is_complete_up_to_a_page_that_is_not_full(spark):
    page = lambda n: json.dumps({"result": {"transactions": [{}] * n}})
    rows = [("a", 0, page(2)), ("a", 1, page(0)), ("b", 0, page(2)), ("b", 1, None), ("c", 1, page(1)), ("D", 0, page(2)), ("d", 0, page(1)), ("e", 0, "{}")]
    pages = spark.createDataFrame([("h", *r, 2) for r in rows], "blockchain string, address string, page_index int, body string, page_size int")
    assert {r.address for r in complete_histories(pages).collect()} == {"a", "d"}
