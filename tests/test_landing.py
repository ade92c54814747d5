"""Live landing against a made-up chain, exchange and explorer that answer inside the tests' own process."""

import bisect
import datetime as dt
import json
import warnings

import pytest

from hourglass.plans.chain import clock, first_code
from hourglass.plans.fetching import land_histories, land_price_windows, next_history_pages
from hourglass.plans.prices import load_raw_cex_bars
from hourglass.plans.probing import next_block_probes, next_code_probes, search_first_code, search_hour_blocks
from hourglass.sources.tables import SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2022, 1, 1, tzinfo=UTC)
QUICK = {"pause_sec": 0.0, "partitions": 2}


def rows(spark, table, values):
    """Rows of a table from its first columns' values; the others are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(v) + (None,) * (len(schema) - len(v)) for v in values], schema)


def node(times=(), code=None):
    """A chain whose block k has times[k] as its time, and whose contracts have code from a block on."""
    def call(request):
        ask = json.loads(request["payload"])
        if ask["method"].endswith("getCode"):
            address, block = ask["params"]
            return 200, json.dumps({"result": "0x60" if block >= code.get(address, 10**9) else "0x"}), None
        block = ask["params"][0]
        return 200, json.dumps({"result": {"number": hex(block), "timestamp": times[block]}}), None
    return call


def product(address, kind="HRC20"):
    return (None,) * 6 + (kind, None, address, None, "Harmony Network")


def test_next_code_probe_halves_the_range(spark):
    probes = rows(spark, "code_probes", [("harmony", "0xA", 100, "0x"), ("harmony", "0xa", 107, "0x60"), ("harmony", "0xa", 110, "0x"),
                                         ("harmony", "0xb", 5, "0x"), ("harmony", "0xb", 6, "0x60"), ("other", "0xc", 9, "0X ")])
    headers = rows(spark, "block_headers", [("harmony", 1000, T0)])
    got = next_code_probes(probes, headers, rows(spark, "products", [product("0xD"), product("0xe", "MM")])).collect()
    # 0xb is settled, and 0xc's chain ends with the block that was probed.
    assert {tuple(r) for r in got} == {("harmony", "0xa", 100, 107, 103, True), ("harmony", "0xd", 0, 1001, 500, False)}


def test_search_finds_every_first_block_with_code(spark, tmp_path):
    first = {"0xa": 1, "0xb": 37, "0xc": 700, "0xd": 699}
    probes = rows(spark, "code_probes", [("harmony", "0xa", 512, "0x60")])
    products = rows(spark, "products", [product(a) for a in (*first, "0xnone")])
    headers = rows(spark, "block_headers", [("harmony", 700, T0)])
    found = search_first_code(spark, str(tmp_path / "probes"), probes, headers, products, node(code=first), "node", **QUICK)
    assert {r.address: r.first_block for r in first_code(found).collect()} == first
    assert next_code_probes(found, headers, products).isEmpty()


def test_next_block_probe_follows_the_local_rate(spark):
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    headers = [("a", 100, at(3540)), ("a", 140, at(3620)), ("a", 0, at(-3)),       # 100 is 60 s early, 140 is 20 s late
               ("b", 50, at(30)), ("b", 51, at(3700)),                             # no block before 0:00; none between for 1:00
               ("c", 0, at(500))]                                                  # block 0 can't come earlier
    got = next_block_probes(rows(spark, "block_headers", headers), T0).collect()
    assert {(r.blockchain, r.target_time.astimezone(UTC).hour, r.attempt_block, r.diff_sec, r.next_block) for r in got} == {
        ("a", 1, 140, 20, 130), ("b", 0, 50, 30, 35)}


def test_search_settles_every_hour_of_a_chain_with_changing_rates(spark, tmp_path):
    times, now = [], int(T0.timestamp()) - 500
    for k in range(3000):
        times.append(now)
        now += 2 if k < 1200 else 9 if k < 1800 else 400 if k == 1900 else 5
    headers = rows(spark, "block_headers", [("harmony", k, dt.datetime.fromtimestamp(times[k], UTC)) for k in (0, 2999)])
    found = search_hour_blocks(spark, str(tmp_path / "headers"), headers, node(times), "node", T0, **QUICK)
    hours = clock(found, T0).collect()
    assert len(hours) == 1 + (times[-1] - int(T0.timestamp())) // 3600
    for r in hours:
        target = int(r.target_time.timestamp())
        after = bisect.bisect_right(times, target)
        nearest = min(abs(times[k] - target) for k in (after - 1, min(after, 2999)))
        assert abs(r.diff_sec) <= max(6, nearest)


def explorer(log, sizes, fails):
    """Histories of so many transactions in pages of two. Each page fails once first; addresses in ``fails`` are refused."""
    tried = set()

    def call(request):
        ask = json.loads(request["payload"])["params"][0]
        address, page = ask["address"], ask["pageIndex"]
        if address in fails:
            return 400, None, "HTTP 400"
        if (address, page) not in tried:
            tried.add((address, page))
            return 503, None, "HTTP 503"
        with open(log, "a") as out:
            out.write(f"{address} {page}\n")
        left = max(0, min(2, sizes[address] - 2 * page))
        return 200, json.dumps({"result": {"transactions": [{"hash": f"{address}-{page}-{i}"} for i in range(left)]}}), None
    return call


def test_histories_are_paged_to_the_end_and_a_restart_repeats_no_page(spark, tmp_path):
    sizes = {"0xa": 5, "0xb": 4, "0xc": 0, "0xd": 1}
    accounts = rows(spark, "accounts", [("p", "n", "Treasury", a, "t", "0xt", None, "Harmony Network", "1/1/2022") for a in sizes])
    log, root = str(tmp_path / "log"), str(tmp_path)
    with pytest.warns(UserWarning, match="0xd|1 requests"):
        land_histories(spark, root, accounts, explorer(log, sizes, {"0xd"}), "explorer", page_size=2, **QUICK)
    before = open(log).read().split("\n")[:-1]
    assert sorted(before) == ["0xa 0", "0xa 1", "0xa 2", "0xb 0", "0xb 1", "0xb 2", "0xc 0"]
    pages = land_histories(spark, root, accounts, explorer(log, sizes, ()), "explorer", page_size=2, **QUICK)
    assert open(log).read().split("\n")[len(before):-1] == ["0xd 0"]
    assert pages.count() == 8 and {r.attempts for r in pages.collect()} == {2}


def test_next_page_is_the_first_missing_one(spark):
    page = lambda n: json.dumps({"result": {"transactions": [{}] * n}})
    def landed(address, index, body):
        return (index, "harmony", address, index, 2, body, 1, None, T0)
    pages = rows(spark, "history_pages", [
        landed("a", 0, page(2)), landed("a", 2, page(2)), landed("b", 0, page(1)), landed("c", 0, page(2)), landed("c", 1, None),
        landed("d", 0, page(2)), landed("d", 1, page(0))])
    addresses = spark.createDataFrame([("harmony", a) for a in "abcde"], "blockchain string, address string")
    assert {(r.address, r.page_index) for r in next_history_pages(addresses, pages).collect()} == {("a", 1), ("c", 1), ("e", 0)}


def test_price_windows_are_landed_as_responses_that_a_load_can_read(spark, tmp_path):
    def exchange(request):
        start, _, ticker = request["url"].split("|")
        bar = [int(start), "1", "2", "0.5", "1.5", "10", int(start) + 3599999, "15", 3, "1", "1", "0"]
        return 200, json.dumps([bar] if ticker == "XAUSDT" else []), None

    tickers = rows(spark, "tickers", [(1, "XAUSDT", None, "A", "cex", "Kraxo", None, 1, "A", None, "kraxo"),
                                      (2, "XBUSDT", None, "B", "cex", "Kraxo", None, 1, "B", None, "kraxo")])
    as_of = dt.datetime(2017, 10, 10, tzinfo=UTC)
    ask = lambda: land_price_windows(spark, str(tmp_path), "cex", tickers, exchange, "{start_ms}|{end_ms}|{ticker}", as_of, **QUICK)
    landed = ask()
    assert landed.count() == 6 and landed.select("request_id").distinct().count() == 6
    bars = load_raw_cex_bars(spark, str(tmp_path)).collect()
    assert sorted(b.open_time.astimezone(UTC).day for b in bars) == [1, 15, 29] and {b.c for b in bars} == {1.5}
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        assert ask().count() == 6
