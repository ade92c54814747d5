"""Small hand-built cases with results worked out from the formulas."""

import datetime as dt
import itertools
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass.functions import hexword
from hourglass.functions.finance import impermanent_loss
from hourglass.operators.asof import nearest_blocks
from hourglass.operators.frontier import frontier, greedy_fill
from hourglass.operators.keys import merge_dimension
from hourglass.operators.vwap import weighted_prices
from hourglass.plans import chain, dimensions, portfolio, prices
from hourglass.sources.sinks import replace_tail

UTC = dt.timezone.utc


def test_vwap_skips_nulls_per_sum(spark):
    rows = spark.createDataFrame(
        [(1, 10.0, 100.0, 10.0, 5), (1, 20.0, 300.0, 15.0, None), (1, None, 100.0, None, None),
         (2, 10.0, 0.0, None, None)],
        "k int, c double, qav double, v double, num_trades long",
    ).withColumn("o", F.col("c")).withColumn("h", F.col("c")).withColumn("l", F.col("c"))
    got = {r.k: r for r in weighted_prices(rows, ["k"]).collect()}
    assert got[1].c == pytest.approx(14.0) and got[1].qav == 500 and got[1].v == 25 and got[1].num_trades == 5
    assert got[2].c is None and got[2].qav == 0 and got[2].v == 0 and got[2].num_trades == 0


def _pool_bars(spark):
    t0 = dt.datetime(2022, 1, 1, tzinfo=UTC)
    rows = [
        ("0xpool", t0, dt.date(2022, 1, 1), "harmony", "1h", "dexlens", 100.0, 2.0, 4.0, 1.0, 3.0, 4.0, 10.0, 2.0, 6.0),
        ("0xpool", t0 + dt.timedelta(hours=1), dt.date(2022, 1, 1), "harmony", "1h", "dexlens", 200.0,
         3.0, 9.0, 3.0, 7.0, 6.0, 18.0, 6.0, 14.0),
    ]
    return spark.createDataFrame(rows, "pool_address string, open_time timestamp, open_date date, network string, "
                                       "interval string, data_src string, volume_usd double, open_usd double, "
                                       "high_usd double, low_usd double, close_usd double, open double, high double, "
                                       "low double, close double")


def test_dex_legs_day_mean_volume(spark):
    tickers = spark.createDataFrame(
        [(1, "0xPOOL", "lp_a_b", "A/B", "dex", "Harmony Network", "x", 0, "A", "B", "dexlens", "harmony")],
        "id long, ticker_name string, ticker_alias string, short_name string, ticker_src_cat string, "
        "ticker_src_network string, exchange_name string, direct_to_stable int, asset1 string, asset2 string, "
        "data_src string, data_src_network string")
    assets = spark.createDataFrame(
        [(1, "A", "Harmony Network", "0xa"), (2, "B", "Harmony Network", "0xb"), (3, "lp_a_b", "Harmony Network", "0xpool")],
        "dim_asset_id long, asset_name string, onchain_network string, onchain_address string")
    intervals = dimensions.dim_interval(spark=spark)
    out = prices.dex_facts(_pool_bars(spark), tickers, assets, intervals)
    got = {(r.leg, r.datetime.hour): r for r in out.collect()}
    assert got[("base", 0)].v == pytest.approx(25.0) and got[("base", 1)].v == pytest.approx(50.0)
    q = got[("quote", 0)]
    assert (q.o, q.h, q.l, q.c) == pytest.approx((0.5, 0.4, 0.5, 0.5))
    assert q.v == pytest.approx(205.128205, rel=1e-6) and got[("quote", 1)].v == pytest.approx(410.256410, rel=1e-6)
    assert got[("pool", 0)].o is None and got[("pool", 0)].qav == 100.0 and got[("pool", 0)].dim_asset_id == 3


def test_merge_keeps_ids_and_retired(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, k string")
    new = spark.createDataFrame([("a",), (None,), ("d",)], "k string")
    got = sorted((r.id, r.k, r.retired) for r in merge_dimension(new, old, ["k"], "id", retired_col="retired").collect())
    assert got == [(1, "a", False), (2, None, False), (3, "c", True), (4, "d", False)]
    again = merge_dimension(new, merge_dimension(new, old, ["k"], "id"), ["k"], "id").collect()
    assert sorted((r.id, r.k) for r in again) == [(1, "a"), (2, None), (3, "c"), (4, "d")]


def test_nearest_block_ties_to_lower(spark):
    t0 = dt.datetime(2022, 1, 1, tzinfo=UTC)
    headers = spark.createDataFrame(
        [("c", 100, t0 - dt.timedelta(seconds=2)), ("c", 101, t0 + dt.timedelta(seconds=2)),
         ("c", 102, t0 + dt.timedelta(seconds=3599)), ("c", 103, t0 + dt.timedelta(seconds=3603)),
         ("c", 103, t0 + dt.timedelta(seconds=3603))],
        "blockchain string, block long, block_time timestamp")
    targets = spark.createDataFrame([("c", t0), ("c", t0 + dt.timedelta(hours=1))], "blockchain string, target_time timestamp")
    got = {r.target_time.hour: r for r in nearest_blocks(headers, targets).collect()}
    assert (got[0].attempt_block, got[0].diff_sec) == (100, -2)
    assert (got[1].attempt_block, got[1].diff_sec) == (102, -1)
    assert got[0].avg_block_time == pytest.approx(4.0) and got[1].within_tolerance


def test_nearest_block_across_empty_day(spark):
    t0 = dt.datetime(2022, 1, 1, tzinfo=UTC)
    headers = spark.createDataFrame(
        [("c", 10, t0), ("c", 20, t0 + dt.timedelta(days=2, hours=1))], "blockchain string, block long, block_time timestamp")
    targets = spark.createDataFrame(
        [("c", t0 + dt.timedelta(days=1, hours=h)) for h in (0, 23)], "blockchain string, target_time timestamp")
    got = sorted((r.target_time, r.attempt_block) for r in nearest_blocks(headers, targets).collect())
    assert [b for _, b in got] == [10, 20]


def test_epochs(spark):
    df = spark.createDataFrame([(16350366,), (16652766,), (16652767,)], "block long")
    assert [r.e for r in df.select(chain.epoch_of(F.col("block")).alias("e")).collect()] == [0, 0, 1]


def test_word_decoding(spark):
    word = "0x" + "d3c21bcecceda1000000".rjust(64, "0")
    df = spark.createDataFrame([(word,), ("0x",), (None,)], "h string")
    vals = [r.v for r in df.select(hexword.word_value(F.col("h"), 1).alias("v")).collect()]
    assert vals[0] / 1e18 == pytest.approx(1_000_000.0) and vals[1] is None and vals[2] is None


def test_fetch_windows(spark):
    t = spark.createDataFrame([(1, "X", "cex")], "id long, ticker_name string, ticker_src_cat string")
    w = prices.plan_windows(t, as_of=dt.datetime(2022, 1, 20, 5, tzinfo=UTC),
                            cex_start=dt.datetime(2022, 1, 1, tzinfo=UTC)).orderBy("window_start").collect()
    assert [(r.window_end.day, r.window_end.hour, r.cb) for r in w] == [(14, 23, 336), (20, 5, 126)]


def test_calendar_keys(spark):
    d = dimensions.dim_date(spark, dt.date(2022, 1, 10), start=dt.date(2022, 1, 1), days_ahead=0)
    r = d.where(F.col("dim_date_id") == dt.date(2022, 1, 2)).first()
    assert r.day_in_week == 1 and r.fy_start == dt.date(2021, 7, 1) and r.is_weekend
    assert r.start_1w == dt.datetime(2021, 12, 27) and r.end_1w == dt.datetime(2022, 1, 2, 23)
    t = dimensions.dim_datetime(spark, dt.date(2022, 1, 3), None, start=dt.date(2022, 1, 1))
    h = t.where(F.col("dim_date_time_int") == 2022010205).first()
    assert (h.start_4h, h.end_4h, h.start_1w, h.end_1w) == (2022010204, 2022010207, 2021122700, 2022010223)


def _returns(spark):
    d = [dt.date(2022, 1, i) for i in (1, 2, 3, 4)]
    rows = [(1, d[0], "A", 0.01), (1, d[0], "B", 0.03), (1, d[1], "A", 0.03), (1, d[1], "B", None),
            (1, d[2], "A", -0.01), (1, d[2], "B", 0.06), (1, d[3], "A", None), (1, d[3], "B", None)]
    return spark.createDataFrame(rows, "universe_id long, date date, asset string, rtn double")


def test_moments_and_covariance(spark):
    imp = portfolio.impute(_returns(spark))
    assert imp.count() == 6
    m = {r.asset: r for r in portfolio.moments(imp).collect()}
    assert m["A"].mean == pytest.approx(0.01) and m["A"].sd ** 2 == pytest.approx(0.0004)
    assert m["B"].mean == pytest.approx(0.04) and m["B"].sd ** 2 == pytest.approx(0.0003)
    c = {(r.asset_i, r.asset_j): r.cov for r in portfolio.covariance(imp).collect()}
    assert c[("A", "B")] == pytest.approx(-0.0003) and c[("B", "A")] == pytest.approx(-0.0003)


def test_combo_scoring(spark):
    rets = _returns(spark)
    slots = spark.createDataFrame([(1, 7, i, a) for i, a in enumerate("AABB")], "universe_id long, combo_id long, slot int, asset string")
    w = portfolio.weights(slots, rets)
    assert sorted((r.asset, r.weight) for r in w.collect()) == [("A", 0.5), ("B", 0.5)]
    imp = portfolio.impute(rets)
    s = portfolio.score(w, portfolio.moments(imp), portfolio.covariance(imp)).first()
    assert (s.avg_rtn, s.sd_rtn, s.sr) == pytest.approx((0.025, 0.005, 5.0))


def test_two_asset_frontier_closed_form():
    mean = np.array([0.01, 0.04])
    cov = np.array([[0.0004, -0.0003], [-0.0003, 0.0003]])
    ports = frontier(mean, cov, np.zeros(2), np.ones(2))
    assert ports[0][0] == pytest.approx(6 / 13, rel=1e-6) and ports[-1][0] == pytest.approx(0.0, abs=1e-9)
    floor = frontier(mean, cov, np.array([0.1, 0.0]), np.array([1.0, 0.9]))
    assert floor[0][0] == pytest.approx(6 / 13, rel=1e-6) and floor[-1][0] == pytest.approx(0.1, rel=1e-9)
    for w in ports + floor:
        assert w.sum() == pytest.approx(1.0) and (w >= -1e-12).all()


def _brute_min_variance(mean, cov, target, lb, ub):
    """Smallest variance at ``target`` over every assignment of assets to lower bound, upper bound or free."""
    n, best = len(mean), None
    A = np.vstack([np.ones(n), mean])
    for states in itertools.product((0, 1, 2), repeat=n):
        free = [i for i in range(n) if states[i] == 2]
        w = np.where(np.array(states) == 1, ub, lb).astype(float)
        w[free] = 0.0
        if free:
            Af, Sf = A[:, free], cov[np.ix_(free, free)]
            K = np.block([[2 * Sf, Af.T], [Af, np.zeros((2, 2))]])
            rhs = np.concatenate([-2 * cov[np.ix_(free, range(n))] @ w, np.array([1.0, target]) - A @ w])
            sol, *_ = np.linalg.lstsq(K, rhs, rcond=None)
            w[free] = sol[: len(free)]
        feasible = (abs(w.sum() - 1) < 1e-9 and abs(mean @ w - target) < 1e-9
                    and (w >= lb - 1e-12).all() and (w <= ub + 1e-12).all())
        if feasible and (best is None or w @ cov @ w < best):
            best = w @ cov @ w
    return best


@pytest.mark.parametrize("floor", [None, 0.1])
def test_frontier_matches_brute_force_on_random_universe(floor):
    rng = np.random.default_rng(7)
    x = rng.normal(0.001, 0.02, size=(120, 5))
    mean, cov = x.mean(0), np.cov(x, rowvar=False)
    lb, ub = np.zeros(5), np.ones(5)
    if floor is not None:
        lb[0], ub[1:] = floor, 1 - floor
    ports = frontier(mean, cov, lb, ub, n_port=8)
    assert len(ports) == 8
    for w in ports:
        assert w.sum() == pytest.approx(1.0) and (w >= lb - 1e-12).all() and (w <= ub + 1e-12).all()
        best = _brute_min_variance(mean, cov, float(mean @ w), lb, ub)
        assert w @ cov @ w == pytest.approx(best, rel=1e-9)


def test_greedy_fill_infeasible():
    assert greedy_fill(np.arange(2), np.zeros(2), np.array([0.3, 0.3])) is None


def test_impermanent_loss(spark):
    df = spark.createDataFrame([(1.0,), (4.0,), (0.25,)], "k double")
    got = [r.il for r in df.select(impermanent_loss(F.col("k")).alias("il")).collect()]
    assert got[0] == pytest.approx(0.0) and got[1] == pytest.approx(-0.2) and got[2] == pytest.approx(-0.2)


def test_tail_reload_keeps_earlier_days(spark):
    d = [dt.date(2022, 1, i) for i in (1, 2, 3)]
    existing = spark.createDataFrame([(e, x, f"old{e}{x.day}") for e in "XY" for x in d], "e string, day date, v string")
    fresh = spark.createDataFrame([("X", d[1], "newX2")], "e string, day date, v string")
    starts = spark.createDataFrame([("X", d[1])], "e string, start date")
    got = sorted(tuple(r) for r in replace_tail(existing, fresh, starts, "e", "day").collect())
    assert got == [("X", d[0], "oldX1"), ("X", d[1], "newX2")] + [("Y", x, f"oldY{x.day}") for x in d]


def test_lending_positions_and_remainder(spark):
    acc = spark.createDataFrame(
        [("lend", "m", "MM Supply", "0xM", "T", "0xT", 1, "Harmony Network", "1/1/2022", None),
         ("lend", "m", "MM Borrow", "0xM", "T", "0xT", 1, "Harmony Network", "1/1/2022", None)],
        "platform string, account_name string, account_type string, account_address string, product_name string, "
        "product_address string, seq int, network string, min_date string, max_date string")
    t0 = dt.datetime(2022, 1, 1, tzinfo=UTC)

    def w(x):
        return "0x" + format(int(x * 10**18), "x").rjust(64, "0")

    readings = chain.decode_calls(spark.createDataFrame(
        [(1, "harmony", "0xt", chain.BALANCE_OF, "0xm", 5, t0, w(70)),
         (2, "harmony", "0xm", chain.TOTAL_BORROWS, None, 5, t0, w(30))],
        "call_id long, blockchain string, contract string, method string, arg string, block long, "
        "target_time timestamp, result_hex string"))
    got = {r.account_type: r.amount for r in chain.balances(acc, readings).collect()}
    assert got == pytest.approx({"MM Supply": 100.0, "MM Borrow": -30.0})
    no_borrow = readings.where(F.col("method") != chain.TOTAL_BORROWS)
    assert chain.balances(acc, no_borrow).count() == 0


def test_failed_fetches_reasons(spark):
    from hourglass.sources.bars import failed_fetches
    from hourglass.sources.tables import SCHEMAS

    t0 = dt.datetime(2022, 1, 1, tzinfo=UTC)
    ms = int(t0.timestamp() * 1000)
    good_bar = [ms, "1", "1", "1", "1", "1", ms + 1, "1", 3, "1", "1", "0"]

    def cex(rid, body):
        return (rid, "XUSDT", "1h", "kraxo", "kraxo", t0, t0, "u", body, 1, None, t0)

    def dex(rid, body):
        return (rid, "0xp", "harmony", "1h", "dexlens", t0, t0, "u", body, 1, None, t0)

    c = spark.createDataFrame([
        cex(1, None), cex(2, "Internal Server Error"), cex(3, "[]"), cex(4, "[[1, 2, 3]]"),
        cex(5, json.dumps([good_bar]))], SCHEMAS["cex_responses"])
    d = spark.createDataFrame([
        dex(1, None), dex(2, json.dumps({"schemaVersion": "1", "bars": None})),
        dex(3, json.dumps({"schemaVersion": "1", "bars": []})),
        dex(4, json.dumps({"schemaVersion": "1", "bars": [{"timestamp": ms - 3600000, "close": "1"}]})),
        dex(5, json.dumps({"schemaVersion": "1", "bars": [{"timestamp": ms, "close": "1"}]}))],
        SCHEMAS["dex_responses"])
    got = {(r.source, r.request_id): r.reason for r in failed_fetches(c, d).collect()}
    assert got == {("cex", 1): "error", ("cex", 2): "error", ("cex", 3): "empty", ("cex", 4): "error",
                   ("dex", 1): "error", ("dex", 2): "empty", ("dex", 3): "empty", ("dex", 4): "empty"}


def test_holding_ranges_merge_into_disjoint_islands(spark):
    d = dt.date
    rows = spark.createDataFrame(
        [("a", d(2022, 1, 1), d(2022, 1, 5)), ("a", d(2022, 1, 3), d(2022, 1, 4)), ("a", d(2022, 1, 6), d(2022, 1, 7)),
         ("a", d(2022, 1, 10), d(2022, 1, 12)), ("b", d(2022, 2, 1), d(9999, 12, 31)), ("b", d(2022, 2, 1), d(2022, 3, 1))],
        "k string, lo date, hi date")
    got = sorted(tuple(r) for r in chain.merged_ranges(rows, ["k"], "lo", "hi").collect())
    assert got == [("a", d(2022, 1, 1), d(2022, 1, 7)), ("a", d(2022, 1, 10), d(2022, 1, 12)),
                   ("b", d(2022, 2, 1), d(9999, 12, 31))]


def test_salted_portfolio_grids_are_whole(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=d) for d in range(4)]
    n = 150  # enough assets to split the universe into several slices
    rows = [(1, day, f"a{i:03d}", None if (i + k) % 7 == 0 else float(rng.normal(0, 0.01)))
            for i in range(n) for k, day in enumerate(days)]
    rows += [(2, days[0], "x", 0.01), (2, days[1], "y", 0.02)]
    ret = spark.createDataFrame(rows, "universe_id long, date date, asset string, rtn double")
    imp = portfolio.impute(ret)
    assert imp.count() == n * len(days) + 4
    grid = {(r.asset, r.date): r.rtn for r in imp.where("universe_id = 1").collect()}
    x = np.array([[grid[(f"a{i:03d}", day)] for i in range(n)] for day in days])
    cov = {(r.asset_i, r.asset_j): r.cov for r in portfolio.covariance(imp).where("universe_id = 1").collect()}
    assert len(cov) == n * n
    want = np.cov(x, rowvar=False)
    for i, j in ((0, 0), (3, 140), (140, 3), (77, 99)):
        assert cov[(f"a{i:03d}", f"a{j:03d}")] == pytest.approx(want[i, j], rel=1e-9, abs=1e-15)
    slots = spark.createDataFrame(
        [(1, c, s, f"a{(c * 7 + s) % n:03d}") for c in range(200) for s in range(2)], "universe_id long, combo_id long, slot int, asset string")
    w = portfolio.weights(slots, ret)
    assert w.count() == 200 * n
    sums = w.groupBy("combo_id").agg(F.sum("weight").alias("s")).collect()
    assert len(sums) == 200 and all(r.s == pytest.approx(1.0) for r in sums)


def test_word_decoding_matches_exact_integers(spark):
    rng = np.random.default_rng(11)
    values = [0, 1, 2**63 - 1, 2**63, 2**64 - 1, 2**64, 2**255 + 12345, 2**256 - 1]
    values += [int(rng.integers(0, 2**62)) << int(rng.integers(0, 190)) for _ in range(200)]
    words = [("0x" + format(v, "064x") + "ab" * 32, v) for v in values]
    df = spark.createDataFrame([(w,) for w, _ in words], "h string")
    got = [r.v for r in df.select(hexword.word_value(F.col("h"), 1).alias("v")).collect()]
    for g, (_, v) in zip(got, words):
        assert g == pytest.approx(float(v), rel=1e-15, abs=0.0)
    second = df.select(hexword.word_value(F.col("h"), 2).alias("v")).first().v
    assert second == pytest.approx(float(int("ab" * 32, 16)), rel=1e-15)


@pytest.mark.parametrize("n", [300, 600])
def test_frontier_is_optimal_for_many_assets(n):
    r = np.random.default_rng(n)
    returns = r.standard_normal((2 * n, n)) * r.uniform(0.01, 0.05, n) + r.standard_normal((2 * n, 1)) * 0.01
    mean, cov = returns.mean(axis=0), np.cov(returns.T)
    for lb, ub in ((np.zeros(n), np.ones(n)), (np.r_[0.1, np.zeros(n - 1)], np.r_[1.0, np.full(n - 1, 0.9)])):
        for w in frontier(mean, cov, lb, ub, n_port=4):
            # At the optimum no feasible direction lowers the risk: the slope is a + b * mean where weights are free.
            slope, free = cov @ w, (w > lb + 1e-9) & (w < ub - 1e-9)
            basis = np.column_stack([np.ones(n), mean])
            if free.sum() < 3:
                continue
            rest = slope - basis @ np.linalg.lstsq(basis[free], slope[free], rcond=None)[0]
            scale = np.abs(slope).max()
            assert w.sum() == pytest.approx(1) and np.abs(rest[free]).max() < 1e-6 * scale
            assert rest[w <= lb + 1e-9].min(initial=0) > -1e-6 * scale


def test_failed_refetch_keeps_stored_days(spark):
    d = [dt.date(2022, 1, i) for i in (1, 2, 3)]
    existing = spark.createDataFrame([(e, x, f"old{e}{x.day}") for e in "XY" for x in d], "e string, day date, v string")
    fresh = spark.createDataFrame([("Y", d[1], "newY2")], "e string, day date, v string")
    starts = spark.createDataFrame([("X", d[1]), ("Y", d[1])], "e string, start date")
    covered = spark.createDataFrame([("Y", d[1])], "e string, day date")
    kept = [("X", x, f"oldX{x.day}") for x in d]
    for good, y3 in ((covered, [("Y", d[2], "oldY3")]), (None, [])):
        got = sorted(tuple(r) for r in replace_tail(existing, fresh, starts, "e", "day", good).collect())
        assert got == kept + [("Y", d[0], "oldY1"), ("Y", d[1], "newY2")] + y3


def test_quarantine_takes_only_the_bad_row(spark):
    from hourglass.plans.registry_checks import quarantine

    a = "0x" + "a" * 40
    products = spark.createDataFrame([(a,)], "address string")
    rows = [("p", "n", "LP", a, "x", a, 1, "net", day, None) for day in ("1/2/2022", "no date")]
    accounts = spark.createDataFrame(rows, "platform string, account_name string, account_type string, account_address string, "
                                     "product_name string, product_address string, seq int, network string, min_date string, max_date string")
    ok, bad = quarantine("accounts", accounts, products)
    assert [r.min_date for r in ok.collect()] == ["1/2/2022"] and [r.min_date for r in bad.collect()] == ["no date"]


def test_padded_hex_and_unreadable_bodies(spark):
    from hourglass.sources.fetch import rpc_integer

    texts = ["0x" + "0" * 60 + "4d", "0x0", "0x4D", "77"]
    got = spark.createDataFrame([(x,) for x in texts], "x string").select(rpc_integer(F.col("x")).alias("n")).collect()
    assert [r.n for r in got] == [77, 0, 77, 77]
