"""Worth of holdings, rewards and stakes, and plans over farms, worked out by hand on small made-up tables."""

import datetime as dt

import pytest

from hourglass.plans.chain import farm_methods, farm_pool_checks, supply_farm_requests
from hourglass.plans.portfolio import backtest, impute
from hourglass.plans.prices import spreads
from hourglass.plans.valuation import daily_rewards, daily_yields, holder_values, hourly_rewards, hourly_stakes
from hourglass.sources.tables import SCHEMAS, read_registry_csv

UTC = dt.timezone.utc
DAY = dt.date(2022, 1, 1)


def at(hour):
    return dt.datetime(2022, 1, 1, tzinfo=UTC) + dt.timedelta(hours=hour)


def assets(spark):
    rows = [(1, "A", "On-chain", "0xA"), (2, "B", "On-chain", "0xb"), (3, "C", "On-chain", "0xc"), (4, "R", "On-chain", "0xR"), (5, "Q", "On-chain", "0xr")]
    return spark.createDataFrame(rows, "dim_asset_id long, asset_short_name string, asset_type_l1 string, onchain_address string")


def prices(spark, rows):
    return spark.createDataFrame(rows, "symbol string, target_time timestamp, price double")


def table(spark, name, rows):
    fields = SCHEMAS[name].names
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def test_values_of_all_accounts_sum_to_the_priced_supply(spark):
    # Account 9 is everyone else; account 2 owes 5 A. Token C has no price.
    held = [(1, 1, 30.0), (1, 2, -5.0), (1, 9, 75.0), (2, 1, 4.0), (2, 9, 6.0), (3, 1, 1.0), (3, 3, 2.0)]
    balances = spark.createDataFrame([(a, b, at(0), amount) for a, b, amount in held],
                                     "dim_asset_id long, dim_account_id long, target_time timestamp, amount double")
    got = {r.dim_account_id: (r.value, r.tokens, r.priced_tokens, r.date) for r in holder_values(
        balances, assets(spark), prices(spark, [("A", at(0), 2.0), ("B", at(0), 10.0), ("C", at(1), 7.0), ("a", at(0), 99.0)])).collect()}
    assert got == {1: (100.0, 3, 2, DAY), 2: (-10.0, 1, 1, DAY), 9: (210.0, 2, 2, DAY), 3: (None, 1, 0, DAY)}
    assert sum(v[0] or 0 for v in got.values()) == 100 * 2.0 + 10 * 10.0


def farm_inputs(spark):
    clock = spark.createDataFrame([("harmony", at(h), 100 * h + (50 if h > 23 else 0)) for h in range(22, 26)],
                                  "blockchain string, target_time timestamp, attempt_block long")
    farm = spark.createDataFrame(
        [("0xpool", "0xfarm", "Harmony Network", at(h), a, t, e) for h, a, t, e in
         ((22, 1.0, 4.0, 2.0), (23, 1.0, 4.0, 2.0), (24, 0.0, 4.0, 2.0), (25, 1.0, 4.0, 2.0))]
        + [("0xidle", "0xfarm", "Harmony Network", at(23), 1.0, 0.0, 2.0)],
        "address string, masterchef_address string, network string, target_time timestamp, alloc_points double, "
        "total_alloc_points double, emission double")
    chefs = table(spark, "masterchefs", [{"masterchef_address": "0xFARM", "emission_token_address": "0xr"}])
    return farm, clock, chefs


def test_rewards_accrue_to_the_next_hour_across_midnight(spark):
    quotes = prices(spark, [("Q", at(23), 3.0), ("R", at(22), 100.0)])
    hourly = hourly_rewards(*farm_inputs(spark), assets(spark), quotes)
    got = {r.date.day: tuple(r)[3:] for r in daily_rewards(hourly).collect()}
    # 100 blocks from 22:00, 150 from 23:00 to midnight; the last hour has no next one. 'Q' comes before 'R' as the token's symbol.
    assert got == {1: ("Q", 0.5 * 100 + 0.5 * 150, 0.5 * 150 * 3.0, 2), 2: ("Q", 0.0, None, 1)}


def test_yield_is_reward_over_stake(spark):
    hourly = hourly_rewards(*farm_inputs(spark), assets(spark), prices(spark, [("Q", at(h), 3.0) for h in (23, 24)]))
    account = lambda kind, address, token: {"account_type": kind, "account_address": address, "product_address": token, "min_date": "1/1/2022"}
    accounts = table(spark, "accounts", [account("LP", "0xPOOL", "0xa"), account("LP", "0xpool", "0xA"), account("LP", "0xpool", "0xb"),
                                         account("Masterchef", "0xfarm", "0xpool")])
    held = [("0xpool", "LP", "0xa", h, 10.0) for h in (22, 23)] + [("0xpool", "LP", "0xb", 23, 4.0)] + [
        ("0xfarm", "Masterchef", "0xpool", h, 1.0) for h in (22, 23)]
    balances = spark.createDataFrame([(a, k, p, at(h), x) for a, k, p, h, x in held],
                                     "account_address string, account_type string, product_address string, target_time timestamp, amount double")
    supply = spark.createDataFrame([("0xpool", at(h), 2.0) for h in (22, 23)], "address string, target_time timestamp, supply double")
    quotes = prices(spark, [("A", at(h), 1.0) for h in (22, 23)] + [("B", at(h), 2.0) for h in (22, 23)])
    stakes = hourly_stakes(accounts, balances, supply, assets(spark), quotes)
    assert [(r.target_time.astimezone(UTC).hour, r.staked) for r in stakes.collect()] == [(23, 9.0)]  # at 22:00 token B is unknown
    got = {r.date.day: (r.staked_value, r.apr, r.hours) for r in daily_yields(hourly, stakes).collect()}
    assert got == {1: (9.0, pytest.approx(0.5 * 150 * 3.0 / 9.0 * 8760), 1), 2: (None, None, 0)}


def test_spread_names_the_first_of_equal_venues(spark):
    rows = [("A", "v3", 10.0), ("A", "v2", 11.0), ("A", "v1", 11.0), ("A", "v4", 10.0), ("A", "v5", 0.0), ("A", "v6", None),
            ("a", "v1", 5.0), ("a", "v1", 6.0), ("B", "v1", 5.0)]
    df = spark.createDataFrame([(at(0), *r) for r in rows], "datetime timestamp, asset_short_name string, source_ticker string, c double")
    (got,) = spreads(df).collect()
    assert tuple(got)[1:] == ("A", 10.0, "v3", 11.0, "v1", pytest.approx(0.1), 4)


def test_farm_pools_have_all_four_statuses(spark):
    word = lambda address: "0x" + address.removeprefix("0x").rjust(64, "0") + "0" * 64
    reads = [("0xfarm", "0xa", 5, word("0x" + "A" * 40)), ("0xfarm", "0xa", 9, word("0x" + "B" * 40)), ("0xfarm", "0x1", 5, word("0x" + "C" * 40)),
             ("0xfarm", "0x2", 5, word("0x" + "D" * 40)), ("0xfarm", None, 5, word("0x" + "E" * 40))]
    readings = spark.createDataFrame([(c, "0x1526fe27", a, b, at(0), h, True) for c, a, b, h in reads],
                                     "contract string, method string, arg string, block long, target_time timestamp, result_hex string, has_data boolean")
    pool = lambda pid, address: {"product_type": "LP", "masterchef_address": "0xFarm", "pid": pid, "address": address}
    products = table(spark, "products", [pool(10, "0x" + "B" * 40), pool(1, "0x" + "f" * 40), pool(7, "0x07"), pool(None, "0x08")])
    got = {(r.pid, r.registry_address and r.registry_address[-1], r.reported_address and r.reported_address[-1], r.block, r.status)
           for r in farm_pool_checks(products, readings).collect()}
    assert got == {(10, "b", "b", 9, "ok"), (1, "f", "c", 5, "mismatch"), (7, "7", None, None, "unread"), (2, None, "d", 5, "unregistered")}


def farm_registry(spark):
    lp = lambda address, pid, end=None: {"product_type": "LP", "masterchef_address": "0xfarm", "pid": pid, "address": address,
                                         "network": "Harmony Network", "lp_end_date": end}
    products = table(spark, "products", [
        lp("0xpool", None), lp("0xPool", 3, "1/1/2022"), lp("0xpool2", None, "1/1/2022"),
        {"product_type": "HRC20", "address": "0xtok", "network": "Harmony Network"},
        {"product_type": "HRC20", "address": "0xtri", "network": "Harmony Network", "friendly_alias": "tricrypto"}])
    role = lambda desc, abi: {"masterchef_address": "0xFARM", "network": "Harmony Network", "fn_desc": desc, "fn_abi": abi}
    return products, table(spark, "farm_functions", [role("Pool Info", "0x1526fe27"), role("Emission Multiplier", "0x2fda7735"),
                                                     role("Total Farming Allocation", "0x17caf6f1")])


def test_a_pool_without_an_index_keeps_its_row(spark):
    got = {(r.address, r.pid) for r in farm_methods(*farm_registry(spark)).collect()}
    assert got == {("0xpool", 3), ("0xpool2", None)}


def test_reads_begin_with_the_first_day_that_has_code(spark):
    first = 16350367 + 302400  # the first block of epoch 1
    clock = spark.createDataFrame([("harmony", DAY + dt.timedelta(days=h // 24), at(h), first - 24 + h) for h in range(48)],
                                  "blockchain string, target_date date, target_time timestamp, attempt_block long")
    code = spark.createDataFrame([("harmony", "0xtok", first + 1), ("harmony", "0xpool", 5)], "blockchain string, address string, first_block long")
    got = supply_farm_requests(*farm_registry(spark), clock, code).collect()
    hours = lambda contract, start: sorted(r.target_time.astimezone(UTC) for r in got if r.contract == contract and r.data.startswith(start))
    assert hours("0xtok", "0x18160ddd") == [at(h) for h in range(24, 48)] and hours("0xtok", "0x313ce567") == [at(47)]
    assert hours("0xpool", "0x18160ddd") == hours("0xpool2", "0x18160ddd") == [at(h) for h in range(48)]
    # One of the pool's two rows is open, so its farm is read on both days; the pool without an index is not asked for.
    assert hours("0xfarm", "0x1526fe27" + "3".rjust(64, "0")) == [at(h) for h in range(48)]
    assert len(hours("0xfarm", "0x1526fe27")) == len(hours("0xfarm", "0x17caf6f1")) == 48
    epochs = [("0x2fda7735" + str(e).rjust(64, "0"), range(24 * e, 24 * e + 24)) for e in (0, 1)]
    assert all(hours("0xfarm", data) == [at(h) for h in span] for data, span in epochs)
    assert len(got) == len({(r.contract, r.data, r.target_time) for r in got}) == 24 + 1 + 2 * 48 + 3 * 48


def test_backtest_of_a_fall_and_a_missing_asset(spark):
    day = lambda k: DAY + dt.timedelta(days=k)
    returns = [(1, day(0), "A", 0.2), (1, day(1), "A", -0.5), (1, day(2), "A", 0.2), (1, day(0), "B", 0.0), (1, day(1), "B", -0.5), (1, day(2), "B", 0.2)]
    slots = [(1, 1, 0, "A"), (1, 1, 1, "B"), (1, 2, 0, "A"), (1, 2, 1, "Z"), (2, 3, 0, "A")]
    got = {r.combo_id: tuple(r)[2:] for r in backtest(
        spark.createDataFrame(slots, SCHEMAS["portfolio_slots"]), impute(spark.createDataFrame(returns, SCHEMAS["asset_returns"]))).collect()}
    assert got[1] == (3, pytest.approx(-0.34), -0.5, pytest.approx(0.5), day(1))
    assert got[2] == (3, None, None, None, None) and got[3] == (0, None, None, None, None)


def test_csv_cells_keep_their_text_and_malformed_rows_are_told(spark, tmp_path):
    header = ",".join(SCHEMAS["accounts"].names)
    (tmp_path / "accounts.csv").write_text(
        header + '\n"a ""b"", c","line\nbreak\r\n"," LP ",0x0001,NA,,007,ü,1/10/2021,\n' + "x,,,,,,seven,,,\n" + "short,row\n" + '"",y,,,,,,,,\n', newline="")
    rows = read_registry_csv(spark, str(tmp_path / "accounts.csv"), "accounts").collect()
    assert tuple(rows[0]) == ('a "b", c', "line\nbreak\r\n", " LP ", "0x0001", "NA", None, 7, "ü", "1/10/2021", None, None)
    assert [r._malformed is not None for r in rows] == [False, True, True, False] and rows[3].platform is None
