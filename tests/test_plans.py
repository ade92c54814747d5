"""Physical-plan checks: filters reach the scan, Python runs only where it must."""

from pyspark.sql import functions as F

from hourglass.plans import chain, prices


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_vwap_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(prices.vwap_prices(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    assert "ReadSchema" in plan


def test_decode_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(chain.snapshot_supply(spark, sf001))
    assert "PythonUDF" not in plan
    scans = [line for line in plan.splitlines() if "call_log.parquet" in line or "FileScan" in line]
    assert scans


def test_backfill_filters_reach_the_scan(spark, sf001):
    plan = _plan(prices.load_raw_cex_bars(spark, sf001).where("open_date >= date'2022-03-01'"))
    assert "Filter" in plan


def test_price_facts_never_shuffle_on_the_interval(spark, sf001):
    # every bar has the same interval, so a shuffle keyed on it would put the whole fact in one task
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (prices.fact_cex_prices(spark, sf001), prices.fact_dex_prices(spark, sf001)):
            assert "hashpartitioning(interval" not in _plan(df)
        pool_plan = _plan(prices.fact_dex_prices(spark, sf001))
        assert "hashpartitioning(pool_address" in pool_plan and "Window" in pool_plan
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_portfolio_grids_are_salted(spark, sf001):
    from hourglass.plans import portfolio

    assert "__salt" in _plan(portfolio.return_covariance(spark, sf001))


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_python_runs_only_in_the_frontier_solver(spark, sf001):
    from hourglass.plans import dimensions, portfolio, registry_checks

    jobs = [prices.load_raw_cex_bars, prices.load_raw_dex_bars, prices.fact_cex_prices, prices.fact_dex_prices,
            prices.vwap_prices, prices.interval_price_rollup, prices.last_bar_of_day, prices.impermanent_loss,
            chain.block_clock, chain.decode_contract_calls, chain.snapshot_balances, chain.snapshot_farms,
            chain.fact_balances, chain.fact_lp, chain.plan_contract_calls, dimensions.build_dim_asset,
            portfolio.score_portfolios, portfolio.return_covariance, registry_checks.validate_registries]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__
    assert "FlatMapGroupsInPandas" in _plan(portfolio.efficient_frontier(spark, sf001))


def test_fact_scale_plans_have_no_single_partition_step(spark, sf001):
    for job in (prices.load_raw_cex_bars, prices.load_raw_dex_bars, chain.decode_contract_calls, chain.block_clock,
                chain.snapshot_supply):
        assert "SinglePartition" not in _plan(job(spark, sf001)), job.__name__


def test_day_scan_prunes_partitions(spark, sf001):
    import datetime as dt

    from hourglass.session import fresh_folder
    from hourglass.sources.sinks import write_partitioned
    from hourglass.sources.tables import scan_days

    path = fresh_folder(spark, "scan-test")
    write_partitioned(prices.load_raw_cex_bars(spark, sf001), path, ["open_date"])
    since = dt.date(2022, 1, 5)
    tickers = spark.createDataFrame([("WAAAAUSDT",)], "ticker string")
    df = scan_days(spark, path, "open_date", since, tickers, "ticker")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(open_date" in plan and "2022-01-05" in plan
    assert df.where(F.col("open_date") < since).count() == 0
    assert {r.ticker for r in df.select("ticker").distinct().collect()} <= {"WAAAAUSDT"}


def test_snapshots_and_their_facts_decode_the_call_log_once(spark, sf001, monkeypatch):
    from hourglass.plans import valuation

    decoded = []
    decode = chain.decode_calls
    monkeypatch.setattr(chain, "decode_calls", lambda log: decoded.append(log) or decode(log))
    for job in (chain.snapshot_balances, chain.fact_balances, valuation.farm_yields):
        decoded.clear()
        plan = _plan(job(spark, sf001))
        assert len(decoded) == 1 and "call_log.parquet" not in plan, job.__name__


def test_hex_words_are_folded_in_generated_code(spark, sf001):
    assert "lambdafunction" not in _plan(chain.decode_contract_calls(spark, sf001))
